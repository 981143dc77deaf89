"""Vector compression and whitening against plain versions, on small made-up vectors with odd ones among them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellerlens.llm import jobs, vector_codes, whitening
from sellerlens.llm.spreading import join_values


@pytest.fixture(scope="module")
def vectors():
    """Whole-number vectors, half of them copies of one vector."""
    draws = np.random.default_rng(5).integers(-500, 500, (300, 16))
    draws[::2] = draws[0]
    return draws


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), i % 3 or None, i) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, code int, h1 int")


def test_slices_find_the_nearest_entry():
    random = np.random.default_rng(6)
    for spread in (2, 50, 10_000):
        entries = random.integers(-spread, spread, (64, 5))
        points = random.integers(-spread, spread, (500, 5))
        apart = ((points[:, None] - entries) ** 2).sum(2)
        code, error = vector_codes.Slices(entries).nearest(points)
        assert (code == apart.argmin(1)).all() and (error == apart.min(1)).all()


def test_codebooks_match_plain_rounds(table, vectors):
    points = vectors.reshape(len(vectors), 4, 4)
    books = points[:8].swapaxes(0, 1).copy()
    for _ in range(3):
        near = ((points[:, :, None] - books) ** 2).sum(3).argmin(2)
        for p, k in np.ndindex(4, 8):
            if (near[:, p] == k).any():
                books[p, k] = np.floor(points[near[:, p] == k, p].mean(0))
    found = vector_codes.fit(table, "vector", "vec_id", parts=4, entries=8, rounds=3)
    assert (found == books).all()
    apart = ((points[:, :, None] - books) ** 2).sum(3)
    coded = vector_codes.encode(table, "vector", found).orderBy("vec_id").collect()
    assert [bytes(r.code) for r in coded] == [bytes(c) for c in apart.argmin(2).astype(np.uint8)]
    assert [r.error for r in coded] == apart.min(2).sum(1).tolist()
    assert vector_codes.fit(table.limit(0), "vector", "vec_id") is None


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitened_vectors_have_unit_covariance(table, vectors, count_copies):
    found, fit = whitening.whiten(table, "vector", components=16, count_copies=count_copies)
    rows = found.orderBy("vec_id").collect()
    assert found.columns == ["vec_id", "code", "h1", "whitened", "deviation"]
    fitted = vectors if count_copies else np.unique(vectors, axis=0)
    z = np.array([r.whitened for r in rows])
    z = z if count_copies else np.unique(z.round(9), axis=0)
    assert fit.n == len(fitted) and (fit.sums == fitted.sum(0)).all() and fit.identity_error < 1e-9
    assert np.abs(z.T @ z / len(z) - np.eye(16)).max() < 1e-6 and np.abs(z.mean(0)).max() < 1e-8
    assert np.allclose(fit.variances, np.linalg.eigvalsh(np.cov(fitted.T, bias=True))[::-1])
    assert [int(r.deviation) for r in rows] == ((fit.n * vectors - fit.sums) ** 2).sum(1).tolist()


def test_directions_without_variance_are_left_out(spark, table):
    flat = spark.createDataFrame([(i, [i % 4, 7, 2 * (i % 4)]) for i in range(9)], "vec_id long, vector array<long>")
    assert {len(r.whitened) for r in whitening.whiten(flat, "vector")[0].collect()} == {1}
    assert {len(r.whitened) for r in whitening.whiten(flat.where("vec_id = 1"), "vector")[0].collect()} == {0}
    found, fit = whitening.whiten(table.limit(0), "vector")
    assert found.count() == 0 and fit is None


def test_jobs_skip_vectors_with_gaps(spark, scratch_dir):
    random = np.random.default_rng(7)
    rows = [(i, random.normal(size=16).tolist(), i % 2 or None) for i in range(40)]
    rows += [(50, None, 1), (51, [None] * 16, 1), (52, [float("nan")] * 16, 1), (53, [float("inf")] + [0.0] * 15, 1), (54, [], 1)]
    schema = "vec_id long, embedding array<float>, label int"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/embeddings.parquet")
    codes = jobs.compressed_vectors(spark, scratch_dir).collect()
    assert sorted(r.vec_id for r in codes) == list(range(40))
    for odd in (0, 1):
        label = [r for r in codes if r.vec_id % 2 == odd]
        assert {r.label_error for r in label} == {sum(r.error for r in label)}
    white = jobs.whitened_vectors(spark, scratch_dir)
    assert white.count() == 40 * 16 and white.where("n <> 40 OR identity_error > 1e-9").isEmpty()
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/none/embeddings.parquet")
    assert jobs.compressed_vectors(spark, f"{scratch_dir}/none").isEmpty()
    assert jobs.whitened_vectors(spark, f"{scratch_dir}/none").isEmpty()


def test_frequent_keys_are_split_without_losing_rows(spark):
    rows = spark.range(5000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN NULL ELSE id % 900 END AS key", "id AS value")
    values = rows.groupBy("key").count().withColumn("double", F.col("key") * 2)
    found = join_values(rows, values, ["key"], "count")
    assert found.columns == ["id", "key", "value", "double"]
    assert found.count() == 5000 and found.where("NOT double <=> key * 2").isEmpty()
