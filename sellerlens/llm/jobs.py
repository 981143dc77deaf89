"""One job for each operator: takes a session and a folder of tables, returns its result."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.llm import (
    leak_search, line_dedup, mixing, ngram_join, odd_sketches, quality_rules, repeat_removal, secret_scan, surrogates, toxicity,
    vector_codes, whitening,
)
from sellerlens.llm.spreading import join_values
from sellerlens.llm.staging import store
from sellerlens.llm.vectors import is_finite, on_grid


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its word, symbol and repetition counts and whether the quality rules keep it."""
    docs = _documents(spark, folder).select("doc_id", "text")
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality_rules.judge(docs, quality_rules.order_rules(docs), report=measures)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *measures, failed.alias("base_failed"), "kept")


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Lines lost by each document to line deduplication, and a digest of what is left."""
    docs = line_dedup.drop_lines(_documents(spark, folder).select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of all sources takes of each document."""
    return mixing.mix(_documents(spark, folder)).drop("row")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of any length found in the documents, with their number of edits."""
    return leak_search.find_passages(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), shortest=1)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count of each document and the group of near copies that it belongs to."""
    return ngram_join.similar_documents(_documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document, and whether it is the one to keep."""
    found = odd_sketches.near_duplicates(_documents(spark, folder))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def repeat_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that each document loses because they also occur elsewhere, and a digest of the rest."""
    docs = _documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lost = F.aggregate(F.zip_with("end", "first", lambda b, a: b - a), F.lit(0).cast("long"), lambda s, x: s + x)
    found = repeat_removal.repeats(docs).select(
        "text_id", lost.alias("n_removed"), F.size("first").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
    whole = docs.select(
        "doc_id", F.xxhash64("text").alias("text_id"), F.octet_length("text").cast("long").alias("n_bytes"),
        F.sha2("text", 256).alias("sha256"),
    )
    return whole.join(found, "text_id", "left").select(
        "doc_id", "n_bytes", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_removed", "n_spans")),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from training to test the model."""
    docs = _documents(spark, folder).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    model = toxicity.train(docs.where(~held_out), labels)
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts and a digest of the known forms, and all spans."""
    docs = _documents(spark, folder).select("doc_id", "text")
    found = secret_scan.scan(docs, secret_scan.train(secret_scan.labelled_strings(docs))).select("doc_id", "found")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in secret_scan.FORMS]
    known = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def surrogate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with made-up personal data in place of what they hold.

    The secret ``sellerlens.surrogate.key`` of the session makes runs
    repeatable; without one, each run draws its own and forgets it.
    """
    docs = _documents(spark, folder).select("doc_id", "text")
    return surrogates.replace_personal_data(docs, spark.conf.get("sellerlens.surrogate.key", None) or secrets.token_hex(32))


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors that have numbers in all places."""
    return spark.read.parquet(f"{folder}/embeddings.parquet").where(is_finite("embedding"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector as a code of eight bytes, with the error that this makes, alone and summed over its label."""
    vectors = _embeddings(spark, folder).select("vec_id", "label", on_grid("embedding", 4096).alias("vector"))
    vectors = store(vectors, "vectors")
    codebooks = vector_codes.fit(vectors, "vector", order="vec_id")
    if codebooks is None:
        codes = vectors.select("vec_id", "label", F.lit(None).cast("binary").alias("code"), F.lit(0).cast("long").alias("error"))
        digest = None
    else:
        codes = store(vector_codes.encode(vectors, "vector", codebooks), "codes")
        digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    sums = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    return join_values(codes, sums, ["label"], "n").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).cast("string").alias("codebooks_sha256")
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of each vector, one row for each, with what they explain."""
    vectors = _embeddings(spark, folder).select("vec_id", on_grid("embedding", 64, 1_000_000).alias("vector"))
    found, fit = whitening.whiten(vectors, "vector")
    explained = F.array(*(F.lit(float(e)) for e in fit.explained)) if fit else F.array().cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(fit.n if fit else 0).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened", explained[F.col("k")].alias("explained"),
        F.lit(fit.identity_error if fit else 0.0).alias("identity_error"),
    )
