"""Links documents whose sets of five-word shingles overlap by 75% or more.

1. Each text becomes its set of shingle hashes. Texts with equal sets form one
   class, and from here on only classes are compared.
2. A class falls into tiles. A tile key joins three minimum hashes of the set,
   so two sets that overlap by a share s have one key in common with
   probability s**3. With 40 keys, a pair at the threshold shares no tile once in
   three billion cases.
3. In every tile the classes are first compared with up to eight hubs, the
   members that come first in eight orders of the ids. That settles groups of
   near copies of any size with a few comparisons for each member.
4. Where a tile still holds classes that are not linked, all of them are
   compared, within bands of set size that the threshold allows. Each carries
   a bitmap in which every shingle flips one bit. The bits in which two
   bitmaps differ are at most the shingles that only one side has, which
   bounds the overlap from above. Only pairs that pass are compared exactly.

Words are runs of characters other than space, \\t, \\n, \\v, \\f and \\r, with A-Z
read as a-z. A text of fewer than five words is one shingle. Null texts and
texts without words have no shingles and no links. Sets are told apart by 64
bits of hash.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.components import components
from sellerlens.llm.staging import store
from sellerlens.llm.texts import Texts, U, mix, slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
KEYS, JOINED = 40, 3
BITS = 512
HUBS = 8
_draw = np.random.Generator(np.random.PCG64(75))
PLACE = _draw.integers(1, 2**63, SHINGLE, dtype=U) | U(1)
FACTOR = _draw.integers(1, 2**63, KEYS * JOINED, dtype=U) | U(1)
OFFSET = _draw.integers(1, 2**63, KEYS * JOINED, dtype=U)
# Each mask puts the ids in another order; the first two are rising and falling.
ORDERS = [0, -1, *map(int, _draw.integers(-(2**62), 2**62, HUBS - 2))]


def shingle_sets(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts end to end, and how many each text has."""
    first, end, owner = t.words()
    h = t.span_hashes(first, end)
    words = np.bincount(owner, minlength=len(t))
    begin = np.cumsum(words) - words
    full = np.flatnonzero(owner[: -SHINGLE + 1] == owner[SHINGLE - 1 :]) if len(owner) >= SHINGLE else np.zeros(0, np.int64)
    parts, of = [sum(h[full + k] * PLACE[k] for k in range(SHINGLE))], [owner[full]]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(words == n)
        parts.append(sum(h[begin[short] + k] * PLACE[k] for k in range(n)) + U(n))
        of.append(short)
    found, of = mix(np.concatenate(parts)), np.concatenate(of)
    order = np.argsort(of, kind="stable")
    found, of = found[order], of[order]
    bounds = np.searchsorted(of, np.arange(len(t) + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return found[new], np.bincount(of[new], minlength=len(t))


def _set_ids(sets: np.ndarray, begin: np.ndarray) -> np.ndarray:
    return mix(np.add.reduceat(mix(sets * U(0x9E3779B97F4A7C15)), begin)).view(np.int64)


def _longs(rows: np.ndarray) -> pa.Array:
    """A list column from a table of numbers."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel().view(np.int64))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, t in slices(batch.column(2), folded=True):
            sets, sizes = shingle_sets(t)
            full = np.flatnonzero(sizes)
            ids = np.zeros(len(t), np.int64)
            keys, bits = np.zeros((len(t), KEYS), U), np.zeros((len(t), BITS // 64), U)
            if len(full):
                begin = (np.cumsum(sizes) - sizes)[full]
                ids[full] = _set_ids(sets, begin)
                least = np.empty((KEYS * JOINED, len(full)), U)
                for k in range(KEYS * JOINED):
                    hashed = sets * FACTOR[k]
                    hashed += OFFSET[k]
                    np.minimum.reduceat(hashed, begin, out=least[k])
                for k in range(KEYS):
                    keys[full, k] = mix(sum(least[JOINED * k + m] * PLACE[m] for m in range(JOINED)) + U(k))
                row = np.repeat(np.arange(len(full)), sizes[full])
                flips = np.bincount(row * BITS + (sets >> U(55)).astype(np.int64), minlength=len(full) * BITS) & 1
                bits[full] = np.packbits(flips.astype(bool)).view(U).reshape(len(full), -1)
            yield pa.RecordBatch.from_arrays(
                [
                    *(c.slice(i, j - i) for c in batch.columns[:2]),
                    pa.array(sizes), pa.array(ids, mask=sizes == 0), _longs(keys), _longs(bits),
                ],
                ["doc_id", "text_id", "n_shingles", "set_id", "keys", "bits"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, t in slices(batch.column(1), folded=True):
            sets, sizes = shingle_sets(t)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(i, j - i), pa.ListArray.from_arrays(offsets, sets.view(np.int64))], ["set_id", "shingles"]
            )


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sets overlap by 75% or more, by exact intersection."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").where(100 * both >= 75 * (F.size("x") + F.size("y") - both)).select("a", "b")


def _may_link(n: Column, m: Column, x: Column, y: Column) -> Column:
    """Whether sizes and bitmaps leave room for an overlap of 75%."""
    apart = sum(F.bit_count(x[k].bitwiseXOR(y[k])) for k in range(BITS // 64))
    return (4 * n >= 3 * m) & (4 * m >= 3 * n) & (n + m >= 7 * apart)


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, text_id) for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. Rows with equal ids are told apart by their texts, of which
    ``text_id`` is the xxhash64.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    signed = store(
        rows.mapInArrow(
            _signatures, "doc_id long, text_id long, n_shingles long, set_id long, keys array<long>, bits array<long>"
        ),
        "signatures",
    )
    classes = signed.where("n_shingles > 0").dropDuplicates(["set_id"])
    keys = classes.select("set_id", F.explode("keys").alias("key"))
    firsts = [F.min(F.col("set_id").bitwiseXOR(F.lit(mask))).bitwiseXOR(F.lit(mask)).alias(f"h{k}") for k, mask in enumerate(ORDERS)]
    shared = keys.groupBy("key").agg(*firsts).where("h0 <> h1")
    tiles = store(keys.join(shared, "key"), "tiles")

    met = classes.join(tiles.select("set_id").distinct(), "set_id", "left_semi").select("doc_id", "text_id", "set_id")
    same_row = F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("d.text_id") == F.col("m.text_id"))
    sets = store(
        rows.alias("d").join(met.alias("m"), same_row).select("set_id", "text")
        .mapInArrow(_sets, "set_id long, shingles array<long>").dropDuplicates(["set_id"]),
        "sets",
    )

    votes = tiles.select("set_id", F.posexplode(F.array(*(f"h{k}" for k in range(HUBS)))).alias("k", "hub")).where("set_id <> hub")
    votes = votes.groupBy("set_id", "k", "hub").agg(F.count("*").alias("n"))
    hubs = votes.groupBy("set_id", "k").agg(F.max_by("hub", F.struct("n", "hub")).alias("hub"))
    hubs = hubs.select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct()
    links = store(_linked(hubs, sets), "links")
    labels = components(links)

    label = F.coalesce("label", "set_id")
    placed = tiles.select("key", "set_id").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("label", label)
    mixed = placed.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("key")
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(1.334)))
    open_tiles = store(
        placed.join(mixed, "key").join(classes.select("set_id", "n_shingles", "bits", "keys"), "set_id").withColumn("band", band), "open"
    )
    x, y = open_tiles.alias("x"), open_tiles.withColumn("band", F.explode(F.array(F.col("band"), F.col("band") - 1))).alias("y")
    pairs = x.join(
        y,
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.band") == F.col("y.band"))
        & (F.col("x.label") != F.col("y.label"))
        & (F.struct("x.n_shingles", "x.set_id") < F.struct("y.n_shingles", "y.set_id"))
        & _may_link(F.col("x.n_shingles"), F.col("y.n_shingles"), F.col("x.bits"), F.col("y.bits"))
        # Of all the tiles that two classes share, one lets the pair through.
        & (F.col("x.key") == F.array_min(F.array_intersect("x.keys", "y.keys"))),
    ).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
    more = store(_linked(pairs, sets), "links")
    if not more.isEmpty():
        labels = components(links.union(more))

    found = signed.select("doc_id", "n_shingles", "set_id", "text_id").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    found = store(found.withColumn("label", label).drop("set_id"), "found")
    smallest = found.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_id"
    )
