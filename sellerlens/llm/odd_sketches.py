"""Finds near-duplicate texts: documents whose sets of four-word shingles overlap by 80% or more.

1. Each text becomes its set of shingle hashes. Texts with equal sets form one
   class, and from here on only classes are compared.
2. Minimum hashes of the set, joined by fours, make 40 keys. Classes with an
   equal key are candidates; a pair at the threshold has none in common once in
   a billion cases.
3. Every key elects the member that shares most keys with others, and each
   class is compared with up to three elected ones, those that it meets most often. That
   joins most of a group of copies, however large, with a few comparisons for
   each member.
4. Pairs that meet and are still apart are compared by odd sketches. The
   sample of a set, its smallest hashes, is folded into a bitmap in which each
   hash flips one bit, so the bits in which two bitmaps differ count the
   hashes that only one side has. A set of up to 1024 shingles is its own
   sample, and no link can be lost; larger ones leave room for six standard errors.
5. What passes is compared by full sets.

Words are runs of characters other than space, \\t, \\n, \\v, \\f and \\r, with A-Z
read as a-z. A text of fewer than four words is one shingle. Null texts and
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
from sellerlens.llm.spreading import join_values
from sellerlens.llm.staging import store
from sellerlens.llm.texts import Texts, U, mix, slices
from sellerlens.llm.vectors import lists

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 4
# Sets link when they share this part of all their shingles, as a fraction.
SHARED, OF = 4, 5
KEYS, JOINED = 40, 4
ELECTED = 3
BITS = 2048
SAMPLE = 1024
BLOCK = 512
_draw = np.random.Generator(np.random.PCG64(80))
PLACE = _draw.integers(1, 2**63, SHINGLE, dtype=U) | U(1)
FACTOR = _draw.integers(1, 2**63, KEYS * JOINED, dtype=U) | U(1)
OFFSET = _draw.integers(1, 2**63, KEYS * JOINED, dtype=U)


def shingle_sets(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts end to end, sorted within each, and how many each text has."""
    first, end, owner = t.words()
    words = np.concatenate([t.span_hashes(first, end), np.zeros(SHINGLE - 1, U)])
    of = np.concatenate([owner, np.full(SHINGLE - 1, -1)])
    n = len(owner)
    begins = np.concatenate([[True], owner[1:] != owner[:-1]])[:n]
    full = of[SHINGLE - 1 :] == owner
    hashes = sum(np.where(of[k : k + n] == owner, words[k : k + n] * PLACE[k], U(0)) for k in range(SHINGLE))
    kept = full | begins
    hashes, owner = mix(hashes[kept]), owner[kept]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])[: len(owner)]
    return hashes[new], np.bincount(owner[new], minlength=len(t))


def sketches(sets: np.ndarray, sizes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """One odd sketch for each set, as a row of 64-bit words, over a sample of one hash in 2**level."""
    ranked = mix(sets * PLACE[2])
    row = np.repeat(np.arange(len(sizes)), sizes)
    taken = ranked <= ~U(0) >> np.repeat(levels, sizes).astype(U)
    place = row[taken] * BITS + (ranked[taken] % U(BITS)).astype(np.int64)
    flips = np.bincount(place, minlength=len(sizes) * BITS) & 1
    return np.packbits(flips.astype(bool)).view(U).reshape(len(sizes), BITS // 64)


def level(size: Column | np.ndarray) -> Column | np.ndarray:
    """The level at which a set of this size has a sample of at most ``SAMPLE`` hashes or so."""
    if isinstance(size, Column):
        return F.greatest(F.lit(0), F.ceil(F.log2(size / SAMPLE))).cast("long")
    return np.maximum(0, np.ceil(np.log2(np.maximum(size, 1) / SAMPLE))).astype(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, t in slices(batch.column(2), folded=True):
            sets, sizes = shingle_sets(t)
            full = np.flatnonzero(sizes)
            ids = np.zeros(len(t), np.int64)
            keys = np.zeros((len(t), KEYS), U)
            if len(full):
                begin = (np.cumsum(sizes) - sizes)[full]
                ids[full] = mix(np.add.reduceat(mix(sets * PLACE[1]), begin)).view(np.int64)
                least = np.stack([np.minimum.reduceat(sets * FACTOR[k] + OFFSET[k], begin) for k in range(KEYS * JOINED)])
                joined = (least.reshape(KEYS, JOINED, -1) * PLACE[:JOINED, None]).sum(1)
                keys[full] = mix(joined + np.arange(KEYS, dtype=U)[:, None]).T
            yield pa.RecordBatch.from_arrays(
                [
                    *(c.slice(i, j - i) for c in batch.columns[:2]),
                    pa.array(sizes), pa.array(ids, mask=sizes == 0), lists(keys.view(np.int64)),
                ],
                ["doc_id", "text_id", "n_shingles", "set_id", "keys"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, t in slices(batch.column(1), folded=True):
            sets, sizes = shingle_sets(t)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            # The larger set of a pair decides on the level, and may need the next one.
            low, high = level(sizes), level(sizes * OF // SHARED + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(i, j - i), pa.ListArray.from_arrays(offsets, sets.view(np.int64)), pa.array(low),
                    *(lists(sketches(sets, sizes, at).view(np.int64)) for at in (low, high)),
                ],
                ["set_id", "shingles", "level", "sketch", "next_sketch"],
            )


def _may_link(x: str, y: str) -> Column:
    """Whether the sketches of two rows leave room for an overlap at the threshold."""
    apart = sum(F.bit_count(F.col(f"{x}.sketch")[k].bitwiseXOR(F.col(f"{y}.sketch")[k])) for k in range(BITS // 64))
    sizes = F.col(f"{x}.n_shingles") + F.col(f"{y}.n_shingles")
    # Sets that share SHARED of OF differ in this many shingles, of which the samples hold one in 2**level.
    differing = sizes * (OF - SHARED) / (OF + SHARED) / F.pow(F.lit(2.0), F.col(f"{x}.level"))
    flipped = BITS / 2 * (1 - F.exp(-2 * differing / BITS))
    return apart <= F.when(F.col(f"{x}.level") == 0, differing).otherwise(flipped + 6 * F.sqrt(flipped * (1 - flipped / BITS)))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sets overlap enough, by exact intersection. Many pairs may share their b."""
    left = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
    times = pairs.groupBy("b").agg(F.count("*").alias("n"))
    right = times.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
    both = F.size(F.array_intersect("x", "y"))
    return join_values(left, right, ["b"], "n").where(OF * both >= SHARED * (F.size("x") + F.size("y") - both)).select("a", "b")


def _elected(tiles: DataFrame) -> DataFrame:
    """Pairs (a, b) of each class with the elected members of its tiles that it meets most often."""
    degrees = tiles.groupBy("set_id").agg(F.sum("size").alias("degree"))
    ranked = tiles.join(degrees, "set_id")
    elected = ranked.groupBy("key").agg(F.max(F.struct("degree", "set_id"))["set_id"].alias("b"), F.count("*").alias("n"))
    meetings = join_values(tiles.select("key", F.col("set_id").alias("a")), elected, ["key"], "n").where("a <> b")
    most = F.slice(F.sort_array(F.collect_list(F.struct("n", "b")), asc=False), 1, ELECTED)
    return meetings.groupBy("a", "b").agg(F.count("*").alias("n")).groupBy("a").agg(most["b"].alias("b")).select("a", F.explode("b").alias("b"))


def _apart(tiles: DataFrame, labels: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes that share a tile but no label, and whose sketches are close."""
    label = F.coalesce("label", "set_id")
    placed = tiles.select("key", "set_id").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("label", label)
    mixed = placed.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")
    open_tiles = join_values(placed, mixed.where("low <> high").select("key", "n", blocks), ["key"], "n")
    at = [F.struct("level", "sketch"), F.struct((F.col("level") + 1).alias("level"), F.col("next_sketch").alias("sketch"))]
    larger = level(F.floor(F.col("n_shingles") * OF / SHARED) + 1)
    drawn = classes.select("set_id", "n_shingles", "keys").join(sets.select("set_id", "level", "sketch", "next_sketch"), "set_id")
    drawn = drawn.withColumn("at", F.explode(F.when(larger > F.col("level"), F.array(*at)).otherwise(F.array(at[0]))))
    rows = store(open_tiles.join(drawn.select("set_id", "n_shingles", "keys", "at.*"), "set_id"), "open-tiles")
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    # Large tiles are compared block by block, in many tasks.
    left = rows.withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    right = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return left.alias("x").join(
        right.alias("y"),
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.block") == F.col("y.block"))
        & (F.col("x.level") == F.col("y.level"))
        & (F.col("x.label") != F.col("y.label"))
        & (F.struct(n, "x.set_id") < F.struct(m, "y.set_id"))
        & (OF * n >= SHARED * m)
        & (F.col("y.level") == level(m))
        & _may_link("x", "y")
        # Of all the tiles that two classes share, one lets the pair through.
        & (F.col("x.key") == F.array_min(F.array_intersect("x.keys", "y.keys"))),
    ).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, text_id) for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. Rows with equal ids are told apart by their texts, of which
    ``text_id`` is the xxhash64; equal rows give equal rows. Only the columns
    ``doc_id`` and ``text`` are read.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    signed = store(
        rows.mapInArrow(_signatures, "doc_id long, text_id long, n_shingles long, set_id long, keys array<long>"), "signatures"
    )
    classes = store(signed.where("n_shingles > 0").dropDuplicates(["set_id"]), "classes")
    keys = classes.select("set_id", F.explode("keys").alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    tiles = store(join_values(keys, sizes.withColumn("size", F.col("n")), ["key"], "n"), "tiles")

    met = classes.join(tiles.select("set_id").distinct(), "set_id", "left_semi").select("doc_id", "text_id", "set_id")
    same_row = F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("d.text_id") == F.col("m.text_id"))
    sets = rows.alias("d").join(met.alias("m"), same_row).select("set_id", "text").mapInArrow(
        _sets, "set_id long, shingles array<long>, level long, sketch array<long>, next_sketch array<long>"
    )
    sets = store(sets.dropDuplicates(["set_id"]), "sets")

    links = store(_linked(store(_elected(tiles), "elected"), sets), "links")
    labels = components(links)
    more = store(_linked(store(_apart(tiles, labels, classes, sets), "pairs"), sets), "links")
    if not more.isEmpty():
        labels = components(links.union(more))

    own = signed.groupBy("set_id").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    own = store(own.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("label", F.coalesce("label", "set_id")), "labelled")
    groups = own.groupBy("label").agg(F.min("least").alias("component_id"), F.count("*").alias("classes"))
    own = join_values(own.select("set_id", "label", "n"), groups, ["label"], "classes").select("set_id", "n", "component_id")
    found = join_values(signed.select("doc_id", "n_shingles", "text_id", "set_id"), own, ["set_id"], "n")
    linked = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return found.select("doc_id", "n_shingles", F.coalesce(linked, "doc_id").alias("component_id"), "text_id")
