"""Near-duplicate search against a comparison of all pairs, on made-up texts."""

import re

import numpy as np
from pyspark.sql import functions as F

from sellerlens.llm import odd_sketches


def edited(words: np.ndarray, edits: int, seed: int) -> np.ndarray:
    """A copy with some words replaced."""
    random = np.random.default_rng(seed)
    words = words.copy()
    words[random.choice(len(words), edits, replace=False)] = [f"new{seed}x{i}" for i in range(edits)]
    return words


def expected(rows):
    """Set size and smallest linked id of each text."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    least = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and least[b] < least[a] and 100 * len(x & y) >= 80 * len(x | y):
                    least[a], changed = least[b], True
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, least))


def test_links_match_all_pairs(spark):
    random = np.random.default_rng(0)
    vocabulary = np.array([f"w{i}" for i in range(3000)])
    rows = []
    for family, length in enumerate([60, 200, 1100, 1300, 5000]):
        base = random.choice(vocabulary, length)
        # About one text in two lies within reach of its base; shorter and longer copies are among them.
        for k in range(12):
            copy = edited(base, length * k // 200, 100 * family + k)
            rows.append((len(rows), " ".join(np.concatenate([copy, copy[: length * (k % 3) // 12]]))))
    odd = [None, "", " \n\t", "one", "One", "one two", "one two three", "é ü ß four", rows[0][1], rows[0][1].upper()]
    rows += [(len(rows) + i, text) for i, text in enumerate(odd)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, set_id int")
    found = odd_sketches.near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_near_misses_do_not_pass_the_sketches(spark):
    """Long texts that share 65% of their shingles are told apart without comparing their sets."""
    random = np.random.default_rng(1)
    shared = random.integers(0, 2**63, 4000, dtype=np.uint64)
    sets = [np.concatenate([shared, random.integers(0, 2**63, 1077, dtype=np.uint64)]) for _ in range(60)]
    sizes = np.array([len(s) for s in sets])
    level = odd_sketches.level(sizes)
    bits = odd_sketches.sketches(np.concatenate(sets), sizes, level).view(np.int64)
    rows = spark.createDataFrame([(i, int(n), int(lv), b.tolist()) for i, (n, lv, b) in enumerate(zip(sizes, level, bits))], "id int, n_shingles long, level long, sketch array<long>")
    pairs = rows.alias("x").join(rows.alias("y"), F.expr("x.id < y.id"))
    assert pairs.where(odd_sketches._may_link("x", "y")).count() < 0.1 * pairs.count()


def test_missing_and_repeated_ids(spark):
    text = " ".join(f"word{i}" for i in range(50))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (3, "something else"), (None, None)], "doc_id long, text string")
    found = [(r.doc_id, r.n_shingles, r.component_id) for r in odd_sketches.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, 47, 3), (3, 47, 3), (3, 47, 3), (3, 1, 3), (None, 0, None)], key=str)
    assert odd_sketches.near_duplicates(docs.limit(0)).isEmpty()
