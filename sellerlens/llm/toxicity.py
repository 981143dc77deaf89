"""Scores texts for toxicity, learned from confirmed cases and unlabelled text.

Most text carries no label and some of it is toxic, so unlabelled text cannot
stand for harmless text. Non-negative positive-unlabelled learning corrects for
that with the share of toxic texts: the risk on harmless text is the risk on
unlabelled text minus the toxic part of it, and is kept from going below zero,
which would be overfitting.

The features are the words of a text and their beginnings, each counted once. Training sees a
bounded sample; scoring reads every text whole. Null and empty texts have no
words and get the score of the intercept.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.texts import Texts, add_columns, slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ASCII letters in lower case and all bytes of other scripts are kept; the rest parts words.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)
# Lengths of word beginnings, in bytes, that count as features: they catch inflected and compound words.
STEMS = (4, 5, 6)


def features(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and of their first bytes, and whose they are."""
    plain = Texts(LETTERS[t.data], t.starts)
    first, end, owner = plain.words()
    found, owners = [plain.span_hashes(first, end)], [owner]
    for k in STEMS:
        long = end - first > k
        found.append(plain.span_hashes(first[long], first[long] + k) ^ np.uint64(k))
        owners.append(owner[long])
    return np.concatenate(found).view(np.int64), np.concatenate(owners)


@dataclass(frozen=True)
class Model:
    """Weights of known words, sorted by hash, and an intercept."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, t: Texts) -> np.ndarray:
        total = np.full(len(t), self.intercept)
        if len(self.words):
            hashes, owner = features(t)
            place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[place] == hashes
            seen = np.unique(owner[known] * len(self.words) + place[known])
            np.add.at(total, seen // len(self.words), self.weights[seen % len(self.words)])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _evidence(a: np.ndarray, n: int, b: np.ndarray, m: int) -> np.ndarray:
    """Log-likelihood ratio of a of n and b of m having two rates rather than one."""

    def fits(k: np.ndarray, size: int, rate: np.ndarray) -> np.ndarray:
        rate = np.clip(rate, 1e-12, 1 - 1e-12)
        return k * np.log(rate) + (size - k) * np.log1p(-rate)

    common = (a + b) / max(n + m, 1)
    return 2 * (fits(a, n, a / max(n, 1)) + fits(b, m, b / max(m, 1)) - fits(a, n, common) - fits(b, m, common))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, words: int = 1000, steps: int = 1500) -> Model:
    """A logistic model from the word hashes of toxic and of unlabelled texts.

    ``prior`` is the share of toxic texts among the unlabelled. Of all words,
    the ``words`` whose presence tells most about toxicity are used.
    """
    p, u = (np.unique(np.concatenate([*x, np.zeros(0, np.int64)]), return_counts=True) for x in (toxic, unlabelled))
    everything = np.union1d(p[0], u[0])
    in_p, in_u = np.zeros(len(everything)), np.zeros(len(everything))
    in_p[np.searchsorted(everything, p[0])], in_u[np.searchsorted(everything, u[0])] = p[1], u[1]
    share_p, share_u = in_p / max(len(toxic), 1), in_u / max(len(unlabelled), 1)
    told = _evidence(in_p, len(toxic), in_u, len(unlabelled))
    # What a few toxic texts share tells those texts apart, not toxicity; what
    # all texts use often tells long texts apart.
    told[(share_p < 0.02) | (share_p < 4 * share_u)] = 0
    chosen = np.sort(np.argsort(-told, kind="stable")[:words])
    # Among n features, chance alone brings one to about 2 ln n.
    chosen = chosen[told[chosen] > 2 * np.log(len(everything) + 1) + 3]
    vocabulary = everything[chosen]
    if not len(vocabulary):
        return Model(vocabulary, np.zeros(0), float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))

    def table(texts: list[np.ndarray]) -> np.ndarray:
        return np.array([np.isin(vocabulary, x) for x in texts], np.float64).reshape(len(texts), -1)

    x_p, x_u = table(toxic), table(unlabelled)
    w, b = np.zeros(len(vocabulary)), 0.0
    speed_w, speed_b = np.full(len(w), 1e-8), 1e-8
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for _ in range(steps):
        z_p, z_u = x_p @ w + b, x_u @ w + b
        harmless_risk = np.logaddexp(0, z_u).mean() - prior * np.logaddexp(0, z_p).mean()
        from_p, from_u = -prior * sigmoid(-z_p) / len(z_p), np.zeros(len(z_u))
        if harmless_risk >= 0:
            from_p, from_u = from_p - prior * sigmoid(z_p) / len(z_p), sigmoid(z_u) / len(z_u)
        else:
            from_p, from_u = prior * sigmoid(z_p) / len(z_p), -sigmoid(z_u) / len(z_u)
        grad_w, grad_b = x_p.T @ from_p + x_u.T @ from_u + 1e-5 * w, from_p.sum() + from_u.sum()
        speed_w += grad_w**2
        speed_b += grad_b**2
        w -= grad_w / np.sqrt(speed_w)
        b -= grad_b / np.sqrt(speed_b)
    return Model(vocabulary, w, float(b))


def train(docs: DataFrame, labels: DataFrame, toxic_rows: int = 4000, unlabelled_rows: int = 12000) -> Model:
    """Fits a model on up to ``toxic_rows`` confirmed and ``unlabelled_rows`` other texts.

    ``labels`` (doc_id, toxic) names the rows to learn from; only its share of
    toxic rows and the toxic ones themselves are used. All other documents
    given count as unlabelled. Rows are drawn by a hash of their id.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = known.agg(F.count("*").alias("n"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    if not counts.toxic:
        return Model(np.zeros(0, np.int64), np.zeros(0), -3.0)
    drawn = F.xxhash64(F.lit(8), "doc_id")
    positive = known.where("toxic = 1").select("doc_id").orderBy(drawn, "doc_id").limit(toxic_rows)
    other = docs.select("doc_id").join(known.where("toxic = 1"), "doc_id", "left_anti").orderBy(drawn, "doc_id").limit(unlabelled_rows)
    sample = positive.withColumn("positive", F.lit(True)).union(other.withColumn("positive", F.lit(False)))

    def words(batches):
        for batch in batches:
            for i, j, t in slices(batch.column(1)):
                found, owner = features(t)
                pairs = np.unique(np.rec.fromarrays([owner, found]))
                owner, found = pairs["f0"], np.ascontiguousarray(pairs["f1"])
                offsets = np.searchsorted(owner, np.arange(len(t) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.ListArray.from_arrays(offsets, found)], ["positive", "words"]
                )

    # The sample is bounded by its two limits, so it can go to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("positive", "text")
    found = rows.mapInArrow(words, "positive boolean, words array<long>").toArrow()
    sides: dict[bool, list[np.ndarray]] = {True: [], False: []}
    seen = set()
    for is_toxic, hashes in zip(found.column("positive").to_pylist(), found.column("words")):
        hashes = hashes.values.to_numpy()
        if (is_toxic, hashes.tobytes()) not in seen:
            seen.add((is_toxic, hashes.tobytes()))
            sides[is_toxic].append(hashes)
    return fit(sides[True], sides[False], counts.toxic / counts.n)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` plus ``score``: from 0 to 1, higher where toxicity is likelier."""

    def make(column: pa.Array) -> list[pa.Array]:
        parts = [model.scores(t) for _, _, t in slices(column)]
        return [pa.array(np.concatenate([np.zeros(0), *parts]))]

    return add_columns(docs, text, make, "score double")
