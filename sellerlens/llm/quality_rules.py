"""Quality rules applied as a short-circuit cascade.

A rule looks at a few measures of a text and rejects it or not. A text is kept
when no rule rejects it, so the order of the rules changes the cost and never
the verdict. ``order_rules`` times every rule and counts its rejections on a
bounded sample, then puts first the rule that rejects most texts per second;
``judge`` runs each rule only on the texts that the rules before it left.

Null and empty texts have no words. Repeated rows are judged alike, each on its
own; an empty table gives an empty result.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from sellerlens.llm.texts import SPACES, Texts, U, add_columns, mix, slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its text holds it more than once, and whether it came before there."""
    keys = keys ^ mix(owner.astype(U) + U(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    shared, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return shared, later


def n_words(t: Texts) -> np.ndarray:
    return np.bincount(t.words()[2], minlength=len(t))


def word_chars(t: Texts) -> np.ndarray:
    """Code points inside words."""
    return t.totals(~SPACES[t.data] & (t.data & 0xC0 != 0x80))


def n_symbols(t: Texts) -> np.ndarray:
    return t.totals(SYMBOLS[t.data])


def n_exclamations(t: Texts) -> np.ndarray:
    return t.totals(t.data == ord("!"))


def n_lines(t: Texts) -> np.ndarray:
    return t.totals(t.data == 10) + 1


def n_dup_lines(t: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of the text."""
    first, end, owner = t.lines()
    solid = np.zeros(len(t.data) + 1, np.int64)
    np.cumsum(~SPACES[t.data], out=solid[1:])
    full = solid[end] > solid[first]
    first, end, owner = first[full], end[full], owner[full]
    later = _repeats(t.span_hashes(first, end), owner)[1]
    return np.bincount(owner[later], minlength=len(t))


def n_repeat_words(t: Texts) -> np.ndarray:
    """Words in a run of three words that the text holds twice or more."""
    first, end, owner = t.words()
    inside = np.zeros(len(owner), bool)
    if len(owner) > 2:
        h = t.span_hashes(first, end)
        runs = mix(h[:-2] * U(3) + h[1:-1] * U(0x9E3779B97F4A7C15) + h[2:] * U(0xC2B2AE3D27D4EB4F))
        whole = np.flatnonzero(owner[:-2] == owner[2:])
        twice = whole[_repeats(runs[whole], owner[whole])[0]]
        for k in range(3):
            inside[twice + k] = True
    return np.bincount(owner[inside], minlength=len(t))


MEASURES: dict[str, Callable[[Texts], np.ndarray]] = {
    f.__name__: f
    for f in (n_words, word_chars, n_symbols, n_exclamations, n_lines, n_dup_lines, n_repeat_words)
}


@dataclass(frozen=True)
class Rule:
    """Rejects the texts for which ``test`` of the named measures is true."""

    name: str
    measures: tuple[str, ...]
    test: Callable[..., np.ndarray]

    def rejects(self, t: Texts) -> np.ndarray:
        return self.test(*(measure(t, m) for m in self.measures))


def measure(t: Texts, name: str) -> np.ndarray:
    if name not in t.known:
        t.known[name] = MEASURES[name](t)
    return t.known[name]


BASE_RULES = (
    Rule("few words", ("n_words",), lambda n: n < 50),
    Rule("repetitive", ("n_words", "n_repeat_words"), lambda n, r: 100 * r > 50 * n),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", ("n_words", "n_symbols"), lambda n, s: 10 * s > n),
    Rule("shouting", ("n_words", "n_exclamations"), lambda n, s: 10 * s > n),
    Rule("repeated lines", ("n_lines", "n_dup_lines"), lambda n, d: 2 * d > n),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", sample: int = 500) -> tuple[Rule, ...]:
    """``rules`` by rejections per second, highest first, as measured on ``sample`` rows in one task."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
        for batch in batches:
            for _, _, t in slices(batch.column(0)):
                for k, rule in enumerate(rules):
                    t.known, began = {}, time.perf_counter()
                    rejected[k] += rule.rejects(t).sum()
                    seconds[k] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules))), pa.array(seconds), pa.array(rejected)], ["rule", "seconds", "rejected"])

    found = docs.select(text).limit(sample).coalesce(1).mapInArrow(profile, "rule long, seconds double, rejected long").collect()
    worth = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in found}
    return tuple(sorted(rules, key=lambda r: -worth.get(rules.index(r), 0)))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", report: tuple[str, ...] = (), kept: str = "kept") -> DataFrame:
    """``docs`` plus the column ``kept``: no rule rejects the text. Rules run in the order given.

    The measures in ``report`` become columns; they are then taken of every
    text, and the rules use them again.
    """

    def make(column: pa.Array) -> list[pa.Array]:
        passed, reported = np.zeros(len(column), bool), np.zeros((len(report), len(column)), np.int64)
        for i, j, t in slices(column):
            for k, name in enumerate(report):
                reported[k, i:j] = measure(t, name)
            left = np.arange(j - i)
            for rule in rules:
                fine = np.flatnonzero(~rule.rejects(t))
                left, t = left[fine], t.take(fine)
                if not len(left):
                    break
            passed[i + left] = True
        return [*map(pa.array, reported), pa.array(passed)]

    return add_columns(docs, text, make, ", ".join([*(f"{m} long" for m in report), f"{kept} boolean"]))
