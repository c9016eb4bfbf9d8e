"""Stretches of words that repeat with a period, found on a text's grammar.

A text's word ids are compressed by Re-Pair: pairs of neighbours that occur more than once become
symbols of their own, round after round, and what is left is folded into one symbol.  Every symbol
then joins two parts, and every run crosses the boundary of the smallest symbol that holds all of
it.  So runs are looked for at one boundary per symbol, moved to all places where the symbol
stands, and the longest kept.

Almost all boundaries are dismissed at once: a run of four periods repeats the two words at the
boundary at least three times within the symbol.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import per_text

#: A run has at least this many words and holds its period this many times.
MIN_LENGTH, MIN_REPEATS = 6, 4

RUNS = "array<struct<start:long,length:long,period:long>>"

_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Word ids with what finding runs asks of them: equal stretches and places of word pairs."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        n = len(ids)
        self.powers = np.full(n + 1, _BASE)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((ids + 1).astype(np.uint64) * self.powers[:n], out=self.sums[1:])
        pairs = ids[:-1] * n + ids[1:]
        self.order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.order]
        same = np.flatnonzero(self.pairs[1:] == self.pairs[:-1])
        self.after, self.before = np.full(n + 1, n), np.full(n + 1, -1)
        self.after[self.order[same]] = self.order[same + 1]
        self.before[self.order[same + 1]] = self.order[same]

    def worth_a_look(self, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether the words around ``middle`` stand together three times from ``start`` to ``end``."""
        at, last = middle - 1, end - 2
        after, before = self.after[at], self.before[at]
        return ((self.after[after] <= last) | (self.before[before] >= start)
                | ((before >= start) & (after <= last)))

    def repeats(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether ``period`` words from ``at`` on equal the next ones, but for rare collisions."""
        first = self.sums[at + period] - self.sums[at]
        return first * self.powers[period] == self.sums[at + 2 * period] - self.sums[at + period]

    def runs_across(self, start: int, middle: int, end: int) -> list[tuple[int, int, int]]:
        """``start, end, period`` of the runs within a symbol that cross its boundary."""
        at = middle - 1
        pair = self.ids[at] * len(self.ids) + self.ids[at + 1]
        places = self.order[np.searchsorted(self.pairs, pair):np.searchsorted(self.pairs, pair, "right")]
        places = places[np.searchsorted(places, start):np.searchsorted(places, end - 2, "right")]
        period = np.unique(np.abs(places - at))[1:]
        period = period[period <= (end - start) // MIN_REPEATS]
        # Two periods of a run lie right behind the boundary or right before it.
        period = np.repeat(period, 2)
        known = np.where(np.arange(len(period)) % 2, middle, middle - 2 * period)
        inside = (known >= start) & (known + 2 * period <= end)
        period, known = period[inside], known[inside]
        twice = self.repeats(known, period)
        period, known = period[twice], known[twice]
        found = []
        while period.size:
            p, at = int(period[0]), int(known[0])
            low = at - _common(self.ids[start:at][::-1], self.ids[start + p:at + p][::-1])
            high = at + _common(self.ids[at:end - p], self.ids[at + p:end]) + p
            if low < middle < high and high - low >= max(MIN_LENGTH, MIN_REPEATS * p):
                found.append((low, high, p))
            # The same run shows again behind the boundary and at multiples of its period.
            new = (period % p != 0) | (known < low) | (known + 2 * period > high)
            new[0] = False
            period, known = period[new], known[new]
        return found


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the common beginning of two arrays of one length."""
    at, step = 0, 32
    while at < len(a):
        differ = a[at:at + step] != b[at:at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return len(a)


def chosen_pairs(left: list[int], right: list[int]) -> list[int]:
    """Which pairs, the most frequent first, can be replaced together: no symbol may be the left part
    of one and the right part of another, as their places could overlap."""
    sides: dict[int, int] = {}
    taken = []
    for i, (a, b) in enumerate(zip(left, right)):
        if a == b:
            if a not in sides:
                sides[a] = 2
                taken.append(i)
        elif sides.get(a, 0) == 0 and sides.get(b, 1) == 1:
            sides[a], sides[b] = 0, 1
            taken.append(i)
    return taken


def grammar(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of a text: ``start, middle, end`` of every place, and the symbol of each."""
    symbols, edges = ids.copy(), np.arange(len(ids) + 1)
    places, names, fresh = [], [], len(ids)
    while len(symbols) > 1:
        width = fresh + 1
        kinds, first, kind, times = np.unique(symbols[:-1] * width + symbols[1:], return_index=True,
                                              return_inverse=True, return_counts=True)
        often = np.flatnonzero(times > 1)
        if not often.size:
            break
        often = often[np.lexsort((first[often], -times[often]))]
        often = often[chosen_pairs((kinds[often] // width).tolist(), (kinds[often] % width).tolist())]
        name = np.zeros(len(kinds), dtype=np.int64)
        name[often] = np.arange(fresh, fresh + len(often))
        at = np.flatnonzero(name[kind])
        # In a row of one symbol, every second pair is replaced.
        begins = np.r_[True, np.diff(at) > 1]
        at = at[(at - np.maximum.accumulate(np.where(begins, at, 0))) % 2 == 0]
        places.append((edges[at], edges[at + 1], edges[at + 2]))
        names.append(name[kind[at]])
        symbols[at] = names[-1]
        kept = np.ones(len(edges), dtype=bool)
        kept[at + 1] = False
        symbols, edges = symbols[kept[:-1]], edges[kept]
        fresh += len(often)
    while len(edges) > 2:
        folded = (len(edges) - 1) // 2
        places.append((edges[:2 * folded:2], edges[1:2 * folded:2], edges[2:2 * folded + 1:2]))
        names.append(np.arange(fresh, fresh + folded))
        fresh += folded
        edges = edges[::2] if len(edges) % 2 else np.append(edges[::2], edges[-1])
    return np.array([np.concatenate(part) for part in zip(*places)]), np.concatenate(names)


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, by start and period.

    A run has the smallest period it can have and cannot be extended by a word on either side.
    """
    if len(words) < MIN_LENGTH:
        return []
    number = dict(zip(words, range(len(words))))
    text = Words(np.array(list(map(number.__getitem__, words)), dtype=np.int64))
    places, names = grammar(text.ids)
    once = np.zeros(len(names), dtype=bool)
    once[np.unique(names, return_index=True)[1]] = True
    found = []
    for i in np.flatnonzero(once & text.worth_a_look(*places)):
        start, middle, end = places[:, i].tolist()
        for low, high, period in text.runs_across(start, middle, end):
            found += [(period, low - start + s, start - high - s) for s in places[0, names == names[i]].tolist()]
    runs, reached = [], (0, 0)
    for period, low, minus_high in sorted(set(found)):
        if (period, -minus_high) > reached:
            reached = (period, -minus_high)
            runs.append((low, -minus_high - low, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def runs_and_rest(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """A text's runs, and its words joined by blanks with each run cut to its first period."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    runs = find_runs(words)
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return runs, b" ".join(words).decode("utf-8", "surrogatepass")


def collapse(text: Column) -> Column:
    """A struct of a text's ``runs`` (word numbers from 0) and its ``collapsed`` text."""
    return per_text(lambda: runs_and_rest, {"runs": RUNS, "collapsed": "string"})(text)


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """Every document's ``doc_id, runs, collapsed``; needs ``doc_id, text``.

    NULL and empty texts have no runs and collapse to an empty text.  Repeated rows and rows without
    an id stay rows of their own, other columns are ignored, and an empty table gives no rows.
    """
    return docs.select("doc_id", collapse(F.col("text")).alias("found")).select("doc_id", "found.*")


def run_report(docs: DataFrame) -> DataFrame:
    """``collapsed_runs`` in figures: the number of runs, the longest one and digests of the rest.

    Of several longest runs the first counts, then the one with the smaller period.  Without a run
    its four columns are NULL.
    """
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length AS minus, r.start, r.period)))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return (collapsed_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start",
                    (-F.col("longest.minus")).alias("length"), "longest.period",
                    F.floor(F.lit(-1000) * F.col("longest.minus") / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
