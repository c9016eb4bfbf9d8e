"""Quality rules whose cutoffs are chosen so that few good documents are lost.

Documents are measured by counts of symbols, capitals, repeated lines and repeated words.
In each stratum (here the language), labelled good documents decide how strict the rules may be.
All rules tighten together: a document's excess is the largest of its rates, each relative to its
usual limit, and one cutoff for the excess sets all four limits.  Cutoffs are tried from lenient
to strict, and one is accepted only while an exact binomial test rules out that it rejects more
than the allowed share of good documents.  The error level is split over the strata (Bonferroni);
testing in a fixed order needs no further correction.  A stratum with too few labels to prove
anything gets no cutoff, and only the outright rules apply to its documents.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import BLANKS, per_text, stored

#: At most this share of a stratum's good documents may be rejected by all rules together,
FALSE_REJECTIONS = 0.02
#: except with this probability over the draw of the labelled documents, for all strata together.
ERROR_LEVEL = 0.05
MIN_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8

SYMBOLS = "#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_capitals": "long", "n_lines": "long",
          "n_dup_lines": "long", "n_repeat_words": "long"}
#: Rates of the rules; the higher, the worse.
RATES = {"symbols": ("n_symbols", "word_chars"), "capitals": ("n_capitals", "word_chars"),
         "dup_lines": ("n_dup_lines", "n_lines"), "repeats": ("n_repeat_words", "n_words")}
#: Usual limits of the rates, which fix how strict the rules are relative to each other.  One symbol
#: in ten words is about 2% of the characters.
USUAL_PERCENT = {"symbols": 2, "capitals": 30, "dup_lines": 30, "repeats": 30}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words stand in a run of ``window`` words that occurs twice or more."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    times, covered, end = Counter(runs), 0, 0
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered += i + window - max(i, end)
            end = i + window
    return covered


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text; all 0 for None."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(data) - len(data.translate(None, CAPITALS)), len(lines), len(lines) - len(set(lines)),
            repeated_words(words))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``counts``."""
    return docs.withColumn("counts", per_text(lambda: text_counts, COUNTS)(F.col("text")))


def binomial_tail(k: np.ndarray, n: int, p: float) -> np.ndarray:
    """P(X <= k) for X ~ Binomial(n, p), exactly summed."""
    i = np.arange(int(np.max(k, initial=0)) + 1)
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n + 1)))])
    terms = log_factorial[n] - log_factorial[i] - log_factorial[n - i] + i * math.log(p) + (n - i) * math.log1p(-p)
    return np.minimum(1.0, np.cumsum(np.exp(terms)))[np.asarray(k, dtype=int)]


def strictest_cutoff(rates: np.ndarray, good: np.ndarray, share: float, level: float) -> int | None:
    """The lowest cutoff proven to reject at most ``share`` of the good documents; None if none is.

    ``good[i]`` good documents have the rate ``rates[i]``; documents above the cutoff are rejected.
    """
    order = np.argsort(rates)[::-1]
    rates, good = np.asarray(rates)[order], np.asarray(good)[order]
    rejected, n = np.cumsum(good) - good, int(good.sum())
    if n == 0:
        return None
    proven = binomial_tail(np.minimum(rejected, n), n, share) <= level
    steps = len(proven) if proven.all() else int(np.argmin(proven))
    return int(rates[steps - 1]) if steps else None


def _excess() -> Column:
    """The largest rate relative to its usual limit, rounded up to thousandths of the limit."""
    counts = F.col("counts")
    return F.greatest(*[
        F.coalesce(F.ceil(100_000 * counts[part] / F.nullif(USUAL_PERCENT[rule] * counts[whole], F.lit(0))), F.lit(0))
        for rule, (part, whole) in RATES.items()]).cast("int")


def risk_controlled_cutoffs(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                            share: float = FALSE_REJECTIONS, level: float = ERROR_LEVEL) -> DataFrame:
    """``stratum, cutoff``: the highest excess that is kept; NULL where nothing could be proven.

    Uses every row of ``docs`` (``doc_id, counts`` and the stratum) that a label calls good.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_labelled")).distinct()
    by_excess = (docs.select("doc_id", F.col(stratum).alias("stratum"), _excess().alias("excess"))
                 .join(good, F.col("doc_id") == F.col("_labelled"), "left_semi")
                 .groupBy("stratum", "excess").agg(F.count("*").alias("good")))
    by_excess = stored(by_excess, "good_excesses")
    # With fewer labels not even a cutoff that rejects none of them is proven: such strata take no part of the level.
    fewest = math.log(level) / math.log1p(-share)
    tests = max(1, by_excess.groupBy("stratum").agg(F.sum("good").alias("good")).where(F.col("good") >= fewest).count())

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        cutoff = strictest_cutoff(rows["excess"].to_numpy(), rows["good"].to_numpy(), share, level / tests)
        return pd.DataFrame({"stratum": rows["stratum"].iloc[:1], "cutoff": [cutoff]}).astype({"cutoff": "Int64"})

    return by_excess.groupBy("stratum").applyInPandas(choose, "stratum string, cutoff long")


def judged(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """``docs`` (with ``counts``, stored) with ``base_failed`` and ``kept``.

    A document fails outright with under 20 words or over 30% repeated words.  Others are kept
    unless their excess is above their stratum's cutoff.  NULL and empty texts fail; a NULL stratum is a
    stratum of its own; labels without a document, and repeated labels, change nothing.
    """
    cutoffs = stored(risk_controlled_cutoffs(docs, labels, stratum), "quality_cutoffs")
    cutoffs = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoff").alias("_cutoff"))
    counts = F.col("counts")
    failed = (counts.n_words < MIN_WORDS) | (100 * counts.n_repeat_words > MOST_REPEATED_PERCENT * counts.n_words)
    above = F.coalesce(_excess() > F.col("_cutoff"), F.lit(False))
    return (docs.join(cutoffs, docs[stratum].eqNullSafe(cutoffs["_stratum"]), "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~above)
            .drop("_stratum", "_cutoff"))


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's counts, ``base_failed`` and ``kept``; needs ``doc_id, text, lang``."""
    counts = stored(measured(docs.select("doc_id", "lang", "text")).drop("text"), "quality_counts")
    further = [c for c in COUNTS if c in ("n_capitals", "n_lines")]
    return judged(counts, labels).select("doc_id", *[f"counts.{c}" for c in COUNTS if c not in further], "base_failed", "kept",
                                         *[f"counts.{c}" for c in further])


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    row = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "lang", "text")
    return judged(stored(measured(row).drop("text"), "quality_counts"), labels).where("kept").select("row.*")
