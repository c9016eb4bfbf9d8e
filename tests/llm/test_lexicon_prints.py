"""Lexicon fingerprints: equal texts agree, edited ones mostly, others hardly."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, ODD_IDS, documents
from tillroll.llm import lexicon_prints


@pytest.fixture(scope="module")
def articles():
    """Texts that share common words, draw on medium ones and have some of their own; made up for the test."""
    draw = random.Random(7)
    medium = [f"m{i}" for i in range(4000)]
    return [" ".join(draw.choices(["the", "and", "of"], k=n) + draw.sample(medium, n) + [f"own{i}x{j}" for j in range(n // 4)])
            for i, n in enumerate(draw.choices([12, 60, 400], k=400))]


def test_lexicon_holds_the_band(spark, articles):
    docs = documents(spark, articles)
    known = lexicon_prints.lexicon(docs, rarest=0.005, commonest=0.5)
    held = Counter(w for text in articles for w in set(text.split()))
    band = [w for w, n in held.items() if 2 <= n <= 200]
    slots = spark.createDataFrame([(w,) for w in band], "w string").select(lexicon_prints._slot(F.xxhash64("w")))
    assert {7 * i + bit for i, byte in enumerate(known) for bit in range(8) if byte >> bit & 1} == {r[0] for r in slots.collect()}


def test_edited_texts_stay_alike(spark, articles):
    known = lexicon_prints.lexicon(documents(spark, articles), rarest=0.005, commonest=0.5)
    pairs = [(i, text, " ".join(text.split()[:-3] + ["more", "words"]), articles[i - 1]) for i, text in enumerate(articles)]
    docs = spark.createDataFrame(pairs, "doc_id long, text string, edited string, other string")
    rows = lexicon_prints.edit_report(lexicon_prints.with_prints(docs, known, prints="text", next_prints="other"), known).collect()
    assert len(rows) == len(articles)
    assert sum(r.near_edited for r in rows) / len(rows) > 0.8 and sum(r.near_next for r in rows) / len(rows) < 0.1


def test_equal_texts_and_odd_rows(spark):
    docs = documents(spark, ODD, ids=ODD_IDS).withColumn("edited", F.col("text"))
    known = lexicon_prints.lexicon(docs)
    pairs = lexicon_prints.with_prints(docs.withColumn("fixed", F.lit("Same, same text here")), known,
                                       prints="text", next_prints="fixed")
    rows = lexicon_prints.edit_report(pairs, known).collect()
    assert len(rows) == len(ODD) and all(r.fingerprint == r.edited_fingerprint and r.near_edited == 1.0 for r in rows)
    assert [r.near_next for r in rows if r.doc_id == 5] == [1.0, 1.0]
    assert len({r.fingerprint for r in rows if r.n_chars == 0}) == 1
    assert len({r.fingerprint for r in rows}) == 7
    assert lexicon_prints.edit_report(pairs.limit(0), lexicon_prints.lexicon(docs.limit(0))).count() == 0
