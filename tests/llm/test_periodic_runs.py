"""Periodic runs against a search over all periods."""

import random

from tests.llm.rows import ODD, ODD_IDS, documents
from tillroll.llm import periodic_runs


def slow_runs(words):
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period) and not any(
                    words[start:start + length - p] == words[start + p:start + length] for p in range(1, period)):
                runs.append((start, length, period))
            start = max(start, end) + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_over_all_periods():
    draw, found = random.Random(2), 0
    for _ in range(4000):
        letters, words = draw.choice(["a", "ab", "ab", "abc", "abcdefgh"]), []
        while len(words) < draw.randint(0, 70):
            if words and draw.random() < 0.3:
                at = draw.randrange(len(words))
                words += words[at:at + draw.randint(1, 30)]
            else:
                words += draw.choices(letters, k=draw.randint(1, 8)) * draw.randint(1, 8)
        runs = periodic_runs.find_runs(words)
        assert runs == slow_runs(words), words
        found += len(runs)
    assert found > 4000


def test_long_texts_take_little_time():
    """These would take hours if every period were tried."""
    draw = random.Random(3)
    assert periodic_runs.find_runs(["a"] * 200_000) == [(0, 200_000, 1)]
    phrase = [str(i) for i in range(1000)]
    assert periodic_runs.find_runs(["x", *phrase * 200, "x"]) == [(1, 200_000, 1000)]
    assert periodic_runs.find_runs([str(draw.random()) for _ in range(200_000)]) == []


def test_report(spark):
    texts = ["a b a b a b a b c", "x x x x x x a b c a b c a b c a b c d", *ODD]
    docs = documents(spark, texts, ids=[100, 101, *ODD_IDS])
    rows = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert periodic_runs.run_report(docs).count() == len(texts) and periodic_runs.run_report(docs.limit(0)).count() == 0
    assert tuple(rows[100])[1:6] == (1, 0, 8, 2, 4000) and tuple(rows[101])[1:6] == (2, 6, 12, 3, 4000)
    assert tuple(rows[8])[1:6] == (1, 0, 20_000, 1, 20_000_000) and tuple(rows[9])[1:6] == (0, None, None, None, None)
    left = {r.doc_id: r.collapsed for r in periodic_runs.collapsed_runs(docs).collect()}
    assert (left[100], left[101], left[8]) == ("a b c", "x a b c d", "lang")
