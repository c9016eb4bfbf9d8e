"""Mixing, URL rules, quality rules and licences against plain restatements."""

import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, ODD_IDS, documents, prose
from tillroll.llm import licenses, mixing, quality_rules, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > 2 * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in free}
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        free -= over
    return target


def test_mix_reaches_targets(spark):
    texts = [prose(i, 5 + i % 40) for i in range(3000)] + ODD
    ids = [100 + i for i in range(3000)] + ODD_IDS
    docs = documents(spark, texts, ids=ids, source=lambda i: None if i % 11 == 0 else f"s{min(i % 17, 6)}")
    rows = mixing.mix_sizes(docs).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mix_sizes(docs.repartition(7)).collect()))
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((i, len(WORD.findall(t or ""))) for i, t in zip(ids, texts))
    sizes = defaultdict(int)
    for r in docs.collect():
        sizes[r.source] += len(WORD.findall(r.text or ""))
    expected = slow_targets(dict(sizes))
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[r.source_size, r.target] += r.taken
        largest[r.source_size, r.target] = max(largest[r.source_size, r.target], r["size"])
    assert sorted(round(t, 3) for _, t in taken) == sorted(round(t, 3) for t in expected.values())
    assert all(abs(n - key[1]) <= largest[key] for key, n in taken.items())


def test_mix_keeps_columns_and_takes_empty_tables(spark):
    docs = documents(spark, [prose(i, 30) for i in range(60)])
    mixed = mixing.mix_documents(docs)
    assert sorted(mixed.columns) == sorted(docs.columns) and set(r.copies for r in mixed.collect()) <= {1, 2}
    clashing = docs.withColumn("_plan", F.lit("own")).withColumn("_source", F.lit("own")).withColumn("_mix", F.lit("own"))
    assert {(r._plan, r._source, r._mix) for r in mixing.mix_documents(clashing).collect()} == {("own",) * 3}
    assert mixing.mix_sizes(docs.limit(0)).count() == 0


def slow_verdict(url):
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(rule), rule, verdict) for rule, verdict in urls.DOMAIN_RULES for h, p in [rule.split("/", 1)]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_urls_match_plain_rules(spark):
    hosts = ["net", "a.net", "xnet", "Example.NET", "b.example.com", "org", "w.org", "example.net:80", "casino-one.com", ""]
    paths = ["", "/", "/en/", "/en/x?fr/", "/de/1#a", "/fr/a://b", "/EN/", "?/en/", "/poker/a", "/pokerface", "/\n/en/"]
    seen = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "a.net/en/", "ftp://a.net/", "://net/"] * 2
    pages = spark.createDataFrame([(None if i % 7 == 0 else i % 50, u, "own", "own") for i, u in enumerate(seen)],
                                  "page_id long, url string, token string, rank string")
    rows = urls.judge_urls(pages).collect()
    expected = [(None if i % 7 == 0 else i % 50, *slow_verdict(u)) for i, u in enumerate(seen)]
    assert Counter((r.page_id, r.host, r.path, r.rule) for r in rows) == Counter(e[:4] for e in expected)
    ruled = {e[3]: e[4] for e in expected if e[3]}
    for r in rows:
        bad = re.search(r"(?<![a-z0-9])(casino|poker)(?![a-z0-9])", r.host + r.path)
        assert r.verdict == (ruled[r.rule] if r.rule else "block" if bad else "allow"), r
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_plain_patterns_fit_capitals_and_domain_rules_do_not(spark):
    rules = urls.rule_table(spark, [("a.org/Fr/", "allow")], ["^casino^", "/Cart/"])
    expected = {"http://b.org/Casino/1": "block", "http://b.org/CASINO": "block", "http://b.org/cart/": "block",
                "http://b.org/CaRT/x": "block", "http://b.org/Casinos/": "allow", "http://A.org/Fr/casino/": "allow",
                "http://a.org/fr/Casino/": "block"}
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in urls.judge_urls(pages, rules).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def test_a_long_rule_table_gives_the_verdicts_of_trying_each_rule(spark):
    draw = random.Random(4)
    names = sorted({"".join(draw.choices("abcdefghij", k=draw.randint(3, 5))) for _ in range(20_000)})
    shapes = ["^{}^", "/{}/", "||{}.org/", "{}*{}", "/{}-{}^", "||{}.net/{}/"]
    rows = []
    for i in range(50_000):
        pattern = draw.choice(shapes[:3] if i % 50 else shapes).format(draw.choice(names), draw.choice(names))
        rows.append((pattern, draw.choice(["block", "allow"]), pattern[2:] if pattern.startswith("||") else None))
    urls_seen = [f"http://{draw.choice(['', 'w.'])}{draw.choice(names)}.{draw.choice(['org', 'net'])}/{draw.choice(names)}"
                 f"{draw.choice('-/')}{draw.choice(names)}{draw.choice(['', '/', '/x'])}" for _ in range(60)]

    def fits(pattern, site):
        host = pattern.startswith("||")
        body = re.escape(pattern[2:] if host else pattern).replace(r"\*", ".*").replace(r"\^", "(?:^|[^A-Za-z0-9]|$)")
        return re.search(r"^(?:[^/]*\.)?" + body if host else body, site, re.S if host else re.S | re.I)

    rules = spark.createDataFrame(rows + rows[:5] + [(None, "block", None)], "pattern string, verdict string, rule string")
    found = urls.judge_urls(spark.createDataFrame(list(enumerate(urls_seen)), "page_id long, url string"), rules)
    expected = {}
    for pattern, verdict, rule in set(rows):
        for i, url in enumerate(urls_seen):
            if fits(pattern, url[7:]):
                expected[i] = max(expected.get(i, ()), (rule is not None, len(pattern), pattern, verdict == "allow"))
    assert len(expected) > 20
    assert {r.page_id: (r.pattern, r.verdict) for r in found.collect()} == {
        i: (expected[i][2], "allow" if expected[i][3] else "block") if i in expected else (None, "allow") for i in range(60)}


def slow_repeats(words):
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    return len({j for i, run in enumerate(runs) if times[run] > 1 for j in range(i, i + 8)})


def test_text_counts():
    text = "A b#$ c\n\nsame line\nsame line\n same line\n \n" + "one two three four five six seven eight nine " * 3 + prose(1, 30)
    words = WORD.findall(text)
    counts = dict(zip(quality_rules.COUNTS, quality_rules.text_counts(text)))
    assert counts["n_words"] == len(words) and counts["word_chars"] == sum(map(len, words))
    assert counts["n_symbols"] == 2 and counts["n_dup_lines"] == 1 and counts["n_capitals"] == 1
    assert counts["n_repeat_words"] == slow_repeats(words) == 27
    for t in ("a b " * 30, "a " * 9 + "b " + "a " * 9, prose(1, 99, "ab")):
        assert quality_rules.repeated_words(t.encode().split()) == slow_repeats(t.split())


def test_binomial_tail_is_exact():
    got = quality_rules.binomial_tail(np.array([0, 3, 50]), 50, 0.1)
    assert got == pytest.approx([sum(math.comb(50, i) * .1 ** i * .9 ** (50 - i) for i in range(k + 1)) for k in (0, 3, 50)])


def test_cutoff_limits_rejections():
    rates, good = np.arange(100), np.full(100, 100)
    cutoff = quality_rules.strictest_cutoff(rates, good, 0.02, 0.01)
    assert 0 < (rates > cutoff).sum() * 100 / good.sum() < 0.02
    assert quality_rules.strictest_cutoff(np.array([1, 2]), np.array([3, 3]), 0.02, 0.01) is None


def test_quality_verdicts(spark):
    clean, junk = [prose(i, 40) for i in range(900)], [prose(i, 40).replace(" ", "%%% ") for i in range(100)]
    docs = documents(spark, clean + junk + ODD, ids=[*range(1000), *ODD_IDS], lang=lambda i: None if i > 999 else "en")
    labels = spark.createDataFrame([(i, int(i < 900), 0) for i in range(1000)] + [(1, 1, 0), (None, None, 0), (99999, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    rows = quality_rules.quality_verdicts(docs, labels).collect()
    assert len(rows) == 1000 + len(ODD)
    assert list(rows[0].asDict())[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                          "base_failed", "kept"]
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in rows)
    assert sum(r.kept for r in rows if r.n_words == 40 and not r.n_symbols) >= 0.98 * 900
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in rows)
    assert quality_rules.quality_verdicts(docs, labels.limit(0)).where("kept").count() >= 1000


def test_junk_is_rejected_in_every_language_with_enough_labels(spark):
    """Of each language 250 good documents are labelled, of the last one only 100."""
    names = ["aa", "bb", "cc", "dd", "few"]
    made = [(name, good) for name in names for good in [True] * (100 if name == "few" else 250) + [False] * 20]
    texts = [prose(i, 40) if good else prose(i, 40).replace(" ", "% ") for i, (_, good) in enumerate(made)]
    docs = documents(spark, texts, lang=lambda i: made[i][0])
    labels = spark.createDataFrame([(i, int(good), 0) for i, (_, good) in enumerate(made)], "doc_id long, quality int, toxic int")
    kept = Counter(made[r.doc_id] for r in quality_rules.quality_verdicts(docs, labels).where("kept").collect())
    assert all(kept[name, True] >= 0.98 * 250 and kept[name, False] == 0 for name in names[:4])
    assert (kept["few", True], kept["few", False]) == (100, 20)


@pytest.mark.parametrize("expression, names, permissive", [
    ("MIT", {"mit"}, True), ("GPL-3.0-only OR MIT", {"gpl-3", "mit"}, True), ("MIT AND GPL-2.0+", {"mit", "gpl-2"}, False),
    ("GPL-2.0 OR MIT AND (Apache-2.0 or GPL-3.0)", {"gpl-2", "mit", "apache-2", "gpl-3"}, True),
    ("GPL-2.0-only WITH Classpath-exception-2.0", {"gpl-2"}, False)])
def test_license_expressions(expression, names, permissive):
    parts, end = licenses.expression_at(expression, 0)
    assert end == len(expression) and licenses.evaluate(parts) == (names, permissive)


@pytest.mark.parametrize("text, names", [
    ("", None), ("MIT OR", {"mit"}), ("(MIT", None), ("MIT)", {"mit"}), ("OR MIT", None), ("MIT MIT", {"mit"}), ("()", None),
    ("MIT and then some text", {"mit"}), ("see the file COPYING", None), ("MIT OR see", {"mit"}), ("LicenseRef-Own-1 AND ISC", {"licenseref-own-1", "isc"}),
    ("BSD-3-Clause\nOR MIT", {"bsd-3-clause"}), ("MIT WITH care", {"mit"}), ("mitigation", None)])
def test_only_known_licences_are_read(text, names):
    found = licenses.tagged_expressions(f"// SPDX-License-Identifier: {text}")
    assert found == [] if names is None else [n for n, _ in found] == [names]


def test_tag_before_a_long_line():
    started = time.perf_counter()
    for words in ("and then some text ", "MIT OR ", "( ", "MIT AND (ISC OR "):
        text = "SPDX-License-Identifier: MIT OR " + words * 100_000
        assert licenses.tagged_expressions(text)[0][0] >= {"mit"}
    assert time.perf_counter() - started < 4


def test_license_scan(spark):
    texts = [*ODD, "Released UNDER the M\u00ceT under the MIT license, cc BY-NC cc by nc", "// SPDX-License-Identifier: GPL-2.0 OR MIT x\n",
             "the apache license version 2\u00e9", "Apache License, Version 2.0."]
    rows = licenses.license_scan(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(i, label) for phrase, label in licenses.NOTICES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(words), len(at))
        assert (row.first_word, row.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in at}))
    assert [r.labels for r in rows[-4:]] == ["cc-by-nc,mit", "gpl-2,mit", "", "apache-2"]
