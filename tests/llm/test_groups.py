"""Near-duplicates, components and leaks against brute force."""

import random

import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import ODD, ODD_IDS, documents, prose
from tillroll.llm import decontamination, simhash
from tillroll.llm.components import components


def slow_simhash(text):
    words = (text or "").encode().lower().split()
    runs = [words[i:i + 4] for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, edges):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    draw = random.Random(1)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(160)] + [(i, i + 1) for i in range(400, 460)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = roots({n for e in edges for n in e}, edges)
    loops = {n for n in expected if n not in found}
    assert all(expected[n] == n for n in loops)
    assert found == {n: r for n, r in expected.items() if n not in loops}


def test_near_duplicates_match_all_pairs(spark):
    base = [prose(i, 300) for i in range(12)]
    texts = [t.replace(" ", f" edit{k} ", k) if k else t for t in base for k in range(4)] + ODD
    ids = [10 + i for i in range(len(base) * 4)] + ODD_IDS
    rows = simhash.near_duplicates(documents(spark, texts, ids=ids)).collect()
    prints = [slow_simhash(t) for t in texts]
    n = range(len(texts))
    group = roots(n, [(a, b) for a in n for b in n if a < b and (prints[a] ^ prints[b]).bit_count() <= 4])
    least = {g: min((ids[i] for i in n if group[i] == g and ids[i] is not None), default=None) for g in group.values()}
    expected = [(ids[i], f"{prints[i]:016x}", least[group[i]]) for i in n]
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, expected))
    assert len({least[g] for g in group.values()}) < len(texts) - 12


def test_masks_keep_every_close_pair():
    draw = random.Random(2)
    for rows in (10, 10_000, 10 ** 7, 10 ** 10):
        masks = simhash.block_masks(rows)
        for _ in range(200):
            flips = sum(1 << b for b in draw.sample(range(64), 4))
            assert any(not flips & m for m in masks)


def test_crowded_buckets_are_split(spark, monkeypatch):
    """One family of near copies fills a bucket; split, it gives the same groups in smaller buckets."""
    draw = random.Random(3)
    base = draw.getrandbits(63)
    family = {base ^ sum(1 << b for b in draw.sample(range(14, 63), 9)) for _ in range(900)}
    prints = sorted(family | {p ^ 5 for p in list(family)[:200]} | {draw.getrandbits(63) for _ in range(100)})
    distinct = spark.createDataFrame([(p,) for p in prints], "fingerprint long")

    def groups_and_largest():
        kept = simhash.buckets(distinct, len(prints)).groupBy("mask", "agreed").count().agg({"count": "max"}).first()[0]
        links = simhash.near_links(distinct, len(prints)).collect()
        return roots(prints, [(r.a, r.b) for r in links]), kept

    whole, largest = groups_and_largest()
    monkeypatch.setattr(simhash, "CROWDED", 100)
    split, rest = groups_and_largest()
    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    assert split == whole == roots(prints, close)
    assert largest >= 900 and rest < largest / 2


def test_one_document_of_each_group_stays(spark):
    texts = [prose(1, 200), prose(1, 200), prose(2, 200), None, ""]
    docs = documents(spark, texts, ids=[4, 4, 3, None, None])
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=repr) == sorted([docs.collect()[0], docs.collect()[2], *kept.where("doc_id IS NULL").collect()], key=repr)
    assert kept.count() == 3


def test_a_phrase_shared_by_many_items_makes_no_candidates(spark):
    opening = "which of the following statements best describes the idea that"
    items = spark.createDataFrame([(i, f"{opening} {prose(i, 15)}") for i in range(1000)], "item_id long, text string")
    docs = documents(spark, [f"{prose(5000, 200)} {opening} {prose(5001, 200)}", f"{opening} {prose(7, 15)}"])
    minima = decontamination.item_minima(decontamination.item_shingles(items))
    held = docs.select("doc_id", F.explode(decontamination.shingles(decontamination.plain_words())).alias("shingle"))
    assert {(r.doc_id, r.item) for r in held.join(minima, "shingle").select("doc_id", "item").distinct().collect()} == {
        (1, r.item) for r in decontamination.item_shingles(items).where("item_id = 7").collect()}
    assert [(r.doc_id, r.item_id) for r in decontamination.leaked_items(docs, items).collect()] == [(1, 7)]


def test_groups_and_leaks_of_empty_tables(spark):
    none = documents(spark, ["a"]).limit(0)
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert simhash.near_duplicates(none).count() == simhash.one_of_each(none).count() == 0
    assert decontamination.leaked_items(none, items).count() == decontamination.without_leaks(none, items).count() == 0
    assert decontamination.without_leaks(documents(spark, ["a"]), items.limit(0)).count() == 1


def slow_leaks(docs, items):
    import re

    def held(text):
        words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    items = [(i, held(t)) for i, t in items if held(t)]
    return {(d, i) for d, t in docs for i, s in items if 5 * len(s & held(t)) >= 4 * len(s)}


def test_leaks_match_brute_force(spark):
    items = [(i, prose(100 + i, 8 + 5 * i)) for i in range(12)] + [(None, prose(300, 30)), (50, "too short"), (51, None), (52, "")]
    long = prose(7, 5000)
    texts = [f"{long} {items[i][1].upper()} {prose(i, 20)}" for i in range(12)]
    texts += [f"{prose(i, 50)} {items[i][1].replace(' ', ' new ', i % 4)}" for i in range(12)]
    texts += [items[12][1], "Too, short!", long, *ODD]
    ids = list(range(27)) + ODD_IDS
    docs, bench = documents(spark, texts, ids=ids), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.leaked_items(docs, bench).collect()
    expected = slow_leaks(zip(ids, texts), items)
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected) > 15
    clean = decontamination.without_leaks(docs, bench)
    assert clean.columns == docs.columns
    assert clean.count() == sum(not slow_leaks([(0, t)], items) for t in texts)
