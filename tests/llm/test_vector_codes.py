"""Vector codes against plain k-means on integers."""

import hashlib
import math
import random

import numpy as np

from tillroll.llm import vector_codes


def slow_codes(rows):
    """The same codes by comparing every part with every entry."""
    kept = sorted((i, v, label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    whole = {i: [math.floor(1024 * x) for x in v] for i, v, _ in kept}
    cut = len(kept[0][1]) // 4
    parts = {i: [v[p * cut:(p + 1) * cut] for p in range(4)] for i, v in whole.items()}
    books = [[parts[i][p] for i, _, _ in kept[:256]] for p in range(4)]
    near = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
    for _ in range(4):
        for p, book in enumerate(books):
            held = {}
            for i in parts:
                held.setdefault(near(parts[i][p], book)[1], []).append(parts[i][p])
            for k, xs in held.items():
                book[k] = [sum(column) // len(xs) for column in zip(*xs)]
    found = {i: [near(parts[i][p], books[p]) for p in range(4)] for i in parts}
    errors = {i: sum(d for d, _ in f) for i, f in found.items()}
    by_label = {}
    for i, _, label in kept:
        by_label[label] = by_label.get(label, 0) + errors[i]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {(i, "".join(f"{k:02x}" for _, k in found[i]), errors[i], by_label[label], digest) for i, _, label in kept}


def test_codes_equal_exhaustive_search(spark):
    draw = random.Random(5)
    rows = [(i * 3, [draw.choice([-1.5, -.5, 0.0, .25]) + draw.random() / 50 * (i % 2) for _ in range(8)], i % 4 or None)
            for i in range(600)]
    rows += [(2, None, 1), (5, [], 1), (8, [float("nan")] + [0.0] * 7, 1), (11, [None] + [0.0] * 7, 1),
             (14, [float("-inf")] * 8, None), (17, rows[0][1], 3), (20, rows[0][1], 3)]
    table = spark.createDataFrame([(*r, "own") for r in rows], "vec_id long, embedding array<float>, label int, code string")
    rows = [(i, v if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    found = vector_codes.vector_codes(table.repartition(3)).collect()
    assert len(found) == 602 and {tuple(r) for r in found} == slow_codes(rows)
    assert vector_codes.vector_codes(table.limit(0)).count() == 0
    few = vector_codes.vector_codes(table.where("vec_id < 9")).collect()
    assert {tuple(r) for r in few} == slow_codes([r for r in rows if r[0] < 9])


def test_tree_finds_the_nearest_entry_with_the_smallest_number():
    draw = np.random.default_rng(3)
    for spread in (2, 40, 5000):
        entries, queries = (draw.integers(-spread, spread, (n, 6)) for n in (300, 2000))
        entries[150:170] = entries[:20]
        apart = vector_codes.squared_distances(queries, entries)
        entry, distance = vector_codes.nearest_entries(vector_codes.build_tree(entries, splits=5), queries)
        assert (entry == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_tree_rules_out_subtrees():
    draw = np.random.default_rng(4)
    centres = draw.integers(-9000, 9000, (16, 8))
    entries = np.repeat(centres, 16, axis=0) + draw.integers(-20, 20, (256, 8))
    tree, seen = vector_codes.build_tree(entries), []
    plain = vector_codes.squared_distances
    try:
        vector_codes.squared_distances = lambda a, b: (seen.append(len(a) * len(b)), plain(a, b))[1]
        vector_codes.nearest_entries(tree, entries)
    finally:
        vector_codes.squared_distances = plain
    assert sum(seen) < 256 * 256 / 4
