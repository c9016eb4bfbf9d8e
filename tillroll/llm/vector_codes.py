"""Compressing vectors to a byte per part, with codebooks learned from all of them.

A vector is scaled to integers and cut into parts; each part is replaced by the number of its
nearest codebook entry.  Entries are found through a geometric near-neighbour access tree: split
points store how near and how far the entries of every subtree are, so a part's distance to the
split points rules out whole subtrees.  Distances that decide are integers, and a subtree is ruled
out only if it is farther by more than rounding could explain, so codes and ties are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Components below this size keep squared distances within 64 bits.
LARGEST = float(1 << 17)
SPLITS = 16
_SLACK = 1e-9


@dataclass
class Split:
    """Split points, the subtrees nearest to each, and the distances from every point to every subtree."""

    points: np.ndarray
    ids: np.ndarray
    subtrees: list[tuple[int, "Split"]] = field(default_factory=list)
    nearest: np.ndarray | None = None
    farthest: np.ndarray | None = None


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a[:, None, :] - b[None, :, :]
    return np.einsum("ijk,ijk->ij", apart, apart)


def build_tree(entries: np.ndarray, ids: np.ndarray | None = None, splits: int = SPLITS) -> Split:
    """The tree over integer vectors; split points are chosen far apart."""
    ids = np.arange(len(entries)) if ids is None else ids
    if len(ids) <= splits:
        return Split(entries[ids], ids)
    away = squared_distances(entries[ids], entries[ids[:1]])[:, 0]
    chosen = [0]
    while len(chosen) < splits:
        away[chosen[-1]] = -1
        chosen.append(int(away.argmax()))
        away = np.minimum(away, squared_distances(entries[ids], entries[ids[chosen[-1:]]])[:, 0])
    chosen = np.sort(chosen)
    node = Split(entries[ids[chosen]], ids[chosen])
    rest = np.delete(ids, chosen)
    apart = squared_distances(entries[rest], node.points)
    home, far = apart.argmin(axis=1), np.sqrt(apart)
    held = np.unique(home)
    node.subtrees = [(int(i), build_tree(entries, rest[home == i], splits)) for i in held]
    node.nearest = np.stack([far[home == i].min(axis=0) for i in held], axis=1)
    node.farthest = np.stack([far[home == i].max(axis=0) for i in held], axis=1)
    return node


def nearest_entries(tree: Split, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each query's nearest entry, the one with the smaller number on ties, and its squared distance."""
    best = np.full(len(queries), np.iinfo(np.int64).max)
    entry = np.full(len(queries), np.iinfo(np.int64).max)

    def visit(node: Split, rows: np.ndarray) -> None:
        apart = squared_distances(queries[rows], node.points)
        at = apart.argmin(axis=1)
        found, name = apart[np.arange(len(rows)), at], node.ids[at]
        better = (found < best[rows]) | ((found == best[rows]) & (name < entry[rows]))
        best[rows[better]], entry[rows[better]] = found[better], name[better]
        far = np.sqrt(apart)
        # A query's own subtree comes first, as it narrows what the others could add.
        for own in (True, False):
            for k, (split, subtree) in enumerate(node.subtrees):
                here = np.flatnonzero((at == split) == own)
                reach = np.sqrt(best[rows[here]])[:, None] + _SLACK * (1 + far[here])
                may = ((far[here] - reach <= node.farthest[:, k]) & (far[here] + reach >= node.nearest[:, k])).all(axis=1)
                if may.any():
                    visit(subtree, rows[here[may]])

    if len(queries):
        visit(tree, np.arange(len(queries)))
    return entry, best


def _cuts(width: int) -> list[slice]:
    edges = [width * i // PARTS for i in range(PARTS + 1)]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def scaled_vectors(rows: DataFrame) -> DataFrame:
    """``rows`` with ``embedding`` as integers, without rows whose vector is missing or not finite throughout.

    Components of 2**17 or more, whose distances 64 bits cannot hold, count as not finite.
    """
    return (rows.where(F.forall("embedding", lambda x: F.abs(x) < LARGEST))
            .withColumn("embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))))


def part_totals(vectors: DataFrame, codebooks: list[np.ndarray], width: int) -> DataFrame:
    """``part, entry, place, total, n``: the sum of the parts nearest to each entry, per component.

    Each task sends one row per component of the codebooks, however many vectors it reads.
    """
    trees = [build_tree(book) for book in codebooks]
    cuts = _cuts(width)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros_like(book) for book in codebooks]
        times = [np.zeros(len(book), dtype=np.int64) for book in codebooks]
        for batch in batches:
            rows = _matrix(batch.column(0), width)
            for part, cut in enumerate(cuts):
                entry, _ = nearest_entries(trees[part], rows[:, cut])
                np.add.at(totals[part], entry, rows[:, cut])
                times[part] += np.bincount(entry, minlength=len(times[part]))
        for part, (total, n) in enumerate(zip(totals, times)):
            entry, place = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(total.size, part)), pa.array(entry), pa.array(place), pa.array(total.ravel()),
                 pa.array(n[entry])], names=["part", "entry", "place", "total", "n"])

    sums = vectors.select("embedding").mapInArrow(add_up, "part long, entry long, place long, total long, n long")
    return sums.where("n > 0").groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def learn_codebooks(vectors: DataFrame) -> list[np.ndarray]:
    """The entries of each part after ``ROUNDS`` rounds, from integer vectors of one length.

    They start as the parts of the vectors with the smallest ids.  What reaches the driver is bounded by the
    size of the codebooks.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).collect()
    start = np.array([row.embedding for row in first], dtype=np.int64)
    codebooks = [start[:, cut].copy() for cut in _cuts(start.shape[1])]
    for _ in range(ROUNDS):
        for row in part_totals(vectors, codebooks, start.shape[1]).collect():
            codebooks[row.part][row.entry, row.place] = row.total // row.n
    return codebooks


def encode(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``vectors`` with a ``code`` (two hexadecimal digits per part) and its ``error`` instead of ``embedding``."""
    trees = [build_tree(book) for book in codebooks]
    width = sum(book.shape[1] for book in codebooks)
    kind = pa.struct([("code", pa.string()), ("error", pa.int64())])

    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = _matrix(batch, width)
            found = [nearest_entries(tree, rows[:, cut]) for tree, cut in zip(trees, _cuts(width))]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            step = 2 * PARTS
            yield pa.StructArray.from_arrays(
                [pa.array([codes[i:i + step] for i in range(0, len(codes), step)], pa.string()),
                 pa.array(sum(error for _, error in found))], fields=list(kind))

    look_up.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return (vectors.withColumn("embedding", F.arrow_udf(look_up, "code string, error long")("embedding"))
            .select(*[c for c in vectors.columns if c != "embedding"], "embedding.code", "embedding.error"))


def vector_codes(rows: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every vector.

    Needs ``vec_id, embedding, label``; other columns are ignored.  Vectors that are NULL or hold NULL,
    infinite or undefined components are left out, as are vectors whose length differs from that of the
    smallest id's.  Repeated rows stay rows of their own, NULL labels share their error, and a table
    without usable vectors gives no rows.
    """
    vectors = scaled_vectors(rows.select("vec_id", "embedding", "label"))
    first = vectors.where(F.size("embedding") > 0).orderBy(F.col("vec_id").asc_nulls_last(), "embedding").first()
    width = 0 if first is None else len(first.embedding)
    vectors = vectors.where(F.size("embedding") == max(width, 1))
    codebooks = learn_codebooks(vectors) if width else [np.zeros((1, 0), dtype=np.int64)] * PARTS
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
    coded = stored(encode(vectors, codebooks), "vector_codes")
    errors = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
