"""Near-duplicates by SimHash fingerprints that differ in few bits.

A fingerprint is cut into blocks.  If two differ in at most ``d`` bits, these touch at most
``d`` blocks, so the pair agrees in all others; fingerprints that agree in such a set of
blocks meet in one bucket and are compared there.  A crowded bucket is split by the same rule,
applied to a second set of blocks that cuts across the first.  Equal fingerprints are merged
first, and a bucket reports links that connect its members rather than all its pairs, so that a
large group of copies costs as many links as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import per_text, stored
from .components import components

SHINGLE = 4
MAX_DISTANCE = 4
BITS = 64
#: A bucket with more fingerprints is split over several tasks.
CROWDED = 10_000
_PIECE = 1 << 16


def simhash(text: str | None, length: int = SHINGLE) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words.

    A bit is 1 if it is set in over half of the XXH64 hashes of the text's shingles.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(length))) if len(words) >= length else [words]
    hashed = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashed), _PIECE):
        piece = hashed[i:i + _PIECE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(piece, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashed), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, length: int = SHINGLE) -> Column:
    return per_text(lambda: lambda t: (simhash(t, length),), {"bits": "long"})(text)["bits"]


def block_masks(rows: int, distance: int = MAX_DISTANCE, striped: bool = False) -> list[int]:
    """Bit masks of which any two fingerprints within ``distance`` agree in at least one.

    More rows take more blocks, so that a mask keeps enough bits to spread them thinly.  A block is
    a run of neighbouring bits, or with ``striped`` every so many-th bit.
    """
    blocks = distance + 1
    while BITS * (blocks - distance) // blocks < min(rows, 1 << 40).bit_length() and blocks < 3 * distance + 1:
        blocks += 1
    block_of = [bit % blocks if striped else bit * blocks // BITS for bit in range(BITS)]
    parts = [sum(1 << bit for bit in range(BITS) if block_of[bit] == i) for i in range(blocks)]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def spanning_links(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Pairs within ``distance`` bits that connect all members such pairs connect, without a cycle.

    ``members`` is unsigned, as NumPy counts the bits of a negative number's absolute value.
    """
    found, left, ahead = [], members, []
    while len(left):
        if not ahead:
            ahead, left = [left[0]], left[1:]
            continue
        at = ahead.pop()
        near = np.bitwise_count(left ^ at) <= distance
        if near.any():
            ahead += list(left[near])
            found += [(int(at), int(x)) for x in left[near]]
            left = left[~near]
    return found


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def buckets(distinct: DataFrame, rows: int, distance: int = MAX_DISTANCE) -> DataFrame:
    """``mask, agreed, fingerprint``: fingerprints with equal ``mask`` and ``agreed`` are to be compared.

    Any two within ``distance`` bits share a bucket.  In a crowded one they also agree in a striped
    mask, so its members move to the narrower buckets of both masks together.
    """
    def masks(striped: bool) -> Column:
        return F.array(*[F.lit(_signed(m)) for m in block_masks(rows, distance, striped)])

    agreed = F.col("fingerprint").bitwiseAND(F.col("mask"))
    first = distinct.select("fingerprint", F.explode(masks(False)).alias("mask")).withColumn("agreed", agreed)
    crowded = stored(first.groupBy("mask", "agreed").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED)
                     .select("mask", "agreed"), "crowded_buckets")
    split = (first.join(crowded, ["mask", "agreed"], "left_semi")
             .select("fingerprint", F.explode(F.transform(masks(True), lambda m: m.bitwiseOR(F.col("mask")))).alias("mask"))
             .withColumn("agreed", agreed))
    return first.join(crowded, ["mask", "agreed"], "left_anti").unionByName(split).select("mask", "agreed", "fingerprint")


def near_links(distinct: DataFrame, rows: int, distance: int = MAX_DISTANCE) -> DataFrame:
    """``a, b``: links between different fingerprints (column ``fingerprint``) within ``distance`` bits."""
    gathered = buckets(distinct, rows, distance).repartition("mask", "agreed").sortWithinPartitions("mask", "agreed")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), dtype=np.int64)
        for batch in batches:
            new = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                            for c in ("mask", "agreed", "fingerprint")])
            rest = np.concatenate([rest, new], axis=1)
            starts = np.flatnonzero(np.any(rest[:2, 1:] != rest[:2, :-1], axis=0)) + 1
            if len(starts):
                yield linked(rest[:, :starts[-1]], starts[:-1])
                rest = rest[:, starts[-1]:]
        yield linked(rest, np.empty(0, dtype=np.int64))

    def linked(run: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        bounds = np.concatenate([[0], starts, [run.shape[1]]])
        prints = run[2].view(np.uint64)
        shared = np.flatnonzero(np.diff(bounds) > 1)
        links = [x for i in shared for x in spanning_links(prints[bounds[i]:bounds[i + 1]], distance)]
        pairs = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return gathered.mapInArrow(compare, "a long, b long")


def duplicate_groups(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprint, root, component_id`` of each different fingerprint in ``prints`` (``doc_id, fingerprint``).

    ``component_id`` is the smallest ``doc_id`` that chains of links reach; ``root`` names the
    group even where all ids are NULL.
    """
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = components(near_links(distinct.select("fingerprint"), distinct.count(), distance))
    grouped = stored(distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
                     .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "groups")
    first = stored(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "first_ids")
    return grouped.join(first, "root").select("fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document's ``doc_id, fingerprint, component_id``; needs ``doc_id, text``.

    NULL and empty texts have fingerprint zero and are linked like any other.  Repeated rows
    stay rows of their own in one component.  An empty table gives no rows.
    """
    prints = stored(docs.select("doc_id", fingerprints(F.col("text")).alias("fingerprint")), "simhash")
    return (prints.join(duplicate_groups(prints), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id, with its own columns, whatever their names.

    NULL and empty texts form one group.  Of repeated ids one row stays; a group whose ids are all
    NULL keeps one row too.  An empty table gives no rows.
    """
    rows = stored(docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", F.monotonically_increasing_id().alias("row"),
                              fingerprints(F.col("text")).alias("fingerprint")), "simhash_docs")
    groups = stored(duplicate_groups(rows), "groups")
    kept = (rows.select("fingerprint", "row", "doc_id").join(groups.select("fingerprint", "root"), "fingerprint")
            .groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row")))
    # The kept rows grow with the input, so they are never broadcast: the plan is the same at every size.
    return rows.join(kept.select("row").hint("merge"), "row", "left_semi").select("doc.*")
