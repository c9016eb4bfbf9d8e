"""Finding benchmark items inside documents, however long the documents are.

An item counts as leaked if a document holds at least 80% of its five-word shingles.  Items
are partitioned by their number of shingles.  Each partition has its own sketch length: so many
of an item's smallest shingle hashes (its minima) that a document may lack all shingles the
threshold lets it lack and still holds one minimum.  So looking up document shingles among
these few minima finds every leak, independent of the document's length, and the candidates
are then verified on all shingles.  That holds for any order of the shingles, so those that
fewest items share come first: a phrase that opens very many items makes no candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

SHINGLE = 5
CONTAINMENT = 0.8


def shingles(words: Column, length: int = SHINGLE) -> Column:
    """Distinct hashes of all runs of ``length`` words; a shorter text is one shingle, an empty one has none."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (length - 1), F.lit(1)))
    return F.when(F.size(words) > 0, F.array_distinct(
        F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length))))).otherwise(F.array().cast("array<long>"))


def plain_words(text: str = "text") -> Column:
    """Lower-cased runs of letters and digits, so that case and punctuation hide nothing; none for NULL."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def text_key(text: str = "text") -> Column:
    """Documents with one text are searched once."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def item_shingles(items: DataFrame) -> DataFrame:
    """``item, item_id, shingles``; ``item`` stands for the shingles, so it is never NULL and equal items share it."""
    return (items.select("item_id", plain_words().alias("words"))
            .select("item_id", F.sort_array(shingles(F.col("words"))).alias("shingles"))
            .where(F.size("shingles") > 0)
            .select(F.xxhash64("shingles").alias("item"), "item_id", "shingles"))


def item_minima(sized: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``item, shingle``: each item's sketch, as long as its size partition needs.

    Shingles are ordered by the number of different items that hold them, then by hash.
    """
    held = (sized.dropDuplicates(["item"])
            .select("item", F.floor(F.log2(F.size("shingles"))).alias("partition"), F.explode("shingles").alias("shingle")))
    common = held.groupBy("shingle").agg(F.count("*").alias("items"))
    largest = F.pow(F.lit(2.0), F.col("partition") + 1) - 1
    place = F.row_number().over(Window.partitionBy("item").orderBy("items", "shingle"))
    return (held.join(common, "shingle").withColumn("place", place)
            .where(F.col("place") <= F.floor(largest * (1 - containment) + 1e-9) + 1).select("item", "shingle"))


def found_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``text_key, item_id, shared, containment`` of every text in ``docs`` that holds an item."""
    sized = stored(item_shingles(items), "item_shingles")
    minima = stored(item_minima(sized, containment), "item_minima")
    candidates = stored(
        docs.select(text_key().alias("text_key"), plain_words().alias("words"))
        .select("text_key", F.explode(shingles(F.col("words"))).alias("shingle"))
        .join(minima, "shingle").select("text_key", "item").distinct(), "leak_candidates")
    # One row per candidate text; the item's shingles are compared as sets.
    texts = (docs.select(text_key().alias("text_key"), "text")
             .join(candidates.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"])
             .select("text_key", plain_words().alias("words"))
             .select("text_key", shingles(F.col("words")).alias("held")))
    shared = F.size(F.array_intersect("shingles", "held"))
    return (texts.join(candidates, "text_key").join(sized, "item")
            .select("text_key", "item_id", shared.cast("long").alias("shared"),
                    (shared / F.size("shingles")).alias("containment"))
            .where(F.col("containment") >= containment - 1e-9))


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, shared, containment``: each document with each benchmark item it holds.

    Needs ``doc_id, text`` and ``item_id, text``.  NULL and empty texts hold nothing and are held by
    nothing.  An item under five words is found only as a whole text.  Equal result rows, as
    repeated documents or items give them, are reported once.
    """
    leaks = stored(found_leaks(docs, items), "leaks")
    return (docs.select("doc_id", text_key().alias("text_key")).join(leaks, "text_key")
            .select("doc_id", "item_id", "shared", "containment").distinct())


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns, whatever their names.

    NULL and empty texts hold nothing and stay, as do repeated rows.
    """
    leaks = stored(found_leaks(docs, items).select(F.col("text_key").alias("_leaked")).distinct(), "leaks")
    return docs.join(leaks, text_key() == leaks["_leaked"], "left_anti")
