"""Mixing sources to target weights without sorting documents.

Each document has a hash.  A source that may contribute part of its words takes its documents
with the smallest hashes, up to a threshold found from histograms: words are summed per source
and hash bucket, the bucket in which the budget ends is split once more, and documents are then
kept by comparing their hash with the threshold.  Larger budgets keep everything smaller ones
keep.  Only sums per source and bucket are shuffled, so one large source is no hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD, stored

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MOST_REPEATS = 2
_BITS = 12


def word_count(text: str = "text") -> Column:
    """Words of a text as long; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def draw(*columns: str) -> Column:
    """A hash of the columns, 0 to 2**63 - 1.  Rows that agree in all of them share it."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``source, source_size`` with each source's ``target`` in words.

    Sources in code-point order, NULL last, take the weights in turn and share ``budget`` times
    all words.  A target stops at ``most_repeats`` times its source's size; the excess goes to
    the others by weight.  A source reaches its stop exactly when the level (words per unit of
    weight) left after all sources with a lower stop would lift it there, so one pass over the
    sources, ordered by stop per weight, settles them all.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    by_stop = Window.orderBy("stop_level", "turn")
    everything = Window.partitionBy()
    turn = F.row_number().over(in_turn) - 1
    stop = F.col("source_size") * float(most_repeats)
    left = F.col("words") - F.coalesce(
        F.sum("stop").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    free = lambda c: F.sum(F.when(~F.col("stopped"), F.col(c)).otherwise(0.0)).over(everything)
    held = F.sum(F.when(F.col("stopped"), F.col("stop")).otherwise(0.0)).over(everything)
    return (sizes
            .withColumn("turn", turn)
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (F.col("turn") % len(weights) + 1).cast("int")))
            .withColumn("stop", stop)
            .withColumn("stop_level", F.col("stop") / F.col("weight"))
            .withColumn("words", F.sum("source_size").over(everything) * budget)
            .withColumn("stopped", left / weight_left >= F.col("stop_level"))
            .withColumn("level", (F.col("words") - held) / F.nullif(free("weight"), F.lit(0.0)))
            .select("source", "source_size",
                    F.when(F.col("stopped"), F.col("stop"))
                    .otherwise(F.col("weight") * F.col("level")).alias("target")))


def mix_plan(sized: DataFrame, **shares) -> DataFrame:
    """One row per source: ``source, source_size, target, copies, below``.

    ``sized`` has ``source, size, draw``.  Every document of the source is taken ``copies`` times,
    and once more if its draw is under ``below``.
    """
    size = 63 - _BITS
    first = stored(sized.groupBy("source", F.shiftright("draw", size).alias("bucket"))
                   .agg(F.sum("size").alias("size")), "mix_buckets")
    targets = stored(source_targets(first.groupBy("source").agg(F.sum("size").alias("source_size")), **shares)
                     .withColumn("copies", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))),
                                                      F.lit(0)))
                     .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")), "mix_targets")
    upto = Window.partitionBy("source").orderBy("bucket")
    # The first bucket whose running total passes the rest is the one to refine.
    edge = stored(first.withColumn("upto", F.sum("size").over(upto))
                  .join(targets.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
                  .where("upto > rest").groupBy("source")
                  .agg(F.min("bucket").alias("edge"),
                       F.max(F.col("rest") - (F.col("upto") - F.col("size"))).alias("rest")), "mix_edges")
    inside = (sized.join(edge.select(F.col("source").alias("s"), "edge", "rest"),
                         F.col("source").eqNullSafe(F.col("s"))
                         & (F.shiftright("draw", size) == F.col("edge")))
              .groupBy("source", "edge", "rest", F.shiftright("draw", size - _BITS).alias("bucket"))
              .agg(F.sum("size").alias("size")))
    # A cell belongs to the mix if that brings the total nearer to the target.
    kept = (inside.withColumn("upto", F.sum("size").over(upto))
            .groupBy("source").agg(
                F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("rest"), F.col("bucket") + 1)).alias("last"),
                F.min("edge").alias("edge"))
            .select(F.col("source").alias("s"),
                    F.shiftleft(F.coalesce(F.col("last"), F.shiftleft("edge", _BITS)), size - _BITS).alias("below")))
    return stored(targets.join(kept, F.col("source").eqNullSafe(F.col("s")), "left")
                  .select("source", "source_size", "target", "copies",
                          F.when(F.col("rest") > 0, F.coalesce("below", F.lit(0))).otherwise(0).alias("below")),
                  "mix_plan")


def with_mix(docs: DataFrame, plan: DataFrame, draw_of: Column) -> DataFrame:
    """``docs`` with a struct ``_mix``: ``source_size``, ``target`` and ``copies``, how often the row is taken."""
    plan = plan.select(F.col("source").alias("_source"), F.struct(*plan.columns).alias("_plan"))
    more = F.when(draw_of < F.col("_plan.below"), 1).otherwise(0)
    return (docs.join(plan, docs["source"].eqNullSafe(plan["_source"]))
            .withColumn("_mix", F.struct("_plan.source_size", "_plan.target",
                                         (F.col("_plan.copies") + more).cast("long").alias("copies")))
            .drop("_source", "_plan"))


def mix_sizes(docs: DataFrame) -> DataFrame:
    """Every document with the words the mix takes from it.

    Needs ``doc_id, text, source``; other columns are ignored.  Returns ``doc_id, size,
    source_size, target, taken, copies``.  A NULL text has size 0, a NULL source is a source of
    its own, repeated rows share their draw and so are taken alike, and an empty table gives no rows.
    """
    sized = stored(docs.select("doc_id", "source", word_count().alias("size"), draw("doc_id", "text").alias("draw")),
                   "mix_sizes")
    return (with_mix(sized, mix_plan(sized), F.col("draw"))
            .select("doc_id", "size", "_mix.source_size", "_mix.target",
                    (F.col("size") * F.col("_mix.copies")).alias("taken"), "_mix.copies"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with their own columns and ``copies``: how often to repeat each.

    A column of that name is replaced.
    """
    sized = stored(docs.select("source", word_count().alias("size"), draw("doc_id", "text").alias("draw")), "mix_sizes")
    # Packed, so that no column of a document can clash with those of the plan.
    rows = docs.select("source", draw("doc_id", "text").alias("draw"), F.struct(*docs.columns).alias("row"))
    own = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != "copies"]
    return with_mix(rows, mix_plan(sized), F.col("draw")).where("_mix.copies > 0").select(*own, "_mix.copies")
