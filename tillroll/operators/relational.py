"""Relational building blocks shared by the jobs.

Group totals and group maxima are computed as aggregates and joined back to the
rows, instead of windows over whole groups: the aggregate combines map-side, so
a group holding a large share of the rows never has to sit in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def query_tables(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Runs ``sql`` (CTEs and derived tables allowed) over catalog tables and the given frames,
    each visible under its keyword name."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenates frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def attach_group_totals(df: DataFrame, keys: list[str], column: str, prefix: str = "group_") -> DataFrame:
    """Each row with its group's sum of ``column`` and row count.

    Rows with a NULL key get NULL totals, as an equi-join back to the groups would drop them.
    """
    totals = df.groupBy(*keys).agg(F.sum(column).alias(f"{prefix}sum"), F.count(F.lit(1)).alias(f"{prefix}count"))
    cond = reduce(lambda a, b: a & b, [df[k] == totals[k] for k in keys])
    return df.join(totals, cond, "left").select(df["*"], totals[f"{prefix}sum"], totals[f"{prefix}count"])


def partition_sum(df: DataFrame, keys: list[str], column: str, name: str = "partition_sum") -> DataFrame:
    """Each row with the total of ``column`` over its group (NULL keys form a group, as in a window)."""
    totals = df.groupBy(*keys).agg(F.sum(column).alias(name))
    return df.join(totals, [df[k].eqNullSafe(totals[k]) for k in keys], "left").select(df["*"], totals[name])


def rows_at_group_max(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Rows whose ``column`` equals their group's maximum; ties are all kept."""
    maxima = df.groupBy(*keys).agg(F.max(column).alias("_group_max"))
    joined = df.join(maxima, [df[k].eqNullSafe(maxima[k]) for k in keys])
    return joined.where(F.col(column) == F.col("_group_max")).select(df["*"])


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1; the order should end in a unique tie-break.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of k rows per
    partition; the numbering window then sees only those k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias(rank), "*")
