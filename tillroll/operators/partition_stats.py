"""Statistics per partition of a stored table, kept without reading old partitions again.

A partition's files (name, size and time of change) tell whether it is new or changed; listing
them reads no column.  Only such partitions are summarised, and each replaces its own part of the
stored statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATS = "column_name string, row_count bigint, nulls bigint, distinct_count bigint, min_value double, max_value double"


def summarise(rows: DataFrame, partition: str) -> DataFrame:
    """``partition`` with the ``STATS`` of each other column, values as numbers.

    Equal values are counted first, so a partition with very many rows is spread over all tasks.
    """
    columns = [c for c in rows.columns if c != partition]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    values = (rows.select(partition, F.inline(cells)).groupBy(partition, "column_name", "value")
              .agg(F.count("*").alias("n")))
    return values.groupBy(partition, "column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_count"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def file_versions(spark: SparkSession, folder: str, partition: str, kind: str) -> DataFrame:
    """One row per partition with ``version``, a hash of its files; the files are listed, not opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
    return (files.select(F.col(partition).cast(kind).alias(partition), F.xxhash64("path", "length", "modificationTime").alias("file"))
            .groupBy(partition).agg(F.sum(F.col("file").cast("decimal(38,0)")).cast("string").alias("version")))


def update_partition_stats(spark: SparkSession, folder: str, table: DataFrame, partition: str, stats: str) -> list:
    """Brings the statistics in the folder ``stats`` up to date; returns the partitions that were computed.

    ``table`` is read from the Parquet files in ``folder``, which are partitioned by ``partition``.  ``stats`` must exist (``create_stats``).
    """
    versions = file_versions(spark, folder, partition, table.schema[partition].dataType.simpleString())
    known = read_stats(spark, table, partition, stats).select(F.col(partition).alias("_p"), F.col("version").alias("_v"))
    same = versions[partition].eqNullSafe(known["_p"]) & (versions["version"] == known["_v"])
    changed = versions.join(known, same, "left_anti").collect()
    if changed:
        # The values become a filter on the partition column, so other partitions are not opened.
        named = F.col(partition).isin(*[r[0] for r in changed if r[0] is not None])
        wanted = reduce(lambda a, b: a | b, [named] + [F.col(partition).isNull() for r in changed if r[0] is None])
        current = spark.createDataFrame(changed, versions.schema).select(F.col(partition).alias("_p"), "version")
        fresh = summarise(table.where(wanted), partition)
        (fresh.join(current, fresh[partition].eqNullSafe(current["_p"])).drop("_p").hint("rebalance", partition)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(stats))
    return [r[0] for r in changed]


def create_stats(spark: SparkSession, table: DataFrame, partition: str, stats: str) -> None:
    """An empty folder of statistics."""
    spark.createDataFrame([], _schema(table, partition)).write.parquet(stats)


def read_stats(spark: SparkSession, table: DataFrame, partition: str, stats: str) -> DataFrame:
    return spark.read.schema(_schema(table, partition)).parquet(stats)


def partition_stats(spark: SparkSession, table: DataFrame, partition: str, stats: str) -> DataFrame:
    """The stored statistics of the partitions that ``table`` still has."""
    present = table.select(F.col(partition).alias("_p")).distinct()
    stored = read_stats(spark, table, partition, stats)
    kept = stored.join(present, stored[partition].eqNullSafe(present["_p"]), "left_semi")
    return kept.select(partition, *[c for c in kept.columns if c not in (partition, "version")])


def _schema(table: DataFrame, partition: str) -> str:
    return f"{partition} {table.schema[partition].dataType.simpleString()}, {STATS}, version string"
