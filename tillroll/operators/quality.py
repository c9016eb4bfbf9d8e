"""Data quality checks and gated loads.

Each check is one aggregate over the table, so it runs with map-side partial
aggregation and never moves a whole key group to one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class GateFailed(RuntimeError):
    """A load gate rejected its input; nothing was published."""


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row (every row counted; NULL keys group together)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") > 1))


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column with the number of NULLs (empty strings and NaN are not NULL)."""
    columns = columns or df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, nulls)") \
        .select("column_name", F.col("nulls").cast("bigint"))


def key_conflicts(stage: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Stage keys that repeat in the stage, and stage keys already in the target (NULLs ignored)."""
    staged = stage.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
    repeats = staged.where(F.col("cnt") > 1).select(F.lit("stage_duplicate").alias("kind"), key, "cnt")
    in_target = (target.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
                 .join(staged.select(key), key, "left_semi")
                 .select(F.lit("in_target").alias("kind"), key, "cnt"))
    return repeats.unionByName(in_target).select("kind", key, F.col("cnt").cast("bigint"))


def gate_counts(df: DataFrame, key: str) -> DataFrame:
    """One row: distinct keys held by several rows, and rows with a NULL key."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("dup_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"))


def gated_load(spark: SparkSession, rows: DataFrame, stage: str, target: str, key: str,
               raise_on_fail: bool = False) -> DataFrame:
    """Empties and reloads ``stage``, checks it, and publishes it to ``target`` only if it passes.

    Gate 1 fails on keys held by more than one row, gate 2 on NULL keys.  Returns one row
    ``dup_keys, null_keys, status``; with ``raise_on_fail`` a failed gate raises ``GateFailed``.
    """
    spark.sql(f"TRUNCATE TABLE {stage}")
    rows.select(*spark.table(stage).columns).write.insertInto(stage)
    counts = gate_counts(spark.table(stage), key).first()
    status = ("failed_duplicates" if counts["dup_keys"] > 0
              else "failed_nulls" if counts["null_keys"] > 0 else "published")
    if status == "published":
        spark.table(stage).write.mode("overwrite").format("parquet").saveAsTable(target)
    report = spark.createDataFrame([(counts["dup_keys"], counts["null_keys"], status)],
                                   "dup_keys bigint, null_keys bigint, status string")
    if raise_on_fail and status != "published":
        raise GateFailed(f"load of {stage} failed: {status}")
    return report


def column_stats(df: DataFrame) -> DataFrame:
    """Exact statistics per column: rows, NULLs, distinct non-NULL values, min and max as text.

    All columns are summarised by one aggregate (Spark expands the distinct counts into a
    two-level aggregate), and the single summary row is unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, c in enumerate(df.columns):
        dtype = df.schema[c].dataType
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"),
                 F.count_distinct(F.col(c)).alias(f"d{i}"),
                 _plain_text(F.min(c), dtype).alias(f"lo{i}"),
                 _plain_text(F.max(c), dtype).alias(f"hi{i}")]
    summary = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', n{i}, d{i}, lo{i}, hi{i}" for i, c in enumerate(df.columns))
    return summary.selectExpr(
        "row_count", f"stack({len(df.columns)}, {pairs}) AS (column_name, nulls, distinct_count, min_value, max_value)"
    ).select("column_name", F.col("row_count").cast("bigint"), F.col("nulls").cast("bigint"),
             F.col("distinct_count").cast("bigint"), "min_value", "max_value")


def _plain_text(col, data_type: T.DataType):
    """A value as text, numbers in plain decimal notation (no exponent)."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return _without_exponent(col.cast("string"))
    return col.cast("string")


def _without_exponent(number):
    """``1.5E-7`` as ``0.00000015``; text without an exponent stays."""
    part = lambda i: F.regexp_extract(number, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
    sign, power = part(1), part(4).try_cast("int")
    digits = F.regexp_replace(F.concat(part(2), part(3)), r"(?<=.)0+$", "")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    padded = F.rpad(digits, F.greatest(power + 2, F.length(digits)), "0")
    large = F.concat(sign, F.substring(padded, F.lit(1), power + 1), F.lit("."),
                     F.substring(padded, power + 2, F.length(padded)))
    return F.when(~number.contains("E"), number).when(power < 0, small).otherwise(large)


def store_catalog_stats(spark: SparkSession, table: str) -> None:
    """Computes table and column statistics and stores them in the catalog."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
