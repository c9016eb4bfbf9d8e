"""Pass/fail rules over scores, as column expressions and as aggregates.

The acceptance rule: every score must reach ``min_each`` and the mean of the
scores must reach ``min_avg`` (equality passes).  A NULL threshold gives
NULL; a failing score or mean gives false even when other scores are NULL;
otherwise a NULL score gives NULL; an empty list is accepted.

The aggregate forms compute the same rule per group with ``bool_or``,
``avg`` and ``count_if``, which Spark evaluates with map-side partial
aggregation, so a group of any size is never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def accepted(scores: Column, min_each: Column, min_avg: Column) -> Column:
    """Acceptance of one applicant from an array of scores."""
    present = F.filter(scores, lambda x: x.isNotNull())
    low = F.coalesce(F.exists(present, lambda x: x < min_each), F.lit(False))
    total = F.aggregate(present, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))
    mean = F.try_divide(total, F.size(present).cast("double"))
    mean_low = F.coalesce(mean < min_avg, F.lit(False))
    any_null = F.exists(scores, lambda x: x.isNull())
    return (F.when(min_each.isNull() | min_avg.isNull() | scores.isNull(), F.lit(None).cast("boolean"))
            .when(low | mean_low, F.lit(False))
            .when(any_null, F.lit(None).cast("boolean"))
            .otherwise(F.lit(True)))


def accepted_by_group(df: DataFrame, keys: list[str], score: str, min_each: float | None,
                      min_avg: float | None) -> DataFrame:
    """Acceptance per group, with the group's rows as the scores."""
    s = F.col(score)
    each = F.lit(min_each).cast("double")
    avg_min = F.lit(min_avg).cast("double")
    per_group = df.groupBy(*keys).agg(
        F.coalesce(F.bool_or(s < each), F.lit(False)).alias("_low"),
        F.avg(s).alias("_mean"),
        F.count_if(s.isNull()).alias("_nulls"))
    decision = (F.when(each.isNull() | avg_min.isNull(), F.lit(None).cast("boolean"))
               .when(F.col("_low") | F.coalesce(F.col("_mean") < avg_min, F.lit(False)), F.lit(False))
               .when(F.col("_nulls") > 0, F.lit(None).cast("boolean"))
               .otherwise(F.lit(True)))
    return per_group.select(*keys, decision.alias("accepted"))


def has_passed(df: DataFrame, keys: list[str], score: str, min_each: str, min_avg: str) -> DataFrame:
    """``YES``/``NO``/``NULL`` per group; SQL NULL when no row is complete.

    A row is complete when its score and both thresholds are present.  ``NO`` when a
    complete score is below its ``min_each`` or the mean of complete scores is below the
    group's largest ``min_avg``; else the text ``NULL`` when some row is incomplete.
    Row order never matters.
    """
    s, each, avg_min = F.col(score), F.col(min_each), F.col(min_avg)
    complete = s.isNotNull() & each.isNotNull() & avg_min.isNotNull()
    per_group = df.groupBy(*keys).agg(
        F.count_if(complete).alias("_complete"),
        F.count_if(~complete).alias("_incomplete"),
        F.coalesce(F.bool_or(complete & (s < each)), F.lit(False)).alias("_low"),
        F.avg(F.when(complete, s)).alias("_mean"),
        F.max(avg_min).alias("_threshold"))
    status = (F.when(F.col("_complete") == 0, F.lit(None).cast("string"))
              .when(F.col("_low") | (F.col("_mean") < F.col("_threshold")), F.lit("NO"))
              .when(F.col("_incomplete") > 0, F.lit("NULL"))
              .otherwise(F.lit("YES")))
    return per_group.select(*keys, status.alias("status"))


def has_passed_skip_nulls(df: DataFrame, keys: list[str], score: str, min_each: str,
                          min_avg: str) -> DataFrame:
    """As ``has_passed`` but rows with a NULL score are ignored: ``YES``, ``NO`` or SQL NULL."""
    s, each, avg_min = F.col(score), F.col(min_each), F.col(min_avg)
    scored = s.isNotNull()
    per_group = df.groupBy(*keys).agg(
        F.count_if(scored).alias("_rows"),
        F.coalesce(F.bool_or(scored & (s < each)), F.lit(False)).alias("_low"),
        F.avg(s).alias("_mean"),
        F.max(F.when(scored, avg_min)).alias("_threshold"))
    status = (F.when(F.col("_rows") == 0, F.lit(None).cast("string"))
              .when(F.col("_low") | F.coalesce(F.col("_mean") < F.col("_threshold"), F.lit(False)), F.lit("NO"))
              .otherwise(F.lit("YES")))
    return per_group.select(*keys, status.alias("status"))
