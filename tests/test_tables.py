"""Staged rewrites, partition upkeep, the benchmark query and format round trips."""

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.test_plans import plan_text
from tillroll.operators import partition_stats
from tillroll.operators.numbering import consecutive_ids
from tillroll.sources.tables import read_table

RATINGS = "user_id int, movie_id int, rating double, t_stamp decimal(12,0)"


def test_consecutive_ids_have_no_gaps(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).cast("string").alias("code")).repartition(7)
    ids = sorted(r.id for r in consecutive_ids(df, ["code"], start=11).collect())
    assert ids == list(range(11, 1011))


def test_only_changed_partitions_are_summarised_again(spark, tmp_path):
    folder, stats = f"{tmp_path}/rows", f"{tmp_path}/stats"
    read = lambda: spark.read.schema("v double, day bigint").parquet(folder)
    add = lambda rows: (spark.createDataFrame(rows, "v double, day bigint").write.mode("append")
                        .partitionBy("day").parquet(folder))
    add([(1.5, 1), (1.5, 1), (None, 2), (3.0, None)])
    partition_stats.create_stats(spark, read(), "day", stats)
    computed = partition_stats.update_partition_stats(spark, folder, read(), "day", stats)
    assert sorted(computed, key=str) == [1, 2, None]
    assert partition_stats.update_partition_stats(spark, folder, read(), "day", stats) == []
    listing = partition_stats.file_versions(spark, folder, "day", "bigint")
    assert listing.count() == 3 and "content" not in plan_text(listing).split("Physical Plan")[1]
    add([(7.0, 2)])
    assert partition_stats.update_partition_stats(spark, folder, read(), "day", stats) == [2]
    got = {tuple(r) for r in partition_stats.partition_stats(spark, read(), "day", stats).collect()}
    assert got == {(1, "v", 2, 0, 1, 1.5, 1.5), (2, "v", 2, 1, 1, 7.0, 7.0), (None, "v", 1, 0, 1, 3.0, 3.0)}
