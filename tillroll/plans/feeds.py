"""Merging sales feeds that arrive in different formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_FEED_SCHEMA = ("transId bigint, productCode string, scanCode string, sales double, discount double, "
                   "actualCost double, salesDate date")
JSON_FEED_SCHEMA = CSV_FEED_SCHEMA + ", productId bigint"


def unify_feeds(csv_feed: DataFrame, json_feed: DataFrame) -> DataFrame:
    """One table of both feeds, matched by column name; ``productId`` is NULL for CSV rows.

    ``feed`` names the source of each row.
    """
    return (csv_feed.withColumn("feed", F.lit("csv"))
            .unionByName(json_feed.withColumn("feed", F.lit("json")), allowMissingColumns=True))
