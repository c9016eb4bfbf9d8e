"""Reports on drivers and their timesheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

DRIVER_TOTALS_SQL = """
SELECT d.driver_id, d.name, CAST(sum(t.hours) AS BIGINT) AS hours, CAST(sum(t.miles) AS BIGINT) AS miles
FROM drivers d JOIN timesheet t ON d.driver_id = t.driver_id
GROUP BY d.driver_id, d.name
"""


def driver_totals(drivers: DataFrame, timesheet: DataFrame) -> DataFrame:
    """Hours and miles of each driver with a timesheet; summed first, so a busy driver is no hot key."""
    totals = timesheet.groupBy("driver_id").agg(F.sum("hours").alias("hours"), F.sum("miles").alias("miles"))
    return drivers.select("driver_id", "name").join(totals, "driver_id")


def run_driver_totals(spark: SparkSession, tables: str) -> DataFrame:
    return driver_totals(read_table(spark, tables, "drivers"), read_table(spark, tables, "timesheet"))
