"""Existence tests between tables.

Tables are joined without hints: Spark broadcasts a side whose measured size is under
``spark.sql.autoBroadcastJoinThreshold``, and checks again at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

def keys_present(df: DataFrame, parent: DataFrame, on: list[tuple[str, str]]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``parent`` (a semi join; parent repeats never multiply)."""
    cond = _condition(df, parent, on)
    return df.join(parent, cond, "left_semi")


def keys_absent(df: DataFrame, parent: DataFrame, on: list[tuple[str, str]]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``parent`` (a NULL key never occurs)."""
    cond = _condition(df, parent, on)
    return df.join(parent, cond, "left_anti")


def _condition(left: DataFrame, right: DataFrame, on: list[tuple[str, str]]) -> Column:
    cond = None
    for lcol, rcol in on:
        part = left[lcol] == right[rcol]
        cond = part if cond is None else cond & part
    return cond
