"""Word counts and hashtag totals over movie tag text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text
from ..sources.tables import read_table


def word_count(df: DataFrame, column: str = "tag", tokenizer: str = "whitespace") -> DataFrame:
    """Occurrences of each token (repeated rows included); partial counts combine map-side."""
    return (df.select(F.explode(text.tokens(F.col(column), tokenizer)).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("n")))


def run_tag_word_count(spark: SparkSession, tables: str, tokenizer: str = "whitespace") -> DataFrame:
    return word_count(read_table(spark, tables, "movie_tags"), "tag", tokenizer)


def hashtag_totals(tags: DataFrame) -> DataFrame:
    """Occurrences and distinct users per hashtag."""
    exploded = tags.select("user_id", F.explode(text.hashtags(F.col("tag"))).alias("hashtag"))
    return exploded.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"),
                                           F.count_distinct("user_id").alias("users"))


def run_hashtag_totals(spark: SparkSession, tables: str) -> DataFrame:
    return hashtag_totals(read_table(spark, tables, "movie_tags"))


# The same result stated in DuckDB SQL over the tables (used by the tests).

HASHTAG_TOTALS_SQL = """
WITH t AS (SELECT user_id, unnest(string_split(tag, ' ')) AS hashtag FROM movie_tags WHERE tag IS NOT NULL)
SELECT hashtag, count(*) AS n, count(DISTINCT user_id) AS users FROM t WHERE starts_with(hashtag, '#') GROUP BY 1
"""

WORD_COUNT_WHITESPACE_SQL = """
SELECT token, count(*) AS n FROM (SELECT unnest(regexp_split_to_array(tag, '\\s+')) AS token FROM movie_tags)
WHERE token <> '' GROUP BY token
"""

WORD_COUNT_SPACE_SQL = """
SELECT token, count(*) AS n FROM (SELECT unnest(string_split(tag, ' ')) AS token FROM movie_tags WHERE tag IS NOT NULL)
GROUP BY token
"""

WORD_COUNT_WORD_SQL = """
SELECT token, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(lower(tag), '[^\\p{L}\\p{N}_]+')) AS token FROM movie_tags)
WHERE token <> '' GROUP BY token
"""
