"""Movie catalogue jobs: ratings and tag reports, change feeds and staged loads.

Reports aggregate each side before joining (ratings per movie, tags per movie
and tag), so a join never multiplies raw rows.  Loads go through staging
tables and explicit gates: nothing is published until its checks pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import partition_stats, quality
from ..operators import tables as table_ops
from ..session import few_listing_tasks, fresh_table_name, work_path
from ..sources.tables import read_table

RATING_COLUMNS = ["user_id", "movie_id", "rating", "t_stamp"]
MOVIE_COLUMNS = ["movie_id", "title", "genres"]
ORPHAN_MOVIE_ID = 9999


def _movie_tables(spark: SparkSession, tables: str):
    return (read_table(spark, tables, "movies"), read_table(spark, tables, "ratings"),
            read_table(spark, tables, "movie_tags"))


def exact_mean(col: str):
    """Mean of a column evaluated in decimal arithmetic, so rounding to cents is exact."""
    return F.avg(F.col(col).cast("decimal(20,10)"))


def movie_stats(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Per movie and tag: title, mean rating as decimal(4,2) (half up) and the tag's row count."""
    rated = (ratings.groupBy("movie_id")
             .agg(F.round(exact_mean("rating"), 2).cast("decimal(4,2)").alias("avg_rating"))
             .where(F.col("avg_rating").isNotNull()))
    tag_counts = (tags.where(F.col("tag").isNotNull()).groupBy("movie_id", "tag")
                  .agg(F.count(F.lit(1)).alias("hash_tag_cnt")))
    joined = rated.join(tag_counts, "movie_id").join(movies.select("movie_id", "title"), "movie_id")
    return joined.select(F.col("movie_id").alias("movieid"), F.col("title").alias("movie_name"),
                         "avg_rating", F.col("tag").alias("hash_tag"),
                         F.col("hash_tag_cnt").cast("int"))


def run_movie_stats(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Builds the report and replaces the report ``table`` with it."""
    name = table or fresh_table_name(spark, "movie_stats")
    movie_stats(*_movie_tables(spark, tables)).write.mode("overwrite").format("parquet").saveAsTable(name)
    return spark.table(name)


def movie_top_tags(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Each listed movie's mean rating with all of its most-used tags (ties kept).

    The per-movie maximum is an aggregate joined back, rather than a window over all
    of a movie's tags, so a movie with very many tags never lands in one task unsplit.
    """
    rated = ratings.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating")).where(
        F.col("avg_rating").isNotNull())
    counts = (tags.where(F.col("tag").isNotNull()).groupBy("movie_id", "tag")
              .agg(F.count(F.lit(1)).alias("cnt")))
    top = counts.groupBy("movie_id").agg(F.max("cnt").alias("cnt"))
    best = counts.join(top, ["movie_id", "cnt"])
    return (movies.select("movie_id", "title").join(rated, "movie_id").join(best, "movie_id")
            .select("movie_id", "title", "avg_rating", "tag", F.col("cnt").cast("bigint")))


def run_movie_top_tags(spark: SparkSession, tables: str) -> DataFrame:
    return movie_top_tags(*_movie_tables(spark, tables))


def movie_tag_uses(tags: DataFrame) -> DataFrame:
    """Rows per (movie, tag), a NULL tag being its own group."""
    return tags.groupBy("movie_id", "tag").agg(F.count(F.lit(1)).alias("n"))


def run_movie_tag_uses(spark: SparkSession, tables: str) -> DataFrame:
    return movie_tag_uses(read_table(spark, tables, "movie_tags"))


def rating_partials(ratings: DataFrame) -> DataFrame:
    """Mergeable (total, n) partials of the ratings per movie."""
    return ratings.groupBy("movie_id").agg(F.sum("rating").alias("total"), F.count("rating").alias("n"))


def merge_rating_partials(partials: DataFrame) -> DataFrame:
    """Combines partials of any split of the rows into the mean per movie (NULL when n is 0)."""
    merged = partials.groupBy("movie_id").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    return merged.select("movie_id", F.col("n").cast("bigint"), "total",
                         F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("avg_rating"))


def run_movie_avg_rating(spark: SparkSession, tables: str) -> DataFrame:
    return merge_rating_partials(rating_partials(read_table(spark, tables, "ratings")))


def add_ratings(spark: SparkSession, table: str, new: DataFrame) -> DataFrame:
    """Adds the partials of new ratings to those in ``table``; returns the movies rated, with their mean before and after.

    The partials of each load are appended and merged when read, so no stored row is rewritten and
    no earlier rating is read.
    """
    added = rating_partials(new).checkpoint()
    if not added.isEmpty():
        before = spark.table(table).join(added, "movie_id", "left_semi").checkpoint()
        table_ops.insert_rows(spark, table, added)
        both = before.withColumn("old", F.lit(True)).unionByName(added.withColumn("old", F.lit(False)))
    else:
        both = added.withColumn("old", F.lit(False))
    old = lambda c: F.coalesce(F.sum(F.when(F.col("old"), F.col(c))), F.lit(0)).alias(f"{c}_before")
    merged = both.groupBy("movie_id").agg(old("n"), old("total"), F.sum("n").alias("n_after"), F.sum("total").alias("total_after"))
    mean = lambda when: F.when(F.col(f"n_{when}") > 0, F.col(f"total_{when}") / F.col(f"n_{when}")).alias(f"avg_{when}")
    return merged.select("movie_id", "n_before", mean("before"), "n_after", mean("after"))


def run_update_movie_averages(spark: SparkSession, tables: str, since: int = 1766620800, table: str | None = None) -> DataFrame:
    """Adds the ratings from ``since`` (epoch seconds) on to ``table``, which is first built from all others if not given."""
    ratings = read_table(spark, tables, "ratings")
    new = F.coalesce(F.col("t_stamp") >= since, F.lit(False))
    table = table or table_ops.copy_table(rating_partials(ratings.where(~new)), fresh_table_name(spark, "rating_totals"))
    return add_ratings(spark, table, ratings.where(new))


UPDATE_MOVIE_AVERAGES_SQL = """
WITH r AS (SELECT movie_id, rating, coalesce(t_stamp >= 1766620800, false) AS new FROM ratings)
SELECT movie_id, count(rating) FILTER (NOT new), avg(rating) FILTER (NOT new), count(rating), avg(rating)
FROM r GROUP BY movie_id HAVING bool_or(new)
"""


def apply_changes(target: DataFrame, changes: DataFrame, key: str = "movie_id",
                  flag: str = "iud_flag") -> tuple[DataFrame, DataFrame]:
    """Applies an insert/update/delete feed; returns ``(table_after, rejected_changes)``.

    I and U both upsert: all rows of the key are replaced by the change row.  D removes
    the key.  Unknown flags and every row of a key repeated in the feed are rejected.
    """
    normalized = changes.withColumn("_flag", F.upper(F.trim(F.col(flag))))
    repeated = normalized.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    tagged = (normalized.join(repeated, key, "left")
              .withColumn("reason", F.when(F.col("_rows").isNotNull(), F.lit("repeated_key"))
                          .when(~F.col("_flag").isin("I", "U", "D") | F.col("_flag").isNull(),
                                F.lit("unknown_flag"))))
    accepted = tagged.where(F.col("reason").isNull())
    rejected = tagged.where(F.col("reason").isNotNull()).select(*changes.columns, "reason")
    kept = target.join(accepted.select(key), key, "left_anti")
    upserts = accepted.where(F.col("_flag").isin("I", "U")).select(*target.columns)
    return kept.unionByName(upserts), rejected


def run_apply_movie_changes(spark: SparkSession, tables: str) -> DataFrame:
    movies = read_table(spark, tables, "movies")
    target = table_ops.copy_table(movies, fresh_table_name(spark, "movies"))
    after, rejected = apply_changes(spark.table(target), read_table(spark, tables, "movie_changes"))
    rejected.write.format("parquet").saveAsTable(fresh_table_name(spark, "movie_change_rejects"))
    table_ops.rewrite_table(spark, target, after)
    return spark.table(target)


def run_gated_movie_load(spark: SparkSession, tables: str, raise_on_fail: bool = False) -> DataFrame:
    """Reloads the movie stage and publishes it only when no key is duplicated or NULL.

    With ``raise_on_fail`` a failed gate raises, so that a job that runs this exits with an error.
    """
    movies = read_table(spark, tables, "movies")
    stage = table_ops.copy_table(movies.limit(0), fresh_table_name(spark, "movies_stage"))
    target = fresh_table_name(spark, "movies")
    return quality.gated_load(spark, movies, stage, target, "movie_id", raise_on_fail)


def refresh_warehouse(spark: SparkSession, movies: DataFrame, ratings: DataFrame, tags: DataFrame,
                      targets: dict[str, str]) -> DataFrame:
    """Cleans the three staged tables, sets bad rows aside and rebuilds the movie report from the rest.

    Equal rows are reduced to one.  Movies that still share an id are rejected, and so are ratings
    and tags of movies that were not loaded.  ``targets`` names the tables to replace, by
    ``movies``, ``ratings``, ``movie_tags`` and ``movie_stats``; rejected rows and their reason go to
    ``<target>_rejected``.  Returns one row of counts per table.
    """
    counts = []

    def load(name: str, staged: DataFrame, good_ids: DataFrame, reason: str) -> None:
        target, rejected = targets[name], f"{targets[name]}_rejected"
        distinct = staged.distinct()
        _replace(distinct.join(good_ids, "movie_id", "left_semi").select(*staged.columns), target)
        _replace(distinct.join(good_ids, "movie_id", "left_anti").select(*staged.columns, F.lit(reason).alias("reason")),
                 rejected)
        rows, loaded, aside = staged.count(), spark.table(target).count(), spark.table(rejected).count()
        counts.append((name, rows, rows - loaded - aside, aside, loaded))

    single = movies.distinct().groupBy("movie_id").agg(F.count("*").alias("n")).where("n = 1").select("movie_id")
    load("movies", movies, single, "several movies have this id")
    loaded_ids = spark.table(targets["movies"]).select("movie_id")
    load("ratings", ratings, loaded_ids, "no such movie")
    load("movie_tags", tags, loaded_ids, "no such movie")
    _replace(movie_stats(*(spark.table(targets[t]) for t in ("movies", "ratings", "movie_tags"))), targets["movie_stats"])
    counts.append(("movie_stats", None, None, None, spark.table(targets["movie_stats"]).count()))
    return spark.createDataFrame(counts, "table_name string, staged bigint, repeated bigint, rejected bigint, loaded bigint")


def _replace(rows: DataFrame, table: str) -> None:
    rows.write.mode("overwrite").format("parquet").saveAsTable(table)


def run_refresh_movie_warehouse(spark: SparkSession, tables: str, targets: dict[str, str] | None = None) -> DataFrame:
    names = ("movies", "ratings", "movie_tags", "movie_stats")
    return refresh_warehouse(spark, *_movie_tables(spark, tables),
                             targets or {name: fresh_table_name(spark, name) for name in names})


def run_partition_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Stores ratings by day and the statistics of each day; a second pass finds nothing left to compute."""
    folder, stats = work_path(spark, "ratings_by_day"), work_path(spark, "ratings_stats")
    day = F.floor(F.col("t_stamp") / 86400).cast("bigint")
    (read_table(spark, tables, "ratings").select(*RATING_COLUMNS, day.alias("day")).hint("rebalance", "day")
     .write.partitionBy("day").parquet(folder))
    with few_listing_tasks(spark):
        stored = spark.read.schema("user_id int, movie_id int, rating double, t_stamp decimal(12,0), day bigint").parquet(folder)
        partition_stats.create_stats(spark, stored, "day", stats)
        partition_stats.update_partition_stats(spark, folder, stored, "day", stats)
        return partition_stats.partition_stats(spark, stored, "day", stats)


def load_with_rejects(stage: DataFrame, parent: DataFrame, key: str = "movie_id") -> DataFrame:
    """Distinct staged rows tagged ``good`` when their key exists in ``parent``, else ``error``."""
    keys = parent.select(key).distinct().withColumn("_found", F.lit(True))
    distinct_rows = stage.distinct()
    return (distinct_rows.join(keys, key, "left")
            .select(*stage.columns,
                    F.when(F.col("_found"), F.lit("good")).otherwise(F.lit("error")).alias("target")))


def run_ratings_load_with_rejects(spark: SparkSession, tables: str) -> DataFrame:
    tagged = load_with_rejects(read_table(spark, tables, "ratings"),
                               read_table(spark, tables, "movies")).checkpoint(eager=True)
    good = fresh_table_name(spark, "ratings")
    error = fresh_table_name(spark, "ratings_errors")
    tagged.where("target = 'good'").drop("target").write.mode("append").format("parquet").saveAsTable(good)
    tagged.where("target = 'error'").drop("target").write.mode("append").format("parquet").saveAsTable(error)
    return tagged.select(*RATING_COLUMNS, "target")


def run_duplicate_keys(spark: SparkSession, tables: str, table: str = "movies",
                       keys: list[str] | None = None) -> DataFrame:
    return quality.duplicate_keys(read_table(spark, tables, table), keys or ["movie_id"])


def run_null_key_counts(spark: SparkSession, tables: str, table: str = "ratings",
                        columns: list[str] | None = None) -> DataFrame:
    return quality.null_counts(read_table(spark, tables, table), columns)


def run_key_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return quality.key_conflicts(read_table(spark, tables, "movie_changes"),
                                 read_table(spark, tables, "movies"), "movie_id")


def dedupe_in_place(spark: SparkSession, table: str) -> DataFrame:
    table_ops.dedupe_table(spark, table)
    return spark.table(table)


def run_dedupe_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Copies ratings to a table and replaces it by its distinct rows through a staging copy."""
    name = table_ops.copy_table(read_table(spark, tables, "ratings"), fresh_table_name(spark, "ratings"))
    return dedupe_in_place(spark, name)


def flatten_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and genre element, with its 1-based position; empty elements kept."""
    return movies.select("movie_id", F.posexplode(F.split("genres", r"\|", -1)).alias("pos", "genre")) \
        .select("movie_id", (F.col("pos") + 1).cast("int").alias("pos"), "genre")


def run_flatten_genres(spark: SparkSession, tables: str) -> DataFrame:
    return flatten_genres(read_table(spark, tables, "movies"))


def movie_rating_lists(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct movies with the list of their distinct ratings and its mean.

    The mean comes from a separate aggregate with partial (map-side) sums, not from
    the list, so it stays cheap for a movie with a very long list.
    """
    distinct_ratings = ratings.distinct()
    lists = distinct_ratings.groupBy("movie_id").agg(
        F.collect_list(F.struct(F.col("user_id"), F.col("rating"))).alias("ratings"),
        F.avg("rating").alias("avg_rating"))
    return (movies.distinct().join(lists, "movie_id", "left")
            .select("movie_id", "title",
                    F.coalesce("ratings", F.array().cast("array<struct<user_id:int,rating:double>>")).alias("ratings"),
                    "avg_rating"))


def unnest_rating_lists(nested: DataFrame) -> DataFrame:
    """The flat form of ``movie_rating_lists``: one row per (movie, user, rating) element."""
    return nested.select("movie_id", F.inline("ratings")).select("user_id", "movie_id", "rating")


def run_movie_rating_lists(spark: SparkSession, tables: str) -> DataFrame:
    return movie_rating_lists(read_table(spark, tables, "movies"), read_table(spark, tables, "ratings"))


def default_orphan_keys(rows: DataFrame, parent: DataFrame, key: str = "movie_id",
                        default: int = ORPHAN_MOVIE_ID) -> DataFrame:
    """Every row once, with ``key`` replaced by ``default`` when the parent lacks it (or it is NULL)."""
    keys = parent.select(key).distinct().withColumn("_found", F.lit(True))
    return (rows.join(keys, key, "left")
            .select(*[F.when(F.col("_found"), F.col(key)).otherwise(F.lit(default)).cast(
                rows.schema[key].dataType).alias(key) if c == key else F.col(c) for c in rows.columns]))


def run_default_orphan_movie_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrites a copy of the ratings table in place with orphan movie ids set to 9999."""
    name = table_ops.copy_table(read_table(spark, tables, "ratings"), fresh_table_name(spark, "ratings"))
    table_ops.rewrite_table(spark, name, default_orphan_keys(spark.table(name),
                                                             read_table(spark, tables, "movies")))
    return spark.table(name)


def ratings_by_year(ratings: DataFrame) -> DataFrame:
    """Ratings with the partition column ``year`` (of the epoch-second ``t_stamp``)."""
    return ratings.withColumn("year", F.year(F.timestamp_seconds(F.col("t_stamp").cast("bigint"))))


def _year_partitioned_ratings(spark: SparkSession, tables: str) -> str:
    return table_ops.copy_table(ratings_by_year(read_table(spark, tables, "ratings")),
                                fresh_table_name(spark, "ratings_by_year"), partition_by=["year"])


def run_update_rows_by_rewrite(spark: SparkSession, tables: str, predicate: str = "rating = 0.5",
                               values: dict | None = None) -> DataFrame:
    name = _year_partitioned_ratings(spark, tables)
    table_ops.update_where(spark, name, predicate, values or {"rating": "1.0"}, partition_column="year")
    return spark.table(name).select(*RATING_COLUMNS)


def run_delete_rows_by_rewrite(spark: SparkSession, tables: str, predicate: str = "rating < 1") -> DataFrame:
    name = _year_partitioned_ratings(spark, tables)
    table_ops.delete_where(spark, name, predicate, partition_column="year")
    return spark.table(name).select(*RATING_COLUMNS)


def run_table_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Exact column statistics of ratings; the catalog statistics are stored as well."""
    name = table_ops.copy_table(read_table(spark, tables, "ratings"), fresh_table_name(spark, "ratings"))
    quality.store_catalog_stats(spark, name)
    return quality.column_stats(spark.table(name))


def clone_table(spark: SparkSession, source: str, empty_name: str, query_name: str,
                predicate: str) -> DataFrame:
    """An empty table with the schema of ``source``, and a table re-created from a query over it."""
    spark.sql(f"CREATE TABLE {empty_name} LIKE {source}")
    spark.sql(f"DROP TABLE IF EXISTS {query_name}")
    spark.sql(f"CREATE TABLE {query_name} USING parquet AS SELECT * FROM {source} WHERE {predicate}")
    return spark.table(query_name)


def run_clone_table(spark: SparkSession, tables: str) -> DataFrame:
    source = table_ops.copy_table(read_table(spark, tables, "movies"), fresh_table_name(spark, "movies"))
    return clone_table(spark, source, fresh_table_name(spark, "movies_empty"),
                       fresh_table_name(spark, "comedies"), "genres LIKE '%Comedy%'")


def load_if_complete(rows: DataFrame, declared: int, target: str, raise_on_fail: bool = False) -> DataFrame:
    """Writes ``rows`` to ``target`` only if there are as many as their sender declared.

    Returns one row ``declared, actual, matches``; with ``raise_on_fail`` a mismatch raises ``GateFailed``.
    """
    actual = rows.count()
    if actual == declared:
        _replace(rows, target)
    elif raise_on_fail:
        raise quality.GateFailed(f"{declared} rows were declared for {target}, but {actual} arrived")
    return rows.sparkSession.createDataFrame([(declared, actual, actual == declared)],
                                             "declared bigint, actual bigint, matches boolean")


def run_control_count_check(spark: SparkSession, tables: str, declared: int = 400, target: str | None = None,
                            raise_on_fail: bool = False) -> DataFrame:
    """Loads the ratings if their number is the one in the sender's control record (``declared``)."""
    return load_if_complete(read_table(spark, tables, "ratings"), declared,
                            target or fresh_table_name(spark, "ratings"), raise_on_fail)


# The same results stated in DuckDB SQL over the tables (used by the tests).

CONTROL_COUNT_SQL = "SELECT 400, count(*), count(*) = 400 FROM ratings"

MOVIE_STATS_SQL = """
WITH r AS (SELECT movie_id, avg(rating) AS a FROM ratings GROUP BY movie_id HAVING avg(rating) IS NOT NULL),
t AS (SELECT movie_id, tag, count(*) AS c FROM movie_tags WHERE tag IS NOT NULL GROUP BY movie_id, tag)
SELECT m.movie_id AS movieid, m.title AS movie_name,
       CAST(floor(r.a * 100 + 0.5 + 1e-9) / 100 AS DECIMAL(4,2)) AS avg_rating,
       t.tag AS hash_tag, CAST(t.c AS INTEGER) AS hash_tag_cnt
FROM r JOIN t USING (movie_id) JOIN movies m USING (movie_id)
"""

_WAREHOUSE_SQL = """
WITH m AS (SELECT DISTINCT * FROM movies), good AS (
  SELECT * FROM m WHERE movie_id IN (SELECT movie_id FROM m GROUP BY movie_id HAVING count(*) = 1)
), r AS (SELECT DISTINCT * FROM ratings), t AS (SELECT DISTINCT * FROM movie_tags),
good_r AS (SELECT * FROM r WHERE movie_id IN (SELECT movie_id FROM good)),
good_t AS (SELECT * FROM t WHERE movie_id IN (SELECT movie_id FROM good))
"""

REFRESH_WAREHOUSE_SQL = _WAREHOUSE_SQL + "UNION ALL ".join(
    f"""SELECT '{name}', (SELECT count(*) FROM {name}), (SELECT count(*) FROM {name}) - (SELECT count(*) FROM {distinct}),
       (SELECT count(*) FROM {distinct}) - (SELECT count(*) FROM {good}), (SELECT count(*) FROM {good})
""" for name, distinct, good in (("movies", "m", "good"), ("ratings", "r", "good_r"), ("movie_tags", "t", "good_t"))) + """
UNION ALL SELECT 'movie_stats', NULL, NULL, NULL, count(*) FROM (
  SELECT DISTINCT movie_id, tag FROM good_t WHERE tag IS NOT NULL
    AND movie_id IN (SELECT movie_id FROM good_r WHERE rating IS NOT NULL))
"""

PARTITION_STATS_SQL = "UNION ALL ".join(
    f"""SELECT CAST(floor(t_stamp / 86400) AS BIGINT) AS day, '{c}', count(*), count(*) - count({c}), count(DISTINCT {c}),
       CAST(min({c}) AS DOUBLE), CAST(max({c}) AS DOUBLE) FROM ratings GROUP BY 1
""" for c in RATING_COLUMNS)

MOVIE_TOP_TAGS_SQL = """
WITH r AS (SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id HAVING avg(rating) IS NOT NULL),
t AS (SELECT movie_id, tag, count(*) AS cnt FROM movie_tags WHERE tag IS NOT NULL GROUP BY movie_id, tag),
top AS (SELECT movie_id, max(cnt) AS cnt FROM t GROUP BY movie_id)
SELECT m.movie_id, m.title, r.avg_rating, t.tag, t.cnt
FROM movies m JOIN r USING (movie_id) JOIN t USING (movie_id) JOIN top USING (movie_id, cnt)
"""

MOVIE_TAG_USES_SQL = "SELECT movie_id, tag, count(*) AS n FROM movie_tags GROUP BY movie_id, tag"

MOVIE_AVG_RATING_SQL = """
SELECT movie_id, count(rating) AS n, sum(rating) AS total,
       CASE WHEN count(rating) > 0 THEN sum(rating) / count(rating) END AS avg_rating
FROM ratings GROUP BY movie_id
"""

DUPLICATE_KEYS_SQL = "SELECT movie_id, count(*) AS cnt FROM movies GROUP BY movie_id HAVING count(*) > 1"

NULL_KEY_COUNTS_SQL = """
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS nulls FROM ratings
UNION ALL SELECT 'movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM ratings
UNION ALL SELECT 'rating', count(*) FILTER (WHERE rating IS NULL) FROM ratings
UNION ALL SELECT 't_stamp', count(*) FILTER (WHERE t_stamp IS NULL) FROM ratings
"""

KEY_CONFLICTS_SQL = """
SELECT 'stage_duplicate' AS kind, movie_id, count(*) AS cnt FROM movie_changes
WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 1
UNION ALL
SELECT 'in_target', m.movie_id, count(*) FROM movies m
WHERE m.movie_id IN (SELECT movie_id FROM movie_changes WHERE movie_id IS NOT NULL) GROUP BY m.movie_id
"""

RATINGS_LOAD_WITH_REJECTS_SQL = """
SELECT DISTINCT r.*, CASE WHEN r.movie_id IN (SELECT movie_id FROM movies) THEN 'good' ELSE 'error' END AS target
FROM ratings r
"""

DEFAULT_ORPHAN_MOVIE_IDS_SQL = """
SELECT user_id, CASE WHEN movie_id IN (SELECT movie_id FROM movies) THEN movie_id ELSE 9999 END AS movie_id,
       rating, t_stamp
FROM ratings
"""

FLATTEN_GENRES_SQL = """
SELECT movie_id, CAST(generate_subscripts(string_split(genres, '|'), 1) AS INTEGER) AS pos,
       unnest(string_split(genres, '|')) AS genre
FROM movies WHERE genres IS NOT NULL
"""

APPLY_MOVIE_CHANGES_SQL = """
WITH c AS (SELECT *, upper(trim(iud_flag)) AS flag, count(*) OVER (PARTITION BY movie_id) AS k FROM movie_changes),
ok AS (SELECT * FROM c WHERE k = 1 AND flag IN ('I', 'U', 'D'))
SELECT movie_id, title, genres FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM ok)
UNION ALL
SELECT movie_id, title, genres FROM ok WHERE flag IN ('I', 'U')
"""

GATED_MOVIE_LOAD_SQL = """
WITH k AS (SELECT movie_id, count(*) AS n FROM movies GROUP BY movie_id),
g AS (SELECT count(*) FILTER (WHERE movie_id IS NOT NULL AND n > 1) AS dup_keys,
             coalesce(sum(n) FILTER (WHERE movie_id IS NULL), 0) AS null_keys FROM k)
SELECT dup_keys, null_keys,
       CASE WHEN dup_keys > 0 THEN 'failed_duplicates' WHEN null_keys > 0 THEN 'failed_nulls' ELSE 'published' END AS status
FROM g
"""

TABLE_STATS_SQL = """
SELECT 'user_id' AS column_name, count(*) AS row_count, count(*) - count(user_id) AS nulls,
       count(DISTINCT user_id) AS distinct_count, CAST(min(user_id) AS VARCHAR) AS min_value,
       CAST(max(user_id) AS VARCHAR) AS max_value FROM ratings
UNION ALL SELECT 'movie_id', count(*), count(*) - count(movie_id), count(DISTINCT movie_id),
       CAST(min(movie_id) AS VARCHAR), CAST(max(movie_id) AS VARCHAR) FROM ratings
UNION ALL SELECT 'rating', count(*), count(*) - count(rating), count(DISTINCT rating),
       CAST(min(rating) AS VARCHAR), CAST(max(rating) AS VARCHAR) FROM ratings
UNION ALL SELECT 't_stamp', count(*), count(*) - count(t_stamp), count(DISTINCT t_stamp),
       CAST(min(t_stamp) AS VARCHAR), CAST(max(t_stamp) AS VARCHAR) FROM ratings
"""

CLONE_TABLE_SQL = "SELECT movie_id, title, genres FROM movies WHERE contains(genres, 'Comedy')"

DEDUPE_RATINGS_SQL = "SELECT DISTINCT * FROM ratings"

DELETE_ROWS_BY_REWRITE_SQL = "SELECT * FROM ratings WHERE NOT coalesce(rating < 1, FALSE)"

UPDATE_ROWS_BY_REWRITE_SQL = """
SELECT user_id, movie_id, CASE WHEN coalesce(rating = 0.5, FALSE) THEN 1.0 ELSE rating END AS rating, t_stamp
FROM ratings
"""
