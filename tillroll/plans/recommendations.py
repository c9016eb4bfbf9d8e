"""Predicted ratings and movie recommendations from a factorised rating matrix.

The factors are fitted to ratings less their mean.  Movies that the catalogue does not list share
one stand-in movie, and a user or movie without a training rating gets a single average one, so that
the model covers every pair.

A score is at most the product of the lengths of the user's and the movie's factors.  So the movies
with the longest factors give each user a score to beat, and only blocks of movies whose length can
reach it are compared with that user.  The movies found are those of a search through the whole catalogue.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.numbering import consecutive_ids
from ..session import checkpoint_root, fresh_table_name
from ..sources.tables import read_table

#: Stands for all movies missing from the catalogue, and for the user whose only ratings are average.
UNLISTED = -(1 << 31)
TOP = 10
#: Users and movies are compared in blocks of so many each.
BLOCK = 2048


def rated_pairs(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``user_id, movie_id, item, rating``: each pair once, with the mean of its ratings, NULL if it has none.

    ``item`` is the movie as the model knows it.
    """
    pairs = ratings.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating"))
    listed = movies.select(F.col("movie_id").alias("item")).distinct()
    return (pairs.join(listed, F.col("movie_id") == F.col("item"), "left")
            .select("user_id", "movie_id", F.coalesce("item", F.lit(UNLISTED)).alias("item"), "rating"))


def fit_ratings(train: DataFrame, users: DataFrame, items: DataFrame, rank: int = 8, regularisation: float = 0.3,
                seed: int = 1) -> tuple[ALSModel, float]:
    """Factors for all ``users`` (``user_id``) and ``items`` (``item``), and the mean rating they are relative to."""
    checkpoint_root(train.sparkSession)  # the fit cuts its lineage there
    mean = train.agg(F.avg("rating")).first()[0] or 0.0
    known = train.select("user_id", "item", (F.col("rating") - mean).cast("float").alias("above_mean"))
    average = F.lit(0.0).cast("float").alias("above_mean")
    new_users = users.join(known, "user_id", "left_anti").select("user_id", F.lit(UNLISTED).alias("item"), average)
    new_items = items.join(known, "item", "left_anti").select(F.lit(UNLISTED).alias("user_id"), "item", average)
    model = ALS(userCol="user_id", itemCol="item", ratingCol="above_mean", rank=rank, regParam=regularisation,
                seed=seed).fit(known.unionByName(new_users).unionByName(new_items))
    return model, mean


def unrated_scores(users: pd.DataFrame, items: pd.DataFrame) -> np.ndarray:
    """The score of each item (columns, by ascending ``item``) for each user (rows); minus infinity if ``rated``."""
    scores = np.stack(users["features"]) @ np.stack(items["features"]).T
    rows, rated = np.repeat(np.arange(len(users)), users["rated"].map(len)), np.concatenate(users["rated"].to_list())
    known = items["item"].to_numpy()
    columns = np.minimum(np.searchsorted(known, rated), len(known) - 1)
    held = known[columns] == rated
    scores[rows[held], columns[held]] = -np.inf
    return scores


def with_reach(users: DataFrame, longest: pd.DataFrame, top: int) -> DataFrame:
    """Adds ``bound``, which each user's ``top`` best scores reach, and ``reach``, the length an item needs for that.

    The bound is the score of that rank among the ``longest`` items, less what rounding may change.
    """
    longest = longest.sort_values("item")

    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                length = np.linalg.norm(np.stack(part["features"]).astype(float), axis=1)
                bound = np.full(len(part), -np.inf)
                if len(longest) >= top:
                    bound = np.partition(unrated_scores(part, longest), -top, axis=1)[:, -top].astype(float)
                bound -= 1e-5 * length * longest["length"].max()
                # All items score 0 for a user without length, so that none beats those found.
                reach = np.where(np.isfinite(bound), np.inf, -np.inf)
                np.divide(bound, length, out=reach, where=length > 0)
                yield part.assign(bound=bound, reach=reach)

    return users.mapInPandas(bounds, "user_id int, features array<float>, rated array<int>, bound double, reach double")


def blocks_to_compare(users: DataFrame, items: DataFrame) -> DataFrame:
    """``user_block, item_block``: each block of users with the longest items and all blocks that some of them need."""
    reach = users.groupBy("user_block").agg(F.min("reach").alias("reach"))
    length = items.groupBy("item_block").agg(F.max("length").alias("length"))
    return (reach.join(length, (F.col("item_block") == 0) | (F.col("length") >= F.col("reach")))
            .select("user_block", "item_block"))


def factor_blocks(model: ALSModel, pairs: DataFrame, top: int) -> tuple[DataFrame, DataFrame]:
    """Users by ascending reach and listed items by descending length, both numbered in blocks."""
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    items = (model.itemFactors.where(F.col("id") != UNLISTED)
             .select(F.col("id").alias("item"), "features", length.alias("length"), (-length).alias("shortness")))
    items = (consecutive_ids(items, ["shortness", "item"], id_col="place")
             .select("item", "features", "length", F.floor(F.col("place") / BLOCK).alias("item_block")))
    rated = pairs.groupBy("user_id").agg(F.collect_list("item").alias("rated"))
    users = (model.userFactors.withColumnRenamed("id", "user_id").join(rated, "user_id")
             .select("user_id", "features", "rated"))
    users = with_reach(users, items.where("item_block = 0").toPandas(), top)
    users = consecutive_ids(users, ["reach", "user_id"], id_col="place")
    return users.withColumn("user_block", F.floor(F.col("place") / BLOCK)).drop("place"), items


def recommend(model: ALSModel, mean: float, pairs: DataFrame, top: int = TOP) -> DataFrame:
    """``user_id, rank, movie_id, prediction``: each user's ``top`` listed movies among those not in ``pairs``."""

    def best_of_block(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("item")
        scores = unrated_scores(users, items)
        row, column = np.nonzero((scores >= users["bound"].to_numpy()[:, None]) & (scores > -np.inf))
        found = pd.DataFrame({"user_id": users["user_id"].to_numpy()[row], "item": items["item"].to_numpy()[column],
                              "rating": scores[row, column]})
        return found.sort_values(["rating", "item"], ascending=[False, True]).groupby("user_id").head(top)

    users, items = factor_blocks(model, pairs, top)
    compared, blocks = blocks_to_compare(users, items).checkpoint(), ["user_block", "item_block"]
    candidates = (users.join(compared, "user_block").groupBy(*blocks)
                  .cogroup(items.join(compared, "item_block").groupBy(*blocks))
                  .applyInPandas(best_of_block, "user_id int, item int, rating float"))
    best_first = Window.partitionBy("user_id").orderBy(F.desc("rating"), "item")
    return (candidates.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
            .select("user_id", "rank", F.col("item").alias("movie_id"), _prediction("rating", mean)))


def _prediction(above_mean: str, mean: float) -> Column:
    return (F.col(above_mean).cast("double") + mean).alias("prediction")


def run_recommend_movies(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Writes each user's recommendations to ``target`` and returns the predictions for a fifth of the rated pairs.

    These pairs are kept out of the training, so they show how good the predictions are.
    """
    movies = read_table(spark, tables, "movies").where("movie_id IS NOT NULL")
    ratings = read_table(spark, tables, "ratings").where("user_id IS NOT NULL AND movie_id IS NOT NULL")
    checkpoint_root(spark)
    pairs = rated_pairs(ratings, movies).checkpoint()
    is_test = (F.col("user_id").cast("bigint") + F.col("movie_id")) % 5 == 0
    rated = pairs.where("rating IS NOT NULL")
    items = movies.select(F.col("movie_id").alias("item")).union(pairs.select("item")).distinct()
    model, mean = fit_ratings(rated.where(~is_test), pairs.select("user_id").distinct(), items)
    (recommend(model, mean, pairs).write.mode("overwrite").format("parquet")
     .saveAsTable(target or fresh_table_name(spark, "recommendations")))
    return model.transform(rated.where(is_test)).select("user_id", "movie_id", "rating", _prediction("prediction", mean))
