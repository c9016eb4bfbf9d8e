"""Predicted ratings against the mean, and recommendations against a full search."""

from types import SimpleNamespace

import numpy as np
import pytest

from tests.conftest import data_dir
from tillroll.plans import recommendations
from tillroll.session import fresh_table_name
from tillroll.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_predictions_and_recommendations(spark, scale):
    folder, target = data_dir(scale), fresh_table_name(spark, "recommended")
    rows = recommendations.run_recommend_movies(spark, folder, target).toPandas()
    ratings = read_table(spark, folder, "ratings").toPandas()
    pairs = ratings.dropna(subset=["rating"]).groupby(["user_id", "movie_id"])["rating"].mean().reset_index()
    tested = (pairs.user_id + pairs.movie_id) % 5 == 0
    assert len(rows) == tested.sum() and not rows.duplicated(["user_id", "movie_id"]).any()
    assert rows.merge(pairs, on=["user_id", "movie_id"]).eval("abs(rating_x - rating_y)").max() < 1e-9
    error = lambda guess: ((rows.rating - guess) ** 2).mean() ** 0.5
    assert error(rows.prediction) <= 1.1 * error(pairs.rating[~tested].mean())
    assert rows.prediction.nunique() > len(rows) / 2

    listed = {r.movie_id for r in read_table(spark, folder, "movies").collect()} - {None}
    seen = ratings.groupby("user_id")["movie_id"].agg(set)
    given = spark.table(target).toPandas().sort_values(["user_id", "rank"]).groupby("user_id")
    got = given["movie_id"].agg(list)
    for user, held in seen.items():
        movies = got.get(user, [])
        assert len(set(movies)) == len(movies) == min(10, len(listed - held)) and set(movies) <= listed - held
    assert all(list(ranks) == list(range(1, len(ranks) + 1)) for _, ranks in given["rank"])


def test_recommended_movies_have_the_highest_predictions(spark):
    """Users 0 to 5 made up for the test rate 2 to 12 of 30 movies; user 6 has no rating, only an entry."""
    rated = [(u, (7 * u + 3 * i) % 30, float(1 + (u * i) % 5)) for u in range(6) for i in range(2 * u + 2)]
    ratings = spark.createDataFrame([*rated, (6, 4, None), (2, 99, 5.0)], "user_id int, movie_id int, rating double")
    movies = spark.range(30).selectExpr("cast(id AS int) AS movie_id")
    pairs = recommendations.rated_pairs(ratings, movies).checkpoint()
    items = movies.withColumnRenamed("movie_id", "item").union(pairs.select("item")).distinct()
    model, mean = recommendations.fit_ratings(pairs.where("rating IS NOT NULL"), pairs.select("user_id").distinct(), items)
    everything = model.transform(pairs.select("user_id").distinct().crossJoin(items)).collect()
    assert len(everything) == 7 * 31
    held = {(r.user_id, r.item) for r in pairs.collect()}
    got = recommendations.recommend(model, mean, pairs, top=4).collect()
    for user in range(7):
        best = sorted((r.prediction + mean for r in everything
                       if r.user_id == user and r.item >= 0 and (user, r.item) not in held), reverse=True)[:4]
        assert [r.prediction for r in sorted(got) if r.user_id == user] == pytest.approx(best, abs=1e-5)


def test_only_movies_with_long_enough_factors_are_compared(spark, monkeypatch):
    """Factors made up for the test: few of the 600 movies are long; user 0 has none, user 1 rated all but 5 movies."""
    monkeypatch.setattr(recommendations, "BLOCK", 40)
    draw = np.random.default_rng(3)
    users, movies = draw.normal(size=(200, 3)), draw.normal(size=(600, 3)) / (1 + np.arange(600)[:, None] / 20)
    users[0] = 0
    factors = lambda rows: spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "id int, features array<float>")
    model = SimpleNamespace(userFactors=factors(users), itemFactors=factors(movies))
    held = {user: set(range(595)) if user == 1 else {user, 2 * user} for user in range(200)}
    pairs = spark.createDataFrame([(u, m) for u in held for m in held[u]], "user_id int, item int")

    blocks = recommendations.blocks_to_compare(*recommendations.factor_blocks(model, pairs, 2))
    assert blocks.count() < 5 * 15 / 2
    got = recommendations.recommend(model, 0.0, pairs, top=2).collect()
    for user, seen in held.items():
        best = sorted((float(users[user] @ movies[m]) for m in range(600) if m not in seen), reverse=True)[:2]
        found = sorted(r for r in got if r.user_id == user)
        assert [r.prediction for r in found] == pytest.approx(best, abs=1e-5)
        assert len({r.movie_id for r in found} - seen) == len(best)
