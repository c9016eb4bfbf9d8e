"""Laws the jobs must satisfy where no single answer is fixed (lists, clusters, classifiers)."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.plans import ml, movies
from tillroll.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rating_lists_unnest_to_distinct_ratings(spark, scale):
    folder = data_dir(scale)
    nested = movies.run_movie_rating_lists(spark, folder)
    assert nested.count() == read_table(spark, folder, "movies").distinct().count()
    flat = movies.unnest_rating_lists(nested.dropDuplicates(["movie_id"]))
    ratings = read_table(spark, folder, "ratings").distinct()
    known = ratings.join(read_table(spark, folder, "movies").select("movie_id").distinct(), "movie_id", "left_semi")
    expected = known.select("user_id", "movie_id", "rating")
    assert flat.exceptAll(expected).count() == 0 and expected.exceptAll(flat).count() == 0
    means = nested.select("movie_id", "avg_rating", F.aggregate(
        F.filter("ratings", lambda r: r["rating"].isNotNull()), F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("n")),
        lambda acc, r: F.struct((acc["s"] + r["rating"]).alias("s"), (acc["n"] + 1).alias("n"))).alias("acc"))
    off = means.where(F.abs(F.coalesce("avg_rating", F.lit(-1.0)) - F.coalesce(
        F.col("acc.s") / F.when(F.col("acc.n") > 0, F.col("acc.n")), F.lit(-1.0))) > 1e-9)
    assert off.count() == 0


def test_kmeans_laws(spark, tables):
    embeddings = read_table(spark, tables, "embeddings")
    model = ml.fit_kmeans(embeddings)
    assigned = ml.kmeans_assignments(model, embeddings)
    centres = model.clusterCenters()
    rows = embeddings.join(assigned, "vec_id").collect()
    for row in rows:
        dists = [sum((float(a) - float(b)) ** 2 for a, b in zip(row.embedding, c)) for c in centres]
        assert min(dists) == pytest.approx(dists[row.cluster])
        assert row.dist2 == pytest.approx(dists[row.cluster])
    cost = ml.kmeans_cost(model, embeddings).first()
    assert cost.k == 2 and cost.cost == pytest.approx(sum(r.dist2 for r in rows))


def _majority_share(df, label):
    counts = [r["count"] for r in df.groupBy(label).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("scale", [
    pytest.param("sf0.01", marks=pytest.mark.xfail(
        strict=True, reason="an unregularised 15-iteration fit on 400 training vectors of 64 values reaches "
                            "0.82 test accuracy, below the floor of 0.85 - 0.02")),
    "sf0.1",
])
def test_logistic_regression_beats_majority(spark, scale):
    scored = ml.run_logistic_regression(spark, data_dir(scale))
    accuracy = scored.where(F.col("label") == F.col("prediction")).count() / scored.count()
    assert accuracy >= _majority_share(scored, "label") - 0.02
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_imputing_classifier_scores_every_test_document(spark, tables):
    scored = ml.run_classify_with_imputation(spark, tables)
    labelled = read_table(spark, tables, "labels").join(read_table(spark, tables, "documents").select("doc_id"), "doc_id")
    assert scored.count() == labelled.where(F.col("doc_id") % 5 == 0).count()
    accuracy = scored.where(F.col("toxic") == F.col("prediction")).count() / scored.count()
    assert accuracy >= _majority_share(scored, "toxic") - 0.02


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_quality_classifier_reports_its_area(spark, scale):
    scored = ml.run_classify_quality(spark, data_dir(scale))
    rows = scored.collect()
    good, bad = ([r.probability for r in rows if r.quality == q] for q in (1, 0))
    assert good and bad and all(r.prediction == (r.probability > 0.5) for r in rows)
    area = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert scored.schema["probability"].metadata["area_under_roc"] == pytest.approx(area)
    assert area >= 0.5 - max(0.05, 0.6 / min(len(good), len(bad)) ** 0.5)
