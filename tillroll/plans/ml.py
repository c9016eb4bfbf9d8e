"""Regression, clustering and classification with MLlib.

Features are assembled with MLlib transformers (``array_to_vector``,
``VectorAssembler``, ``StringIndexer``, ``OneHotEncoder``, ``Imputer``), and
every model trains with MLlib's distributed optimisers.  Scores are read back
as plain columns (``vector_to_array``), so no Python runs per row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import read_table


def linear_regression(df: DataFrame, label: str, feature: str) -> DataFrame:
    """Least squares through the origin on one feature (solved exactly by the normal equations).

    Rows with a NULL label or feature are dropped.  Returns label, feature, slope, prediction.
    """
    rows = df.where(F.col(label).isNotNull() & F.col(feature).isNotNull()).select(
        F.col(label).cast("double").alias("label"), F.col(feature).cast("double").alias("feature"))
    assembled = VectorAssembler(inputCols=["feature"], outputCol="features").transform(rows)
    model = LinearRegression(featuresCol="features", labelCol="label", fitIntercept=False,
                             standardization=False, regParam=0.0, solver="normal").fit(assembled)
    slope = float(model.coefficients[0])
    return model.transform(assembled).select("label", "feature", F.lit(slope).alias("slope"), "prediction")


def run_price_regression(spark: SparkSession, tables: str) -> DataFrame:
    return linear_regression(read_table(spark, tables, "lineitem"), "l_extendedprice", "l_quantity")


def embedding_vectors(embeddings: DataFrame) -> DataFrame:
    """Embeddings as MLlib vectors; a row without an embedding has no point to place and is dropped."""
    present = embeddings.where(F.col("embedding").isNotNull()
                               & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x)))
    return present.select("vec_id", "label", array_to_vector(F.col("embedding")).alias("features"))


def fit_kmeans(embeddings: DataFrame, k: int = 2, max_iter: int = 20, seed: int = 1) -> KMeansModel:
    vectors = embedding_vectors(embeddings)
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features").fit(vectors)


def squared_distance(features, centre: list[float]):
    """Squared Euclidean distance between an array column and a fixed centre."""
    centre_col = F.array(*[F.lit(float(v)) for v in centre])
    return F.aggregate(F.zip_with(features, centre_col, lambda a, b: (a.cast("double") - b) * (a.cast("double") - b)),
                       F.lit(0.0), lambda acc, x: acc + x)


def kmeans_assignments(model: KMeansModel, embeddings: DataFrame) -> DataFrame:
    """Cluster of every vector and its squared distance to that cluster's centre.

    The centres (k vectors) are placed in the plan as literals; nothing per row leaves the JVM.
    """
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    scored = model.transform(embedding_vectors(embeddings)).withColumn("arr", vector_to_array("features"))
    dist = None
    for i, c in enumerate(centres):
        d = squared_distance(F.col("arr"), c)
        dist = F.when(F.col("prediction") == i, d) if dist is None else dist.when(F.col("prediction") == i, d)
    return scored.select("vec_id", F.col("prediction").cast("int").alias("cluster"), dist.alias("dist2"))


def run_kmeans_clusters(spark: SparkSession, tables: str, k: int = 2, max_iter: int = 20, seed: int = 1) -> DataFrame:
    """Fits k-means, saves and reloads the model, and scores with the reloaded one.

    Raises if the reloaded model assigns any vector to a different cluster.
    """
    embeddings = read_table(spark, tables, "embeddings")
    model = fit_kmeans(embeddings, k, max_iter, seed)
    path = work_path(spark, "kmeans_model")
    model.save(path)
    reloaded = KMeansModel.load(path)
    fitted = kmeans_assignments(model, embeddings)
    result = kmeans_assignments(reloaded, embeddings)
    differs = fitted.select("vec_id", "cluster").exceptAll(result.select("vec_id", "cluster")).limit(1).count()
    if differs:
        raise AssertionError("reloaded k-means model assigns clusters differently")
    return result


def kmeans_cost(model: KMeansModel, embeddings: DataFrame) -> DataFrame:
    """Within-cluster sum of squared distances, with k."""
    assigned = kmeans_assignments(model, embeddings)
    return assigned.agg(F.lit(len(model.clusterCenters())).cast("int").alias("k"), F.sum("dist2").alias("cost"))


def run_kmeans_cost(spark: SparkSession, tables: str, k: int = 2, max_iter: int = 20, seed: int = 1) -> DataFrame:
    embeddings = read_table(spark, tables, "embeddings")
    return kmeans_cost(fit_kmeans(embeddings, k, max_iter, seed), embeddings)


def logistic_regression(train: DataFrame, test: DataFrame, max_iter: int = 15, threshold: float = 0.5):
    """Binary logistic regression without regularisation; returns (model, scored test rows)."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.0,
                            elasticNetParam=0.0, threshold=threshold)
    model = lr.fit(train)
    scored = model.transform(test).withColumn("probability", vector_to_array("probability")[1])
    return model, scored


def run_logistic_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Class 1 is label 0 of the embeddings; every fifth vector id is held out for testing."""
    vectors = embedding_vectors(read_table(spark, tables, "embeddings")).withColumn(
        "label", F.when(F.col("label") == 0, 1.0).otherwise(0.0))
    is_test = F.col("vec_id") % 5 == 0
    _, scored = logistic_regression(vectors.where(~is_test), vectors.where(is_test))
    return scored.select("vec_id", F.col("label").cast("int"), "probability",
                         (F.col("probability") > 0.5).cast("int").alias("prediction"))


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    return documents.select("doc_id", "lang", "source", "n_chars").join(labels, "doc_id")


def classify(labelled: DataFrame, label: str, is_test: Column, impute: bool) -> DataFrame:
    """Trains on the rows outside ``is_test`` and returns ``doc_id, <label>, probability, prediction`` of the others.

    Without ``impute``, test rows with an unseen category or a NULL feature are dropped.
    With ``impute``, a NULL ``n_chars`` takes the training mean, and NULL and unseen
    categories share one bucket of unknown values, so every test row is scored.
    The metadata of ``probability`` hold the test rows' area under the ROC curve as ``area_under_roc``,
    unless they lack one of the two classes.
    """
    rows = labelled.select("doc_id", "lang", "source", F.col("n_chars").cast("double").alias("n_chars"),
                           F.col(label).cast("double").alias("label")).where("label IS NOT NULL")
    if not impute:
        rows = rows.dropna(subset=["lang", "source", "n_chars"])
    train, test = rows.where(~is_test), rows.where(is_test)
    invalid = "keep" if impute else "skip"
    stages = [StringIndexer(inputCols=["lang", "source"], outputCols=["lang_ix", "source_ix"], handleInvalid=invalid),
              OneHotEncoder(inputCols=["lang_ix", "source_ix"], outputCols=["lang_vec", "source_vec"],
                            handleInvalid="keep" if impute else "error")]
    numeric = "n_chars"
    if impute:
        stages.append(Imputer(inputCols=["n_chars"], outputCols=["n_chars_filled"], strategy="mean"))
        numeric = "n_chars_filled"
    stages += [VectorAssembler(inputCols=["lang_vec", "source_vec", numeric], outputCol="features"),
               LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.0)]
    model: PipelineModel = Pipeline(stages=stages).fit(train)
    scored = model.transform(test).withColumn("probability", vector_to_array("probability")[1])
    found = {}
    if scored.select("label").distinct().count() == 2:
        found["area_under_roc"] = BinaryClassificationEvaluator(
            labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(scored)
    return scored.select("doc_id", F.col("label").cast("int").alias(label),
                         F.col("probability").alias("probability", metadata=found),
                         (F.col("probability") > 0.5).cast("int").alias("prediction"))


def run_classify_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Tests on every fifth run of twenty ids, as neighbouring documents differ in source."""
    labelled = labelled_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return classify(labelled, "quality", F.floor(F.col("doc_id") / 20) % 5 == 0, impute=False)


def run_classify_with_imputation(spark: SparkSession, tables: str) -> DataFrame:
    """Tests on every fifth document, whatever its source."""
    labelled = labelled_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return classify(labelled, "toxic", F.col("doc_id") % 5 == 0, impute=True)


# The closed-form fit stated in DuckDB SQL over the tables (used by the tests).

PRICE_REGRESSION_SQL = """
WITH k AS (SELECT l_extendedprice AS label, l_quantity AS feature FROM lineitem
           WHERE l_extendedprice IS NOT NULL AND l_quantity IS NOT NULL),
s AS (SELECT sum(feature * label) / sum(feature * feature) AS slope FROM k)
SELECT k.label, k.feature, s.slope, s.slope * k.feature AS prediction FROM k, s
"""
