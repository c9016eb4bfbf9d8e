"""Toxicity categories predicted one after another.

Each category has a linear model over the presence of telling words.  Later models also see the
probabilities of earlier categories.  In training these come from models that were fitted without
the document at hand, so that later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import labelled_sample, per_text, plain_words, stored

#: Training uses at most so many labelled documents, and so many words for each category.
TRAINING_DOCUMENTS = 10_000
WORDS_PER_CATEGORY = 100
MIN_DOCUMENTS = 5
FOLDS = 5
#: Toxic documents are a small share, so a score well above that share already tells.
LIKELY = 0.3
#: Category and the labels that define it, in the order of the chain.
CATEGORIES = {"toxic": "toxic = 1", "toxic_spam": "toxic = 1 AND quality = 0"}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression, the last one for a constant; Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), np.r_[np.full(x.shape[1] - 1, ridge), 1e-3]
    for _ in range(steps):
        p = _sigmoid(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def predict_linear(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return _sigmoid(x @ weights[:-1] + weights[-1])


def fit_chain(x: np.ndarray, labels: np.ndarray, fold: np.ndarray) -> list[np.ndarray]:
    """One model per column of ``labels``; each sees ``x`` and the categories before it.

    Rows with equal ``fold`` are predicted by a model of the other rows.
    """
    models = []
    for i, y in enumerate(labels.T):
        models.append(fit_linear(x, y))
        if i + 1 < labels.shape[1]:
            unseen = np.zeros(len(x))
            for k in np.unique(fold):
                unseen[fold == k] = predict_linear(fit_linear(x[fold != k], y[fold != k]), x[fold == k])
            x = np.column_stack([x, unseen])
    return models


def predict_chain(models: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """A column of probabilities per category."""
    n = x.shape[1]
    for weights in models:
        x = np.column_stack([x, predict_linear(weights, x)])
    return x[:, n:]


def telling_words(sample: DataFrame, categories: list[str], most: int = WORDS_PER_CATEGORY) -> list[bytes]:
    """For each category the words whose presence depends on it most, by the chi-squared statistic."""
    words = per_text(lambda: lambda t: (sorted(set(plain_words(t))),), {"words": "array<binary>"})
    held = sample.select(F.explode(words(F.col("text"))["words"]).alias("word"), *categories)
    counts = stored(held.groupBy("word").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories])
                    .where(F.col("n") >= MIN_DOCUMENTS), "category_words")
    total = sample.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    found: set[bytes] = set()
    for category in categories:
        if total[category] and total[category] < total["n"]:
            share = total[category] / total["n"]
            strength = (F.col(category) - F.col("n") * share) ** 2 / (F.col("n") * (1 - F.col("n") / (total["n"] + 1)))
            found |= {bytes(r.word) for r in counts.orderBy(strength.desc(), "word").limit(most).collect()}
    return sorted(found)


def toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, str] | None = None) -> DataFrame:
    """Every document's ``doc_id`` and, per category, ``<category>_score`` and whether it is likely.

    Needs ``doc_id, text`` and labels ``doc_id, toxic, quality``.  NULL and empty texts hold no
    words.  Without labels every score is 0.  Copies of a text share a fold, whatever their ids, so
    that no earlier category is predicted for a text that its model has seen.
    """
    categories = CATEGORIES if categories is None else categories
    names = list(categories)
    marks = labels.select("doc_id", *[F.coalesce(F.expr(rule), F.lit(False)).cast("int").alias(name)
                                      for name, rule in categories.items()])
    sample = stored(labelled_sample(docs, marks, TRAINING_DOCUMENTS), "toxicity_sample")
    words = telling_words(sample, names) if sample.count() else []
    places = {word: i for i, word in enumerate(words)}
    present = per_text(lambda: lambda t: ([places[w] for w in places.keys() & plain_words(t)],), {"at": "array<long>"})
    text = F.coalesce("text", F.lit(""))
    rows = (sample.orderBy(F.xxhash64(text), "doc_id", *names)
            .select(present(F.col("text"))["at"].alias("at"), F.pmod(F.xxhash64(text), F.lit(FOLDS)).alias("fold"), *names)
            .toPandas())
    x = np.zeros((len(rows), len(words)))
    for row, at in zip(x, rows["at"]):
        row[np.asarray(at, dtype=int)] = 1
    models = fit_chain(x, rows[names].to_numpy(float), rows["fold"].to_numpy()) if words else []

    def predict(text: str | None) -> tuple:
        if not models:
            return (0.0,) * len(names)
        x = np.zeros((1, len(places)))
        x[0, [places[w] for w in places.keys() & plain_words(text)]] = 1
        return tuple(predict_chain(models, x)[0])

    scores = per_text(lambda: predict, {f"{name}_score": "double" for name in names})
    return (docs.select("doc_id", scores(F.col("text")).alias("s")).select("doc_id", "s.*")
            .select("doc_id", *[c for n in names for c in (F.col(f"{n}_score"), (F.col(f"{n}_score") >= LIKELY).alias(n))]))
