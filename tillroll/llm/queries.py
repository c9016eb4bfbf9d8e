"""The corpus operators as jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from . import (decontamination, language, language_model, licenses, mixing, quality_classifier, quality_rules, simhash,
               toxicity, urls, vector_codes)


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontamination.leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document so that sources reach their target weights."""
    return mixing.mix_sizes(read_table(spark, folder, "documents"))


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's URL, allowed or blocked."""
    return urls.judge_urls(read_table(spark, folder, "pages"))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and a verdict for each document, with cutoffs learned from the labels."""
    return quality_rules.quality_verdicts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the documents that are not held out."""
    return language.predicted_languages(read_table(spark, folder, "documents"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names."""
    return licenses.license_scan(read_table(spark, folder, "documents"))


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability under the subword lattice model."""
    return language_model.text_scores(read_table(spark, folder, "documents"))


def run_quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned from the labels of documents that are not held out."""
    return quality_classifier.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity categories."""
    return toxicity.toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as four bytes, and what that loses."""
    return vector_codes.vector_codes(read_table(spark, folder, "embeddings"))
