"""Jobs with broadcast joins disabled, as when dimensions are too large to broadcast.

At the sample sizes Spark broadcasts every dimension; at scale it chooses sort-merge
joins instead, where NULL keys and hot keys meet in shuffles.  These runs force that path.
"""

import contextlib

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir
from tillroll.plans import movies, orders, retail


@contextlib.contextmanager
def no_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (retail.run_pos_sales_fact, retail.SALES_FACT_SQL),
    (retail.run_pos_sales_fact_valid_promos, retail.SALES_FACT_VALID_PROMOS_SQL),
    (movies.run_ratings_load_with_rejects, movies.RATINGS_LOAD_WITH_REJECTS_SQL),
    (movies.run_default_orphan_movie_ids, movies.DEFAULT_ORPHAN_MOVIE_IDS_SQL),
    (orders.run_top_profit_products, orders.TOP_PROFIT_PRODUCTS_SQL),
], ids=["sales_fact", "sales_fact_valid_promos", "ratings_load", "orphan_ids", "top_profit"])
def test_sort_merge_joins_give_the_same_rows(spark, scale, job, sql):
    folder = data_dir(scale)
    with no_broadcast(spark):
        rows = job(spark, folder).collect()
    assert_same_rows(rows, duckdb_rows(folder, sql))
