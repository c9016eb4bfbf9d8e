"""Relational building blocks and the packed-transaction table function, on small rows."""

import pytest
from pyspark.sql import functions as F
from tillroll.operators import quality, relational
from tillroll.plans import movies, retail
from tillroll.session import fresh_table_name


def test_group_totals_and_maxima(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", 3.0), ("b", 2.0), (None, 5.0)], "k string, v double")
    totals = sorted((r.k, r.v, r.group_sum, r.group_count) for r in relational.attach_group_totals(df, ["k"], "v").collect()
                    if r.k is not None)
    assert totals == [("a", 1.0, 7.0, 3), ("a", 3.0, 7.0, 3), ("a", 3.0, 7.0, 3), ("b", 2.0, 2.0, 1)]
    sums = {(r.k, r.v): r.partition_sum for r in relational.partition_sum(df, ["k"], "v").collect()}
    assert sums[(None, 5.0)] == 5.0 and sums[("a", 1.0)] == 7.0
    top = sorted(((r.k, r.v) for r in relational.rows_at_group_max(df, ["k"], "v").collect()), key=repr)
    assert top == sorted([(None, 5.0), ("a", 3.0), ("a", 3.0), ("b", 2.0)], key=repr)


def test_top_k_and_sql(spark):
    df = spark.createDataFrame([(d, h) for d, h in [("d1", 5), ("d2", 9), ("d3", 9), ("d4", 1)]], "day string, hits int")
    best = relational.top_k(df, 2, [F.desc("hits"), F.asc("day")]).collect()
    assert [(r.rank, r.day) for r in best] == [(1, "d2"), (2, "d3")]
    assert relational.top_k(df, 0, [F.desc("hits")]).count() == 0
    got = relational.query_tables(spark, "WITH t AS (SELECT * FROM hits WHERE hits > 4) SELECT count(*) AS n FROM t", hits=df)
    assert got.first().n == 3
    assert relational.union_all(df, df, df).count() == 12


def test_drop_malformed_rows(spark, tmp_path):
    from tillroll.sources import files

    # Made-up delimited rows, three of which do not fit the schema.
    path = tmp_path / "rows.csv"
    path.write_text("1,alice\nx,bob\n3,\n2,carol,extra\n4\n")
    rows = files.read_csv_drop_malformed(spark, str(path), spark.createDataFrame([], "id int, name string").schema)
    assert sorted((r.id, r.name) for r in rows.collect()) == [(1, "alice"), (3, None)]
    assert rows.count() == 2


def test_existence_joins(spark):
    from tillroll.operators import joins

    child = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (1, "d")], "k int, v string")
    parent = spark.createDataFrame([(1,), (1,), (3,)], "pk int")
    present = sorted(r.v for r in joins.keys_present(child, parent, [("k", "pk")]).collect())
    absent = sorted(r.v for r in joins.keys_absent(child, parent, [("k", "pk")]).collect())
    assert present == ["a", "d"]  # a repeated parent key does not multiply rows
    assert absent == ["b", "c"]   # a NULL key never has a parent


def test_statistics_keep_every_digit(spark):
    from tillroll.operators import quality

    df = spark.createDataFrame([(1e-13, 1.25e30, -2.5e-5), (2.0, 3.0, 12345678.9)], "a double, b double, c double")
    found = {r.column_name: (r.min_value, r.max_value) for r in quality.column_stats(df).collect()}
    assert found == {"a": ("0.0000000000001", "2.0"), "b": ("3.0", "125" + "0" * 28 + ".0"), "c": ("-0.000025", "12345678.9")}


def test_incomplete_load_is_refused(spark):
    rows, target = spark.range(3), fresh_table_name(spark, "complete")
    assert tuple(movies.load_if_complete(rows, 4, target).first()) == (4, 3, False)
    with pytest.raises(quality.GateFailed):
        movies.load_if_complete(rows, 4, target, raise_on_fail=True)
    assert not spark.catalog.tableExists(target)
    assert movies.load_if_complete(rows, 3, target).first().matches
    assert spark.table(target).count() == 3


def test_generated_sales_repeat_and_stay_in_range(spark):
    products = spark.createDataFrame([("A",), ("B",), ("C",)], "product_code string")
    rows = retail.generate_transactions(products, 500, seed=3).collect()
    assert sorted(r.tx_id for r in rows) == list(range(1, 501))
    assert {r.product_code for r in rows} == {"A", "B", "C"}
    assert {r.qty for r in rows} == set(range(1, 11)) and all(1 <= r.amount <= 100 for r in rows)
    assert sorted(rows) == sorted(retail.generate_transactions(products.repartition(3), 500, seed=3).collect())
    assert sorted(rows) != sorted(retail.generate_transactions(products, 500, seed=4).collect())
