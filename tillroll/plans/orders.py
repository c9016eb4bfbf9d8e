"""Store-order reports, applicant scoring, ledgers and the wide self-join benchmark.

Store orders are order lines (``lineitem``) with their order and customer; the
customer's nation stands for the city.  An order counts as returned when any of
its lines carries return flag ``R``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bands, scores
from ..operators.relational import top_k
from ..sources.tables import read_table


def order_lines(lineitem: DataFrame, orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Order lines whose order and customer both exist, with the order's customer key."""
    with_order = lineitem.join(orders.select(F.col("o_orderkey").alias("l_orderkey"),
                                             F.col("o_custkey").alias("c_custkey")), "l_orderkey")
    return with_order.join(customer.select("c_custkey"), "c_custkey", "left_semi")


def returned_orders(lineitem: DataFrame) -> DataFrame:
    """Keys of orders with at least one line flagged ``R``."""
    return lineitem.where(F.col("l_returnflag") == "R").select("l_orderkey").distinct()


def kept_lines(lineitem: DataFrame, orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Order lines of orders that were not returned."""
    lines = order_lines(lineitem, orders, customer)
    return lines.join(returned_orders(lineitem), "l_orderkey", "left_anti")


def top_city(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """The city with the largest sales over non-returned orders (ties: city ascending)."""
    lines = kept_lines(lineitem, orders, customer)
    per_customer = lines.groupBy("c_custkey").agg(F.sum("l_extendedprice").alias("sales"))
    cities = (customer.select("c_custkey", "c_nationkey")
              .join(nation.select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("city")),
                    "c_nationkey"))
    per_city = per_customer.join(cities, "c_custkey").groupBy("city").agg(F.sum("sales").alias("sales"))
    return per_city.orderBy(F.desc("sales"), F.asc("city")).limit(1)


def run_top_city(spark: SparkSession, tables: str) -> DataFrame:
    return top_city(*(read_table(spark, tables, t) for t in ("lineitem", "orders", "customer", "nation")))


def top_profit_products(lineitem: DataFrame, orders: DataFrame, part: DataFrame,
                        customer: DataFrame | None = None, k: int = 5) -> DataFrame:
    """The ``k`` order lines whose part has the highest total profit over non-returned orders.

    Parts are totalled first.  Every part has a line, so the ``k`` lines belong to parts whose total
    is at least the ``k``-th highest; only lines of those parts are fetched.
    """
    def sold(lines: DataFrame) -> DataFrame:
        if customer is not None:
            lines = order_lines(lines, orders, customer)
        else:
            lines = lines.join(orders.select(F.col("o_orderkey").alias("l_orderkey")), "l_orderkey", "left_semi")
        return lines.join(returned_orders(lineitem), "l_orderkey", "left_anti")

    priced = sold(lineitem).join(part.select(F.col("p_partkey").alias("l_partkey"), "p_retailprice"), "l_partkey")
    profit = F.col("l_extendedprice") * (1 - F.col("l_discount")) - F.col("l_quantity") * F.col("p_retailprice") / 10
    totals = priced.groupBy("l_partkey").agg(F.sum(profit).alias("product_profit")).checkpoint()
    first = totals.orderBy(F.desc("product_profit")).limit(k).collect()
    if len(first) == k and first[-1].product_profit is not None:
        totals = totals.where(F.col("product_profit") >= first[-1].product_profit)
    lines = sold(lineitem.join(totals.select("l_partkey"), "l_partkey", "left_semi"))
    return top_k(lines.select("l_orderkey", "l_linenumber", "l_partkey").join(totals, "l_partkey"), k,
                 [F.desc("product_profit"), F.asc("l_orderkey"), F.asc("l_linenumber")]
                 ).select("rank", "l_orderkey", "l_linenumber", "l_partkey", "product_profit")


def run_top_profit_products(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    return top_profit_products(read_table(spark, tables, "lineitem"), read_table(spark, tables, "orders"),
                               read_table(spark, tables, "part"), read_table(spark, tables, "customer"), k)


def top_customer(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, measure: str) -> DataFrame:
    """The customer with the most order lines (``lines``) or the highest sales (``sales``)."""
    lines = order_lines(lineitem, orders, customer)
    agg = (F.count(F.lit(1)).alias("lines") if measure == "lines"
           else F.sum("l_extendedprice").alias("sales"))
    per_customer = lines.groupBy("c_custkey").agg(agg)
    best = per_customer.orderBy(F.desc(measure), F.asc("c_custkey")).limit(1)
    return best.join(customer.select("c_custkey", "c_name"), "c_custkey").select("c_custkey", "c_name", measure)


def run_top_customer_by_lines(spark: SparkSession, tables: str) -> DataFrame:
    return top_customer(read_table(spark, tables, "lineitem"), read_table(spark, tables, "orders"),
                        read_table(spark, tables, "customer"), "lines")


def run_top_customer_by_sales(spark: SparkSession, tables: str) -> DataFrame:
    return top_customer(read_table(spark, tables, "lineitem"), read_table(spark, tables, "orders"),
                        read_table(spark, tables, "customer"), "sales")


def ledger_balances(accounts: DataFrame, movements: DataFrame) -> DataFrame:
    """Opening balance plus the signed movements of each account; unknown accounts ignored."""
    per_account = movements.groupBy("account").agg(F.sum("amount").alias("moved"),
                                                   F.count(F.lit(1)).alias("movements"))
    return (accounts.join(per_account, "account", "left")
            .select("account", (F.col("opening") + F.coalesce("moved", F.lit(0.0))).alias("balance"),
                    F.coalesce("movements", F.lit(0)).cast("bigint").alias("movements")))


def run_ledger_balances(spark: SparkSession, tables: str) -> DataFrame:
    """Customers as accounts (opening balance ``c_acctbal``), orders as debits of their total."""
    accounts = read_table(spark, tables, "customer").select(F.col("c_custkey").alias("account"),
                                                           F.col("c_acctbal").alias("opening"))
    movements = read_table(spark, tables, "orders").select(F.col("o_custkey").alias("account"),
                                                          (-F.col("o_totalprice")).alias("amount"))
    return ledger_balances(accounts, movements).withColumnRenamed("account", "c_custkey")


def run_accepted_applicants(spark: SparkSession, tables: str, min_each: float = 10.0,
                            min_avg: float = 25.0) -> DataFrame:
    """One applicant per order; the scores are its line quantities."""
    lines = read_table(spark, tables, "lineitem")
    return scores.accepted_by_group(lines, ["l_orderkey"], "l_quantity", min_each, min_avg)


def run_has_passed(spark: SparkSession, tables: str, min_each: float = 10.0, min_avg: float = 25.0) -> DataFrame:
    lines = read_table(spark, tables, "lineitem").withColumn("min_each", F.lit(min_each)) \
        .withColumn("min_avg", F.lit(min_avg))
    return scores.has_passed(lines, ["l_orderkey"], "l_quantity", "min_each", "min_avg")


def run_has_passed_skip_nulls(spark: SparkSession, tables: str, min_each: float = 10.0,
                              min_avg: float = 25.0) -> DataFrame:
    lines = read_table(spark, tables, "lineitem").withColumn("min_each", F.lit(min_each)) \
        .withColumn("min_avg", F.lit(min_avg))
    return scores.has_passed_skip_nulls(lines, ["l_orderkey"], "l_quantity", "min_each", "min_avg")


def run_age_groups(spark: SparkSession, tables: str, variant: str = "standard") -> DataFrame:
    """Ages (customer key modulo 100) banded by a SQL function registered under ``age_group``."""
    customers = read_table(spark, tables, "customer").select(
        "c_custkey", (F.col("c_custkey") % 100).cast("int").alias("age"))
    function = bands.register_age_group(spark, variant)
    view = f"people_{abs(hash(tables)) % 10**8}"
    customers.createOrReplaceTempView(view)
    return spark.sql(f"SELECT c_custkey, age, {function}(age) AS age_group FROM {view}")


# The same results stated in DuckDB SQL over the tables (used by the tests).

_KEPT_LINES_SQL = """
SELECT l.*, o.o_custkey AS c_custkey FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey
WHERE o.o_custkey IN (SELECT c_custkey FROM customer)
  AND l.l_orderkey NOT IN (SELECT l_orderkey FROM lineitem WHERE l_returnflag = 'R')
"""

TOP_CITY_SQL = f"""
SELECT n.n_name AS city, sum(k.l_extendedprice) AS sales
FROM ({_KEPT_LINES_SQL}) k JOIN customer c USING (c_custkey) JOIN nation n ON c.c_nationkey = n.n_nationkey
GROUP BY n.n_name ORDER BY sales DESC, city LIMIT 1
"""

TOP_PROFIT_PRODUCTS_SQL = f"""
WITH p AS (
  SELECT k.l_orderkey, k.l_linenumber, k.l_partkey,
         k.l_extendedprice * (1 - k.l_discount) - k.l_quantity * pt.p_retailprice / 10 AS profit
  FROM ({_KEPT_LINES_SQL}) k JOIN part pt ON k.l_partkey = pt.p_partkey
), t AS (SELECT *, sum(profit) OVER (PARTITION BY l_partkey) AS product_profit FROM p)
SELECT CAST(row_number() OVER (ORDER BY product_profit DESC, l_orderkey, l_linenumber) AS INTEGER) AS rank,
       l_orderkey, l_linenumber, l_partkey, product_profit
FROM t ORDER BY rank LIMIT 5
"""

TOP_CUSTOMER_BY_LINES_SQL = """
SELECT c.c_custkey, c.c_name, count(*) AS lines
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN customer c ON o.o_custkey = c.c_custkey
GROUP BY c.c_custkey, c.c_name ORDER BY lines DESC, c.c_custkey LIMIT 1
"""

TOP_CUSTOMER_BY_SALES_SQL = """
SELECT c.c_custkey, c.c_name, sum(l.l_extendedprice) AS sales
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN customer c ON o.o_custkey = c.c_custkey
GROUP BY c.c_custkey, c.c_name ORDER BY sales DESC, c.c_custkey LIMIT 1
"""

LEDGER_BALANCES_SQL = """
SELECT c.c_custkey, c.c_acctbal + coalesce(sum(-o.o_totalprice), 0) AS balance, count(o.o_orderkey) AS movements
FROM customer c LEFT JOIN orders o ON o.o_custkey = c.c_custkey
GROUP BY c.c_custkey, c.c_acctbal
"""

ACCEPTED_APPLICANTS_SQL = """
SELECT l_orderkey,
  CASE WHEN coalesce(bool_or(l_quantity < 10), FALSE) OR coalesce(avg(l_quantity) < 25, FALSE) THEN FALSE
       WHEN count(*) FILTER (WHERE l_quantity IS NULL) > 0 THEN NULL ELSE TRUE END AS accepted
FROM lineitem GROUP BY l_orderkey
"""

HAS_PASSED_SQL = """
SELECT l_orderkey,
  CASE WHEN count(l_quantity) = 0 THEN NULL
       WHEN coalesce(bool_or(l_quantity < 10), FALSE) OR avg(l_quantity) < 25 THEN 'NO'
       WHEN count(*) > count(l_quantity) THEN 'NULL' ELSE 'YES' END AS status
FROM lineitem GROUP BY l_orderkey
"""

HAS_PASSED_SKIP_NULLS_SQL = """
SELECT l_orderkey,
  CASE WHEN count(l_quantity) = 0 THEN NULL
       WHEN coalesce(bool_or(l_quantity < 10), FALSE) OR avg(l_quantity) < 25 THEN 'NO' ELSE 'YES' END AS status
FROM lineitem GROUP BY l_orderkey
"""

AGE_GROUPS_SQL = """
SELECT c_custkey, CAST(c_custkey % 100 AS INTEGER) AS age,
  CASE WHEN c_custkey % 100 BETWEEN 1 AND 14 THEN 'Child' WHEN c_custkey % 100 BETWEEN 15 AND 24 THEN 'Youth'
       WHEN c_custkey % 100 BETWEEN 25 AND 64 THEN 'Adult' ELSE 'Senior' END AS age_group
FROM customer
"""
