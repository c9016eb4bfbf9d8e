"""Reports that explain the sales: what the fact leaves out, and what a promotion changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import pos
from ..sources.tables import read_table
from . import retail

SALE = ["day", "store", "lane", "seq_num"]


def missing_sales_codes(log: DataFrame, stores: DataFrame, products: DataFrame, employees: DataFrame) -> DataFrame:
    """Store, product and employee codes that keep item lines out of the sales fact, with what they sold.

    Items are totalled per code before any join, so the joins see one row per code and not one per
    item.  ``blanks_only`` marks codes that would be known if blanks around them were ignored.
    """
    def codes(store, product, employee):
        return F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(code).cast("string").alias("code"))
                                  for kind, code in (("store", store), ("product", product), ("employee", employee))]))

    sold = (retail.fact_items(pos.distinct_lines(log))
            .select("amt", "tx_date", codes("store", "product_cd", "emp_num")).groupBy("kind", "code")
            .agg(F.count("*").alias("items"), F.sum("amt").alias("amount"),
                 F.min("tx_date").alias("first_day"), F.max("tx_date").alias("last_day")))
    known = (stores.select(F.lit("store").alias("kind"), F.col("store_num").alias("code"))
             .union(products.select(F.lit("product"), "product_code"))
             .union(employees.select(F.lit("employee"), F.col("employee_num").cast("string"))))
    bare = known.select("kind", F.trim("code").alias("bare"), F.lit(True).alias("blanks_only")).distinct()
    return (sold.join(known, ["kind", "code"], "left_anti").withColumn("bare", F.trim("code"))
            .join(bare, ["kind", "bare"], "left")
            .select("kind", "code", "items", "amount", "first_day", "last_day",
                    F.coalesce("blanks_only", F.lit(False)).alias("blanks_only")))


def run_missing_sales_codes(spark: SparkSession, tables: str) -> DataFrame:
    return missing_sales_codes(*(read_table(spark, tables, t) for t in ("pos_log", "stores", "products", "employees")))


def promotion_effect(log: DataFrame, promotions: DataFrame) -> DataFrame:
    """Number and mean amount of the sales with each promotion, and of the others in its stores on its days.

    The others are never listed per promotion: they are the total of a store's day less the sales
    that used the promotion there.
    """
    records = retail.route_records(log).withColumn("day", F.to_date("t_stmp"))
    paid = F.when(F.col("add_flg") != -1, F.col("amt"))
    sales = (records.where("trans_code = 'TT'").groupBy(*SALE)
             .agg(F.coalesce(F.sum(paid), F.lit(0.0)).alias("amount")))
    used = (records.where("trans_code = 'PP'").select(*SALE, F.col("promo_cd").alias("promo_code"))
            .join(promotions.select("promo_code"), "promo_code", "left_semi").distinct())
    with_promo = (used.join(sales, SALE).groupBy("promo_code", "store", "day")
                  .agg(F.count("*").alias("n"), F.sum("amount").alias("amount")))
    per_day = sales.groupBy("store", "day").agg(F.count("*").alias("all_n"), F.sum("amount").alias("all_amount"))
    others = F.sum(F.col("all_n") - F.col("n"))
    return (with_promo.join(per_day, ["store", "day"]).groupBy("promo_code")
            .agg(F.sum("n").alias("sales"), (F.sum("amount") / F.sum("n")).alias("mean_amount"),
                 others.alias("other_sales"),
                 F.when(others > 0, F.sum(F.when(F.col("all_n") > F.col("n"), F.col("all_amount") - F.col("amount"))) / others)
                 .alias("other_mean_amount")))


def run_promotion_effect(spark: SparkSession, tables: str) -> DataFrame:
    return promotion_effect(read_table(spark, tables, "pos_log"), read_table(spark, tables, "promotions"))


# The same results stated in DuckDB SQL over the tables (used by the tests).

MISSING_SALES_CODES_SQL = """
WITH items AS (
  SELECT f[8] AS store, f[4] AS product, CAST(TRY_CAST(f[9] AS INTEGER) AS VARCHAR) AS employee,
         TRY_CAST(f[5] AS DOUBLE) AS amt, substr(f[11], 1, 10) AS day
  FROM (SELECT string_split(line, ',') AS f FROM (
    SELECT DISTINCT ON (log_file, line_no) line FROM pos_log ORDER BY log_file, line_no, received_at, line))
  WHERE len(f) = 11 AND f[2] = 'TT' AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL
    AND TRY_CAST(f[10] AS INTEGER) IS NOT NULL AND TRY_CAST(f[5] AS DOUBLE) IS NOT NULL
), codes AS (
  SELECT 'store' AS kind, store AS code, amt, day FROM items
  UNION ALL SELECT 'product', product, amt, day FROM items
  UNION ALL SELECT 'employee', employee, amt, day FROM items
), known AS (
  SELECT 'store' AS kind, store_num AS code FROM stores
  UNION SELECT 'product', product_code FROM products
  UNION SELECT 'employee', CAST(employee_num AS VARCHAR) FROM employees
)
SELECT kind, code, count(*), sum(amt), min(day), max(day),
       EXISTS (SELECT 1 FROM known k WHERE k.kind = c.kind AND trim(k.code) = trim(c.code))
FROM codes c WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = c.kind AND k.code = c.code)
GROUP BY kind, code
"""

PROMOTION_EFFECT_SQL = f"""
WITH r AS (SELECT *, CAST(t_stmp AS DATE) AS day FROM ({retail.ROUTE_RECORDS_SQL})), sales AS (
  SELECT day, store, lane, seq_num, coalesce(sum(amt) FILTER (add_flg <> -1), 0) AS amount
  FROM r WHERE trans_code = 'TT' GROUP BY ALL
), used AS (
  SELECT DISTINCT promo_cd AS promo_code, day, store, lane, seq_num FROM r
  WHERE trans_code = 'PP' AND promo_cd IN (SELECT promo_code FROM promotions)
), days AS (
  SELECT DISTINCT promo_code, day, store FROM used JOIN sales USING (day, store, lane, seq_num)
), judged AS (
  SELECT d.promo_code, s.amount, u.promo_code IS NOT NULL AS with_promo
  FROM days d JOIN sales s USING (day, store)
  LEFT JOIN used u ON u.promo_code = d.promo_code AND u.day = s.day AND u.store = s.store AND u.lane = s.lane
    AND u.seq_num = s.seq_num
)
SELECT promo_code, count(*) FILTER (with_promo), avg(amount) FILTER (with_promo),
       count(*) FILTER (NOT with_promo), avg(amount) FILTER (NOT with_promo)
FROM judged GROUP BY promo_code
"""
