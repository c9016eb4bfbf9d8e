"""Point-of-sale jobs: from the raw register log to a star-schema sales fact.

The register log arrives as one text line per row.  Each job splits the
line once, keeps the record types it needs, removes re-delivered copies of a
line (same ``log_file`` and ``line_no``) and joins the dimensions.  Dimension
joins carry no hints: Spark broadcasts the small ones by measured size and
falls back to sort-merge joins when a dimension is large.

Item, loyalty and promotion lines of one sale share (day, store, lane,
sequence number) and are joined on those four columns; the fact is then
aggregated with map-side partial sums on a superset of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import ids
from ..functions import pos
from ..operators import tables as table_ops
from ..session import fresh_table_name, small_shuffle_tasks, work_path
from ..sources.tables import read_table

FACT_COLUMNS = ["trans_id", "store_id", "product_id", "loyalty_member_id", "promo_code_id",
                "emp_id", "amount", "qty", "tx_date"]
FACT_KEY = ["trans_id", "store_id", "product_id", "loyalty_member_id", "promo_code_id",
            "emp_id", "tx_date"]


# ---------------------------------------------------------------------------
# Parsing for the sales fact
# ---------------------------------------------------------------------------

def sale_lines(lines: DataFrame, trim: bool = False) -> DataFrame:
    """11-field TT, LL and PP lines with their split fields, from log lines that hold each position once."""
    return (pos.with_fields(lines, trim).where((F.col("n_fields") == pos.FIELD_COUNT) & F.col("code").isin("TT", "LL", "PP"))
            .select("log_file", "line_no", "code", "f"))


def fact_items(lines: DataFrame, trim: bool = False, decimal_amount: bool = False) -> DataFrame:
    """Item lines for the fact: 11 fields, code TT, integer seq_num/emp_num/lane, numeric amt.

    With ``trim`` every field is trimmed first; with ``decimal_amount`` amt is read as
    decimal(18,2).
    """
    f = F.col("f")
    p = pos.positions("TT")
    amt_text = pos.field(f, p["amt"])
    amt = amt_text.try_cast("decimal(18,2)") if decimal_amount else pos.as_double(amt_text)
    return (sale_lines(lines, trim)
            .where(F.col("code") == "TT")
            .select(pos.as_int(pos.field(f, p["seq_num"])).alias("seq_num"),
                    pos.field(f, p["product_cd"]).alias("product_cd"),
                    amt.alias("amt"),
                    pos.field(f, p["store"]).alias("store"),
                    pos.as_int(pos.field(f, p["emp_num"])).alias("emp_num"),
                    pos.as_int(pos.field(f, p["lane"])).alias("lane"),
                    pos.day_of(pos.field(f, p["t_stmp"])).alias("tx_date"))
            .where(F.col("seq_num").isNotNull() & F.col("emp_num").isNotNull()
                   & F.col("lane").isNotNull() & F.col("amt").isNotNull()))


def sale_links(lines: DataFrame, code: str, value_name: str, trim: bool = False) -> DataFrame:
    """LL or PP lines reduced to (sale key, value): the loyalty card or promotion code of a sale."""
    f = F.col("f")
    p = pos.positions(code)
    return (sale_lines(lines, trim)
            .where(F.col("code") == code)
            .select(pos.as_int(pos.field(f, p["seq_num"])).alias(f"{code}_seq"),
                    pos.field(f, p["store"]).alias(f"{code}_store"),
                    pos.as_int(pos.field(f, p["emp_num"])).alias(f"{code}_emp"),
                    pos.as_int(pos.field(f, p["lane"])).alias(f"{code}_lane"),
                    pos.day_of(pos.field(f, p["t_stmp"])).alias(f"{code}_date"),
                    pos.field(f, 2).alias(value_name))
            .where(F.col(f"{code}_seq").isNotNull() & F.col(f"{code}_emp").isNotNull()
                   & F.col(f"{code}_lane").isNotNull())
            .drop(f"{code}_emp"))


def link_condition(items: DataFrame, links: DataFrame, code: str):
    return ((items["store"] == links[f"{code}_store"]) & (items["lane"] == links[f"{code}_lane"])
            & (items["seq_num"] == links[f"{code}_seq"]) & (items["tx_date"] == links[f"{code}_date"]))


def sales_fact(log: DataFrame, stores: DataFrame, products: DataFrame, employees: DataFrame,
               loyalty: DataFrame, promotions: DataFrame, *, trim: bool = False,
               trans_codes: DataFrame | None = None, check_promo_end: bool = False,
               decimal_amount: bool = False) -> DataFrame:
    """The sales fact: amount and item count per transaction and product, with surrogate keys.

    Store, product and employee are required (inner joins; a repeated code multiplies rows);
    the loyalty card and the promotion of a sale are optional (left joins).  Voids and
    discounts are not netted: ``amount`` is the gross sum of ``amt`` and ``qty`` the line count.
    ``check_promo_end`` keeps a promotion only when the sale day is on or before its end date.

    Items, loyalty and promotion lines all come from one de-duplicating aggregate, so Spark scans
    the log and shuffles it once and reuses that exchange.
    """
    return fact_of_lines(pos.distinct_lines(log), stores, products, employees, loyalty, promotions, trim=trim,
                         trans_codes=trans_codes, check_promo_end=check_promo_end, decimal_amount=decimal_amount)


def fact_of_lines(lines: DataFrame, stores: DataFrame, products: DataFrame, employees: DataFrame,
                  loyalty: DataFrame, promotions: DataFrame, *, trim: bool = False,
                  trans_codes: DataFrame | None = None, check_promo_end: bool = False,
                  decimal_amount: bool = False) -> DataFrame:
    """``sales_fact`` for log lines that hold each position once, such as those of a stored log."""
    items = fact_items(lines, trim=trim, decimal_amount=decimal_amount)
    if trans_codes is not None:
        code = F.trim("trans_code") if trim else F.col("trans_code")
        if trans_codes.where(code == "TT").isEmpty():
            items = items.where(F.lit(False))
    loyalty_links = sale_links(lines, "LL", "loyalty_cd", trim=trim)
    promo_links = sale_links(lines, "PP", "promo_cd", trim=trim)

    store_dim = stores.select("store_id", "store_num")
    product_dim = products.select("product_id", "product_code")
    employee_dim = employees.select(F.col("employee_id").alias("emp_id"), "employee_num")
    loyalty_dim = loyalty.select(F.col("loyalty_member_num").alias("loyalty_member_id"), "card_no")
    promo_dim = promotions.select("promo_code_id", "promo_code", "promo_end_date")

    sold = (items
            .join(store_dim, items["store"] == store_dim["store_num"])
            .join(product_dim, items["product_cd"] == product_dim["product_code"])
            .join(employee_dim, items["emp_num"] == employee_dim["employee_num"]))
    # Cards and promotions get their ids before they meet the items: most items have neither,
    # and a join on their missing codes would send all of those to one task.
    loyalty_ids = loyalty_links.join(loyalty_dim, loyalty_links["loyalty_cd"] == loyalty_dim["card_no"], "left")
    promo_cond = promo_links["promo_cd"] == promo_dim["promo_code"]
    if check_promo_end:
        promo_cond = promo_cond & (promo_links["PP_date"] <= promo_dim["promo_end_date"])
    promo_ids = promo_links.join(promo_dim, promo_cond, "left")
    sold = sold.join(loyalty_ids, link_condition(sold, loyalty_ids, "LL"), "left")
    sold = sold.join(promo_ids, link_condition(sold, promo_ids, "PP"), "left")

    total = F.sum("amt").cast("decimal(18,2)") if decimal_amount else F.sum("amt")
    grouped = (sold.groupBy("tx_date", "store", "lane", "seq_num", "store_id", "product_id",
                            "loyalty_member_id", "promo_code_id", "emp_id")
               .agg(total.alias("amount"), F.count(F.lit(1)).alias("qty")))
    return grouped.select(
        ids.transaction_id(F.col("tx_date"), F.col("store_id"), F.col("lane"), F.col("seq_num")).alias("trans_id"),
        F.col("store_id").cast("bigint"), F.col("product_id").cast("bigint"),
        F.col("loyalty_member_id").cast("bigint"), F.col("promo_code_id").cast("int"),
        F.col("emp_id").cast("bigint"), "amount", F.col("qty").cast("bigint"), "tx_date")


def append_fact(spark: SparkSession, fact: DataFrame, table: str | None = None) -> str:
    """Appends fact rows to a Parquet table partitioned by ``tx_date``; returns the table name.

    Rows are rebalanced on ``tx_date`` first: Spark sizes the writing tasks by their data, so a day's
    rows meet in few files and a very busy day is still split over several tasks.
    """
    name = table or fresh_table_name(spark, "sales_fact")
    (fact.select(*FACT_COLUMNS).hint("rebalance", "tx_date")
     .write.mode("append").format("parquet").partitionBy("tx_date").saveAsTable(name))
    return name


def append_fact_files(spark: SparkSession, fact: DataFrame, path: str) -> str:
    """Appends fact rows to a day-partitioned Parquet folder (``tx_date=...`` sub-folders).

    A folder write skips the catalog's partition bookkeeping; register it with
    ``CREATE TABLE ... USING parquet LOCATION`` and ``recoverPartitions`` when needed.
    """
    (fact.select(*FACT_COLUMNS).hint("rebalance", "tx_date")
     .write.mode("append").partitionBy("tx_date").parquet(path))
    return path


def publish_fact(spark: SparkSession, fact: DataFrame, path: str | None = None) -> DataFrame:
    """Checkpoints the fact, appends it to the day-partitioned fact folder and returns the rows."""
    with small_shuffle_tasks(spark):
        frozen = fact.checkpoint(eager=True)
    append_fact_files(spark, frozen, path or work_path(spark, "sales_fact"))
    return frozen.select(*FACT_COLUMNS)


def _dims(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables, name)
            for name in ("pos_log", "stores", "products", "employees", "loyalty_members", "promotions")}


def run_pos_sales_fact(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Builds the sales fact from the log, appends it to the day-partitioned folder ``path`` and returns the new rows."""
    d = _dims(spark, tables)
    fact = sales_fact(d["pos_log"], d["stores"], d["products"], d["employees"],
                      d["loyalty_members"], d["promotions"])
    return publish_fact(spark, fact, path)


def run_pos_sales_fact_valid_promos(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """The fact with trimmed fields, a record-code lookup, decimal amounts and end-dated promotions."""
    d = _dims(spark, tables)
    fact = sales_fact(d["pos_log"], d["stores"], d["products"], d["employees"],
                      d["loyalty_members"], d["promotions"], trim=True,
                      trans_codes=read_table(spark, tables, "trans_codes"),
                      check_promo_end=True, decimal_amount=True)
    return publish_fact(spark, fact, path)


def export_frame(fact: DataFrame) -> DataFrame:
    """Fact rows as they are stored in a relational table: amount to two decimals."""
    return fact.select(*[F.round("amount", 2).alias("amount") if c == "amount" else F.col(c)
                         for c in FACT_COLUMNS])


def run_export_sales_fact_jdbc(spark: SparkSession, tables: str, url: str | None = None,
                               table: str | None = None, properties: dict | None = None) -> DataFrame:
    """Appends the sales fact to a relational table given by the caller; returns the appended rows.

    Without a ``url`` the rows are prepared and returned but not sent anywhere.
    """
    from ..sources import jdbc

    d = _dims(spark, tables)
    rows = export_frame(sales_fact(d["pos_log"], d["stores"], d["products"], d["employees"],
                                   d["loyalty_members"], d["promotions"]))
    if url is not None:
        jdbc.append_rows(rows, url, table or "sales_fact", properties or {})
    return rows


# ---------------------------------------------------------------------------
# Routing, quarantine and keys
# ---------------------------------------------------------------------------

ROUTED_COLUMNS = ["log_file", "line_no", "trans_code", "seq_num", "store", "emp_num", "lane", "t_stmp",
                  "item_seq", "product_cd", "amt", "disc_amt", "add_flg", "loyalty_cd", "promo_cd",
                  "tender", "field_a", "field_b"]


def distinct_records(log: DataFrame, trim: bool = True) -> DataFrame:
    """Parsed log records, one per (log_file, line_no) (the first delivery counts)."""
    return pos.parse_records(pos.distinct_lines(log), trim=trim)


def route_records(log: DataFrame) -> DataFrame:
    """Well-formed TT, LL, PP and BB lines with their typed fields; other fields NULL."""
    return (distinct_records(log).where("routed")
            .withColumnRenamed("code", "trans_code")
            .select(*ROUTED_COLUMNS))


def write_routed(spark: SparkSession, routed: DataFrame) -> dict[str, str]:
    """Writes one typed table per record type; returns the table names by code."""
    layouts = {
        "TT": ["seq_num", "item_seq", "product_cd", "amt", "disc_amt", "add_flg"],
        "LL": ["seq_num", "loyalty_cd"],
        "PP": ["seq_num", "promo_cd"],
        "BB": ["seq_num", "tender", "field_a", "field_b"],
    }
    names = {}
    for code, cols in layouts.items():
        name = fresh_table_name(spark, f"pos_{code.lower()}")
        (routed.where(F.col("trans_code") == code)
         .select("log_file", "line_no", *cols, "store", "emp_num", "lane", "t_stmp")
         .write.format("parquet").saveAsTable(name))
        names[code] = name
    return names


def run_pos_route_records(spark: SparkSession, tables: str) -> DataFrame:
    """Parses the log once, writes the typed tables from the saved rows and returns those."""
    routed = route_records(read_table(spark, tables, "pos_log")).checkpoint(eager=True)
    write_routed(spark, routed)
    return routed


def log_rejects(log: DataFrame) -> DataFrame:
    """Lines that are neither routed nor well-formed register events, with the first failing check."""
    return (distinct_records(log).where(F.col("reason").isNotNull())
            .select("log_file", "line_no", "line", "reason"))


def run_pos_log_rejects(spark: SparkSession, tables: str) -> DataFrame:
    rejects = log_rejects(read_table(spark, tables, "pos_log"))
    name = fresh_table_name(spark, "pos_quarantine")
    rejects.write.format("parquet").saveAsTable(name)
    return spark.table(name)


def typed_items(log: DataFrame) -> DataFrame:
    """Well-formed item lines, one per position, with their fields typed but not trimmed."""
    lines = pos.with_fields(pos.distinct_lines(log), trim=False)
    return (lines.where((F.col("n_fields") == pos.FIELD_COUNT) & (F.col("code") == "TT"))
            .select("log_file", "line_no", *pos.item_columns(F.col("f")))
            .withColumn("t_stmp", pos.as_timestamp(F.col("t_stmp_text")))
            .where(F.col("seq_num").isNotNull() & F.col("item_seq").isNotNull()
                   & F.col("add_flg").isNotNull() & F.col("emp_num").isNotNull()
                   & F.col("lane").isNotNull() & F.col("amt").isNotNull()
                   & F.col("disc_amt").isNotNull() & F.col("t_stmp").isNotNull()))


def sales_lines(log: DataFrame, stores: DataFrame) -> DataFrame:
    """Ungrouped well-formed item lines (fields as written) with their store and transaction id."""
    items = typed_items(log)
    joined = items.join(stores.select("store_id", "store_num"), items["store"] == F.col("store_num"))
    return joined.select(
        "log_file", "line_no",
        ids.transaction_id(pos.day_of(F.col("t_stmp_text")), F.col("store_id"), F.col("lane"),
                           F.col("seq_num")).alias("trans_id"),
        "store_id", "item_seq", "product_cd", "amt", "disc_amt", "add_flg", "emp_num", "lane", "t_stmp")


def run_pos_sales_lines(spark: SparkSession, tables: str) -> DataFrame:
    return sales_lines(read_table(spark, tables, "pos_log"), read_table(spark, tables, "stores"))


def store_payments(log: DataFrame, stores: DataFrame) -> DataFrame:
    """Billing (BB) records of the log with their store's id and city."""
    f = F.col("f")
    p = pos.positions("BB")
    lines = pos.with_fields(pos.distinct_lines(log), trim=False)
    bills = (lines.where((F.col("code") == "BB") & (F.col("n_fields") >= len(pos.BILLING_FIELDS)))
             .select("log_file", "line_no",
                     pos.as_int(pos.field(f, p["seq_num"])).alias("seq_num"),
                     pos.field(f, p["tender"]).alias("tender"),
                     pos.field(f, p["field_a"]).alias("field_a"),
                     pos.field(f, p["field_b"]).alias("field_b"),
                     pos.field(f, p["store"]).alias("store"),
                     pos.as_int(pos.field(f, p["emp_num"])).alias("emp_num"),
                     pos.as_int(pos.field(f, p["lane"])).alias("lane"),
                     pos.field(f, p["t_stmp"]).alias("t_stmp"))
             .where(F.col("seq_num").isNotNull() & F.col("emp_num").isNotNull() & F.col("lane").isNotNull()))
    joined = bills.join(stores.select("store_id", "store_num", "city"), bills["store"] == F.col("store_num"))
    return joined.select("log_file", "line_no", "seq_num", "tender", "field_a", "field_b", "store_id",
                         "city", "emp_num", "lane", "t_stmp")


def run_pos_store_payments(spark: SparkSession, tables: str) -> DataFrame:
    return store_payments(read_table(spark, tables, "pos_log"), read_table(spark, tables, "stores"))


def routed_items(log: DataFrame) -> DataFrame:
    """Well-formed item lines after trimming, one per (log_file, line_no)."""
    return pos.parse_items(pos.distinct_lines(log), trim=True)


def transaction_ids(log: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per register sale with its 19-digit id and its number of item lines."""
    items = routed_items(log).withColumn("tx_date", F.date_format("t_stmp", "yyyy-MM-dd"))
    joined = items.join(stores.select("store_id", "store_num"), items["store"] == F.col("store_num"))
    sales = joined.groupBy("tx_date", "store_id", "lane", "seq_num").agg(F.count(F.lit(1)).alias("items"))
    return sales.select(
        ids.transaction_id(F.col("tx_date"), F.col("store_id"), F.col("lane"), F.col("seq_num")).alias("trans_id"),
        "tx_date", F.col("store_id").cast("bigint"), "lane", "seq_num", F.col("items").cast("bigint"))


def run_pos_transaction_ids(spark: SparkSession, tables: str) -> DataFrame:
    return transaction_ids(read_table(spark, tables, "pos_log"), read_table(spark, tables, "stores"))


def register_ids(log: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per (store, lane) seen on well-formed routed lines, with its 7-character register id."""
    routed = route_records(log)
    joined = routed.join(stores.select("store_id", "store_num"), routed["store"] == F.col("store_num"))
    registers = joined.groupBy("store_id", "lane").agg(F.count(F.lit(1)).alias("lines"))
    return registers.select(ids.register_id(F.col("store_id"), F.col("lane")).alias("register_id"),
                            F.col("store_id").cast("bigint"), "lane", F.col("lines").cast("bigint"))


def run_pos_register_ids(spark: SparkSession, tables: str) -> DataFrame:
    return register_ids(read_table(spark, tables, "pos_log"), read_table(spark, tables, "stores"))


# ---------------------------------------------------------------------------
# Sales reports
# ---------------------------------------------------------------------------

def employee_sales_totals(log: DataFrame, employees: DataFrame) -> DataFrame:
    """Item count and sales amount per employee id (voids included), with name and store."""
    per_number = (routed_items(log).groupBy("emp_num")
                  .agg(F.count(F.lit(1)).alias("items"), F.sum("amt").alias("amount")))
    joined = per_number.join(employees, per_number["emp_num"] == employees["employee_num"])
    return joined.select(F.col("employee_id").cast("bigint"), "employee_name", "store_num",
                         F.col("items").cast("bigint"), "amount")


def run_employee_sales_totals(spark: SparkSession, tables: str) -> DataFrame:
    return employee_sales_totals(read_table(spark, tables, "pos_log"), read_table(spark, tables, "employees"))


def assign_product_ids(log: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tags every item line with a product id, numbering unseen codes after the largest id.

    Returns ``(tagged_items, new_products)``; the new products carry the day the code was
    first sold as ``add_dt``.
    """
    from ..operators.numbering import consecutive_ids

    items = routed_items(log).select("log_file", "line_no", "product_cd", "t_stmp").checkpoint(eager=True)
    known = products.groupBy("product_code").agg(F.min("product_id").alias("product_id"))
    unknown = (items.join(known, items["product_cd"] == known["product_code"], "left_anti")
               .groupBy("product_cd").agg(F.min(F.to_date("t_stmp")).alias("first_day")))
    max_id = products.agg(F.max("product_id").alias("m")).first()["m"] or 0
    numbered = consecutive_ids(unknown, ["product_cd"], start=max_id + 1, id_col="new_id")
    new_products = numbered.select(F.col("new_id").alias("product_id"), F.col("product_cd").alias("product_code"),
                                   F.date_format("first_day", "yyyy-MM-dd").alias("add_dt"),
                                   F.lit(None).cast("string").alias("remove_dt"))
    all_codes = known.select("product_code", "product_id", F.lit(False).alias("is_new")).unionByName(
        new_products.select("product_code", "product_id", F.lit(True).alias("is_new")))
    tagged = items.join(all_codes, items["product_cd"] == all_codes["product_code"])
    return (tagged.select("log_file", "line_no", "product_cd", F.col("product_id").cast("bigint"), "is_new"),
            new_products)


def run_assign_product_ids(spark: SparkSession, tables: str) -> DataFrame:
    products = read_table(spark, tables, "products")
    tagged, new_products = assign_product_ids(read_table(spark, tables, "pos_log"), products)
    target = fresh_table_name(spark, "products")
    products.write.format("parquet").saveAsTable(target)
    new_products.select(*products.columns).write.mode("append").format("parquet").saveAsTable(target)
    return tagged


def generate_transactions(products: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """``n`` synthetic sales: a product drawn from ``products``, qty 1-10 and amount 1-100 per tx_id.

    Every value is a hash of (seed, tx_id, column), so the same parameters give the same rows;
    products are numbered once and joined by their number, so nothing is collected.
    """
    from ..operators.numbering import consecutive_ids

    spark = products.sparkSession
    numbered = consecutive_ids(products.select("product_code"), ["product_code"], id_col="pick")
    count = numbered.count()
    if count == 0:
        return spark.createDataFrame([], "tx_id bigint, product_code string, qty int, amount int")
    draws = spark.range(1, n + 1).withColumnRenamed("id", "tx_id")

    def draw(salt: str, mod: int):
        return F.pmod(F.xxhash64(F.lit(seed), F.col("tx_id"), F.lit(salt)), F.lit(mod))

    draws = draws.select("tx_id", draw("product", count).alias("pick"),
                         (draw("qty", 10) + 1).cast("int").alias("qty"),
                         (draw("amount", 100) + 1).cast("int").alias("amount"))
    return draws.join(numbered, "pick").select("tx_id", "product_code", "qty", "amount")


def run_generate_transactions(spark: SparkSession, tables: str, per_product: int = 100, seed: int = 0) -> DataFrame:
    """Generates ``per_product`` sales per listed product, so the table grows with the catalogue."""
    products = read_table(spark, tables, "products")
    return generate_transactions(products, per_product * products.count(), seed)


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the tables (used by the tests)
# ---------------------------------------------------------------------------

SALES_FACT_SQL = """
WITH lines AS (
  SELECT string_split(line, ',') AS f FROM (
    SELECT DISTINCT ON (log_file, line_no) line FROM pos_log ORDER BY log_file, line_no, received_at, line)
), items AS (
  SELECT TRY_CAST(f[1] AS INTEGER) AS seq_num, f[4] AS product_cd, TRY_CAST(f[5] AS DOUBLE) AS amt,
         f[8] AS store, TRY_CAST(f[9] AS INTEGER) AS emp_num, TRY_CAST(f[10] AS INTEGER) AS lane,
         substr(f[11], 1, 10) AS tx_date
  FROM lines WHERE len(f) = 11 AND f[2] = 'TT'
), links AS (
  SELECT f[2] AS code, TRY_CAST(f[1] AS INTEGER) AS seq_num, f[3] AS value, f[4] AS store,
         TRY_CAST(f[6] AS INTEGER) AS lane, substr(f[7], 1, 10) AS link_date
  FROM lines WHERE len(f) = 11 AND f[2] IN ('LL', 'PP') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL
)
SELECT CAST(strftime(TRY_STRPTIME(i.tx_date, '%Y-%m-%d'), '%Y%m%d') AS BIGINT) * 100000000000
         + s.store_id * 1000000 + i.lane * 10000 + i.seq_num AS trans_id,
       s.store_id, p.product_id, lm.loyalty_member_num AS loyalty_member_id, pr.promo_code_id,
       e.employee_id AS emp_id, sum(i.amt) AS amount, count(*) AS qty, i.tx_date
FROM items i
JOIN stores s ON i.store = s.store_num
JOIN products p ON i.product_cd = p.product_code
JOIN employees e ON i.emp_num = e.employee_num
LEFT JOIN links ll ON ll.code = 'LL' AND ll.store = i.store AND ll.lane = i.lane
                   AND ll.seq_num = i.seq_num AND ll.link_date = i.tx_date
LEFT JOIN loyalty_members lm ON ll.value = lm.card_no
LEFT JOIN links pp ON pp.code = 'PP' AND pp.store = i.store AND pp.lane = i.lane
                   AND pp.seq_num = i.seq_num AND pp.link_date = i.tx_date
LEFT JOIN promotions pr ON pp.value = pr.promo_code
WHERE i.seq_num IS NOT NULL AND i.emp_num IS NOT NULL AND i.lane IS NOT NULL AND i.amt IS NOT NULL
GROUP BY ALL
"""

_TRIMMED_RECORDS_SQL = """
WITH lines AS (
  SELECT log_file, line_no, line, list_transform(string_split(line, ','), lambda x: trim(x)) AS f
  FROM (SELECT DISTINCT ON (log_file, line_no) log_file, line_no, line FROM pos_log
        ORDER BY log_file, line_no, received_at, line)
), typed AS (
  SELECT *, f[2] AS code, len(f) AS n,
    CASE f[2] WHEN 'TT' THEN f[8] WHEN 'BB' THEN f[6] ELSE f[4] END AS store,
    TRY_CAST(f[1] AS INTEGER) AS seq_num,
    TRY_CAST(CASE f[2] WHEN 'TT' THEN f[9] WHEN 'BB' THEN f[7] ELSE f[5] END AS INTEGER) AS emp_num,
    TRY_CAST(CASE f[2] WHEN 'TT' THEN f[10] WHEN 'BB' THEN f[8] ELSE f[6] END AS INTEGER) AS lane,
    CASE f[2] WHEN 'TT' THEN f[11] WHEN 'BB' THEN f[9] ELSE f[7] END AS t_text
  FROM lines
), checked AS (
  SELECT *, coalesce(TRY_STRPTIME(t_text, '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(t_text, '%Y-%m-%d %H:%M')) AS t_stmp,
    CASE WHEN code = 'TT' THEN TRY_CAST(f[3] AS INTEGER) IS NOT NULL AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL
                          AND TRY_CAST(f[5] AS DOUBLE) IS NOT NULL AND TRY_CAST(f[6] AS DOUBLE) IS NOT NULL
         WHEN code IN ('CC', 'PS', 'PO') THEN TRY_CAST(f[3] AS INTEGER) IS NOT NULL
         ELSE TRUE END AS extra_ok
  FROM typed
)
SELECT *, (seq_num IS NOT NULL AND emp_num IS NOT NULL AND lane IS NOT NULL AND t_stmp IS NOT NULL
           AND extra_ok) AS typed_ok
FROM checked
"""

LOG_REJECTS_SQL = f"""
WITH r AS ({_TRIMMED_RECORDS_SQL})
SELECT log_file, line_no, line,
  CASE WHEN trim(line) = '' THEN 'empty'
       WHEN code IS NULL OR code NOT IN ('TT', 'LL', 'PP', 'BB', 'CC', 'PS', 'PO') THEN 'unknown_code'
       WHEN n <> 11 THEN 'field_count'
       ELSE 'bad_value' END AS reason
FROM r
WHERE NOT (coalesce(code IN ('TT', 'LL', 'PP', 'BB', 'CC', 'PS', 'PO'), FALSE) AND n = 11 AND typed_ok)
"""

TRANSACTION_IDS_SQL = f"""
WITH r AS ({_TRIMMED_RECORDS_SQL}),
items AS (SELECT * FROM r WHERE code = 'TT' AND n = 11 AND typed_ok)
SELECT CAST(strftime(i.t_stmp, '%Y%m%d') AS BIGINT) * 100000000000 + s.store_id * 1000000
         + i.lane * 10000 + i.seq_num AS trans_id,
       strftime(i.t_stmp, '%Y-%m-%d') AS tx_date, s.store_id, i.lane, i.seq_num, count(*) AS items
FROM items i JOIN stores s ON i.store = s.store_num
GROUP BY ALL
"""

EMPLOYEE_SALES_TOTALS_SQL = f"""
WITH r AS ({_TRIMMED_RECORDS_SQL}),
items AS (SELECT emp_num, TRY_CAST(f[5] AS DOUBLE) AS amt FROM r WHERE code = 'TT' AND n = 11 AND typed_ok)
SELECT e.employee_id, e.employee_name, e.store_num, count(*) AS items, sum(i.amt) AS amount
FROM items i JOIN employees e ON i.emp_num = e.employee_num
GROUP BY ALL
"""

_UNTRIMMED_LINES_SQL = """
SELECT log_file, line_no, string_split(line, ',') AS f
FROM (SELECT DISTINCT ON (log_file, line_no) log_file, line_no, line FROM pos_log
      ORDER BY log_file, line_no, received_at, line)
"""

ROUTE_RECORDS_SQL = f"""
WITH r AS ({_TRIMMED_RECORDS_SQL})
SELECT log_file, line_no, code AS trans_code, seq_num, store, emp_num, lane, t_stmp,
  CASE WHEN code = 'TT' THEN TRY_CAST(f[3] AS INTEGER) END AS item_seq,
  CASE WHEN code = 'TT' THEN f[4] END AS product_cd,
  CASE WHEN code = 'TT' THEN TRY_CAST(f[5] AS DOUBLE) END AS amt,
  CASE WHEN code = 'TT' THEN TRY_CAST(f[6] AS DOUBLE) END AS disc_amt,
  CASE WHEN code = 'TT' THEN TRY_CAST(f[7] AS INTEGER) END AS add_flg,
  CASE WHEN code = 'LL' THEN f[3] END AS loyalty_cd,
  CASE WHEN code = 'PP' THEN f[3] END AS promo_cd,
  CASE WHEN code = 'BB' THEN f[3] END AS tender,
  CASE WHEN code = 'BB' THEN f[4] END AS field_a,
  CASE WHEN code = 'BB' THEN f[5] END AS field_b
FROM r WHERE code IN ('TT', 'LL', 'PP', 'BB') AND n = 11 AND typed_ok
"""

ROUTED_ITEMS_SQL = f"""
SELECT log_file, line_no, seq_num, item_seq, product_cd, amt, disc_amt, add_flg, store, emp_num, lane, t_stmp
FROM ({ROUTE_RECORDS_SQL}) WHERE trans_code = 'TT'
"""

SALES_LINES_SQL = f"""
WITH lines AS ({_UNTRIMMED_LINES_SQL}), items AS (
  SELECT log_file, line_no, TRY_CAST(f[1] AS INTEGER) AS seq_num, TRY_CAST(f[3] AS INTEGER) AS item_seq,
         f[4] AS product_cd, TRY_CAST(f[5] AS DOUBLE) AS amt, TRY_CAST(f[6] AS DOUBLE) AS disc_amt,
         TRY_CAST(f[7] AS INTEGER) AS add_flg, f[8] AS store, TRY_CAST(f[9] AS INTEGER) AS emp_num,
         TRY_CAST(f[10] AS INTEGER) AS lane, f[11] AS t_text,
         coalesce(TRY_STRPTIME(f[11], '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(f[11], '%Y-%m-%d %H:%M')) AS t_stmp
  FROM lines WHERE len(f) = 11 AND f[2] = 'TT')
SELECT i.log_file, i.line_no,
       CAST(strftime(TRY_STRPTIME(substr(i.t_text, 1, 10), '%Y-%m-%d'), '%Y%m%d') AS BIGINT) * 100000000000
         + s.store_id * 1000000 + i.lane * 10000 + i.seq_num AS trans_id,
       s.store_id, i.item_seq, i.product_cd, i.amt, i.disc_amt, i.add_flg, i.emp_num, i.lane, i.t_stmp
FROM items i JOIN stores s ON i.store = s.store_num
WHERE i.seq_num IS NOT NULL AND i.item_seq IS NOT NULL AND i.add_flg IS NOT NULL AND i.emp_num IS NOT NULL
  AND i.lane IS NOT NULL AND i.amt IS NOT NULL AND i.disc_amt IS NOT NULL AND i.t_stmp IS NOT NULL
"""

STORE_PAYMENTS_SQL = f"""
WITH lines AS ({_UNTRIMMED_LINES_SQL})
SELECT l.log_file, l.line_no, TRY_CAST(f[1] AS INTEGER) AS seq_num, f[3] AS tender, f[4] AS field_a,
       f[5] AS field_b, s.store_id, s.city, TRY_CAST(f[7] AS INTEGER) AS emp_num,
       TRY_CAST(f[8] AS INTEGER) AS lane, f[9] AS t_stmp
FROM lines l JOIN stores s ON l.f[6] = s.store_num
WHERE f[2] = 'BB' AND len(f) >= 9 AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL
"""

REGISTER_IDS_SQL = f"""
WITH r AS ({ROUTE_RECORDS_SQL})
SELECT lpad(CAST(s.store_id AS VARCHAR), 5, '0') || lpad(CAST(r.lane AS VARCHAR), 2, '0') AS register_id,
       s.store_id, r.lane, count(*) AS lines
FROM r JOIN stores s ON r.store = s.store_num GROUP BY s.store_id, r.lane
"""

LAST_WEEK_PRODUCT_SALES_SQL = f"""
WITH r AS ({ROUTE_RECORDS_SQL})
SELECT p.product_id, count(*) AS items, sum(r.amt) AS amount
FROM r JOIN products p ON r.product_cd = p.product_code
WHERE r.trans_code = 'TT' AND CAST(r.t_stmp AS DATE) BETWEEN DATE '2025-12-25' AND DATE '2025-12-31'
GROUP BY p.product_id
"""

SALES_FACT_VALID_PROMOS_SQL = f"""
WITH lines AS (
  SELECT list_transform(f, lambda x: trim(x)) AS f FROM ({_UNTRIMMED_LINES_SQL})
), items AS (
  SELECT TRY_CAST(f[1] AS INTEGER) AS seq_num, f[4] AS product_cd, TRY_CAST(f[5] AS DECIMAL(18,2)) AS amt,
         f[8] AS store, TRY_CAST(f[9] AS INTEGER) AS emp_num, TRY_CAST(f[10] AS INTEGER) AS lane,
         substr(f[11], 1, 10) AS tx_date
  FROM lines WHERE len(f) = 11 AND f[2] = 'TT' AND f[2] IN (SELECT trim(trans_code) FROM trans_codes)
), links AS (
  SELECT f[2] AS code, TRY_CAST(f[1] AS INTEGER) AS seq_num, f[3] AS value, f[4] AS store,
         TRY_CAST(f[6] AS INTEGER) AS lane, substr(f[7], 1, 10) AS link_date
  FROM lines WHERE len(f) = 11 AND f[2] IN ('LL', 'PP') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL
)
SELECT CAST(strftime(TRY_STRPTIME(i.tx_date, '%Y-%m-%d'), '%Y%m%d') AS BIGINT) * 100000000000
         + s.store_id * 1000000 + i.lane * 10000 + i.seq_num AS trans_id,
       s.store_id, p.product_id, lm.loyalty_member_num AS loyalty_member_id, pr.promo_code_id,
       e.employee_id AS emp_id, CAST(sum(i.amt) AS DECIMAL(18,2)) AS amount, count(*) AS qty, i.tx_date
FROM items i
JOIN stores s ON i.store = s.store_num
JOIN products p ON i.product_cd = p.product_code
JOIN employees e ON i.emp_num = e.employee_num
LEFT JOIN links ll ON ll.code = 'LL' AND ll.store = i.store AND ll.lane = i.lane
                   AND ll.seq_num = i.seq_num AND ll.link_date = i.tx_date
LEFT JOIN loyalty_members lm ON ll.value = lm.card_no
LEFT JOIN links pp ON pp.code = 'PP' AND pp.store = i.store AND pp.lane = i.lane
                   AND pp.seq_num = i.seq_num AND pp.link_date = i.tx_date
LEFT JOIN promotions pr ON pp.value = pr.promo_code AND pp.link_date <= pr.promo_end_date
WHERE i.seq_num IS NOT NULL AND i.emp_num IS NOT NULL AND i.lane IS NOT NULL AND i.amt IS NOT NULL
GROUP BY ALL
"""


def till_day_report(log: DataFrame) -> DataFrame:
    """Per day, store and lane: what was sold, voided and paid, and how far the till is over or short.

    Amounts are rounded half up to cents before they are summed; text that is no number counts as 0.
    """
    cents = lambda c: F.coalesce(F.round(F.col(c).cast("string").try_cast("decimal(38,10)"), 2), F.lit(0))
    total = lambda where, amount: F.coalesce(F.sum(F.when(where, amount)), F.lit(0)).cast("decimal(18,2)")
    item, sold = F.col("trans_code") == "TT", F.col("add_flg") != -1
    return (route_records(log).where("trans_code IN ('TT', 'BB')")
            .groupBy(F.date_format("t_stmp", "yyyy-MM-dd").alias("tx_date"), "store", "lane")
            .agg(F.count_distinct(F.when(item, F.col("seq_num"))).alias("sales"), F.count_if(item & sold).alias("items"),
                 total(item & sold, cents("amt")).alias("gross"), total(item & ~sold, cents("amt")).alias("voided"),
                 total(F.col("tender") == "CASH", cents("field_a") - cents("field_b")).alias("cash"),
                 total(F.col("tender") == "CARD", cents("field_b")).alias("card"))
            .withColumn("over_short", (F.col("cash") + F.col("card") - F.col("gross")).cast("decimal(18,2)")))


def run_till_day_report(spark: SparkSession, tables: str) -> DataFrame:
    return till_day_report(read_table(spark, tables, "pos_log"))
