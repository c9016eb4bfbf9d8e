"""Column expressions for the point-of-sale register log.

Every register line is comma-separated text whose second field, the record
code, selects the layout of the rest.  All layouts are padded to eleven
fields.  The functions here split a line once into an array column and read
typed fields by position; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_COUNT = 11

# Field layouts by record code, in file order (0-based positions).
ITEM_FIELDS = ["seq_num", "trans_code", "item_seq", "product_cd", "amt", "disc_amt",
               "add_flg", "store", "emp_num", "lane", "t_stmp"]
LOYALTY_FIELDS = ["seq_num", "trans_code", "loyalty_cd", "store", "emp_num", "lane", "t_stmp"]
PROMO_FIELDS = ["seq_num", "trans_code", "promo_cd", "store", "emp_num", "lane", "t_stmp"]
BILLING_FIELDS = ["seq_num", "trans_code", "tender", "field_a", "field_b", "store", "emp_num",
                  "lane", "t_stmp"]
EVENT_FIELDS = ["seq_num", "trans_code", "state", "store", "emp_num", "lane", "t_stmp"]

# The seven record codes of the log: item, promotion, loyalty, billing,
# cash drawer, register start-up and shut-down.
ROUTED_CODES = ["TT", "LL", "PP", "BB"]
EVENT_CODES = ["CC", "PS", "PO"]
ALL_CODES = ROUTED_CODES + EVENT_CODES

LAYOUTS = {
    "TT": ITEM_FIELDS,
    "LL": LOYALTY_FIELDS,
    "PP": PROMO_FIELDS,
    "BB": BILLING_FIELDS,
    "CC": EVENT_FIELDS,
    "PS": EVENT_FIELDS,
    "PO": EVENT_FIELDS,
}

# Register timestamps are written with or without seconds, depending on the till.
TIMESTAMP_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm"]


def split_fields(line: Column, trim: bool = False) -> Column:
    """The comma-separated fields of a line, trailing empty fields kept."""
    fields = F.split(line, ",", -1)
    if trim:
        fields = F.transform(fields, lambda f: F.trim(f))
    return fields


def field(fields: Column, position: int) -> Column:
    """Field at a 0-based position, NULL when the line is shorter."""
    return F.get(fields, position)


def as_int(text: Column) -> Column:
    """Integer value of a text field; NULL when it is not an integer."""
    return text.try_cast("int")


def as_double(text: Column) -> Column:
    """Numeric value of a text field; NULL for text such as ``N/A``."""
    return text.try_cast("double")


def as_timestamp(text: Column) -> Column:
    """A register timestamp, with or without seconds; NULL when it does not parse.

    The two patterns only match text of 19 and 16 characters, so the length picks the
    pattern: a failed parse is costly, and this way a line is parsed at most once.
    """
    with_seconds, without_seconds = TIMESTAMP_FORMATS
    return (F.when(F.length(text) == 19, F.try_to_timestamp(text, F.lit(with_seconds)))
            .when(F.length(text) == 16, F.try_to_timestamp(text, F.lit(without_seconds))))


def day_of(t_stmp_text: Column) -> Column:
    """The calendar day of a register line: the first ten characters of its timestamp."""
    return F.substring(t_stmp_text, 1, 10)


def positions(code: str) -> dict[str, int]:
    return {name: i for i, name in enumerate(LAYOUTS[code])}


def layout_field(fields: Column, code: str, name: str) -> Column:
    return field(fields, positions(code)[name])


def by_code(code_col: Column, fields: Column, name: str) -> Column:
    """Field ``name`` read at the position the line's own record code gives it."""
    branches = None
    for code in ALL_CODES:
        layout = positions(code)
        if name not in layout:
            continue
        value = field(fields, layout[name])
        branches = F.when(code_col == code, value) if branches is None else branches.when(code_col == code, value)
    return branches if branches is not None else F.lit(None)


def with_fields(log: DataFrame, trim: bool) -> DataFrame:
    """Adds ``f`` (the split fields), ``n_fields`` and ``code`` (field 2) to a log frame."""
    return (log
            .withColumn("f", split_fields(F.col("line"), trim))
            .withColumn("n_fields", F.size("f"))
            .withColumn("code", field(F.col("f"), 1)))


def item_columns(fields: Column) -> list[Column]:
    """Typed columns of an item (TT) line."""
    p = positions("TT")
    return [
        as_int(field(fields, p["seq_num"])).alias("seq_num"),
        as_int(field(fields, p["item_seq"])).alias("item_seq"),
        field(fields, p["product_cd"]).alias("product_cd"),
        as_double(field(fields, p["amt"])).alias("amt"),
        as_double(field(fields, p["disc_amt"])).alias("disc_amt"),
        as_int(field(fields, p["add_flg"])).alias("add_flg"),
        field(fields, p["store"]).alias("store"),
        as_int(field(fields, p["emp_num"])).alias("emp_num"),
        as_int(field(fields, p["lane"])).alias("lane"),
        field(fields, p["t_stmp"]).alias("t_stmp_text"),
    ]


def distinct_lines(log: DataFrame) -> DataFrame:
    """One row per (log_file, line_no): the earliest delivered copy, ties broken by the smaller text.

    Re-delivered files repeat their lines with a later ``received_at``; when a repeated
    position carries different text, the first delivery is the one that counts.  Copies
    are rare, so combining them map-side saves little; the log is hash-partitioned by
    position first and the choice is made after the shuffle, in parallel, by one aggregate
    that needs no further exchange.
    """
    first = F.min(F.struct(F.col("received_at"), F.col("line"))).alias("_first")
    return (log.repartition("log_file", "line_no").groupBy("log_file", "line_no").agg(first)
            .select("log_file", "line_no", F.col("_first.line").alias("line"),
                    F.col("_first.received_at").alias("received_at")))


def parse_records(log: DataFrame, trim: bool = True) -> DataFrame:
    """Every log row with its record code, typed fields, a well-formed flag and a reject reason.

    Columns kept from the log: ``log_file, line_no, line`` (and ``received_at`` when present).
    ``routed`` is true for well-formed TT, LL, PP and BB lines; ``reason`` is NULL for every
    well-formed line (routed or a register event) and otherwise the first failing check:
    ``empty``, ``unknown_code``, ``field_count`` or ``bad_value``.
    """
    keep = [c for c in ("log_file", "line_no", "line", "received_at") if c in log.columns]
    f = F.col("f")
    code = F.col("code")
    parsed = with_fields(log.select(*keep), trim).select(
        *keep, "f", "n_fields", "code",
        as_int(field(f, 0)).alias("seq_num"),
        by_code(code, f, "store").alias("store"),
        as_int(by_code(code, f, "emp_num")).alias("emp_num"),
        as_int(by_code(code, f, "lane")).alias("lane"),
        by_code(code, f, "t_stmp").alias("t_stmp_text"),
        F.when(code == "TT", as_int(layout_field(f, "TT", "item_seq"))).alias("item_seq"),
        F.when(code == "TT", layout_field(f, "TT", "product_cd")).alias("product_cd"),
        F.when(code == "TT", as_double(layout_field(f, "TT", "amt"))).alias("amt"),
        F.when(code == "TT", as_double(layout_field(f, "TT", "disc_amt"))).alias("disc_amt"),
        F.when(code == "TT", as_int(layout_field(f, "TT", "add_flg"))).alias("add_flg"),
        F.when(code == "LL", layout_field(f, "LL", "loyalty_cd")).alias("loyalty_cd"),
        F.when(code == "PP", layout_field(f, "PP", "promo_cd")).alias("promo_cd"),
        F.when(code == "BB", layout_field(f, "BB", "tender")).alias("tender"),
        F.when(code == "BB", layout_field(f, "BB", "field_a")).alias("field_a"),
        F.when(code == "BB", layout_field(f, "BB", "field_b")).alias("field_b"),
        F.when(code.isin(*EVENT_CODES), as_int(layout_field(f, "CC", "state"))).alias("state"),
        F.when(code.isin(*EVENT_CODES), layout_field(f, "CC", "state")).alias("state_text"),
    ).withColumn("t_stmp", as_timestamp(F.col("t_stmp_text")))

    common_ok = (F.col("seq_num").isNotNull() & F.col("emp_num").isNotNull()
                 & F.col("lane").isNotNull() & F.col("t_stmp").isNotNull())
    item_ok = (F.col("item_seq").isNotNull() & F.col("add_flg").isNotNull()
               & F.col("amt").isNotNull() & F.col("disc_amt").isNotNull())
    typed_ok = (F.when(code == "TT", common_ok & item_ok)
                .when(code.isin("LL", "PP", "BB"), common_ok)
                .when(code.isin(*EVENT_CODES), common_ok & F.col("state").isNotNull())
                .otherwise(F.lit(False)))
    well_formed = (F.col("n_fields") == FIELD_COUNT) & code.isin(*ALL_CODES) & typed_ok
    reason = (F.when(F.trim(F.col("line")) == "", F.lit("empty"))
              .when(code.isNull() | ~code.isin(*ALL_CODES), F.lit("unknown_code"))
              .when(F.col("n_fields") != FIELD_COUNT, F.lit("field_count"))
              .when(~typed_ok, F.lit("bad_value")))
    return (parsed
            .withColumn("well_formed", F.coalesce(well_formed, F.lit(False)))
            .withColumn("routed", F.col("well_formed") & code.isin(*ROUTED_CODES))
            .withColumn("reason", reason)
            .drop("f"))


def parse_items(log: DataFrame, trim: bool = True) -> DataFrame:
    """Well-formed item (TT) lines only, with the same checks as ``parse_records``.

    Cheaper than ``parse_records`` for jobs that need nothing but items: lines are cut to
    the TT code first and only the item layout is typed.
    """
    keep = [c for c in ("log_file", "line_no", "line", "received_at") if c in log.columns]
    lines = with_fields(log.select(*keep), trim)
    items = (lines.where((F.col("n_fields") == FIELD_COUNT) & (F.col("code") == "TT"))
             .select(*keep, *item_columns(F.col("f")))
             .withColumn("t_stmp", as_timestamp(F.col("t_stmp_text"))))
    valid = (F.col("seq_num").isNotNull() & F.col("item_seq").isNotNull() & F.col("add_flg").isNotNull()
             & F.col("amt").isNotNull() & F.col("disc_amt").isNotNull() & F.col("emp_num").isNotNull()
             & F.col("lane").isNotNull() & F.col("t_stmp").isNotNull())
    return items.where(valid).withColumn("trans_code", F.lit("TT"))


def filter_record_types(log: DataFrame, codes: list[str], trim: bool = False) -> DataFrame:
    """Log rows whose second field is one of ``codes`` (exact case; fields trimmed with ``trim``)."""
    code = field(split_fields(F.col("line")), 1)
    if trim:
        code = F.trim(code)
    return log.where(code.isin(*codes))
