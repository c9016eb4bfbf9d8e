"""Delimited text and JSON readers for files that arrive in awkward shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Marker for "no value" while reading CSV: it never occurs in real text, so an
# unquoted empty field (which the parser reports as this marker) reads as NULL
# and a quoted empty field ("") reads as empty text.
_ABSENT = "\u0000\u0001absent\u0001\u0000"
HEADED_CSV = {"header": "true", "quote": '"', "escape": '"', "nullValue": _ABSENT, "emptyValue": ""}

# A flat JSON object: braces around plain characters and complete string literals,
# so braces inside strings do not end the object.
FLAT_OBJECT = r'\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\}'

JSON_LAYOUTS = ("array", "trailing_comma", "packed")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in a column ``value``."""
    return spark.read.text(path)


def read_csv_header(spark: SparkSession, path: str, schema=None, sep: str = ",",
                    multiline: bool = False) -> DataFrame:
    """A headed CSV file with quoted fields and doubled quotes.

    Commas and quotes inside quoted fields survive, ``""`` reads as empty text and an
    unquoted empty field as NULL.  Without a schema the types are inferred.
    """
    reader = spark.read.options(**HEADED_CSV, sep=sep, multiLine=str(multiline).lower())
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def read_csv_with_rejects(spark: SparkSession, path: str, schema: str, multiline: bool = True) -> DataFrame:
    """Every record of a headless CSV file: its typed columns, or ``record`` and ``reason`` if it does not fit.

    ``reason`` is ``field_count`` or ``bad_value``, and ``record`` the text as in the file.  Store the
    result before reading parts of it: Spark checks only the columns that are asked for.
    """
    options = HEADED_CSV | {"header": "false", "columnNameOfCorruptRecord": "record", "mode": "PERMISSIVE"}
    names = StructType.fromDDL(schema).names
    rows = spark.read.options(**options, multiLine=str(multiline).lower(), lineSep="\n").schema(f"{schema}, record string").csv(path)
    # As text any value fits, so what still does not has the wrong number of fields.
    as_text = F.from_csv("record", ", ".join(f"`{n}` string" for n in names) + ", record string", options)
    reason = F.when(F.col("record").isNotNull(), F.when(as_text["record"].isNotNull(), "field_count").otherwise("bad_value"))
    return rows.select(*[F.when(F.col("record").isNull(), F.col(n)).alias(n) for n in names], "record", reason.alias("reason"))


def load_csv_with_rejects(spark: SparkSession, path: str, schema: str, table: str, errors: str) -> DataFrame:
    """Appends the good records of a CSV file to ``table`` and the others, with the reason, to ``errors``; returns both."""
    rows = read_csv_with_rejects(spark, path, schema).checkpoint()
    rows.where("record IS NULL").drop("record", "reason").write.mode("append").format("parquet").saveAsTable(table)
    rows.where("record IS NOT NULL").select("record", "reason").write.mode("append").format("parquet").saveAsTable(errors)
    return rows


def read_csv_drop_malformed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows that fit ``schema``; others, also those with too few or too many fields, are dropped.

    Fields are read as text and cast explicitly, so the result does not depend on
    which columns a query happens to read.
    """
    names = [f.name for f in schema.fields]
    raw = (spark.read.schema(", ".join(f"`{n}` string" for n in [*names, "_misfit"]))
           .option("columnNameOfCorruptRecord", "_misfit").csv(path).where("_misfit IS NULL"))
    typed = raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields],
                       *[F.col(f.name).alias(f"_raw_{f.name}") for f in schema.fields])
    fits = None
    for f in schema.fields:
        ok = F.col(f"_raw_{f.name}").isNull() | F.col(f.name).isNotNull()
        fits = ok if fits is None else fits & ok
    return typed.where(fits).select(*names)


def read_json_relaxed(spark: SparkSession, path: str, layout: str, schema) -> DataFrame:
    """Records from JSON files in one of three relaxed layouts.

    * ``array``: one JSON array spread over many lines, keys possibly unquoted.
    * ``trailing_comma``: one object per line, each followed by a comma.
    * ``packed``: several flat objects on one line.  Spark's JSON reader returns only
      the first object of a line, so the objects are cut out of each line first.
    """
    if layout == "array":
        return (spark.read.schema(schema).option("multiLine", "true")
                .option("allowUnquotedFieldNames", "true").json(path))
    if layout == "trailing_comma":
        lines = spark.read.text(path).select(F.regexp_replace(F.trim("value"), r",$", "").alias("value"))
        return lines.where(F.col("value") != "").select(F.from_json("value", schema).alias("r")).select("r.*")
    if layout == "packed":
        objects = spark.read.text(path).select(F.explode(F.regexp_extract_all("value", F.lit(FLAT_OBJECT), 0)).alias("o"))
        return objects.select(F.from_json("o", schema).alias("r")).select("r.*")
    raise ValueError(f"unknown JSON layout {layout!r}; expected one of {JSON_LAYOUTS}")


def read_json_lines(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """One JSON object per line; the schema is inferred when not given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.json(path)


def load_csv_table(spark: SparkSession, path: str, schema, table: str) -> DataFrame:
    """Creates ``table`` and loads the headed CSV files under ``path`` into it; returns the table."""
    rows = read_csv_header(spark, path, schema)
    rows.write.format("parquet").saveAsTable(table)
    return spark.table(table)
