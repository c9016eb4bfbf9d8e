"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_path

#: Characters that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
#: A word is a run of anything else.  ``bytes.split()`` cuts UTF-8 text at the same places.
WORD = r"[^\x20\x09-\x0D]+"

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

_ARROW = {"long": pa.int64(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(),
          "array<long>": pa.list_(pa.int64()), "array<binary>": pa.list_(pa.binary()),
          "array<string>": pa.list_(pa.string()),
          "array<struct<start:long,length:long,period:long>>":
              pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))}


def plain_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and other non-ASCII characters as UTF-8, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read again.

    The rows are computed once, survive lost executors, and have a known size, so Spark
    broadcasts them in later joins only when they are small.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_text(make: Callable[[], Callable[[str | None], tuple]], fields: dict[str, str]) -> Callable[[Column], Column]:
    """A column function that computes a struct of ``fields`` (name to type) from each text.

    ``make`` runs once per task, so it can build automata, compressors or caches; the
    function it returns gets one text, or None, and returns one value per field.
    """
    kind = pa.struct([(name, _ARROW[t]) for name, t in fields.items()])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = make()
        for texts in batches:
            yield pa.array([measure(t.as_py()) for t in texts], type=kind)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, ", ".join(f"{name} {t}" for name, t in fields.items()))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows with a label: ``text`` and the columns of ``labels`` (``doc_id`` and ints).

    The ids with the smallest hashes are drawn, so the number of rows sent to all executors is bounded.
    Repeated labels of one id count once, by their maximum.
    """
    marks = [c for c in labels.columns if c != "doc_id"]
    drawn = (labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(*[F.max(c).alias(c) for c in marks])
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def id_remainder(doc_id: str, by: int) -> Column:
    """crc32 of the id's decimal text modulo ``by``; NULL for a NULL id."""
    return F.crc32(F.col(doc_id).cast("string")) % by
