"""Document fingerprints from the terms that tell documents apart (I-Match).

Terms are kept if their inverse document frequency lies within a band: neither so common that all
documents have them nor so rare that one edit loses them.  A text's distinct terms are hashed,
sorted, and hashed again once for each of several random subsets of that lexicon; texts that agree
in a subset share its hash.  The likeness of two texts is the share of subsets in which they agree.

The lexicon is halved, at random, until a part holds few enough terms, and some of the parts are the
subsets.  A text uses the two sizes at which it has about one term in a part, so that short and long texts survive edits alike.  The lexicon is held as one bit per slot
of a hash table of fixed size, so what is sent to the workers does not grow with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kept terms are in at least one of a thousand documents, and at most in one of ten.
RAREST, COMMONEST = 0.001, 0.1
SUBSETS = 16
#: The lexicon has a million slots.  As a document has a few hundred distinct terms, tens of thousands
#: of terms are in the band, so about one term in twenty outside it is taken for one inside.
_SLOT_BITS = 20
#: Slots in a byte.  Without the eighth bit a byte is an ASCII character, whose number SQL can read.
_IN_BYTE = 7

_NO_TERM = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def term_hashes(text: Column) -> Column:
    """The hashes of a text's distinct words, in lower case; empty for NULL."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), _NO_TERM))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _slot(term: Column) -> Column:
    return F.shiftrightunsigned(term, 64 - _SLOT_BITS)


def lexicon(docs: DataFrame, text: str = "text", rarest: float = RAREST, commonest: float = COMMONEST) -> bytes:
    """A bit for each slot: 1 if it holds a term of the band, else 0."""
    total = docs.count()
    terms = (docs.select(F.explode(term_hashes(F.col(text))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n").between(rarest * total, commonest * total)))
    slot = _slot(F.col("term"))
    bit = F.call_function("shiftleft", F.lit(1), (slot % _IN_BYTE).cast("int"))
    held = terms.groupBy(F.floor(slot / _IN_BYTE).alias("place")).agg(F.bit_or(bit).alias("bits"))
    places = docs.sparkSession.range((1 << _SLOT_BITS) // _IN_BYTE + 1).withColumnRenamed("id", "place")
    digits = F.lpad(F.hex(F.coalesce("bits", F.lit(0))), 2, "0").alias("digits")
    filled = places.join(held, "place", "left").select(F.struct("place", digits).alias("row"))
    return bytes(filled.agg(F.unhex(F.array_join(F.array_sort(F.collect_list("row"))["digits"], ""))).first()[0])


def _in_lexicon(term: Column, known: Column) -> Column:
    slot = _slot(term)
    byte = F.substring(known, (F.floor(slot / _IN_BYTE) + 1).cast("int"), F.lit(1))
    return F.getbit(F.ascii(byte.cast("string")).cast("long"), (slot % _IN_BYTE).cast("int")) == 1


def _part(term: Column, level: Column) -> Column:
    """Which of the ``2**level`` parts of the lexicon a term belongs to."""
    return term.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), level) - 1)


def _subset_hashes(terms: Column, level: Column) -> Column:
    """A hash of the terms in each of the first parts; NULL where a text has none."""
    def one(subset: Column) -> Column:
        return F.nullif(F.hash(F.filter(terms, lambda t: _part(t, level) == subset)), F.hash(F.array().cast("array<bigint>")))

    return F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), one)


def with_prints(docs: DataFrame, known: bytes, **texts: str) -> DataFrame:
    """``docs`` with a fingerprint for each text column: ``with_prints(docs, lexicon(docs), prints="text")``.

    A fingerprint is a struct of ``level`` (how often the lexicon was halved), ``large`` and ``small``
    (hashes for the subsets of that size and the next).  A text without a term in the lexicon uses all
    its terms, and equal texts always have equal fingerprints; NULL counts as an empty text.
    """
    slots = F.lit(known)
    for name, text in texts.items():
        level = F.col(f"{name}.level")
        # One column after the other, so that no step is computed twice.
        docs = (docs.withColumn(name, term_hashes(F.col(text)))
                .withColumn(name, F.struct(F.col(name).alias("all"),
                                           F.filter(name, lambda t: _in_lexicon(t, slots)).alias("known")))
                .withColumn(name, F.array_sort(F.when(F.size(f"{name}.known") > 0, F.col(f"{name}.known"))
                                               .otherwise(F.col(f"{name}.all"))))
                .withColumn(name, F.struct(F.floor(F.log2(F.greatest(F.size(name), F.lit(1)))).cast("int").alias("level"),
                                           F.col(name).alias("terms")))
                .withColumn(name, F.struct(
                    level, F.filter(f"{name}.terms", lambda t: _part(t, level) < SUBSETS).alias("large"),
                    F.filter(f"{name}.terms", lambda t: _part(t, level + 1) < SUBSETS).alias("small")))
                .withColumn(name, F.struct(level, _subset_hashes(F.col(f"{name}.large"), level).alias("large"),
                                           _subset_hashes(F.col(f"{name}.small"), level + 1).alias("small"))))
    return docs


def likeness(a: str, b: str) -> Column:
    """The share of subsets in which two fingerprints agree, 0 to 1, at a size that both texts use.

    Subsets without a term of either text say nothing and are left out.
    """
    step = F.col(f"{b}.level") - F.col(f"{a}.level")
    pairs = F.arrays_zip(F.when(step == -1, F.col(f"{a}.large")).otherwise(F.col(f"{a}.small")).alias("x"),
                         F.when(step == 1, F.col(f"{b}.large")).otherwise(F.col(f"{b}.small")).alias("y"))
    told = F.size(F.filter(pairs, lambda p: p["x"].isNotNull() | p["y"].isNotNull()))
    equal = F.size(F.filter(pairs, lambda p: p["x"] == p["y"]))
    return (F.when(F.col(a).eqNullSafe(F.col(b)), 1.0).when((F.abs(step) > 1) | (told == 0), 0.0)
            .otherwise(equal / told))


def printed(name: str) -> Column:
    """A fingerprint as text: its level, then its hashes in hexadecimal digits."""
    hashes = F.transform(F.concat(f"{name}.large", f"{name}.small"), lambda h: F.lower(F.hex(h)))
    return F.concat_ws(":", F.col(f"{name}.level"), F.array_join(hashes, ",", "-"))


def edit_report(docs: DataFrame, known: bytes) -> DataFrame:
    """How alike each document's fingerprint is to that of its edited text and of another document.

    Needs ``doc_id, text, prints, edited, next_prints``, where the fingerprints come from the lexicon
    ``known``.  NULL texts count as empty, other columns are ignored, repeated rows stay rows of their
    own, and an empty table gives no rows.
    """
    made = with_prints(docs.select("doc_id", "text", "edited", "prints", "next_prints"), known, edited_prints="edited")
    return made.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
                       F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
                       printed("prints").alias("fingerprint"), printed("edited_prints").alias("edited_fingerprint"),
                       likeness("prints", "edited_prints").alias("near_edited"),
                       likeness("prints", "next_prints").alias("near_next"))
