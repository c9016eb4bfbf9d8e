"""Language identification by compression.

A text compresses best with a dictionary of its own language.  For each language, pieces of
labelled documents form a zstandard raw-content dictionary; a text is compressed with each,
in blocks so that a long text cannot learn from itself, and the smallest total wins.  Case,
digits and ASCII punctuation say little about the language and are levelled first.
"""

from __future__ import annotations


import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import id_remainder, per_text

#: A dictionary holds a piece of one document per hash bucket: at most 64 pieces of 500 characters.
SAMPLES = 64
SAMPLE_CHARS = 500
BLOCK_BYTES = 4096
#: Lazy search with matches from four bytes on, as words are short.  The tables fit a dictionary's size.
CODER = {"window_log": 17, "hash_log": 15, "chain_log": 15, "search_log": 3, "min_match": 4, "target_length": 16,
         "strategy": zstandard.STRATEGY_LAZY2, "write_content_size": False}
#: A prediction is rejected if the second-best dictionary needs less than this share of bytes more.
MIN_MARGIN = 0.005
UNKNOWN = "und"

_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def levelled(text: str) -> bytes:
    """Lower-cased words of letters, one blank apart, as UTF-8."""
    return b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split())


def language_samples(labelled: DataFrame, samples: int = SAMPLES, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A dictionary text per value of ``lang``, from rows with ``text`` and ``lang``.

    Every row takes part in the draw: per language and hash bucket the text with the smallest
    hash gives its first ``chars`` characters, so copies of one text cannot fill a dictionary.
    """
    rows = (labelled.where("text IS NOT NULL AND lang IS NOT NULL")
            .select("lang", "text", F.xxhash64("text").alias("draw")))
    drawn = rows.groupBy("lang", F.pmod("draw", F.lit(samples)).alias("bucket")).agg(F.min("draw").alias("draw"))
    texts = (rows.join(F.broadcast(drawn.select("lang", "draw")), ["lang", "draw"])
             .select("lang", "draw", F.substring("text", 1, chars).alias("piece")).distinct())
    pieces: dict[str, list[str]] = {}
    for row in sorted(texts.collect()):
        pieces.setdefault(row.lang, []).append(row.piece)
    return {lang: levelled("\n".join(found)) for lang, found in sorted(pieces.items())}


def language_of(text: Column, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """A struct ``lang_pred, score, margin, accepted`` for each text.

    ``score`` weighs the languages by the bytes their dictionaries save.  A NULL text, or one
    without letters, is ``und`` with score 0 and not accepted; so is every text if nothing was learned.
    """

    def make():
        coders, settings = {}, zstandard.ZstdCompressionParameters(**CODER)
        for lang, content in dictionaries.items():
            own = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(compression_params=settings)
            coders[lang] = zstandard.ZstdCompressor(dict_data=own, compression_params=settings).compress

        def predict(text: str | None) -> tuple[str, float, float, bool]:
            if not coders or text is None or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0, 0.0, False
            data = levelled(text)
            blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = sorted((sum(len(code(b)) for b in blocks), lang) for lang, code in coders.items())
            best = sizes[0][0]
            score = 1 / sum(2.0 ** max(-1000, best - size) for size, _ in sizes)
            margin = (sizes[1][0] - best) / best if len(sizes) > 1 else 1.0
            return sizes[0][1], score, margin, margin >= min_margin

        return predict

    return per_text(make, {"lang_pred": "string", "score": "double", "margin": "double", "accepted": "boolean"})(text)


def learned_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Dictionaries from the three quarters of ``docs`` that are not held out."""
    return language_samples(docs.where(id_remainder("doc_id", 4) != 2))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Every document's ``doc_id, held_out, lang_pred, score, margin, accepted``; needs ``doc_id, text, lang``.

    NULL and letterless texts are ``und``.  A row without an id is learned from and not held out, repeated
    rows get the same answer, other columns are ignored, and an empty table gives no rows.
    """
    guess = language_of(F.col("text"), learned_dictionaries(docs))
    return (docs.select("doc_id", F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                        guess.alias("guess"))
            .select("doc_id", "held_out", "guess.*"))


def keep_known(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, with their own columns, whatever their names.

    NULL and letterless texts go.
    """
    guess = language_of(F.col("text"), learned_dictionaries(docs))
    return docs.where(guess["accepted"])
