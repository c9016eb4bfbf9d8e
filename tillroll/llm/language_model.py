"""Scoring texts by a subword lattice language model.

A word's probability is the sum over all ways to cut it into pieces of an existing vocabulary,
each weighted by its pieces' unigram scores; a text's is the product over its words and its end.
The vocabulary's own scores are the prior, and the pieces seen in the training documents update it.

Words are counted over all documents, and every different word is summed over its lattice
once.  Words that make up at least a millionth of all tokens, at most a million by construction,
are sent to every task; all others are looked up by a join, in which, being rare, none is a hot key.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import id_remainder, per_text, stored

VOCABULARY = "piece_bpe_32k.model"
#: Words with at least one token in so many are frequent; so there are at most as many.
FREQUENT = 1_000_000
#: Tokens that the vocabulary's own scores count for, next to the pieces seen.
PRIOR_TOKENS = 1000.0
#: Added to each word count of the plain unigram score.
SMOOTHING = 0.1

_FLUSH = 500_000
_AT_ONCE = 200_000
_LONG_WORD = 48
_BASE = np.uint64(1_000_003)
_SPACE = "▁"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class PieceScores:
    """Natural log probabilities of a vocabulary's pieces, and sums over a word's lattice."""

    def __init__(self, model: bytes, counts: dict[int, int]):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The vocabulary scores a piece by its negative rank; frequency falls with the rank.  Bytes and
        # control marks have no rank of their own and count as the rarest.
        last = min(pieces.get_score(i) for i in range(len(pieces)))
        ranked = [not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i)) for i in range(len(pieces))]
        prior = np.array([1 / (2 - (pieces.get_score(i) if ranked[i] else last)) for i in range(len(pieces))])
        seen = np.array([counts.get(i, 0) for i in range(len(pieces))], dtype=float)
        weight = seen + PRIOR_TOKENS * prior / prior.sum()
        logs = np.log(weight / weight.sum())
        self.end = float(logs[pieces.eos_id()])
        self.bytes = [float(logs[pieces.piece_to_id(f"<0x{b:02X}>")]) for b in range(256)]
        self.pieces = {pieces.id_to_piece(i): float(logs[i]) for i in range(len(pieces))
                       if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))}
        self.longest = max(map(len, self.pieces))
        codes = np.array([_code(p) for p in self.pieces], dtype=np.uint64)
        order = np.argsort(codes)
        self.codes, self.logs = codes[order], np.array(list(self.pieces.values()))[order]

    def spelled(self, char: str) -> float:
        """A character as single bytes, which every text can fall back on."""
        return sum(self.bytes[b] for b in char.encode("utf-8", "surrogatepass"))

    def word(self, word: str) -> float:
        """Forward recursion over one word: the log of the summed probability of all its segmentations."""
        text, ahead = _SPACE + word, [0.0]
        for end in range(1, len(text) + 1):
            ways = [ahead[end - 1] + self.spelled(text[end - 1])]
            for start in range(max(0, end - self.longest), end):
                if (score := self.pieces.get(text[start:end])) is not None:
                    ways.append(ahead[start] + score)
            top = max(ways)
            ahead.append(top + math.log(sum(math.exp(w - top) for w in ways)))
        return ahead[-1]

    def words(self, words: list[str]) -> np.ndarray:
        """``word`` for many words; those of one length are summed together."""
        out, lengths = np.empty(len(words)), np.array([len(w) for w in words], dtype=int)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            chosen = [words[i] for i in at]
            out[at] = self._same_length(chosen, int(length) + 1) if length < _LONG_WORD else [self.word(w) for w in chosen]
        return out

    def _same_length(self, words: list[str], n: int) -> np.ndarray:
        chars = np.array([[ord(c) for c in _SPACE + w] for w in words], dtype=np.uint64)
        letters, which = np.unique(chars, return_inverse=True)
        spelled = np.array([self.spelled(chr(int(c))) for c in letters])[which.reshape(chars.shape)]
        powers = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE)], dtype=np.uint64)
        prefix = np.zeros((n + 1, len(words)), dtype=np.uint64)
        for i in range(n):
            prefix[i + 1] = prefix[i] * _BASE + chars[:, i]
        ahead = np.zeros((n + 1, len(words)))
        for end in range(1, n + 1):
            ahead[end] = ahead[end - 1] + spelled[:, end - 1]
            for start in range(max(0, end - self.longest), end):
                code = prefix[end] - prefix[start] * powers[end - start]
                place = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
                known = np.flatnonzero(self.codes[place] == code)
                if len(known):
                    ahead[end, known] = np.logaddexp(ahead[end, known], ahead[start, known] + self.logs[place[known]])
        return ahead[n]


def _code(piece: str) -> int:
    """A piece's characters as digits of one number, modulo 2**64."""
    code = 0
    for char in piece:
        code = (code * int(_BASE) + ord(char)) % (1 << 64)
    return code


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, c, n``: tokens in rows with ``learn``, and in all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learnt, other = Counter(), Counter()
        for batch in batches:
            for text, learn in zip(batch.column(0), batch.column(1)):
                (learnt if learn.as_py() else other).update(_words(text.as_py()))
                if len(learnt) + len(other) > _FLUSH:
                    yield from rows(learnt, other)
                    learnt, other = Counter(), Counter()
        yield from rows(learnt, other)

    def rows(learnt: Counter, other: Counter) -> Iterator[pa.RecordBatch]:
        for counts, learn in ((learnt, 1), (other, 0)):
            n = pa.array(counts.values(), type=pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), type=pa.binary()), pa.array(np.asarray(n) * learn, type=pa.int64()), n],
                names=["word", "c", "n"])

    return (docs.select("text", "learn").mapInArrow(count, "word binary, c long, n long")
            .groupBy("word").agg(F.sum("c").alias("c"), F.sum("n").alias("n")))


def piece_counts(words: DataFrame, model: bytes) -> dict[int, int]:
    """How often the vocabulary's own segmentation uses each piece in the training words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        total = np.zeros(len(pieces), dtype=np.int64)
        for batch in batches:
            words = [w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()]
            ids = pieces.encode(words, num_threads=1)
            times = np.repeat(batch.column(1).to_numpy(), [len(x) for x in ids])
            np.add.at(total, np.array([i for x in ids for i in x], dtype=np.int64), times)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

    found = (words.where("c > 0").select("word", "c").mapInArrow(cut, "piece long, n long")
             .groupBy("piece").agg(F.sum("n").alias("n")))
    return {row.piece: row.n for row in found.collect()}


def lattice_scores(words: DataFrame, scores: PieceScores) -> DataFrame:
    """``words`` with ``lattice``, the log10 probability summed over each word's segmentations."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= _AT_ONCE:
                yield from scored(held)
                held = []
        yield from scored(held)

    def scored(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = [w.decode("utf-8", "surrogatepass") for b in held for w in b.column(0).to_pylist()]
        lattice, start = scores.words(words) / math.log(10), 0
        for batch in held:
            yield batch.append_column("lattice", pa.array(lattice[start:start + batch.num_rows]))
            start += batch.num_rows

    return words.select("word", "c", "n").mapInArrow(score, "word binary, c long, n long, lattice double")


def text_scores(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every document's ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Learns from the nine tenths of ``doc_id, text`` that are not held out.  ``score`` is the
    model's log10 probability of the text, ``base_score`` that of a smoothed unigram word model.  A text's
    end is a token of its own, so NULL and empty texts have one token.  Repeated rows are counted
    and scored one by one; a row without an id is scored but not learned from.
    """
    with open(vocabulary or default_vocabulary(), "rb") as file:
        model = file.read()
    rest = id_remainder("doc_id", 10)
    rows = docs.select("doc_id", "text", F.coalesce(rest == 0, F.lit(False)).alias("held_out"),
                       F.coalesce(rest != 0, F.lit(False)).alias("learn"))
    counted = stored(word_counts(rows), "word_counts")
    sums = counted.agg(F.sum("c"), F.sum("n"), F.count_if(F.col("c") > 0)).first()
    ends = rows.where("learn").count()
    tokens, distinct = (sums[0] or 0) + ends, sums[2] + (ends > 0)
    by_id = piece_counts(counted, model)
    eos = sentencepiece.SentencePieceProcessor(model_proto=model).eos_id()
    scores = PieceScores(model, {**by_id, eos: ends})
    words = stored(lattice_scores(counted, scores), "word_scores")

    unseen = tokens + SMOOTHING * (distinct + 1)
    plain = lambda c: math.log10((c + SMOOTHING) / unseen)
    frequent = words.where(F.col("n") >= max(1, (sums[1] or 0) / FREQUENT)).toPandas()
    places = {bytes(w): i for i, w in enumerate(frequent["word"])}
    table = np.zeros((3, len(frequent) + 1))  # the last column is for all other words
    table[:, :-1] = [frequent["c"] > 0, np.log10((frequent["c"] + SMOOTHING) / unseen), frequent["lattice"]]
    shared = docs.sparkSession.sparkContext.broadcast((places, table))

    def make():
        places, table = shared.value

        def score(text: str | None) -> tuple:
            words = _words(text)
            at = np.array([places.get(w, -1) for w in words], dtype=np.int64)
            known, base, lattice = table[:, at].sum(axis=1)
            return len(words), int(known), base, lattice, [words[i] for i in np.flatnonzero(at < 0)]

        return score

    fields = {"words": "long", "known": "long", "base": "double", "lattice": "double", "rare": "array<binary>"}
    scored = stored(rows.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"),
                                per_text(make, fields)(F.col("text")).alias("s")), "text_scores")
    rare = (scored.select("row", F.explode("s.rare").alias("word")).join(words, "word").groupBy("row")
            .agg(F.count_if(F.col("c") > 0).alias("known"), F.sum("lattice").alias("lattice"),
                 F.sum(F.log10((F.col("c") + SMOOTHING) / F.lit(unseen))).alias("base")))
    both = lambda name: F.col(f"s.{name}") + F.coalesce(F.col(name), F.lit(0))
    return (scored.join(rare, "row", "left")
            .select("doc_id", "held_out", (F.col("s.words") + 1).alias("n_tokens"),
                    (both("known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                    (both("base") + plain(ends)).alias("base_score"),
                    (both("lattice") + scores.end / math.log(10)).alias("score")))
