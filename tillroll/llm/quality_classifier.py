"""Document quality by attention over passages.

Only whole documents are labelled, but often a few passages decide.  A text is cut into passages;
each is encoded, a gated attention layer learns from the document labels how much each counts, and
the weighted mean of the encodings is scored.  The encoder reads patterns of characters, not
words: which kinds of characters follow each other, and how far the passage compresses.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import id_remainder, labelled_sample, per_text, stored

#: Training uses at most so many labelled documents, fewer if their texts are longer than so many bytes
#: together.  Of each it uses all passages, as any one may decide the label.
TRAINING_DOCUMENTS = 5000
TRAINING_BYTES = 150_000_000
PASSAGE_BYTES = 1000
THRESHOLD = 0.3

#: Characters that are told apart; all others count as lower-case letters, capitals, digits, non-ASCII or rest.
_SINGLE = " \n\t.,;:!?'\"-()|#*$%&<>=/@_"
_KINDS = len(_SINGLE) + 5
_PAIRS = _KINDS * _KINDS
_KIND = np.array([_SINGLE.index(chr(b)) if chr(b) in _SINGLE else len(_SINGLE) + (
    0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b >= 128 else 4) for b in range(256)])


def encode_passages(text: str | None) -> np.ndarray:
    """One row per passage of the whole text, and one for a text without characters."""
    data = (text or "").encode("utf-8", "surrogatepass")
    n = max(1, -(-len(data) // PASSAGE_BYTES))
    kinds = _KIND[np.frombuffer(data, dtype=np.uint8)]
    pairs = kinds[:-1] * _KINDS + kinds[1:] + np.arange(max(0, len(data) - 1)) // PASSAGE_BYTES * _PAIRS
    counts = np.bincount(pairs, minlength=n * _PAIRS).reshape(n, _PAIRS)
    passages = [data[i:i + PASSAGE_BYTES] for i in range(0, n * PASSAGE_BYTES, PASSAGE_BYTES)]
    size = np.array([len(p) for p in passages])
    packed = np.array([len(zlib.compress(p, 1)) for p in passages])
    return np.column_stack([np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True))),
                            np.minimum(1.5, packed / (size + 20)), np.log1p(size) / 7]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class AttentionModel:
    """Gated attention over the passages of a document, trained by Adam on whole batches."""

    def __init__(self, features: int, width: int = 16, gates: int = 8, seed: int = 0):
        draw = np.random.default_rng(seed)
        shapes = {"encode": (features, width), "shift": (width,), "gate_tanh": (width, gates),
                  "gate_sigmoid": (width, gates), "attend": (gates,), "judge": (width,), "bias": (1,)}
        spread = {k: 0 if k in ("shift", "bias") else 1 / np.sqrt(s[0]) for k, s in shapes.items()}
        self.weights = {k: (spread[k] * draw.standard_normal(s)).astype(np.float32) for k, s in shapes.items()}

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """``starts`` has the first passage of each document."""
        w = self.weights
        hidden = np.tanh(passages @ w["encode"] + w["shift"])
        tanh, gate = np.tanh(hidden @ w["gate_tanh"]), _sigmoid(hidden @ w["gate_sigmoid"])
        counts = np.diff(np.r_[starts, len(passages)])
        level = (tanh * gate) @ w["attend"]
        raised = np.exp(level - np.repeat(np.maximum.reduceat(level, starts), counts))
        share = raised / np.repeat(np.add.reduceat(raised, starts), counts)
        document = np.add.reduceat(share[:, None] * hidden, starts)
        return {"hidden": hidden, "tanh": tanh, "gate": gate, "counts": counts, "share": share, "document": document,
                "score": _sigmoid(document @ w["judge"] + w["bias"][0])}

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(passages, starts)
        error = (f["score"] - labels) / np.float32(len(labels))
        to_document = np.repeat(error[:, None] * w["judge"], f["counts"], axis=0)
        to_share = np.sum(to_document * f["hidden"], axis=1)
        mean = np.repeat(np.add.reduceat(f["share"] * to_share, starts), f["counts"])
        to_level = f["share"] * (to_share - mean)
        to_tanh = to_level[:, None] * w["attend"] * f["gate"] * (1 - f["tanh"] ** 2)
        to_gate = to_level[:, None] * w["attend"] * f["tanh"] * f["gate"] * (1 - f["gate"])
        to_hidden = to_document * f["share"][:, None] + to_tanh @ w["gate_tanh"].T + to_gate @ w["gate_sigmoid"].T
        to_input = to_hidden * (1 - f["hidden"] ** 2)
        return {"encode": passages.T @ to_input, "shift": to_input.sum(axis=0), "gate_tanh": f["hidden"].T @ to_tanh,
                "gate_sigmoid": f["hidden"].T @ to_gate, "attend": (f["tanh"] * f["gate"]).T @ to_level,
                "judge": f["document"].T @ error, "bias": np.array([error.sum()])}

    def fit(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 120,
            rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            for k, g in self.gradients(passages, starts, labels).items():
                g = g + decay * self.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] = self.weights[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
        return self

    def score(self, text: str | None) -> float:
        return float(self.forward(encode_passages(text), np.array([0]))["score"][0])


def fitting(labelled: DataFrame, most: int = TRAINING_BYTES) -> DataFrame:
    """Whole documents drawn from ``labelled`` (``doc_id, text, quality``) that have at most ``most`` bytes together.

    They are taken in an order by hash until the bytes are used up; the first of each label is taken in any case.
    The labelled sample is bounded, so one task can sum up its lengths.
    """
    sized = labelled.select("doc_id", "quality", F.xxhash64("text", "doc_id").alias("draw"),
                            F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"))
    order = ("draw", "doc_id")
    drawn = (sized.withColumn("used", F.sum("bytes").over(Window.orderBy(*order)))
             .withColumn("place", F.row_number().over(Window.partitionBy("quality").orderBy(*order)))
             .where((F.col("used") <= most) | (F.col("place") == 1)))
    return labelled.join(drawn.select("draw").distinct(), F.xxhash64("text", "doc_id") == F.col("draw"), "left_semi")


def train(labelled: DataFrame) -> AttentionModel | None:
    """A model from ``text, quality`` (1 good, 0 bad); None if there are no rows."""

    def bag(text: str | None) -> tuple[bytes]:
        return (encode_passages(text).astype(np.float16).tobytes(),)

    features = _PAIRS + 2
    rows = (labelled.select("quality", per_text(lambda: bag, {"rows": "binary"})(F.col("text")).alias("bag"))
            .select("quality", "bag.rows").toPandas().sort_values(["rows", "quality"]))
    if rows.empty:
        return None
    bags = [np.frombuffer(b, dtype=np.float16).reshape(-1, features) for b in rows["rows"]]
    starts = np.cumsum([0, *(len(b) for b in bags[:-1])])
    return AttentionModel(features).fit(np.concatenate(bags).astype(np.float32), starts, rows["quality"].to_numpy(np.float32))


def quality_score(text: Column, model: AttentionModel | None) -> Column:
    """The probability that a text is good; 0.5 for all if nothing was learned."""
    if model is None:
        return F.lit(0.5)
    return per_text(lambda: lambda t: (model.score(t),), {"score": "double"})(text)["score"]


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's ``doc_id, held_out, score, predicted``; needs ``doc_id, text`` and ``doc_id, quality``.

    Labels of documents that are held out are not used.  NULL and empty texts are one empty passage.
    """
    known = labels.where((id_remainder("doc_id", 5) != 0) & F.col("quality").isNotNull()).select("doc_id", "quality")
    model = train(fitting(stored(labelled_sample(docs, known, TRAINING_DOCUMENTS), "quality_training")))
    return (docs.select("doc_id", F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                        quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
