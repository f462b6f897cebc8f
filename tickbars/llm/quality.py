"""Judge the quality of texts with attention over their passages.

A text is a bag of passages. Each passage is encoded from its mix of
characters and its repetition of words. Gated attention, learned from labels
of whole texts only, weighs the passages, and a logistic layer scores their
weighted mean. One broken passage can thus decide about a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.text import LOWER, SpanHashes, slices, text_bytes, word_spans

#: Words of a passage.
PASSAGE = 64
#: Texts to learn from, at most.
SAMPLE_ROWS = 6000
#: Texts with at least this probability of good quality are accepted.
ACCEPT = 0.3

_SIGNS = 129  # each ASCII character, and one for all others
WIDTH = _SIGNS + 5


def passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the n + 1 bounds of each text's; every text has one at least."""
    starts, ends, words = word_spans(data, bounds)
    counts = np.diff(words)
    pieces = np.maximum(1, -(-counts // PASSAGE))
    cuts = np.concatenate([[0], np.cumsum(pieces)])
    number = np.arange(len(starts)) - np.repeat(words[:-1], counts)
    owner = np.repeat(cuts[:-1], counts) + number // PASSAGE  # passage of each word
    first = np.zeros(cuts[-1], np.int64)
    first[cuts[:-1]] = bounds[:-1]  # what stands before the first word belongs to the first passage
    later = (number % PASSAGE == 0) & (number > 0)
    first[owner[later]] = starts[later]
    length = np.diff(np.append(first, len(data)))
    signs = np.repeat(np.arange(cuts[-1]) * _SIGNS, length) + np.minimum(data, 128)
    mix = np.bincount(signs, minlength=cuts[-1] * _SIGNS).reshape(-1, _SIGNS)
    out = np.zeros((cuts[-1], WIDTH), np.float32)
    out[:, :_SIGNS] = np.sqrt(mix / np.maximum(length, 1)[:, None])

    n = np.bincount(owner, minlength=cuts[-1]).astype(np.float64)
    hashes = SpanHashes(LOWER[data])(starts, ends)
    again = np.zeros(len(starts), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    different = np.unique(hashes ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    some = np.maximum(n, 1)
    out[:, _SIGNS] = np.bincount(owner[again], minlength=cuts[-1]) / some
    out[:, _SIGNS + 1] = np.bincount(owner[different], minlength=cuts[-1]) / some
    out[:, _SIGNS + 2] = np.bincount(owner, ends - starts, minlength=cuts[-1]) / some / 10
    out[:, _SIGNS + 3] = n / PASSAGE
    out[:, _SIGNS + 4] = n == 0
    return out, cuts


@dataclass
class AttentionModel:
    """Encoder, gated attention and output weights; a few thousand numbers."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, cuts: np.ndarray) -> dict[str, np.ndarray]:
        w, sizes = self.weights, np.diff(cuts)
        code = np.tanh(x @ w["encode"] + w["encode0"])
        value, gate = np.tanh(code @ w["value"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        force = (value * gate) @ w["attend"]
        force = np.exp(force - np.repeat(np.maximum.reduceat(force, cuts[:-1]), sizes))
        attention = force / np.repeat(np.add.reduceat(force, cuts[:-1]), sizes)
        text = np.add.reduceat(attention[:, None] * code, cuts[:-1])
        score = 1 / (1 + np.exp(-np.clip(text @ w["out"] + w["out0"], -30, 30)))
        return {"code": code, "value": value, "gate": gate, "attention": attention, "text": text, "score": score}

    def score(self, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Probability of good quality for each text."""
        return self._forward((features - self.mean) / self.scale, cuts)["score"]

    @classmethod
    def fit(cls, features: np.ndarray, cuts: np.ndarray, labels: np.ndarray, steps: int = 600,
            batch: int = 256, width: int = 16, rate: float = 0.01, decay: float = 1e-4) -> AttentionModel:
        """Learn by gradient descent (Adam) on the logistic loss of whole texts."""
        random = np.random.default_rng(0)
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        model = cls(features.mean(axis=0), features.std(axis=0) + 0.01, {
            "encode": draw(features.shape[1], width), "encode0": np.zeros(width, np.float32),
            "value": draw(width, width), "gate": draw(width, width), "attend": draw(width),
            "out": draw(width), "out0": np.zeros(1, np.float32)})
        x, w = (features - model.mean) / model.scale, model.weights
        first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = random.choice(len(labels), min(batch, len(labels)), replace=False)
            sizes = np.diff(cuts)[chosen]
            own = np.concatenate([[0], np.cumsum(sizes)])
            part = x[np.repeat(cuts[:-1][chosen] - own[:-1], sizes) + np.arange(own[-1])]
            f = model._forward(part, own)
            error = (f["score"] - labels[chosen]) / len(chosen)
            d_text = error[:, None] * w["out"]
            d_code = f["attention"][:, None] * np.repeat(d_text, sizes, axis=0)
            use = (np.repeat(d_text, sizes, axis=0) * f["code"]).sum(axis=1)
            d_force = f["attention"] * (use - np.repeat(np.add.reduceat(f["attention"] * use, own[:-1]), sizes))
            d_value = d_force[:, None] * w["attend"] * f["gate"] * (1 - f["value"] ** 2)
            d_gate = d_force[:, None] * w["attend"] * f["value"] * f["gate"] * (1 - f["gate"])
            d_code = (d_code + d_value @ w["value"].T + d_gate @ w["gate"].T) * (1 - f["code"] ** 2)
            slopes = {"encode": part.T @ d_code, "encode0": d_code.sum(axis=0), "value": f["code"].T @ d_value,
                      "gate": f["code"].T @ d_gate, "attend": (f["value"] * f["gate"]).T @ d_force,
                      "out": f["text"].T @ error, "out0": error.sum(keepdims=True)}
            for k, slope in slopes.items():
                slope = slope + decay * w[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                w[k] = w[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return model


def held_out(key: Column) -> Column:
    """A fifth of all keys, which models are not fitted on."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> AttentionModel:
    """Fit on at most ``sample_rows`` labelled texts, chosen by a hash of their key.

    Held-out keys and null labels are not used. Only passage features reach
    the driver. Without any labelled text, the model scores every text alike.
    """
    sample = (labels.select(labels[key].alias("key"), labels[label].cast("double").alias("label"))
              .where(F.col("label").isNotNull() & ~held_out(F.col("key")))
              .dropDuplicates(["key"]).orderBy(F.xxhash64("key"), "key").limit(sample_rows))

    def encode(batches):
        for batch in slices(batches, "text"):
            features, cuts = passages(*text_bytes(batch["text"]))
            cells = [features[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["key"].cast(pa.string()), batch["label"], pa.array(cells, pa.binary())],
                                             ["key", "label", "features"])

    rows = (docs.select(docs[key].alias("key"), docs[text].alias("text"))
            .join(F.broadcast(sample), "key").select("key", "label", "text")  # sample_rows small rows at most
            .mapInArrow(encode, "key string, label double, features binary").toArrow().sort_by("key"))
    if not len(rows):
        return AttentionModel.fit(np.zeros((1, WIDTH), np.float32), np.array([0, 1]), np.array([1.0]))
    features = [np.frombuffer(x, np.float32).reshape(-1, WIDTH) for x in rows["features"].to_pylist()]
    return AttentionModel.fit(np.concatenate(features), np.cumsum([0, *map(len, features)]), rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: AttentionModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score``, the probability (0 to 1) that the whole text is of good quality.

    Null texts count as empty, which the model scores like any other text.
    """
    def run(batches):
        for batch in slices(batches, "text"):
            scores = model.score(*passages(*text_bytes(batch["text"])))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(scores.astype(np.float64))], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(docs[key].alias("key"), docs[text].alias("text"))
            .mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: accepted) of every document."""
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is accepted."""
    model = fit_quality(docs, labels)

    @F.arrow_udf("boolean")
    def accepted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            scores = [model.score(*passages(*text_bytes(part["text"]))) for part in slices([pa.RecordBatch.from_arrays([batch], ["text"])], "text")]
            yield pa.array(np.concatenate([*scores, np.zeros(0)]) >= ACCEPT)

    return docs.where(accepted("text"))  # only texts go to Python, and only decisions come back
