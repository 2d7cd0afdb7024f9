"""Document quality by attention-based multiple-instance learning.

Only whole documents have labels, though often a part of a document makes it
good or bad.  So a document is a bag of passages.  Each passage is encoded from
its hashed words, its characters and how it repeats itself; a gated attention
layer gives each encoding a weight; and the weighted average is scored.  All
layers are learned together from the document labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import as_bytes
from tidemark.llm.hashing import CHUNK_BYTES, cut_text, hash_chunk

#: Most labelled documents that training uses.
SAMPLE_ROWS = 4000

#: Score from which a document counts as good.
THRESHOLD = 0.7

PASSAGE_WORDS = 64
_WORD_BINS = 128
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_CLASSES = np.full(256, 5, dtype=np.int64)
_CLASSES[[9, 10, 11, 12, 13, 32]] = 0
_CLASSES[list(range(48, 58))] = 1
_CLASSES[list(range(65, 91))] = 2
_CLASSES[list(range(97, 123))] = 3
_CLASSES[list(range(128, 256))] = 4
_CLASSES[list(_PUNCTUATION)] = 6 + np.arange(len(_PUNCTUATION))
_N_CLASSES = 6 + len(_PUNCTUATION)
FEATURES = _WORD_BINS + _N_CLASSES + 2


def _passages_of_pieces(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages and the number of passages per piece."""
    data = b"\n".join(pieces)
    words, starts = hash_chunk(data)
    begins = np.cumsum([0] + [len(piece) + 1 for piece in pieces])
    offsets = np.searchsorted(starts, begins)
    n_words = np.diff(offsets)
    counts = -(-n_words // PASSAGE_WORDS)
    if not len(words):
        return np.zeros((0, FEATURES), dtype=np.float32), counts
    piece = np.repeat(np.arange(len(pieces)), n_words)
    passage = (np.cumsum(counts) - counts)[piece] + (np.arange(len(words)) - offsets[piece]) // PASSAGE_WORDS
    n = int(counts.sum())
    sizes = np.bincount(passage, minlength=n)[:, None]
    bins = (words >> np.uint64(40)).astype(np.int64) % _WORD_BINS
    bag = np.bincount(passage * _WORD_BINS + bins, minlength=n * _WORD_BINS).reshape(n, -1)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (passage[1:] == passage[:-1])
    repeats = np.bincount(passage, weights=again, minlength=n)[:, None]
    heads = starts[np.flatnonzero(np.diff(passage, prepend=-1))]
    # A passage ends where the next begins, or with its own text.
    nexts = np.append(heads[1:], len(data))
    ends = np.minimum(nexts, begins[np.repeat(np.arange(len(pieces)), counts) + 1] - 1)
    spans = np.stack([ends - heads, nexts - ends], axis=1).ravel()
    of_byte = np.repeat(np.stack([np.arange(n), np.full(n, n)], axis=1).ravel(), spans)
    kinds = _CLASSES[np.frombuffer(data, dtype=np.uint8)[heads[0]:]]
    kinds = np.bincount(of_byte * _N_CLASSES + kinds, minlength=(n + 1) * _N_CLASSES).reshape(n + 1, -1)[:n]
    return np.hstack([np.sqrt(bag / sizes), np.sqrt(kinds / kinds.sum(axis=1, keepdims=True)),
                      repeats / sizes, sizes / PASSAGE_WORDS]).astype(np.float32), counts


def encode_passages(texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Passage features of whole texts, a bounded number of bytes at a time.

    Yields ``(first, features, counts)``: ``counts[i]`` rows of ``features``
    belong to ``texts[first + i]``.  A text without words has one passage of
    zeros.  A text of over 256 KB begins a new passage at every 256 KB.
    """
    first = 0
    while first < len(texts):
        last, size = first + 1, len(texts[first] or b"")
        while last < len(texts) and size + len(texts[last] or b"") <= CHUNK_BYTES:
            size += len(texts[last] or b"")
            last += 1
        if size > CHUNK_BYTES:
            parts = [_passages_of_pieces([piece])[0] for piece in cut_text(texts[first])]
            found = np.concatenate(parts)
            counts = np.array([len(found)])
        else:
            found, counts = _passages_of_pieces([text or b"" for text in texts[first:last]])
        if (counts == 0).any():
            at = (np.cumsum(counts) - counts)[counts == 0]
            found, counts = np.insert(found, at, 0, axis=0), np.maximum(counts, 1)
        yield first, found, counts
        first = last


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(x, -30)))


@dataclass
class QualityModel:
    """Layers by name: ``encode`` and ``shift`` encode a passage, ``value``,
    ``gate`` and ``attend`` weigh it, ``score`` and ``bias`` judge the average."""

    layers: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        p, starts = self.layers, np.cumsum(counts) - counts
        h = np.tanh(x @ p["encode"] + p["shift"])
        value, gate = np.tanh(h @ p["value"]), _sigmoid(h @ p["gate"])
        raw = (value * gate) @ p["attend"]
        weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), counts))
        weight /= np.repeat(np.add.reduceat(weight, starts), counts)
        mean = np.add.reduceat(weight[:, None] * h, starts)
        return {"h": h, "value": value, "gate": gate, "weight": weight, "mean": mean,
                "out": _sigmoid(mean @ p["score"] + p["bias"])}

    def gradients(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy."""
        p, f, starts = self.layers, self.forward(x, counts), np.cumsum(counts) - counts
        error = (f["out"] - labels) / len(labels)
        mean = np.repeat(error[:, None] * p["score"], counts, axis=0)
        weight = (mean * f["h"]).sum(axis=1)
        raw = f["weight"] * (weight - np.repeat(np.add.reduceat(f["weight"] * weight, starts), counts))
        value = raw[:, None] * p["attend"] * f["gate"] * (1 - f["value"] ** 2)
        gate = raw[:, None] * p["attend"] * f["value"] * f["gate"] * (1 - f["gate"])
        h = f["weight"][:, None] * mean + value @ p["value"].T + gate @ p["gate"].T
        h *= 1 - f["h"] ** 2
        return {"encode": x.T @ h, "shift": h.sum(axis=0), "value": f["h"].T @ value,
                "gate": f["h"].T @ gate, "attend": (f["value"] * f["gate"]).T @ raw,
                "score": f["mean"].T @ error, "bias": error.sum(keepdims=True)}


def train(bags: list[np.ndarray], labels: np.ndarray, dims: int = 16, epochs: int = 20,
          rate: float = 0.01, seed: int = 5) -> QualityModel:
    """Fit all layers by Adam on bags of passage features.  Without bags
    nothing speaks against any text, and all score 1."""
    rng = np.random.default_rng(seed)
    shape = {"encode": (FEATURES, dims), "shift": (dims,), "value": (dims, dims), "gate": (dims, dims),
             "attend": (dims,), "score": (dims,), "bias": (1,)}
    model = QualityModel({k: rng.normal(0, 0.3, s) for k, s in shape.items()})
    if not bags:
        model.layers |= {"score": np.zeros(dims), "bias": np.full(1, np.inf)}
        return model
    first = {k: np.zeros(s) for k, s in shape.items()}
    second = {k: np.zeros(s) for k, s in shape.items()}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), 64):
            chosen = order[at:at + 64]
            x = np.concatenate([bags[i] for i in chosen]).astype(np.float32)
            counts = np.array([len(bags[i]) for i in chosen])
            step += 1
            for k, g in model.gradients(x, counts, labels[chosen]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                model.layers[k] -= (rate * (1 - epoch / epochs) * first[k] / (1 - 0.9 ** step)
                                    / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Train on at most ``sample_rows`` labelled documents, chosen by the hash
    of their ids.  Their passages are encoded on the executors.  A model that
    finds no labelled documents gives every text the score 1."""
    sample = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("id", F.lit(5)), "id").limit(sample_rows))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found, counts in encode_passages(as_bytes(batch.column(2))):
                ends = np.cumsum(counts)
                bags = [found[end - n:end].astype(np.float16).tobytes() for end, n in zip(ends, counts)]
                own = batch.slice(first, len(counts))
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(bags, pa.binary())],
                                                 names=["id", "label", "bag"])

    kind = docs.schema[id_col].dataType.simpleString()
    # The sample has a fixed number of rows, so it can go to every task.
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(sample), "id").select("id", "label", "text")
            .mapInArrow(encode, f"id {kind}, label double, bag binary").toArrow().to_pylist())
    rows.sort(key=lambda r: (r["id"], r["label"], r["bag"]))
    bags = [np.frombuffer(r["bag"], dtype=np.float16).reshape(-1, FEATURES) for r in rows]
    return train(bags, np.array([r["label"] for r in rows]))


def _scores(texts: list[bytes | None], model: QualityModel) -> np.ndarray:
    out = np.zeros(len(texts))
    for first, found, counts in encode_passages(texts):
        out[first:first + len(counts)] = model.forward(found, counts)["out"]
    return out


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of every whole text, from 0 (bad) to 1 (good).  Null and empty
    texts get the score of a passage without content."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_scores(as_bytes(texts), model), pa.float64())

    return score(text)


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents, learning from three quarters of the labelled ones;
    ``held_out`` marks the ids that training never sees."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = fit_quality(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
