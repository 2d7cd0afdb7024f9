"""Language identification from averaged hashed subword embeddings.

Every run of three to five bytes of the lower-cased text, white space between
words included, is a subword.  Its hash picks a row of an embedding table, and
the average of a text's rows goes through a linear layer and a softmax.  Table and layer are
trained together by stochastic gradient descent.  Because the layer is linear,
the two are multiplied once after training, so that scoring adds up one small
row per subword.

Temperature scaling on documents kept out of training turns the softmax into
honest probabilities, and the same documents set the probability under which a
prediction counts as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import as_bytes

#: Most labelled documents that training uses.  Each is read whole and sent as
#: its subword counts, of which it has at most ``TABLE_ROWS``.
SAMPLE_ROWS = 2000

SUBWORDS = (3, 4, 5)
TABLE_ROWS = 1 << 15
_PIECE = 1 << 19
_LETTER = re.compile(r"[A-Za-z]")
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _subwords(data: bytes, until: int | None = None) -> np.ndarray:
    """Table rows of all subwords that start before the byte ``until``."""
    raw = np.frombuffer(data, dtype=np.uint8)
    raw = np.where(_SPACE[raw], np.uint8(32), raw).astype(np.uint32)
    value, found = np.full(len(raw), 0x811C9DC5, dtype=np.uint32), []
    for length in range(1, max(SUBWORDS) + 1):
        value = (value[:len(raw) - length + 1] ^ raw[length - 1:]) * np.uint32(0x01000193)
        if length in SUBWORDS:
            found.append(value[:until])
    rows = np.concatenate(found)
    return (rows ^ (rows >> np.uint32(15))) & np.uint32(TABLE_ROWS - 1)


def _lower(text: bytes) -> bytes:
    """The text in lower case with a space at either end, so that first and
    last words look like all others."""
    return b" " + text.decode("utf-8", "replace").lower().encode() + b" "


def _has_letter(text: str) -> bool:
    return bool(_LETTER.search(text)) or any(map(str.isalpha, text))


def count_subwords(text: bytes) -> np.ndarray:
    """How often each row of the table occurs in the whole text."""
    data = _lower(text)
    counts = np.zeros(TABLE_ROWS, dtype=np.int64)
    for at in range(0, len(data), _PIECE):
        # Pieces overlap, so that subwords across a cut count once.
        piece = data[at:at + _PIECE + max(SUBWORDS) - 1]
        counts += np.bincount(_subwords(piece, _PIECE), minlength=TABLE_ROWS)
    return counts


@dataclass
class LanguageModel:
    """``weights`` has a row per subword hash and a column per language;
    ``temperature`` calibrates its sums, and predictions under ``accept`` are
    rejected."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    accept: float = 0.0

    def logits(self, text: bytes) -> np.ndarray:
        counts = count_subwords(text)
        return counts @ self.weights / max(counts.sum(), 1) + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        z = logits / self.temperature
        z = np.exp(z - z.max(axis=-1, keepdims=True))
        return z / z.sum(axis=-1, keepdims=True)


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[str], dims: int = 16, epochs: int = 6,
          rate: float = 20.0, seed: int = 3) -> LanguageModel:
    """Fit table, layer and calibration to texts given as table rows and the
    share of each; every fifth text is kept for the calibration alone.  Without
    texts the model has no languages."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((TABLE_ROWS, 0)), np.zeros(0))
    rng = np.random.default_rng(seed)
    target = np.array([languages.index(label) for label in labels])
    held = np.arange(len(bags)) % 5 == 4 if len(bags) >= 50 else np.zeros(len(bags), dtype=bool)
    table = rng.normal(0, 0.1, (TABLE_ROWS, dims))
    layer, bias = rng.normal(0, 0.1, (dims, len(languages))), np.zeros(len(languages))
    used = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(used):
            rows, shares = bags[i]
            mean = shares @ table[rows]
            z = mean @ layer + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[target[i]] -= 1
            if abs(error[target[i]]) < 0.01:
                continue
            back = layer @ error
            layer -= 0.01 * step * np.outer(mean, error)
            bias -= 0.0005 * step * error
            table[rows] -= step * np.outer(shares, back)
    model = LanguageModel(languages, table @ layer, bias)
    if held.any():
        z = np.array([bags[i][1] @ model.weights[bags[i][0]] + model.bias for i in np.flatnonzero(held)])
        right = target[held]

        def loss(temperature: float) -> float:
            model.temperature = temperature
            p = model.probabilities(z)[np.arange(len(z)), right]
            return -np.log(np.maximum(p, 1e-12)).mean()

        model.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
        best = model.probabilities(z)
        # Reject what scores lower than 99% of the right predictions.
        sure = best.max(axis=1)[best.argmax(axis=1) == right]
        model.accept = float(np.quantile(sure, 0.01)) if len(sure) else 0.0
    return model


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Train on at most ``sample_rows`` labelled documents, chosen by the hash
    of their ids.

    The hash also narrows the candidates to about twice as many, so what tasks
    send does not grow with the number of documents.  Without labelled
    documents the model has no languages."""
    order = F.xxhash64(F.col(id_col), F.lit(5))
    labelled = F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")
    share = min(1.0, 2 * sample_rows / max(1, docs.where(labelled).count()))
    some = docs.where((F.pmod(order, F.lit(1 << 40)) < int(share * (1 << 40))) & labelled)
    last = some.select(order.alias("order")).orderBy("order").limit(sample_rows).agg(F.max("order")).first()[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [count_subwords(text) for text in as_bytes(batch.column(2))]
            rows = [np.flatnonzero(own) for own in counts]
            shares = [(own[at] / own.sum()).astype(np.float32).tobytes() for own, at in zip(counts, rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([at.astype(np.uint16).tobytes() for at in rows], pa.binary()),
                 pa.array(shares, pa.binary())], names=["order", "lang", "rows", "shares"])

    found = [] if last is None else (
        some.where(order <= last).select(order.alias("order"), lang_col, text_col)
        .mapInArrow(count, "order long, lang string, rows binary, shares binary").toArrow().to_pylist())
    found.sort(key=lambda r: (r["order"], r["lang"], r["rows"], r["shares"]))
    return train([(np.frombuffer(r["rows"], dtype=np.uint16), np.frombuffer(r["shares"], dtype=np.float32)) for r in found],
                 [r["lang"] for r in found])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Language of every whole text.

    The result has a row per row of ``docs``: its id, ``lang_pred``, ``score``
    (the calibrated probability) and ``rejected`` (the score is lower than that
    of nearly all right predictions).  A text that is null or has no letter is
    ``und`` with score 0 and rejected, and so is every text if the model has no
    languages.  Other columns are ignored, and an empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [], []
            for text in as_bytes(batch.column(1)):
                if text is None or not model.languages or not _has_letter(text.decode("utf-8", "replace")):
                    found.append("und")
                    scores.append(0.0)
                    continue
                p = model.probabilities(model.logits(text))
                found.append(model.languages[int(p.argmax())])
                scores.append(float(p.max()))
            rejected = [lang == "und" or score < model.accept for lang, score in zip(found, scores)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(rejected, pa.bool_())], names=["id", "lang_pred", "score", "rejected"])

    return (docs.select(id_col, text_col)
            .mapInArrow(predict, f"id {kind}, lang_pred string, score double, rejected boolean")
            .withColumnRenamed("id", id_col))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents, learned from four fifths of the labelled
    ones; ``held_out`` marks the fifth that training never sees."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_languages(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
