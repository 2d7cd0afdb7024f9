"""Text quality rules, applied as a short-circuit cascade.

Rules differ in what they cost and in how much they reject.  A sample of the
documents shows both, and the rules then run in falling order of rejections per
second, each only over what the ones before it have let through.  A document is
kept if no rule rejects it, so the order changes the cost and never the result.
"""

from __future__ import annotations

import string
import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.batches import as_bytes
from tidemark.llm.hashing import hash_windows, hash_words

#: Documents on which the cost and the selectivity of the rules are measured.
SAMPLE_ROWS = 2000

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"
_CAPITALS = string.ascii_uppercase.encode()
_LETTERS = string.ascii_letters.encode()
_NO_LETTERS = bytes(b for b in range(128) if chr(b) not in string.ascii_letters + _SPACES)


def _repeated_words(words: np.ndarray) -> int:
    """Words inside windows that occur twice or more in the text."""
    windows = hash_windows(words, REPEAT_WINDOW)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(len(windows), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    at = np.flatnonzero(repeated)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + REPEAT_WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def _repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    if "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def text_statistics(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """Counts that the base rules and the cascade share, over whole texts."""
    n = len(texts)
    out = {name: np.zeros(n, dtype=np.int64) for name in
           ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    for first, hashes, offsets in hash_words(texts):
        out["n_words"][first:first + len(offsets) - 1] = np.diff(offsets)
        for i in range(len(offsets) - 1):
            words = hashes[offsets[i]:offsets[i + 1]]
            if len(words):
                text = texts[first + i].decode("utf-8", "replace")
                out["word_chars"][first + i] = len(text) - sum(map(text.count, _SPACES))
                out["n_symbols"][first + i] = sum(map(text.count, SYMBOLS))
                out["n_dup_lines"][first + i] = _repeated_lines(text)
                out["n_repeat_words"][first + i] = _repeated_words(words)
    return out


def base_failures(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Too short to judge, or over 30% of the words in repeated windows."""
    return (stats["n_words"] < 20) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])


# Each rule takes the statistics and a text's row and says whether to reject it.

def many_symbols(stats: dict, row: int, text: bytes) -> bool:
    """More than one symbol per ten words."""
    return 10 * stats["n_symbols"][row] > stats["n_words"][row]


def odd_word_length(stats: dict, row: int, text: bytes) -> bool:
    """Words of under 2 or over 15 characters on average."""
    return not 2 * stats["n_words"][row] <= stats["word_chars"][row] <= 15 * stats["n_words"][row]


def many_repeated_lines(stats: dict, row: int, text: bytes) -> bool:
    """More than 30% of the lines repeat an earlier one, and not just the few
    lines of a page frame."""
    repeated = stats["n_dup_lines"][row]
    return repeated > 3 and 10 * repeated > 3 * (text.count(b"\n") + 1)


def few_words_with_letters(stats: dict, row: int, text: bytes) -> bool:
    """Under 70% of the words hold a letter; any character outside ASCII
    counts as one."""
    return 10 * len(text.translate(None, _NO_LETTERS).split()) < 7 * stats["n_words"][row]


def mostly_capitals(stats: dict, row: int, text: bytes) -> bool:
    """More than half of the letters A-Z and a-z are capitals."""
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return 2 * capitals > len(text) - len(text.translate(None, _LETTERS))


def few_distinct_words(stats: dict, row: int, text: bytes) -> bool:
    """Fewer distinct words than the square root of twice the number of words.
    The vocabulary of prose grows with about that root, so one law holds for
    texts of any length."""
    words = text.split()
    return len(set(words)) ** 2 < 2 * len(words)


RULES: tuple[Callable, ...] = (few_words_with_letters, mostly_capitals, few_distinct_words,
                               many_repeated_lines, odd_word_length, many_symbols)


def run_cascade(texts: list[bytes | None], stats: dict, rules: tuple[Callable, ...]) -> np.ndarray:
    """Which documents no rule rejects; those that fail a base rule or an
    earlier rule are not looked at again."""
    kept = ~base_failures(stats)
    for rule in rules:
        for row in np.flatnonzero(kept):
            if rule(stats, row, texts[row]):
                kept[row] = False
    return kept


def order_rules(docs: DataFrame, text_col: str = "text", rules: tuple[Callable, ...] = RULES,
                sample_rows: int = SAMPLE_ROWS) -> tuple[Callable, ...]:
    """The rules in falling order of rejections per second on a sample.

    Every rule runs over each sampled text, so its selectivity does not depend
    on the others.  Only the totals per task reach the driver."""
    share = min(1.0, sample_rows / max(1, docs.count()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules), dtype=np.int64)
        for batch in batches:
            texts = as_bytes(batch.column(0))
            stats = text_statistics(texts)
            rows = np.flatnonzero(~base_failures(stats))
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected[i] += sum(bool(rule(stats, row, texts[row])) for row in rows)
                seconds[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(rules)), pa.int32()), pa.array(seconds), pa.array(rejected)],
            names=["rule", "seconds", "rejected"])

    found = (docs.select(text_col).sample(fraction=share, seed=11)
             .mapInArrow(measure, "rule int, seconds double, rejected long")
             .groupBy("rule").sum("seconds", "rejected").collect())
    worth = {rule: rejected / (seconds + 1e-9) for rule, seconds, rejected in found}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth.get(i, 0.0)))


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                rules: tuple[Callable, ...] = RULES) -> DataFrame:
    """Statistics and verdict of every document.

    The result has a row per row of ``docs``: its id, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` and ``kept``.  A null or empty text has no words and fails
    the base rules, and an empty table gives no rows.  Other columns are ignored, so their names cannot clash.
    """
    ordered = order_rules(docs, text_col, rules)
    kind = docs.schema[id_col].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column(1))
            stats = text_statistics(texts)
            columns = [batch.column(0), *map(pa.array, stats.values()),
                       pa.array(base_failures(stats)), pa.array(run_cascade(texts, stats, ordered))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", *stats, "base_failed", "kept"])

    schema = (f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              "n_repeat_words long, base_failed boolean, kept boolean")
    return docs.select(id_col, text_col).mapInArrow(judge, schema).withColumnRenamed("id", id_col)


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document of the corpus."""
    return judge_texts(spark.read.parquet(f"{root}/documents.parquet"))
