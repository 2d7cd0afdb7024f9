"""Removal of passages that other documents repeat.

A window is a fixed number of consecutive words.  A word goes if it lies in a
window whose words also start somewhere in a document with a smaller id, so the
first document keeps each passage.  Overlapping windows merge into maximal
intervals, and those are cut out.

Windows are compared by their Rabin-Karp hashes.  Most windows of a corpus occur
once, and counting them all would move several times the text.  So each window
is first represented by its anchor, the smallest hash among the shorter runs of
words inside it.  Equal windows have equal anchors, and neighbouring windows
mostly share one, which leaves about one row per fifteen words.  Only windows
whose anchor occurs in two documents are then hashed in full and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import as_bytes, returns_memory
from tidemark.llm.hashing import hash_windows, hash_words, sliding_minimum
from tidemark.session import stage

WINDOW_WORDS = 50


def _anchors(words: np.ndarray, length: int) -> np.ndarray:
    """The anchor of every window."""
    run = max(1, length * 2 // 5)
    return sliding_minimum(hash_windows(words, run), length - run + 1)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")


def _later_copies(texts: DataFrame) -> DataFrame:
    """Ids of documents whose whole text another document with a smaller id
    has.  All their windows are repeats, so nothing more has to be found out
    about them, and they tell nothing about others."""
    keyed = stage(texts.select("id", F.unhex(F.md5("text")).alias("digest")).where("digest is not null"))
    repeated = stage(keyed.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                     .where("first < last").select("digest", "first"))
    return stage(keyed.join(repeated, "digest").where("id > first").select("id").distinct())


def repeated_windows(docs: DataFrame, length: int = WINDOW_WORDS, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Where each document repeats one with a smaller id.

    The result has ``id``, ``whole`` (the whole text is a copy) and ``starts``
    (the first words of the repeated windows, if it is not), and only rows for
    documents with such windows.  Rows that share an id are one document, and
    rows without an id are left out.
    """
    texts = _texts(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()
    copies = _later_copies(texts)

    @returns_memory
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, offsets in hash_words(as_bytes(batch.column(1))):
                found, rows = [], []
                for i in range(len(offsets) - 1):
                    own = _anchors(hashes[offsets[i]:offsets[i + 1]], length)
                    if len(own):
                        own = own[np.flatnonzero(np.diff(own, prepend=own[0] ^ np.uint64(1)))]
                        found.append(own)
                        rows.append(np.full(len(own), first + i))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(np.concatenate(rows))),
                         pa.array(np.concatenate(found).view(np.int64))], names=["id", "anchor"])

    anchored = stage(texts.mapInArrow(anchors, f"id {kind}, anchor long").join(copies, "id", "left_anti"))
    shared = stage(anchored.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                   .where("low < high").select("anchor"))
    suspects = anchored.join(shared, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))

    @returns_memory
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor_lists = batch.column(2)
            for first, hashes, offsets in hash_words(as_bytes(batch.column(1))):
                for i in range(len(offsets) - 1):
                    words = hashes[offsets[i]:offsets[i + 1]]
                    known = anchor_lists[first + i].values.to_numpy().view(np.uint64)
                    starts = np.flatnonzero(np.isin(_anchors(words, length), known))
                    if len(starts):
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(np.full(len(starts), first + i))),
                             pa.array(hash_windows(words, length)[starts].view(np.int64)),
                             pa.array(starts.astype(np.int32))], names=["id", "window", "start"])

    counted = stage(texts.join(suspects, "id").select("id", "text", "anchors")
                    .mapInArrow(windows, f"id {kind}, window long, start int"))
    first = stage(counted.groupBy("window").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                  .where("low < high").select("window", "low"))
    partly = (counted.join(first, "window").where("id > low")
              .groupBy("id").agg(F.collect_set("start").alias("starts")).withColumn("whole", F.lit(False)))
    return partly.unionByName(copies.select("id", F.lit(None).cast("array<int>").alias("starts"),
                                            F.lit(True).alias("whole")))


_TEXTS_AT_ONCE = 1000


def _intervals(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows merged into maximal intervals of words: firsts and ends."""
    starts = np.sort(starts)
    new = np.flatnonzero(np.diff(starts, prepend=-length - 1) > length)
    return starts[new], starts[np.append(new[1:], len(starts)) - 1] + length


_CUT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()),
                  ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))), ("text", pa.string())])


def _cut_texts(texts: pa.Array, starts: pa.Array, whole: pa.Array, length: int) -> pa.Array:
    """The texts without the windows that begin at the given words, or without
    any."""
    out = []
    for text, own, copy in zip(as_bytes(texts), starts, whole.to_pylist()):
        words = (text or b"").split()
        if copy:
            own = np.arange(max(0, len(words) - length + 1))
        else:
            own = own.values.to_numpy() if own.is_valid else np.zeros(0, dtype=np.int64)
        if not len(own):
            kept, spans = words, []
        else:
            firsts, ends = _intervals(own, length)
            spans = [{"first": int(a), "end": int(b)} for a, b in zip(firsts, ends)]
            kept, at = [], 0
            for a, b in zip(firsts, ends):
                kept += words[at:a]
                at = b
            kept += words[at:]
        out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "spans": spans,
                    "text": b" ".join(kept).decode("utf-8", "replace")})
    return pa.array(out, _CUT)


def _cut(length: int):
    @F.arrow_udf("struct<n_words: long, n_removed: long, spans: array<struct<first: long, end: long>>, text: string>")
    def cut(texts: pa.Array, starts: pa.Array, whole: pa.Array) -> pa.Array:
        # A few texts at a time, as Python's objects take far more room than a batch.
        return pa.concat_arrays([pa.array([], _CUT), *(
            _cut_texts(*(column.slice(at, _TEXTS_AT_ONCE) for column in (texts, starts, whole)), length)
            for at in range(0, len(texts), _TEXTS_AT_ONCE))])

    # Otherwise a filter on the result would cut every text once more.
    return cut.asNondeterministic()


def cut_repeats(docs: DataFrame, length: int = WINDOW_WORDS, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Cut repeated passages out of all texts.

    The result has a row per row of ``docs`` with two columns: ``doc`` holds
    all columns of ``docs`` as they were, whatever their names, and ``cut`` has
    ``n_words``, ``n_removed``, the removed ``spans`` of words and the ``text``
    that is left, its words joined by single spaces.  Null and empty texts have
    no words.  A document without an id stays whole.
    """
    found = repeated_windows(docs, length, id_col, text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    text: Column = F.col("doc").getField(text_col)
    return (rows.join(found, "id", "left")
            .select("doc", _cut(length)(text, F.col("starts"), F.coalesce("whole", F.lit(False))).alias("cut")))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of 50 words or more
    that an earlier document has, as word counts and a digest of the text."""
    cut = cut_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("doc.doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.text", 256).alias("kept_sha256"))
