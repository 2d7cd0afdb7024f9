"""Packing token sequences by first-fit decreasing.

Documents are tokenized, ended by a separator and cut where they exceed a
sequence.  The pieces of a random group of documents are then placed in falling
order of length, each into the first sequence that has room.  A tournament tree
over the room left in the sequences finds that one in logarithmic time.

Groups are runs of documents in the order of their hashed ids, closed when they
hold a fixed number of tokens.  They are independent, so any number of tasks can
pack them, and none holds more than one group and one document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import as_bytes, returns_memory

SEQUENCE_TOKENS = 2048
SEPARATOR = 1

#: Tokens after which a group is packed.
GROUP_TOKENS = 1 << 22

#: Words whose ids are kept, and their most bytes; words kept from task to task.
_CACHED_WORDS, _CACHED_BYTES, _LASTING_WORDS = 500_000, 48, 100_000
_TEXTS_AT_ONCE = 512

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

#: A character that stands between words encoded together.
_MARK = b"\x01"


class WordEncoder:
    """Token ids of texts as little-endian 32-bit bytes.

    The tokenizers in question drop white space and never join what it
    separates, so a text's ids are those of its words in turn.  Words repeat,
    and their ids are kept: when there are too many, those go that were not used
    since the last time.  New words are encoded many at a time, with a mark
    between them whose id shows where each one ends."""

    _loaded: tuple[str, WordEncoder] | None = None

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.mark = self.tokenizer.encode(_MARK.decode(), add_special_tokens=False).ids
        one, dot, both = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("aa", "..", "aa.."))
        self.parts = one + dot == both
        # What ends a special token is not cut off.
        ends = {token.content[-1] for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.ending = bytes(c for c in _PUNCTUATION if chr(c) not in ends)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    @classmethod
    def load(cls, vocabulary: str) -> WordEncoder:
        """The encoder of this worker process."""
        if cls._loaded is None or cls._loaded[0] != vocabulary:
            cls._loaded = vocabulary, cls(vocabulary)
        return cls._loaded[1]

    def rest(self) -> None:
        """Keep for the next task only the words learned first, which are mostly
        frequent ones."""
        self.known, self.older = dict(islice(self.known.items(), _LASTING_WORDS)), {}

    def _encode(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in found]

    def _learn(self, words: list[bytes]) -> None:
        # A word with the mark in it, or a vocabulary that splits the mark, would mislead.
        alone = [w for w in words if len(self.mark) != 1 or _MARK in w]
        words = [w for w in words if _MARK not in w] if len(self.mark) == 1 else []
        self.known.update((word, ids.tobytes()) for word, ids in zip(alone, self._encode(alone)))
        runs = [words[at:at + 512] for at in range(0, len(words), 512)]
        for run, ids in zip(runs, self._encode([(b" " + _MARK + b" ").join(run) for run in runs])):
            ends = (4 * np.flatnonzero(ids == self.mark[0])).tolist()
            data = ids.tobytes()
            self.known.update((word, data[a:b]) for word, a, b in
                              zip(run, [0, *(end + 4 for end in ends)], [*ends, len(data)], strict=True))

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        split = [(text or b"").split() for text in texts]
        if len(self.known) > _CACHED_WORDS:
            self.known, self.older = {}, self.known
        new = set().union(*split).difference(self.known)
        again = new.intersection(self.older)
        self.known.update((word, self.older[word]) for word in again)
        new = list(new.difference(again))
        if self.parts:
            # Words often differ only in the punctuation that ends them.
            cores = [core if core[-1:].isalnum() else word for word in new for core in [word.rstrip(self.ending)]]
            self._learn(list(set(cores).union(word[len(core):] for word, core in zip(new, cores)).difference(self.known)))
            self.known.update([(word, self.known[core] + self.known[word[len(core):]]) for word, core in zip(new, cores)])
        else:
            self._learn(new)
        out = [b"".join([self.known[word] for word in words]) for words in split]
        for word in new:
            if len(word) > _CACHED_BYTES:
                del self.known[word]
        return out


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item; equal sizes keep their order."""
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def _pack(ids: list, tokens: list[bytes], capacity: int, first_bin: int) -> tuple[dict, int]:
    """Pieces of a group of documents with their places, and how many
    sequences they fill."""
    lengths = np.array([len(t) // 4 for t in tokens], dtype=np.int64)
    pieces = -(-lengths // capacity)
    doc = np.repeat(np.arange(len(tokens)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
    size = np.minimum(lengths[doc] - start, capacity)
    bins, offsets = first_fit_decreasing(size, capacity)
    cut = [tokens[d][4 * s:4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), size.tolist())]
    return {"id": [ids[d] for d in doc], "start": start, "length": size, "tokens": cut,
            "doc_tokens": lengths[doc], "sequence_id": first_bin + bins, "offset": offsets}, int(bins.max()) + 1


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS,
                   separator: int = SEPARATOR, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize all texts and pack them into sequences of ``capacity`` tokens.

    ``vocabulary`` is the content of a tokenizer file whose pre-tokenizer drops
    white space.  The result has a row per piece of a document: the id, the
    piece's ``start`` in the document's tokens and its ``length``, its
    ``tokens`` (little-endian 32-bit ids), the document's ``doc_tokens`` with
    the separator, ``sequence_id``, and the ``offset`` there.  Pieces of a
    sequence follow each other without gaps.  A null or empty text is the
    separator alone.  Repeated rows are packed each for itself, and other
    columns of ``docs`` are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    end = np.array([separator], dtype="<u4").tobytes()

    @returns_memory
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.load(vocabulary)
        next_bin = TaskContext.get().partitionId() << 33
        ids, tokens, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal next_bin
            out, n = _pack(ids, tokens, capacity, next_bin)
            next_bin += n
            return pa.RecordBatch.from_arrays(
                [pa.array(out.pop("id"), id_type), *map(pa.array, out.values())], names=["id", *out])

        for batch in batches:
            id_type = batch.schema.field(0).type
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                for own_id, own in zip(part.column(0).to_pylist(), encoder.encode(as_bytes(part.column(1)))):
                    ids.append(own_id)
                    tokens.append(own + end)
                    held += len(own) // 4 + 1
                    if held >= GROUP_TOKENS:
                        yield packed()
                        ids, tokens, held = [], [], 0
        if ids:
            yield packed()
        encoder.rest()

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.xxhash64(F.col("id"), F.lit(23))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .repartition(n, order).sortWithinPartitions(order, "id")
            .mapInArrow(pack, f"id {kind}, start long, length long, tokens binary, doc_tokens long, "
                              "sequence_id long, offset long")
            .withColumnRenamed("id", id_col))


def read_vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's content; the folder defaults to TOKENIZER_DIR.  It is
    read where the job is started, and executors get the content."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their tokens."""
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents; each piece has the checksum of its tokens."""
    return token_digests(pack_documents(spark.read.parquet(f"{root}/documents.parquet"), read_vocabulary()))
