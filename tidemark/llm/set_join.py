"""Near-duplicate documents by exact Jaccard similarity of their word n-grams.

Two sets that reach the similarity differ in a bounded number of elements.  So
if the universe of elements is dealt by hash into more segments than that, the
two agree on all elements of at least one segment.  A segment may also count for
two: if it is indexed under its own elements and under each selection that lacks
one of them, it is found with up to one difference.  That takes fewer and larger
segments, which fewer unrelated sets share, but more index entries; the cheaper
way is chosen for each band of set sizes.  Sets that share an entry are then
compared element by element, so the result is exact.

Near copies that all differ could meet in any number.  So each set is first
compared with a bounded number of those it met, which joins most copies of a
group.  After that only sets that are not yet joined are compared.

Documents with equal sets are one set in all of this.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import as_bytes, groups_of, returns_memory
from tidemark.llm.components import connected_components, smallest_linked
from tidemark.llm.hashing import hash_windows, hash_words, mix
from tidemark.session import stage

#: Growth of the set sizes from one band to the next.
_BAND_GROWTH = 1.4
#: Elements of the sets that are compared together, and number of such sets.
_BLOCK_ELEMENTS, _BLOCK_SETS = 400_000, 800
#: Sketches that are compared together.
_BLOCK_SKETCHES = 4000
#: Counters of a set's sketch.
_COUNTERS = 512
#: Index entries that are matched together.
_BUCKET_ENTRIES = 1 << 18
#: Texts whose index entries are sorted together.
_TEXTS_AT_ONCE = 2000
#: Cost of comparing two sets, in index entries.
_COMPARE_COST = 100.0
#: Documents on which the share of common n-grams is measured.
_SAMPLE_ROWS = 2000


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams.  A text of fewer words is one
    n-gram, and a text without words has none."""
    return np.unique(hash_windows(words, min(length, len(words)))) if len(words) else words


def _text_sets(texts: list[bytes | None], length: int) -> Iterator[tuple[int, np.ndarray]]:
    """The n-gram set of every text, with A-Z in lower case."""
    for first, hashes, offsets in hash_words([text and text.lower() for text in texts]):
        for i in range(len(offsets) - 1):
            yield first + i, shingles(hashes[offsets[i]:offsets[i + 1]], length)


def most_differences(size: int, percent: int) -> int:
    """Elements in which two sets of up to ``size`` each may differ."""
    return 2 * size * (100 - percent) // (100 + percent)


@lru_cache(maxsize=4096)
def _bands(size: int, percent: int) -> tuple[tuple[int, int], ...]:
    """Number and largest size of the bands in which a set of this size meets
    its partners: its own, and the next if a larger partner can be in that."""
    number, top = 0, 1
    while top < size:
        number, top = number + 1, max(top + 1, int(top * _BAND_GROWTH))
    found = [(number, top)]
    while size * 100 // percent > top:
        number, top = number + 1, max(top + 1, int(top * _BAND_GROWTH))
        found.append((number, top))
    return tuple(found)


def _spare(needed: int, top: int) -> int:
    """Segments beyond the needed ones, to make up for those without elements;
    few sets of the band have more of these."""
    if needed == 1:
        return 0
    empty = 1.1 * needed * math.exp(-top / _BAND_GROWTH / (1.1 * needed + 1))
    return 1 + math.ceil(empty + 2 * math.sqrt(empty))


@lru_cache(maxsize=4096)
def allocate(top: int, percent: int, common: float) -> tuple[int, int, int]:
    """Segments with and without the one-deletion selections for a band, and
    how many of the latter a set may leave out.

    With ``double`` of the former and ``single`` of the latter besides the spare
    ones, ``2 * double + single`` exceeds the differences.  The cost is that of
    the entries plus that of the comparisons with unrelated sets, which share a
    segment if all its elements are ``common``."""
    needed, best = most_differences(top, percent) + 1, None
    for double in sorted({0, needed // 4, needed // 2}):
        single = needed - 2 * double
        spare = _spare(single, top * single // needed) if single else 0
        each = top / (single + spare + double)
        cost = single + spare + double * (1 + each) + _COMPARE_COST * (single + double) * common ** each
        if best is None or cost < best[0]:
            best = cost, double, single + spare, spare
    return best[1:]


def signatures(elements: np.ndarray, percent: int, common: float) -> np.ndarray:
    """Index entries of a set, as hashes."""
    found = []
    for band, top in _bands(len(elements), percent):
        double, single, spare = allocate(top, percent, common)
        n = double + single
        value = mix(elements + np.uint64(band + 1))
        segment = (value >> np.uint64(33)).astype(np.int64) % n
        order = np.argsort(segment, kind="stable")
        value, segment = value[order], segment[order]
        sizes = np.bincount(segment, minlength=n)
        sums = np.append(np.uint64(0), np.cumsum(value, dtype=np.uint64))
        ends = np.cumsum(sizes)
        whole = sums[ends] - sums[ends - sizes]
        number = np.arange(n, dtype=np.uint64) + np.uint64((band + 1) << 32)
        chosen = np.ones(n, dtype=bool)
        # Sets that lack elements in a segment would all meet there.  The spare
        # segments make up for those left out; a set with more keeps them all.
        if np.count_nonzero(sizes[double:] == 0) <= spare:
            chosen[double:] = sizes[double:] > 0
        found.append(mix(whole + mix(number))[chosen])
        lacking = segment < double
        found.append(mix(whole[segment[lacking]] - value[lacking] + mix(number[segment[lacking]])))
    return np.unique(np.concatenate(found))


def common_share(docs: DataFrame, length: int, text_col: str) -> float:
    """Share of a document's n-grams that another one of a sample has too.  It
    steers the cost of the index, not its result."""
    share = min(1.0, _SAMPLE_ROWS / max(1, docs.count()))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, own in _text_sets(as_bytes(batch.column(0)), length):
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64))], names=["element"])

    counts = (docs.select(text_col).sample(fraction=share, seed=13).distinct().mapInArrow(explode, "element long")
              .groupBy("element").count())
    total, shared = counts.agg(F.sum("count"), F.sum(F.when(F.col("count") > 1, F.col("count")))).first()
    return min(0.9, max(0.05, (shared or 0) / max(total or 0, 1)))


def _digest(elements: np.ndarray) -> bytes:
    return hashlib.blake2b(elements.tobytes(), digest_size=16).digest()


def _shared_entries(texts: DataFrame, length: int, percent: int, common: float, buckets: int) -> DataFrame:
    """Index entries of two ids or more, as rows of ``entry`` and ``id``.

    Most entries belong to one set.  So the index is not sorted row by row:
    tasks send sorted runs of entries and ids to ``buckets`` ranges of hash
    values, and each range is matched as arrays.  Of equal sets that a task
    reads together, only that with the smallest id is sent."""
    @returns_memory
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(at, _TEXTS_AT_ONCE) for batch in batches for at in range(0, len(batch), _TEXTS_AT_ONCE)):
            first: dict[bytes, tuple[int, np.ndarray]] = {}
            for (_, own), own_id in zip(_text_sets(as_bytes(batch.column(1)), length), batch.column(0).to_pylist()):
                if len(own):
                    key = _digest(own)
                    if key not in first:
                        first[key] = own_id, signatures(own, percent, common)
                    elif own_id < first[key][0]:
                        first[key] = own_id, first[key][1]
            if not first:
                continue
            entry = np.concatenate([e for _, e in first.values()])
            ids = np.repeat(np.array([i for i, _ in first.values()], dtype=np.int64), [len(e) for _, e in first.values()])
            order = np.argsort(entry)
            entry, ids = entry[order], ids[order]
            bucket = ((entry >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
            for at in range(0, len(cuts) - 1, 1000):
                spans = list(zip(cuts[at:at + 1000], cuts[at + 1:at + 1001]))
                # Bytes of equal rank lie together, so that those of ids compress well.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[cuts[at:at + len(spans)]]), pa.array([entry[a:b].tobytes() for a, b in spans], pa.binary()),
                     pa.array([ids[a:b].view(np.uint8).reshape(-1, 8).T.tobytes() for a, b in spans], pa.binary())],
                    names=["bucket", "entries", "ids"])

    def match(entries: list[bytes], ids: list[bytes]) -> Iterator[pa.RecordBatch]:
        entry = np.frombuffer(b"".join(entries), dtype=np.int64)
        own = np.concatenate([np.frombuffer(i, dtype=np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for i in ids])
        order = np.argsort(entry)
        entry, own = entry[order], own[order]
        same = entry[1:] == entry[:-1]
        keep = np.append(same, False) | np.append(False, same)
        if keep.any():
            yield pa.RecordBatch.from_arrays([pa.array(entry[keep]), pa.array(own[keep])], names=["entry", "id"])

    @returns_memory
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, entries, ids = None, [], []
        for batch in batches:
            for bucket, some, own in zip(*(column.to_pylist() for column in batch.columns)):
                if bucket != at and entries:
                    yield from match(entries, ids)
                    entries, ids = [], []
                at = bucket
                entries.append(some)
                ids.append(own)
        if entries:
            yield from match(entries, ids)

    n = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (texts.mapInArrow(send, "bucket long, entries binary, ids binary")
            .repartition(n, "bucket").sortWithinPartitions("bucket").mapInArrow(meet, "entry long, id long"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of all pairs among a few sets."""
    n, sizes = len(sets), [len(own) for own in sets]
    element, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(n), sizes), count > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    total = np.zeros((n, n), dtype=np.float32)
    width = 1024
    cuts = np.searchsorted(column, np.arange(0, int(shared.sum()) + width, width))
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        part = np.zeros((n, width), dtype=np.float32)
        part[row[a:b], column[a:b] - i * width] = 1
        total += part @ part.T
    return total


def _sketch(elements: np.ndarray) -> bytes:
    """Counts of the elements by a part of their hash.  The counts of two sets
    differ by no more than the sets do, which rules out most unrelated pairs
    without their texts."""
    counts = np.bincount((elements >> np.uint64(20)).astype(np.int64) % _COUNTERS, minlength=_COUNTERS)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _text_blocks(n: Column, size: Column) -> Column:
    """Blocks that take the texts of ``n`` sets of ``size`` elements in all."""
    return F.ceil(F.greatest(size / _BLOCK_ELEMENTS, n / _BLOCK_SETS)).cast("int")


def _sketch_blocks(n: Column, size: Column) -> Column:
    """Blocks that take the sketches of ``n`` sets, whatever their ``size``."""
    return F.ceil(n / _BLOCK_SKETCHES).cast("int")


def _dealt(seed: int, blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(seed)), F.greatest(blocks, F.lit(1))).cast("int")


def _some_pairs(met: DataFrame, count: Callable[[Column, Column], Column]) -> DataFrame:
    """Sets that met the same smallest set, dealt in two ways into as many blocks as ``count`` says.  Each
    block is compared with itself only, so the work grows with the sets.  Copies
    that are joined in a block of one way join the blocks of the other."""
    blocks = met.groupBy("centre").agg(count(F.count("*"), F.sum("size")).alias("blocks"))
    first, second = _dealt(3, F.col("blocks")), F.col("blocks") + _dealt(5, F.col("blocks"))
    return (met.join(blocks, "centre")
            .withColumn("block", F.explode(F.when(F.col("blocks") > 1, F.array(first, second)).otherwise(F.array(first))))
            .select("centre", F.col("block").alias("low"), F.col("block").alias("high"), "block", "id", "size", "part"))


def _open_pairs(met: DataFrame, count: Callable[[Column, Column], Column]) -> DataFrame:
    """Sets that met the same smallest set, dealt into as many blocks as ``count`` says, with a row for
    each block they are compared with.  Those of the largest ``part`` have
    blocks of their own, which are not compared with each other."""
    parts = met.groupBy("centre", "part").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    most = F.max(F.struct("n", "size", "part"))
    groups = (parts.groupBy("centre").agg(most.alias("most"), F.sum("n").alias("n"), F.sum("size").alias("size"))
              .where("most.n < n").withColumn("whole", count(F.col("n"), F.col("size")) == 1)
              .select("centre", F.when(~F.col("whole"), F.col("most.part")).alias("main"),
                      F.when(F.col("whole"), 0).otherwise(count(F.col("most.n"), F.col("most.size"))).alias("joined"),
                      F.when(F.col("whole"), 1).otherwise(
                          count(F.col("n") - F.col("most.n"), F.col("size") - F.col("most.size"))).alias("rest")))
    in_main = F.col("part").eqNullSafe(F.col("main"))
    return (met.join(groups, "centre")
            .withColumn("block", F.when(in_main, _dealt(3, F.col("joined")))
                        .otherwise(F.col("joined") + _dealt(3, F.col("rest"))))
            .withColumn("other", F.explode(F.sequence(F.when(in_main, F.col("joined")).otherwise(0),
                                                      F.col("joined") + F.col("rest") - 1)))
            .select("centre", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "id", "size", "part"))


def _together(placed: DataFrame, content: DataFrame) -> DataFrame:
    """Each pair of blocks side by side, sorted, with the ``content`` of its sets."""
    n = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (placed.join(content, "id").select("centre", "low", "high", "block", "id", "size", "part", "content")
            .repartition(n, "centre", "low", "high").sortWithinPartitions("centre", "low", "high", "id"))


def _possible(placed: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The sets that may be similar to another one they are placed with and not
    yet joined to, by the sketches."""
    @returns_memory
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, ("centre", "low", "high")):
            if len(group) > 1:
                group = group.sort_by("size")
                counts = np.frombuffer(b"".join(group.column("content").to_pylist()), dtype=np.uint8)
                counts, size = counts.reshape(len(group), -1).astype(np.int16), group.column("size").to_numpy()
                part = group.column("part").to_numpy()
                # Similar sets differ in size by no more than the similarity allows.
                ends = np.searchsorted(size * percent, size * 100, side="right")
                keep = np.zeros(len(group), dtype=bool)
                for i, end in enumerate(ends):
                    differ = np.abs(counts[i + 1:end] - counts[i]).sum(axis=1, dtype=np.int32)
                    close = (100 + percent) * differ <= (100 - percent) * (size[i + 1:end] + size[i])
                    close &= part[i + 1:end] != part[i]
                    keep[i + 1:end] |= close
                    keep[i] |= close.any()
                yield from group.select(["centre", "id", "size", "part"]).filter(pa.array(keep)).to_batches()

    return stage(_together(placed, sketches).mapInArrow(near, "centre long, id long, size long, part long").distinct())


def _compare(placed: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Links among sets that are placed together, as ``a`` and ``b``: enough of
    them to connect all that are linked.  Each pair of blocks is compared as a
    product of matrices, so unrelated pairs leave no rows."""
    @returns_memory
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, ("centre", "low", "high")):
            if len(group) > 1:
                ids, block = group.column("id").to_numpy(), group.column("block").to_numpy()
                sets = [own for _, own in _text_sets(as_bytes(group.column("content").combine_chunks()), length)]
                both, sizes = _overlaps(sets), np.array([len(own) for own in sets])
                near = np.zeros(both.shape, dtype=bool)
                for i, shared in enumerate(both.astype(np.int32)):
                    near[i] = (100 + percent) * shared.astype(np.int64) >= percent * (sizes[i] + sizes)
                np.fill_diagonal(near, False)
                if group.column("low")[0] != group.column("high")[0]:
                    near &= block[:, None] != block
                one, two = np.nonzero(near)
                part = smallest_linked(ids, one, two)
                moved = part != ids
                yield pa.RecordBatch.from_arrays([pa.array(part[moved]), pa.array(ids[moved])], names=["a", "b"])

    return stage(_together(placed, texts.withColumnRenamed("text", "content")).mapInArrow(linked, "a long, b long"))


def _links(met: DataFrame, place: Callable[..., DataFrame], sketches: DataFrame, texts: DataFrame, length: int,
           percent: int) -> DataFrame:
    """Links among sets that met, for the pairs that ``place`` puts together."""
    met = _possible(place(met, _sketch_blocks), sketches, percent)
    known = stage(texts.join(met.select("id").distinct(), "id"))
    return _compare(place(met, _text_blocks), known, length, percent)


def similar_documents(docs: DataFrame, length: int = 3, percent: int = 90, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of ``percent``
    or more between their sets of ``length``-word n-grams.

    The result has a row per id, an integer: ``n_shingles``, the size of its set, and
    ``component_id``, the smallest id that it reaches by links, itself
    included.  Null texts and texts without words have an empty set and no
    links.  Rows that share an id are one document, linked by any of its texts,
    and rows without an id are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    common = common_share(docs, length, text_col)

    @returns_memory
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for _, own in _text_sets(as_bytes(batch.column(1)), length):
                sizes.append(len(own))
                digests.append(_digest(own) if len(own) else None)
                sketches.append(_sketch(own))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                              pa.array(sketches, pa.binary())], names=["id", "size", "digest", "sketch"])

    sets = stage(texts.mapInArrow(describe, "id long, size long, digest binary, sketch binary"))
    equal = stage(sets.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                  .where("digest is not null and first < last").select("digest", "first"))
    joined = stage(sets.join(equal, "digest", "left").select("id", "size", F.coalesce("first", "id").alias("first")))

    total = sets.agg(F.sum("size")).first()[0] or 0
    entries = stage(_shared_entries(texts, length, percent, common, 1 + total // _BUCKET_ENTRIES)
                    .join(joined.where("id = first").select("id", "size"), "id"))
    sketches = sets.select("id", F.col("sketch").alias("content"))

    # Each set is compared among those that share its smallest partner.
    shared = (entries.groupBy("entry").agg(F.min("id").alias("centre"), F.max("id").alias("last"))
              .where("centre < last").select("entry", "centre"))
    met = stage(entries.join(shared, "entry").groupBy("id", "size").agg(F.min("centre").alias("centre"))
                .withColumn("part", F.col("id")))
    parts = stage(connected_components(_links(met, _some_pairs, sketches, texts, length, percent)))

    # Then all are that share an entry with a set they are not yet joined to.
    entries = stage(entries.join(parts.withColumnRenamed("node", "id"), "id", "left")
                    .select("entry", "id", "size", F.coalesce("component", "id").alias("part")))
    shared = (entries.groupBy("entry").agg(F.min("id").alias("centre"), F.min("part").alias("low"), F.max("part").alias("high"))
              .where("low < high").select("entry", "centre"))
    met = stage(entries.join(shared, "entry").select("centre", "id", "size", "part").distinct())
    links = _links(met, _open_pairs, sketches, texts, length, percent)
    parts = stage(connected_components(links.union(parts.select("component", "node"))))

    return (joined.join(parts.withColumnRenamed("node", "first"), "first", "left")
            .groupBy("id").agg(F.min("size").alias("n_shingles"), F.min(F.coalesce("component", "first")).alias("component_id"))
            .withColumnRenamed("id", id_col))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 3-word n-grams agree to 90% or more."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
