"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random, and the axis to which it then points, with its
sign, is its hash: near vectors mostly share it.  A rotation is three rounds of
random signs and a fast Hadamard transform, which takes d log d steps.  A few
such hashes name a bucket of a table, and each vector also goes to the buckets
of its next best axes, so few tables are needed.  Vectors that meet in a bucket
are compared exactly.

A bucket over a fixed size is cut into blocks, and each pair of blocks is
compared on its own, so no task holds a whole bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import runs_of_groups
from tidemark.llm.components import connected_components, smallest_linked
from tidemark.llm.hashing import mix
from tidemark.session import stage

BLOCK_ROWS = 1024
#: Vectors for which a bucket should have a place.
_BUCKET_ROWS = 100
#: Chance at least that two vectors at the threshold share a hash or a probe.
_AGREE = 0.75
#: Chance at most that such a pair meets in no table.
_MISS = 0.002


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of 2."""
    rows, width, half = len(x), x.shape[1], 1
    while half < width:
        x = x.reshape(rows, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(rows, width)


def shape_of_tables(rows: int, dims: int) -> tuple[int, int]:
    """Hashes per bucket and number of tables, for so many vectors of a label."""
    axes = 2 << max(0, dims - 1).bit_length()
    hashes = max(1, math.ceil(math.log(max(2.0, rows / _BUCKET_ROWS)) / math.log(axes)))
    return hashes, math.ceil(math.log(_MISS) / math.log(1 - _AGREE ** hashes))


def buckets(vectors: np.ndarray, hashes: int, tables: int, seed: int = 1) -> np.ndarray:
    """Buckets of each vector, the same number for all: in every table that of
    its best axes, and for each hash that with the second best instead."""
    rows, dims = vectors.shape
    width = 1 << max(0, dims - 1).bit_length()
    padded = np.zeros((rows, width))
    padded[:, :dims] = vectors
    rng, found = np.random.default_rng([seed, width]), []
    for table in range(tables):
        best = []
        for _ in range(hashes):
            x = padded
            for _ in range(3):
                x = hadamard(x * rng.choice([-1.0, 1.0], width))
            both = np.concatenate([x, -x], axis=1)
            first = both.argmax(axis=1)
            both[np.arange(rows), first] = -np.inf
            best.append(np.stack([first, both.argmax(axis=1)], axis=1).astype(np.uint64))
        for other in range(-1, hashes):
            key = np.full(rows, table + 1, dtype=np.uint64)
            for i, axes in enumerate(best):
                key = mix(key * np.uint64(1 << 20) + axes[:, int(i == other)])
            found.append(key)
    return np.stack(found, axis=1).view(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _scaled(x: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1 in double precision."""
    x = x.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _lists(x: np.ndarray) -> pa.ListArray:
    """A list per row of a matrix."""
    ends = np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(x).ravel()))


def _alike(bounds: list[int], sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of successive groups whose vectors have one length."""
    own = sizes[bounds[:-1]]
    cuts = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
    return zip(cuts, cuts[1:])


def _links(rows: dict[str, np.ndarray], x: np.ndarray, least: float) -> dict | None:
    """Links within a block or between two: for each vector how many others it
    links with here and in no earlier bucket, and its part's smallest id."""
    near = x @ x.T >= least
    n, bucket = len(x), rows["bucket"][0]
    near.flat[::n + 1] = False
    if not near.any():
        return None
    if rows["low"][0] != rows["high"][0]:
        near &= rows["block"][:, None] != rows["block"]
    one, two = np.nonzero(near)
    if not len(one):
        return None
    counts = np.zeros(n)
    for at in range(0, len(one), 1 << 16):
        a, b = one[at:at + (1 << 16)], two[at:at + (1 << 16)]
        mine = rows["buckets"][a]
        common = (mine[:, :, None] == rows["buckets"][b][:, None, :]).any(axis=2)
        here = np.where(common, mine, np.iinfo(np.int64).max).min(axis=1) == bucket
        counts += np.bincount(a[here], weights=rows["copies"][b[here]], minlength=n)
    part, linked = smallest_linked(rows["id"], one, two), near.any(axis=1)
    return {"id": rows["id"][linked], "links": counts[linked].astype(np.int64), "part": part[linked]}


def similar_vectors(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``least``.

    The result has a row per row of ``vectors``: its integer id, ``n_links``,
    ``component_id`` (the smallest id that it reaches by links, itself included)
    and ``kept`` (it is that smallest one).  Vectors with a null label, null or
    zero vectors, and those with null or non-finite components have no links,
    and neither have vectors of different lengths with each other.  Equal
    vectors are compared with others once.  No link is below ``least``; a link
    is missed with a chance of under 1%.
    """
    vector = F.col("vector")
    valid = (F.col("label").isNotNull() & F.coalesce(F.exists(vector, lambda v: v != 0), F.lit(False))
             & F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))), F.lit(False)))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("vector"))
    distinct = stage(rows.where(valid & F.col("id").isNotNull()).groupBy("label", "vector")
                     .agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    dims = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    # Labels have buckets of their own, so the largest one decides.
    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    hashes, tables = shape_of_tables(most, dims)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("vector")).to_numpy()
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                found = buckets(_scaled(_matrix(batch.column("vector").take(pa.array(own)))), hashes, tables)
                # Labels and lengths have buckets of their own.
                key = batch.column("key").take(pa.array(own)).to_numpy().view(np.uint64)
                found = mix(found.view(np.uint64) + mix(key + np.uint64(size))[:, None]).view(np.int64)
                part = batch.take(pa.array(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("copies"), part.column("vector"), _lists(found)],
                    names=["id", "copies", "vector", "buckets"])

    kind = distinct.schema["vector"].dataType.simpleString()
    placed = stage(distinct.withColumn("key", F.xxhash64("label"))
                   .mapInArrow(place, f"id long, copies long, vector {kind}, buckets array<long>"))
    met = placed.select("*", F.explode(F.array_distinct("buckets")).alias("bucket"))
    filled = stage(placed.select(F.explode(F.array_distinct("buckets")).alias("bucket")).groupBy("bucket").count()
                   .where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS).cast("int")).drop("count"))
    block = F.pmod(F.xxhash64("id", F.lit(3)), F.col("blocks")).cast("int")
    pairs = (met.join(filled, "bucket").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .select("bucket", "low", "high", "block", "id", "copies", "vector", "buckets"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most groups are tiny, so columns are unpacked for many at once.
        for table, bounds in runs_of_groups(batches, ("bucket", "low", "high")):
            columns = {c: table.column(c).to_numpy() for c in ("bucket", "low", "high", "block", "id", "copies")}
            columns["buckets"] = _matrix(table.column("buckets").combine_chunks())
            lists = table.column("vector").combine_chunks()
            sizes = pc.list_value_length(lists).to_numpy()
            for at, until in _alike(bounds, sizes):
                first = bounds[at]
                x = _scaled(_matrix(lists.slice(first, bounds[until] - first)))
                for begin, end in zip(bounds[at:until], bounds[at + 1:until + 1]):
                    if end - begin > 1:
                        links = _links({c: v[begin:end] for c, v in columns.items()}, x[begin - first:end - first], least)
                        if links:
                            yield pa.RecordBatch.from_arrays(list(map(pa.array, links.values())), names=list(links))

    n = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = stage(pairs.repartition(n, "bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "id")
                  .mapInArrow(compare, "id long, links long, part long"))
    parts = stage(connected_components(links.select(F.col("id").alias("a"), F.col("part").alias("b"))))
    counted = (distinct.select(F.col("id").alias("first"), "copies")
               .join(links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
               .join(parts.withColumnRenamed("node", "first"), "first", "left")
               .where("links is not null or component is not null or copies > 1"))
    # Rows find their distinct vector by its values, or by its id if it has no copies.
    equal = stage(distinct.where("copies > 1").select("label", "vector", F.col("id").alias("first")))
    valid_id = F.when(valid, F.coalesce("first", "id"))
    return (rows.join(equal, ["label", "vector"], "left").select("id", valid_id.alias("first"))
            .join(stage(counted), "first", "left")
            .select(F.col("id").alias(id_col),
                    (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    F.coalesce("component", "first", "id").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col(id_col))))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
