"""Approximate nearest neighbours by an inverted multi-index.

Both halves of a vector are quantised on their own, so two short lists of
centroids name a grid of cells, one for each pair.  A query ranks the centroids
of either half, and a heap then visits the pairs in falling order of their
summed inner product until the cells hold enough vectors.  Those are compared
with the query exactly.

How many are enough depends on the data: clustered vectors need few, evenly
spread ones a large share.  So the share is measured on the sample from which
the centroids are learned.

The grid is dealt out by its first centroid.  Rows of the grid that hold many
vectors, or that many queries visit, are cut into blocks, so no task holds more
than one block of vectors.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import stage

#: Most vectors from which the index learns; it holds all vectors.
SAMPLE_ROWS = 10_000

#: Most centroids per half.  The grid has at most the square of that.
MOST_CENTROIDS = 256

_CELL_ROWS = 12
_BLOCK_ROWS, _BLOCK_QUERIES = 8192, 1 << 16
_AT_ONCE = 256


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Lists as rows in double precision; shorter ones end in zeros."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), dims))
    out[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _closest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(axis=1) - 2 * x @ centroids.T).argmin(axis=1)


def _centroids(x: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Centroids of ``x`` by k-means."""
    rng = np.random.default_rng(seed)
    found = x[rng.choice(len(x), k, replace=False)].copy()
    for _ in range(12):
        own = _closest(x, found)
        order = np.argsort(own, kind="stable")
        used, starts, sizes = np.unique(own[order], return_index=True, return_counts=True)
        found[used] = np.add.reduceat(x[order], starts, axis=0) / sizes[:, None]
    return found


def visit_cells(one: np.ndarray, two: np.ndarray, counts: list[list[int]], needed: float) -> list[tuple[int, int]]:
    """Pairs of centroids in falling order of ``one[i] + two[j]``, without the
    empty ones, until they hold ``needed`` vectors."""
    first, second = np.argsort(-one).tolist(), np.argsort(-two).tolist()
    one, two = one[first].tolist(), two[second].tolist()
    heap, found, held = [(-one[0] - two[0], 0, 0)], [], 0
    while heap and held < needed:
        _, i, j = heapq.heappop(heap)
        n = counts[first[i]][second[j]]
        if n:
            found.append((first[i], second[j]))
            held += n
        if j + 1 < len(two):
            heapq.heappush(heap, (-one[i] - two[j + 1], i, j + 1))
        # Each pair has one predecessor, so none is pushed twice.
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (-one[i + 1] - two[0], i + 1, 0))
    return found


@dataclass
class MultiIndex:
    """Centroids of either half, and the share of all vectors that a query
    visits."""

    first: np.ndarray
    second: np.ndarray
    share: float = 1.0

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, :self.first.shape[1]], x[:, self.first.shape[1]:]

    def cells(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both centroids of every vector."""
        one, two = self.halves(x)
        return _closest(one, self.first), _closest(two, self.second)

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of either half with its centroids."""
        one, two = self.halves(x)
        return one @ self.first.T, two @ self.second.T


def train(x: np.ndarray, rows: int, k: int, recall: float, seed: int = 7) -> MultiIndex:
    """Learn an index for ``rows`` vectors from the sample ``x``.

    The share of vectors to visit is the one that reaches ``recall`` of the
    sample's own neighbours.  Those are further away than the neighbours among
    all vectors, which are found sooner."""
    size = min(len(x), MOST_CENTROIDS, max(1, round(math.sqrt(rows / _CELL_ROWS))))
    half = x.shape[1] // 2
    index = MultiIndex(_centroids(x[:, :half], size, seed), _centroids(x[:, half:], size, seed + 1))
    if len(x) < 3:
        return index
    one, two = index.cells(x)
    cell = one * size + two
    asked = x[:_AT_ONCE]
    near = asked @ x.T
    np.fill_diagonal(near, -np.inf)
    near = np.argsort(-near, axis=1)[:, :min(k, len(x) - 1)]
    one, two = index.scores(asked)
    order = np.argsort(-(one[:, :, None] + two[:, None, :]).reshape(len(asked), -1), axis=1)
    seen = np.cumsum(np.bincount(cell, minlength=size * size)[order], axis=1) / len(x)
    share = np.empty_like(seen)
    np.put_along_axis(share, order, seen, axis=1)
    index.share = float(np.quantile(np.take_along_axis(share, cell[near], axis=1), recall))
    return index


def _usable(vector: Column) -> Column:
    return (F.coalesce(F.exists(vector, lambda v: v != 0), F.lit(False))
            & F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))), F.lit(False)))


def _sample(entries: DataFrame, rows: int, dims: int) -> np.ndarray:
    """At most ``SAMPLE_ROWS`` vectors, chosen by their hashes.  Tasks send
    about twice as many in all."""
    order = F.xxhash64("vector", F.lit(5))
    share = min(1.0, 2 * SAMPLE_ROWS / rows)
    found = (entries.where(F.pmod(order, F.lit(1 << 40)) < int(share * (1 << 40))).select(order.alias("order"), "vector")
             .orderBy("order", "vector").limit(SAMPLE_ROWS).select("vector").toArrow())
    return _matrix(found.column(0).combine_chunks(), dims)


def _best(entries: dict, queries: pa.RecordBatch, dims: int, k: int) -> Iterator[pa.RecordBatch]:
    """The nearest ids of a block for each query, among the cells it visits."""
    for at in range(0, len(queries), _AT_ONCE):
        some = queries.slice(at, _AT_ONCE)
        scores = _matrix(some.column("vector"), dims) @ entries["x"].T
        visited = np.zeros((len(some), MOST_CENTROIDS), dtype=bool)
        cells = some.column("cells")
        visited[np.repeat(np.arange(len(some)), pc.list_value_length(cells).to_numpy()), cells.flatten().to_numpy()] = True
        scores[~visited[:, entries["cell"]]] = -np.inf
        if scores.shape[1] > k + 1:
            # One more than asked for, as the query itself may be among them; all ties stay.
            least = np.partition(scores, -k - 1, axis=1)[:, -k - 1]
        else:
            least = np.full(len(some), -np.inf)
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        copies = entries["copies"][column]
        first = np.repeat(entries["ends"][column] - copies, copies)
        found = entries["ids"][first + np.arange(len(first)) - np.repeat(np.cumsum(copies) - copies, copies)]
        row, score = np.repeat(row, copies), np.repeat(scores[row, column], copies)
        own = some.column("id").to_numpy()
        other = found != own[row]
        row, score, found = row[other], score[other], found[other]
        order = np.lexsort((found, -score, row))
        row, score, found = row[order], score[order], found[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        row, score, found = row[place < k], score[place < k], found[place < k]
        yield pa.RecordBatch.from_arrays([pa.array(own[row]), some.column("key").take(pa.array(row)), pa.array(found),
                                          pa.array(score)], names=["query", "key", "found", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Both tables have an integer id and a vector.  The result has ``query_id``,
    ``rank`` (from 1), the id found, and ``score``, the exact inner product;
    ties go to the smaller id.  A query doesn't find its own id.  About
    ``recall`` of the true neighbours are found, and always ``k`` or all there
    are.  Null and zero vectors and those with null or non-finite components
    neither search nor are found.  Of vectors that differ in length, the shorter
    one counts as ended by zeros.  Repeated rows count once; rows that share an
    id but not the vector are found, and search, each for itself.
    """
    spark = vectors.sparkSession
    names = F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    usable = F.col("id").isNotNull() & _usable(F.col("vector"))
    key = F.xxhash64("vector")
    # Equal vectors are one entry, and only the smallest of their ids can be among the nearest.
    smallest = F.dense_rank().over(Window.partitionBy("key", "vector").orderBy("id"))
    entries = stage(vectors.select(*names).where(usable).withColumn("key", key).withColumn("n", smallest)
                    .where(F.col("n") <= k + 1).groupBy("key", "vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
                    .select("vector", "ids"))
    asked = queries.select(*names).where(usable).distinct().withColumn("key", key)
    rows, longest = entries.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not rows:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    dims = max(longest, asked.agg(F.max(F.size("vector"))).first()[0] or 0)
    index = train(_sample(entries, rows, dims), rows, k, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = index.cells(_matrix(batch.column("vector"), dims))
            yield pa.RecordBatch.from_arrays([pa.array(one, pa.int32()), pa.array(two, pa.int32()), *batch.columns],
                                             names=["first", "second", "vector", "ids"])

    placed = stage(entries.mapInArrow(place, "first int, second int, vector array<double>, ids array<long>"))
    # The grid has a bounded number of cells, so its counts can go to every task.
    counts = np.zeros((len(index.first), len(index.second)), dtype=np.int64)
    for one, two, n in placed.groupBy("first", "second").count().collect():
        counts[one, two] = n
    listed, needed = counts.tolist(), max(k + 1, index.share * rows)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = index.scores(_matrix(batch.column("vector"), dims))
            origin, first, cells = [], [], []
            for i in range(len(batch)):
                visited: dict[int, list[int]] = {}
                for a, b in visit_cells(one[i], two[i], listed, needed):
                    visited.setdefault(a, []).append(b)
                origin += [i] * len(visited)
                first += visited.keys()
                cells += visited.values()
            own = batch.take(pa.array(origin, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(first, pa.int32()), pa.array(cells, pa.list_(pa.int32())), *own.columns],
                                             names=["first", "cells", "id", "vector", "key"])

    routed = stage(asked.mapInArrow(route, "first int, cells array<int>, id long, vector array<double>, key long"))
    searches = np.zeros(len(counts), dtype=np.int64)
    for one, n in routed.groupBy("first").count().collect():
        searches[one] = n
    of_row = lambda sizes, most: F.element_at(F.lit([max(1, math.ceil(n / most)) for n in sizes.tolist()]), F.col("first") + 1)
    blocks, parts = of_row(counts.sum(axis=1), _BLOCK_ROWS), of_row(searches, _BLOCK_QUERIES)
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = ("first", "block", "part", "asks")
    met = (placed.withColumn("block", F.pmod(F.xxhash64("vector"), blocks).cast("int")).withColumn("part", every(parts))
           .select("first", "block", "part", F.lit(0).alias("asks"), F.array("second").alias("cells"), "vector", "ids",
                   F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("key"))
           .unionByName(routed.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).withColumn("block", every(blocks))
                        .select("first", "block", "part", F.lit(1).alias("asks"), "cells", "vector", "id", "key"),
                        allowMissingColumns=True)
           .repartition(n, "first", "block", "part").sortWithinPartitions(*group))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, entries = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy() for name in group])
            cuts = [0, *(np.flatnonzero((np.diff(keys, axis=1) != 0).any(axis=0)) + 1).tolist(), len(batch)]
            for begin, end in zip(cuts, cuts[1:]):
                *block, asks = keys[:, begin].tolist()
                if block != at:
                    at, held, entries = block, [], None
                if not asks:
                    held.append(batch.slice(begin, end - begin))
                    continue
                if held:
                    table = pa.Table.from_batches(held).combine_chunks()
                    ids = table.column("ids").combine_chunks()
                    copies = pc.list_value_length(ids).to_numpy().astype(np.int64)
                    entries = {"x": _matrix(table.column("vector").combine_chunks(), dims), "ids": ids.flatten().to_numpy(),
                               "copies": copies, "ends": np.cumsum(copies),
                               "cell": table.column("cells").combine_chunks().flatten().to_numpy()}
                    held = []
                if entries:
                    yield from _best(entries, batch.slice(begin, end - begin), dims, k)

    best = Window.partitionBy("query", "key").orderBy(F.desc("score"), "found")
    return (met.mapInArrow(search, "query long, key long, found long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", F.col("found").alias(id_col), "score"))


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
