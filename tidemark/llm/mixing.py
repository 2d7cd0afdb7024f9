"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order.  A document's
virtual finish time is the number of words its source has sent once it is
through, divided by the source's weight.  Taking documents of all sources in
the order of their finish times serves each source in proportion to its
weight, and the queue is cut where the total budget is reached.  A source that
runs out starts again, up to a number of passes; after that its share goes to
the others by weight, because their finish times are all that is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import stage

#: Weights of the sources in code-point order, repeating; null comes last.
SOURCE_WEIGHTS = (5, 2, 1)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Documents of a source that are put in order together.
_SLICE_ROWS = 2_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], passes: int) -> DataFrame:
    """Add ``source_no``, ``weight`` and ``target`` to one row per source with
    its ``source_size``.

    The targets share out the sum of all sizes by weight.  A source gets at
    most ``passes`` times its own size, and what exceeds that is shared among
    the others until no target is above its limit.  The levels at which sources
    reach their limits are put in order, so that one pass over them finds the
    level at which the sum is spent.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          (F.col("source_no") % len(weights) + 1).cast("int"))
    limit = passes * F.col("source_size")
    by_level = Window.orderBy("full_at", "source_no")
    spent = F.coalesce(F.sum(limit).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    waiting = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sources.withColumn("source_no", number).withColumn("weight", weight)
            .withColumn("full_at", limit / F.col("weight"))
            .withColumn("budget", F.sum("source_size").over(everything))
            .withColumn("level", (F.col("budget") - spent) / waiting)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level")))
                        .over(everything).getField("level"))
            .withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.coalesce("level", F.col("full_at"))))
            .drop("full_at", "level", "budget"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, passes: int = 3,
                seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Decide how often the mix takes each document.

    The result has a row per row of ``docs``: its id, ``size`` in words,
    ``source``, ``source_size``, the source's ``target`` in words, ``copies``
    (0 to ``passes``) and ``taken`` words, which is ``copies`` times ``size``.
    Null is a source like any other, a null or empty text has size 0, and
    repeated rows count each for itself.  The order of a source's documents
    depends only on their ids and ``seed``, so reruns agree.  Only ids, sources
    and sizes are sorted, never texts.
    """
    sized = stage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              word_count(F.col(text_col)).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = stage(source_targets(sources, weights, passes))
    budget = sized.agg(F.sum("size")).first()[0] or 0

    # A source is cut into slices of its shuffled order, so that the running
    # total of a source of any size is made of slice totals and short windows.
    shuffled = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 1)
    slices = F.ceil(F.col("rows") / _SLICE_ROWS)
    joined = (sized.withColumnRenamed("source", "of")
              .join(sources, F.col("of").eqNullSafe(F.col("source"))).drop("of")
              .withColumn("shuffled", shuffled)
              .withColumn("slice", F.floor(F.col("shuffled") / F.lit(2.0 ** 63) * slices)))
    earlier = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (joined.groupBy("source_no", "slice").agg(F.sum("size").alias("slice_size"))
              .withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).drop("slice_size"))
    running = (Window.partitionBy("source_no", "slice").orderBy("shuffled", "id")
               .rowsBetween(Window.unboundedPreceding, 0))
    queued = stage(joined.join(before, ["source_no", "slice"])
                   .withColumn("sent", F.col("before") + F.sum("size").over(running)))

    turn = lambda n: F.struct(((F.col("source_size") * n + F.col("sent")) / F.col("weight")).alias("finish"),
                              F.col("source_no").alias("source_no"), F.lit(n).alias("pass"),
                              F.col("sent").alias("sent"), F.col("shuffled").alias("shuffled"))
    turns = [turn(n) for n in range(passes)]
    last = _last_turn(queued.select("size", F.explode(F.array(*turns)).alias("turn")), budget)
    if last is None:
        copies = F.lit(0)
    else:
        end = F.struct(*(F.lit(value) for value in last)).cast(
            "struct<finish: double, source_no: int, pass: int, sent: long, shuffled: long>")
        copies = sum(((t <= end).cast("int") for t in turns), F.lit(0))
    return (queued.withColumn("copies", copies)
            .select(F.col("id").alias(id_col), "size", "source", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def _last_turn(turns: DataFrame, budget: int):
    """The last turn, in the order of all turns, that still fits the budget.

    The turns are range-sorted into a table, the totals of its ranges show
    where the budget ends, and only that range is added up turn by turn."""
    n = max(1, int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = stage(turns.repartitionByRange(n, "turn").withColumn("range", F.spark_partition_id()))
    upto = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    totals = (ranged.groupBy("range").agg(F.sum("size").alias("size"))
              .withColumn("through", F.sum("size").over(upto)))
    found = totals.where(F.col("through") >= budget).orderBy("range").first()
    if found is None:
        return None
    inside = (ranged.where(F.col("range") == found["range"])
              .withColumn("through", F.lit(found["through"] - found["size"]) + F.sum("size").over(
                  Window.orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow))))
    fits = inside.where(F.col("through") <= budget).agg(F.max("turn").alias("turn")).first()["turn"]
    if fits is None:
        fits = ranged.where(F.col("range") < found["range"]).agg(F.max("turn").alias("turn")).first()["turn"]
    return fits


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents by the source weights, to as many words as they have."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")
