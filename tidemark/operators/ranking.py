"""Order statistics without pulling a group into one task.

A rank needs the count of rows below a value, which is a prefix sum in value
order.  A window over the whole group would hold the group in one task, so
the prefix sum is built in two levels.  The distinct values are
range-partitioned (Spark samples the range bounds), so each partition holds
a contiguous slice of value order; partition totals give each slice's offset
in a window of at most one row per slice, and a window inside each slice
adds the local running sum.  Each task then holds one slice.  The result is
exact; only the slice bounds are sampled.

Both branches (slice totals and in-slice sums) read one range exchange,
which Spark reuses within the query (``spark.sql.exchange.reuse``, on by
default), so they see the same sampled bounds; a lost executor recomputes
its map output with the partitioner's fixed bounds.  Where reuse is turned
off, the range-partitioned values are staged once instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import join_groups
from tidemark.session import stage


def exchange_reuse(spark: SparkSession) -> bool:
    """Whether Spark shares one exchange between identical plan branches."""
    return spark.conf.get("spark.sql.exchange.reuse", "true").lower() != "false"


def value_counts_with_offsets(df: DataFrame, by: Sequence[str], value: str,
                              ranges: int | None = None) -> DataFrame:
    """(by..., value, cnt, below, n): each distinct non-NULL value with its
    count, the number of rows of its group with a smaller value, and the
    group size.  ``ranges`` defaults to the session's shuffle partitions,
    which a cluster sizes to its data."""
    by = list(by)
    if ranges is None:
        ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    present = F.col(value).isNotNull()
    if df.schema[value].dataType.typeName() in ("double", "float"):
        present = present & ~F.isnan(F.col(value))
    rows = df.where(present)
    counts = rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("cnt"))
    keyed = (counts.repartitionByRange(ranges, *by, value)
             .withColumn("range", F.spark_partition_id()))
    if not exchange_reuse(df.sparkSession):
        keyed = stage(keyed)
    totals = keyed.groupBy(*by, "range").agg(F.sum("cnt").alias("range_cnt"))
    before = (Window.partitionBy(*by).orderBy("range")
              .rowsBetween(Window.unboundedPreceding, -1))
    group = Window.partitionBy(*by)
    offsets = totals.select(
        *by, "range", F.coalesce(F.sum("range_cnt").over(before), F.lit(0)).alias("offset"),
        F.sum("range_cnt").over(group).alias("n"))
    inside = (Window.partitionBy(*by, "range").orderBy(value)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (join_groups(keyed, offsets, by, ["range"])
            .select(*by, value, "cnt",
                    (F.col("offset") + F.coalesce(F.sum("cnt").over(inside), F.lit(0)))
                    .alias("below"), "n"))


def average_ranks(df: DataFrame, by: Sequence[str], value: str,
                  rank_name: str = "rank") -> DataFrame:
    """Each row with the average 1-based rank of its value within its group
    (ties share the mean rank)."""
    by = list(by)
    ranks = value_counts_with_offsets(df, by, value).select(
        *by, value, (F.col("below") + (F.col("cnt") + 1) / 2.0).alias(rank_name))
    return join_groups(df, ranks, by, [value], "left")


def _holds_position(k: Column) -> Column:
    """True on the distinct value whose rows cover 0-based position k."""
    return (F.col("below") <= k) & (k < F.col("below") + F.col("cnt"))


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str,
                    probs: Sequence[float]) -> DataFrame:
    """Quantiles with linear interpolation between the order statistics at
    positions p * (n - 1): one column ``q<i>`` per probability, plus ``n``.
    Groups without a non-NULL value are absent."""
    by = list(by)
    vc = value_counts_with_offsets(df, by, value)
    aggs = [F.max("n").alias("n")]
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(p)
        aggs += [F.max(F.when(_holds_position(F.floor(pos)), F.col(value))).alias(f"_lo{i}"),
                 F.max(F.when(_holds_position(F.ceil(pos)), F.col(value))).alias(f"_hi{i}"),
                 F.max(pos - F.floor(pos)).alias(f"_fr{i}")]
    out = vc.groupBy(*by).agg(*aggs)
    return out.select(
        *by, "n",
        *[(F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_fr{i}"))
          .alias(f"q{i}") for i in range(len(probs))])
