"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of every node's component.

    ``links`` has columns ``a`` and ``b``.  The result has ``node`` and
    ``component`` for each node with a link to another.

    Each round hangs every node's larger neighbours on its smallest one, and
    then its smaller neighbours as well, which shortens all paths until each
    component is a star around its smallest node.  Minimums are aggregated
    before they are shuffled, so a node may have any number of links.
    """
    links = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # Larger neighbours go to the smallest of a node's neighbourhood.
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = stage(links.select(F.col("b").alias("node"), F.col("a").alias("far"))
                      .join(least.withColumnRenamed("a", "node"), "node")
                      .select(F.col("far").alias("a"), F.col("least").alias("b")).distinct())
        # Then a node's smaller neighbours go to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(least, "a")
        small = stage(joined.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
                      .union(least.select("a", F.col("least").alias("b"))).distinct())
        # In a star no node is both a member and a centre, or a member of two.
        centres = small.select(F.col("b").alias("a")).distinct()
        if (small.join(centres, "a", "left_semi").isEmpty()
                and small.groupBy("a").count().where("count > 1").isEmpty()):
            return small.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                centres.select(F.col("a").alias("node"), F.col("a").alias("component")))
        links = small


def smallest_linked(ids: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """For each of a few nodes the smallest id of its component.  ``one`` and
    ``two`` are the positions that links join, each link in both directions."""
    order = np.argsort(ids, kind="stable")
    part = np.empty(len(ids), dtype=np.int64)
    part[order] = np.arange(len(ids))
    while True:
        lower = part.copy()
        np.minimum.at(lower, one, part[two])
        if (lower == part).all():
            return ids[order[part]]
        part = lower
