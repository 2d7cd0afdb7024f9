"""Merkle manifest of a dataset: one digest stands for all rows.

Each row is a leaf, hashed from its columns.  The leaves of a group, in order,
form a tree in which every run of ``WIDTH`` nodes has a parent; the roots of all
groups form a last tree in the same way.  Whoever holds the final root can check
a single row with the digests of its siblings on the way up.

A level joins its nodes with themselves: a node computes the positions of its
siblings by shifting its own slot within the run, and an equijoin fetches their
digests.  The node in slot zero then holds its whole run and emits the parent.
Proofs are put together from the root down, so what rows share is joined once
per run and not once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stage

#: Nodes that have one parent.
WIDTH = 8

_SIZE = 32
_NOTHING = bytearray()


def _digest(nodes: Column) -> Column:
    """SHA-256 of the hexadecimal text of digests that follow each other."""
    return F.unhex(F.sha2(F.lower(F.hex(nodes)), 256))


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: of each value its length in bytes, a colon and its text,
    and a hyphen for null, so that no two rows read alike."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256))


def _numbered(rows: DataFrame) -> DataFrame:
    """Nodes of trees from rows with ``group``, ``place``, ``digest`` and
    ``row``: a number for the ``tree``, in the order of the groups, the position
    ``at`` which a row has in it, and the tree's ``size``.

    Rows are sorted by range, so a large group lies in many tasks.  Only the
    number of rows per group and range is added up in order."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = "group", "place", "digest"
    ranged = stage(rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
                   .withColumn("number", F.monotonically_increasing_id()))
    of_range = F.shiftright("number", 33)
    tree = Window.partitionBy("group")
    spans = stage(ranged.groupBy("group", of_range.alias("range")).agg(F.min("number").alias("first"), F.count("*").alias("n"))
                  .select(F.col("group").alias("of"), "range", "first", F.min("first").over(tree).alias("tree"),
                          F.sum("n").over(tree).alias("size"),
                          (F.sum("n").over(tree.orderBy("range")) - F.col("n")).alias("before")))
    return (ranged.join(spans, F.col("group").eqNullSafe(F.col("of")) & (of_range == F.col("range")))
            .select("tree", (F.col("before") + F.col("number") - F.col("first")).alias("at"), "size", "digest", "row"))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """All levels of the trees from the leaves up, each node with its
    ``siblings``, the digests of the others of its run."""
    levels = []
    slot = F.col("at") % WIDTH
    run = F.least(F.lit(WIDTH), F.col("size") - F.col("at") + slot)
    while True:
        asked = (nodes.where(run > 1).select("tree", F.col("at").alias("node"), (F.col("at") - slot).alias("start"),
                                             slot.alias("slot"), run.alias("run"))
                 .withColumn("shift", F.explode(F.sequence(F.lit(1), F.col("run") - 1)))
                 .select("tree", "node", (F.col("start") + (F.col("slot") + F.col("shift")) % F.col("run")).alias("at")))
        siblings = (asked.join(nodes.select("tree", "at", "digest"), ["tree", "at"]).groupBy("tree", F.col("node").alias("at"))
                    .agg(F.sort_array(F.collect_list(F.struct("at", "digest"))).alias("others"))
                    .select("tree", "at", F.aggregate("others", F.lit(_NOTHING), lambda all, one: F.concat(all, one["digest"])).alias("siblings")))
        level = stage(nodes.join(siblings, ["tree", "at"], "left").withColumn("siblings", F.coalesce("siblings", F.lit(_NOTHING))))
        levels.append(level)
        if level.where("size > 1").isEmpty():
            return levels
        nodes = level.where((F.col("size") > 1) & (slot == 0)).select(
            "tree", (F.col("at") / WIDTH).cast("long").alias("at"), F.ceil(F.col("size") / WIDTH).alias("size"),
            _digest(F.concat("digest", "siblings")).alias("digest"))


def _roots(levels: list[DataFrame]) -> DataFrame:
    found = [level.where("size = 1").select("tree", "digest") for level in levels]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def _paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their ``path`` and all other columns of ``above``, which
    has a row for each ``tree``: what lies over its root."""
    carried = [name for name in above.columns if name not in ("tree", "path")]
    found = None
    for level in reversed(levels):
        own = ["row", "digest"] if level is levels[0] else []
        paths = level.where("size = 1").join(above, "tree").select("tree", "at", "path", *carried, *own)
        if found is not None:
            step = F.array(F.struct((F.col("at") % WIDTH).cast("int").alias("slot"), "siblings"))
            paths = paths.union(
                level.where("size > 1").withColumn("over", (F.col("at") / WIDTH).cast("long"))
                .join(found.withColumnRenamed("at", "over"), ["tree", "over"])
                .select("tree", "at", F.concat(step, "path").alias("path"), *carried, *own))
        found = paths
    return found


def prove_rows(rows: DataFrame, columns: list[str], group_col: str, order_col: str,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Build the manifest of all rows, with a proof for each.

    A row is hashed from ``columns``.  Rows with equal ``group_col`` form a
    tree, in the order of ``order_col``; groups are ordered by value, null
    first.  The result has a row per row: struct ``row`` with ``order_col`` and
    the columns named in ``keep``, the digests ``leaf``, ``subroot`` (of its
    tree) and ``root`` (of all), and its ``path``, an array that gives for each
    level the row's ``slot`` in its run and the other digests of the run.

    Any column may be null.  Repeated rows are leaves of their own, and rows
    that share a place are ordered by their digests.  An empty table has no
    manifest and gives no rows.
    """
    leaves = rows.select(F.col(group_col).alias("group"), F.col(order_col).alias("place"),
                         row_digest(*columns).alias("digest"), F.struct(order_col, *keep).alias("row"))
    levels = _grow(_numbered(leaves))
    subroots = _roots(levels).select(F.lit(0).alias("group"), F.col("tree").alias("place"), "digest",
                                     F.struct("tree").alias("row"))
    upper = _grow(_numbered(subroots))
    steps = "array<struct<slot: int, siblings: binary>>"
    root = _roots(upper).select("tree", F.array().cast(steps).alias("path"), F.col("digest").alias("root"))
    above = _paths(upper, root).select("row.tree", "path", "root", F.col("digest").alias("subroot"))
    return _paths(levels, stage(above)).select("row", F.col("digest").alias("leaf"), "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path.  It equals the
    manifest's root only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: _digest(F.concat(
        F.substring(step["siblings"], F.lit(1), step["slot"] * _SIZE), node,
        F.substring(step["siblings"], step["slot"] * _SIZE + 1, F.lit(WIDTH * _SIZE)))))


def path_digest(path: Column) -> Column:
    """Digest of all sibling digests on the way up."""
    return _digest(F.aggregate(path, F.lit(_NOTHING), lambda all, step: F.concat(all, step["siblings"])))
