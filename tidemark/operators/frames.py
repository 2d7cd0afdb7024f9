"""General table operators: selection, cleaning, joins, aggregation,
reshaping, ranking and set operations.

Each takes a DataFrame first and returns a DataFrame, so they chain with
``DataFrame.transform``.  They are thin where Spark already says it all and
add the semantics that plain calls leave open: NULL handling, group-wise
fills, deterministic tie-breaking and shares.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import clip
from tidemark.functions.text import strip


def select_where(df: DataFrame, columns: Sequence[str | Column] | Mapping[str, Column],
                 predicate: Column | None = None) -> DataFrame:
    """Rows matching ``predicate`` with the given columns; a mapping names
    derived columns."""
    rows = df.where(predicate) if predicate is not None else df
    if isinstance(columns, Mapping):
        return rows.select(*[(F.col(c) if isinstance(c, str) else c).alias(name)
                             for name, c in columns.items()])
    return rows.select(*columns)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert columns; values that do not convert become NULL."""
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None,
                 how: str = "any") -> DataFrame:
    """Rows without missing values in ``cols`` (all columns by default);
    NaN counts as missing."""
    return df.dropna(how=how, subset=list(cols) if cols else None)


def fill_missing(df: DataFrame, cols: Sequence[str], strategy: str = "constant",
                 value=None, by: Sequence[str] = ()) -> DataFrame:
    """Fill NULLs with a constant, or with the mean, median or lowest mode of
    the column within each ``by`` group.  Statistics are aggregated per
    group and joined back NULL-safely on the keys, so no group is held in
    one task."""
    cols, by = list(cols), list(by)
    if strategy == "constant":
        return df.fillna(value, subset=cols)
    if strategy == "mean":
        stats = df.groupBy(*by).agg(*[F.avg(c).alias(f"_fill_{c}") for c in cols])
    elif strategy == "median":
        # Exact medians from range-partitioned prefix counts: no group's
        # values are gathered in one task.
        from tidemark.operators.ranking import exact_quantiles
        stats = None
        for c in cols:
            q = exact_quantiles(df.select(*by, F.col(c).cast("double").alias("_v")), by,
                                "_v", [0.5]).select(*by, F.col("q0").alias(f"_fill_{c}"))
            if stats is None:
                stats = q
            elif by:
                stats = stats.join(q, [stats[k].eqNullSafe(q[k]) for k in by]) \
                    .select(stats["*"], q[f"_fill_{c}"])
            else:
                stats = stats.withColumn(f"_fill_{c}", q.select(f"_fill_{c}").scalar())
    elif strategy == "mode":
        stats = None
        for c in cols:
            counts = (df.where(F.col(c).isNotNull()).groupBy(*by, c)
                      .agg(F.count(F.lit(1)).alias("_n")))
            # Highest count first; ties go to the lowest value.
            best = counts.groupBy(*by).agg(
                F.min(F.struct(F.negative("_n").alias("_m"), F.col(c).alias("_v"))).alias("_b"))
            part = best.select(*by, F.col("_b._v").alias(f"_fill_{c}"))
            if stats is None:
                stats = part
            elif by:
                stats = stats.join(part, [stats[k].eqNullSafe(part[k]) for k in by]) \
                    .select(stats["*"], part[f"_fill_{c}"])
            else:
                stats = stats.withColumn(f"_fill_{c}", part.select(f"_fill_{c}").scalar())
    else:
        raise ValueError(f"unknown fill strategy {strategy!r}")
    if by:
        keyed = stats.withColumnsRenamed({k: f"_k_{k}" for k in by})
        joined = df.join(keyed, [df[k].eqNullSafe(keyed[f"_k_{k}"]) for k in by], "left")
    else:
        joined = df.withColumns({f"_fill_{c}": stats.select(f"_fill_{c}").scalar()
                                 for c in cols})
    return joined.select(*[
        F.coalesce(F.col(c), F.col(f"_fill_{c}").cast(df.schema[c].dataType)).alias(c)
        if c in cols else F.col(c) for c in df.columns])


def deduplicate(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row per key in ``order`` (ascending), chosen with a
    mergeable ``min`` over a struct so hot keys are reduced map-side."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      F.struct(*rest).alias("_row"))
    return (df.groupBy(*keys).agg(F.min(packed).alias("_b"))
            .select(*keys, "_b._row.*").select(*df.columns))


def bin_column(df: DataFrame, col: str, edges: Sequence[float], name: str = "bin") -> DataFrame:
    """Left-closed bin index (0-based) on fixed edges; the last bin includes
    its upper edge; values outside get NULL."""
    x = F.col(col)
    expr = None
    for b in range(len(edges) - 1):
        last = b == len(edges) - 2
        inside = (x >= edges[b]) & ((x <= edges[b + 1]) if last else (x < edges[b + 1]))
        expr = F.when(inside, F.lit(b)) if expr is None else expr.when(inside, F.lit(b))
    return df.withColumn(name, expr.cast("int"))


JOIN_TYPES = ("inner", "left", "right", "full", "left_semi", "left_anti")


def join_tables(df: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on``; NULL keys never match.  Spark picks broadcast,
    hash or sort-merge join from the sides' sizes."""
    if how not in JOIN_TYPES:
        raise ValueError(f"join type must be one of {JOIN_TYPES}")
    return df.join(right, list(on), how)


AGGREGATES = {
    "count": lambda c: F.count(c), "count_distinct": lambda c: F.countDistinct(c),
    "sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max, "std": F.stddev_samp,
}


def group_aggregate(df: DataFrame, by: Sequence[str],
                    aggs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Named aggregates per group: ``{"out": ("sum", "col"), ...}``."""
    return df.groupBy(*by).agg(*[AGGREGATES[fn](F.col(c)).alias(name)
                                 for name, (fn, c) in aggs.items()])


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count and share of each combination of values (NULL included)."""
    total = df.agg(F.count(F.lit(1))).scalar()
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))
            .withColumn("share", F.col("count") / total))


def pivot_table(df: DataFrame, index: Sequence[str], column: str, categories: Sequence,
                value: str | None = None, agg: str = "sum") -> DataFrame:
    """Long to wide: one column per listed category; without ``value`` it is
    a cross-tabulation of counts (0 for empty cells)."""
    grouped = df.groupBy(*index).pivot(column, list(categories))
    if value is None:
        out = grouped.count()
        return out.fillna(0, subset=[str(c) for c in categories])
    return grouped.agg(AGGREGATES[agg](F.col(value)))


def melt_table(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
               variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long, keeping NULL values as rows."""
    return df.unpivot(list(ids), list(cols), variable, value)


def rank_rows(df: DataFrame, col: str, by: Sequence[str] = (), method: str = "rank",
              descending: bool = False, name: str = "rank") -> DataFrame:
    """Rank (ties share the lowest rank and leave gaps), dense rank or
    percent rank ((rank - 1) / (n - 1), 0 for a single row) of ``col``
    within each group; NULL values get a NULL rank.

    Built on range-partitioned prefix counts rather than one window per
    group, so the whole table may be one group."""
    from tidemark.operators.ranking import value_counts_with_offsets

    by = list(by)
    if method == "dense":
        vc = value_counts_with_offsets(df.select(*by, col).distinct(), by, col)
        r = (F.col("n") - F.col("below")) if descending else (F.col("below") + 1)
    else:
        vc = value_counts_with_offsets(df, by, col)
        r = (F.col("n") - F.col("below") - F.col("cnt") + 1) if descending \
            else (F.col("below") + 1)
        if method == "percent":
            r = F.when(F.col("n") > 1, (r - 1) / (F.col("n") - 1)).otherwise(F.lit(0.0))
        elif method != "rank":
            raise ValueError(f"unknown rank method {method!r}")
    ranks = vc.select(*by, F.col(col).alias("_v"), r.alias(name))
    cond = [df[k].eqNullSafe(ranks[k]) for k in by] + [df[col] == ranks["_v"]]
    return df.join(ranks, cond, "left").select(df["*"], ranks[name])


def lag_change(df: DataFrame, col: str, by: Sequence[str], order: str, n: int = 1) -> DataFrame:
    """Value n rows earlier, the difference and the relative change."""
    w = Window.partitionBy(*by).orderBy(order)
    prev = F.lag(col, n).over(w)
    return (df.withColumn(f"{col}_lag", prev)
            .withColumn(f"{col}_diff", F.col(col) - F.col(f"{col}_lag"))
            .withColumn(f"{col}_pct", F.try_divide(F.col(f"{col}_diff"), F.col(f"{col}_lag"))))


def rolling_aggregate(df: DataFrame, col: str, by: Sequence[str], order: str,
                      agg: str = "mean", n: int | None = None, name: str | None = None) -> DataFrame:
    """Trailing n-row statistic, NULL unless all n rows have a value;
    cumulative without n."""
    base = Window.partitionBy(*by).orderBy(order)
    w = base.rowsBetween(-(n - 1) if n else Window.unboundedPreceding, Window.currentRow)
    expr = AGGREGATES[agg](F.col(col)).over(w)
    if n:
        expr = F.when(F.count(col).over(w) == n, expr)
    return df.withColumn(name or f"{col}_{agg}", expr)


def forward_fill(df: DataFrame, cols: Sequence[str], by: Sequence[str], order: str) -> DataFrame:
    """Each NULL replaced by the last known value of its series."""
    w = (Window.partitionBy(*by).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def top_k(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = ()) -> DataFrame:
    """The first k rows overall or per group.  Per group, Spark keeps only k
    rows per task before the shuffle."""
    if not by:
        return df.orderBy(*order).limit(k)
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).drop("_n")


def combine_tables(df: DataFrame, other: DataFrame, op: str) -> DataFrame:
    """Union, union all, intersection or difference, matching by column name."""
    other = other.select(*df.columns)
    if op == "union_all":
        return df.unionByName(other)
    if op == "union":
        return df.unionByName(other).distinct()
    if op == "intersect":
        return df.intersect(other)
    if op == "except":
        return df.subtract(other)
    raise ValueError(f"unknown set operation {op!r}")


def clean_strings(df: DataFrame, cols: Sequence[str],
                  replacements: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Trimmed, lower-cased text with regex replacements applied in order."""
    def clean(c):
        e = F.lower(strip(c))
        for pattern, repl in replacements:
            e = F.regexp_replace(e, pattern, repl)
        return e
    return df.withColumns({c: clean(c) for c in cols})


def calendar_columns(df: DataFrame, ts: str, prefix: str = "") -> DataFrame:
    """Year, quarter, month, day, hour and weekday (Monday = 0) of ``ts``."""
    t = F.col(ts)
    return df.withColumns({
        f"{prefix}year": F.year(t), f"{prefix}quarter": F.quarter(t),
        f"{prefix}month": F.month(t), f"{prefix}day": F.dayofmonth(t),
        f"{prefix}hour": F.hour(t), f"{prefix}weekday": F.weekday(t)})


def numeric_columns(df: DataFrame, col: str, transforms: Sequence[str],
                    clip_to: tuple[float, float] | None = None,
                    power: float = 2.0) -> DataFrame:
    """log1p, sqrt, power, abs and clip transforms of a numeric column;
    undefined results are NULL."""
    x = F.col(col).cast("double")
    make = {
        "log1p": F.when(x > -1, F.log1p(x)), "sqrt": F.when(x >= 0, F.sqrt(x)),
        "power": F.pow(x, F.lit(power)), "abs": F.abs(x),
        "clip": clip(x, *clip_to) if clip_to else x,
    }
    return df.withColumns({f"{col}_{t}": make[t] for t in transforms})


def filter_by_selection(df: DataFrame, selections: Mapping[str, Sequence]) -> DataFrame:
    """Rows whose columns take one of the selected values; an empty or
    missing selection keeps every row.  The predicate reaches the scan."""
    rows = df
    for col, values in selections.items():
        if values:
            rows = rows.where(F.col(col).isin(list(values)))
    return rows


def breakdown_by_dimension(df: DataFrame, dimensions: Sequence[str], measure: str,
                           agg: str = "sum", missing: str = "unknown") -> DataFrame:
    """(dimension, category, value) for every selectable column in one scan.

    Each row is expanded to one (dimension, category) pair per dimension and
    partially aggregated map-side, so the shuffle carries one row per
    category and task."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"),
                               F.coalesce(F.col(d).cast("string"), F.lit(missing))
                               .alias("category")) for d in dimensions])
    return (df.select(F.inline(pairs), measure)
            .groupBy("dimension", "category")
            .agg(AGGREGATES[agg](F.col(measure)).alias("value")))
