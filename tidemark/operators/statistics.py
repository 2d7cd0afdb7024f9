"""Statistical operators: summaries, chart aggregates, correlations,
tests and regressions.

All of them are aggregations.  Statistics over groups of any size use
mergeable aggregates; exact quantiles and ranks use the range-partitioned
prefix counts of ``tidemark.operators.ranking``, never one window holding a
whole group.  p-values come from ``tidemark.functions.distributions``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import wraps

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import join_groups
from tidemark.functions.distributions import chi_square_upper_p, student_t_two_sided_p
from tidemark.operators.ranking import exact_quantiles, value_counts_with_offsets
from tidemark.session import stage


def _bin_index(x, lo, width, bins):
    """1-based equal-width bin; the maximum falls in the last bin, and a
    zero width puts everything in bin 1."""
    raw = F.floor((x - lo) / width).cast("int") + 1
    return F.when(width > 0, F.least(raw, F.lit(bins))).otherwise(F.lit(1))


def _grouped(operator):
    """Let an operator over groups also take one column name, or none for all
    rows together."""
    @wraps(operator)
    def run(df: DataFrame, by: str | Sequence[str], *args, **options) -> DataFrame:
        by = [by] if isinstance(by, str) else list(by)
        if by:
            return operator(df, by, *args, **options)
        return operator(df.withColumn("_all", F.lit(0)), ["_all"], *args, **options).drop("_all")

    return run


@_grouped
def equal_width_histogram(df: DataFrame, by: Sequence[str], value: str, bins: int = 50) -> DataFrame:
    """Counts per group and bin between the group's minimum and maximum,
    empty bins included.  Groups without a value are absent."""
    df = df.where(F.col(value).isNotNull())
    ranges = df.groupBy(*by).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    ranges = ranges.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    counts = (join_groups(df, ranges, by)
              .withColumn("bin", _bin_index(F.col(value), F.col("lo"), F.col("width"), bins))
              .groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count")))
    last_bin = F.when(F.col("width") > 0, F.lit(bins)).otherwise(F.lit(1))
    grid = ranges.select(*by, "lo", "hi", "width",
                         F.explode(F.sequence(F.lit(1), last_bin)).alias("bin"))
    return (join_groups(grid, counts, by, ["bin"], "left")
            .select(*by, "bin",
                    (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                    F.when(F.col("width") > 0, F.col("lo") + F.col("bin") * F.col("width"))
                    .otherwise(F.col("hi")).alias("upper"),
                    F.coalesce("count", F.lit(0)).alias("count")))


@_grouped
def box_statistics(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts per group."""
    q = (exact_quantiles(df, by, value, [0.25, 0.5, 0.75])
         .select(*by, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                 F.col("q2").alias("q3")))
    fences = q.select(*by, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo_f"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi_f"))
    x = F.col(value)
    tails = (join_groups(df.where(x.isNotNull()), fences, by).groupBy(*by).agg(
        F.min(F.when(x >= F.col("lo_f"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("hi_f"), x)).alias("upper_whisker"),
        F.count_if((x < F.col("lo_f")) | (x > F.col("hi_f"))).alias("outliers")))
    return join_groups(q, tails, by).select(*by, "n", "q1", "median", "q3", "lower_whisker",
                                            "upper_whisker", "outliers")


def density_grid(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Non-empty cells of a 2-D equal-width grid over both axes' ranges."""
    ranges = df.agg(F.struct(F.min(x).alias("xlo"), F.max(x).alias("xhi"),
                             F.min(y).alias("ylo"), F.max(y).alias("yhi")).alias("r"))
    r = ranges.scalar()
    xw = (r["xhi"] - r["xlo"]) / bins
    yw = (r["yhi"] - r["ylo"]) / bins
    return (df.select(_bin_index(F.col(x), r["xlo"], xw, bins).alias("x_bin"),
                      _bin_index(F.col(y), r["ylo"], yw, bins).alias("y_bin"))
            .groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("count")))


def pearson(x: str, y: str) -> F.Column:
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson and Spearman (average ranks) for every ordered pair, each on
    the rows where both values are present; long form.

    The columns are staged once.  Both sides of every off-diagonal pair are
    ranked in one pass and the rank table is joined back by value.  On the
    diagonal the ranks of a column against themselves correlate exactly 1 when
    the column varies (NULL otherwise), so one aggregation of the columns as
    they are is enough there.
    """
    wide = stage(df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c)
                             for c in columns]))
    diagonal = wide.agg(F.array(*[
        F.struct(F.lit(c).alias("x"), F.lit(c).alias("y"), F.count(c).alias("n"),
                 pearson(c, c).alias("pearson"),
                 F.when(F.stddev_samp(c) > 0, F.lit(1.0)).alias("spearman"))
        for c in columns]).alias("cells")).select(F.inline("cells")).where("n > 0")
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    if not pairs:
        return diagonal
    off = wide.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(a).alias("xv"),
                 F.col(b).alias("yv"))
        for a, b in pairs]))).where(F.col("xv").isNotNull() & F.col("yv").isNotNull())
    sides = (off.select("x", "y", F.lit("x").alias("side"), F.col("xv").alias("v"))
             .unionByName(off.select("x", "y", F.lit("y").alias("side"),
                                     F.col("yv").alias("v"))))
    ranks = stage(value_counts_with_offsets(sides, ["x", "y", "side"], "v").select(
        "x", "y", "side", "v", (F.col("below") + (F.col("cnt") + 1) / 2.0).alias("r")))
    xr = ranks.where(F.col("side") == "x").select("x", "y", F.col("v").alias("xv"),
                                                  F.col("r").alias("xr"))
    yr = ranks.where(F.col("side") == "y").select("x", "y", F.col("v").alias("yv"),
                                                  F.col("r").alias("yr"))
    ranked = off.join(xr, ["x", "y", "xv"]).join(yr, ["x", "y", "yv"])
    upper = ranked.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("n"), pearson("xv", "yv").alias("pearson"),
        pearson("xr", "yr").alias("spearman"))
    lower = upper.select(F.col("y").alias("x"), F.col("x").alias("y"), "n", "pearson",
                         "spearman")
    return upper.unionByName(lower).unionByName(diagonal)


def welch_test(df: DataFrame, by: str, value: str, in_a, in_b) -> DataFrame:
    """Welch's two-sample t-test of ``value`` between rows ``in_a`` and
    ``in_b`` per group."""
    x = F.col(value)
    g = df.groupBy(by).agg(
        F.count_if(in_a).alias("n_a"), F.count_if(in_b).alias("n_b"),
        F.avg(F.when(in_a, x)).alias("mean_a"), F.avg(F.when(in_b, x)).alias("mean_b"),
        F.var_samp(F.when(in_a, x)).alias("var_a"), F.var_samp(F.when(in_b, x)).alias("var_b"))
    sa = F.try_divide(F.col("var_a"), F.col("n_a"))
    sb = F.try_divide(F.col("var_b"), F.col("n_b"))
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((F.col("var_a") > 0) | (F.col("var_b") > 0))
    t = F.try_divide(F.col("mean_a") - F.col("mean_b"), F.sqrt(sa + sb))
    dof = F.try_divide((sa + sb) * (sa + sb),
                       F.try_divide(sa * sa, F.col("n_a") - 1)
                       + F.try_divide(sb * sb, F.col("n_b") - 1))
    return g.select(by, "n_a", "n_b", "mean_a", "mean_b",
                    F.when(ok, t).alias("t"), F.when(ok, dof).alias("df"),
                    F.when(ok, student_t_two_sided_p(t, dof)).alias("p_value"))


def describe_columns(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per column (long form): count, missing, mean, sample deviation,
    quartiles (linear interpolation), range, population skewness and excess
    kurtosis."""
    by = list(by)
    out = None
    for c in cols:
        x = F.col(c).cast("double")
        m = df.groupBy(*by).agg(
            F.count(x).alias("count"), F.count_if(x.isNull()).alias("missing"),
            F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
            F.max(x).alias("max"),
            F.when(F.var_pop(x) > 0, F.skewness(x)).alias("skewness"),
            F.when(F.var_pop(x) > 0, F.kurtosis(x)).alias("kurtosis"))
        q = exact_quantiles(df.select(*by, x.alias("_v")), by, "_v", [0.25, 0.5, 0.75])
        q = q.select(*by, F.col("q0").alias("q1"), F.col("q1").alias("median"),
                     F.col("q2").alias("q3"))
        if by:
            part = join_groups(m, q, by, how="left")
        else:
            part = m.withColumns({k: q.select(k).scalar() for k in ("q1", "median", "q3")})
        part = part.withColumn("column", F.lit(c)).select(
            *by, "column", "count", "missing", "mean", "std", "min", "q1", "median", "q3",
            "max", "skewness", "kurtosis")
        out = part if out is None else out.unionByName(part)
    return out


def zscore_outliers(df: DataFrame, col: str, threshold: float = 3.0,
                    by: Sequence[str] = ()) -> DataFrame:
    """Population z-score of each row within its group and whether its
    magnitude exceeds ``threshold``; NULL z for a constant group.  Group
    statistics are aggregated and joined back."""
    by = list(by)
    stats = df.groupBy(*by).agg(F.avg(col).alias("_m"), F.stddev_pop(col).alias("_s"))
    rows = join_groups(df, stats, by) if by else df.withColumns(
        {"_m": stats.select("_m").scalar(), "_s": stats.select("_s").scalar()})
    z = F.when(F.col("_s") > 0, (F.col(col) - F.col("_m")) / F.col("_s"))
    return (rows.withColumn("z", z)
            .withColumn("outlier", F.coalesce(F.abs("z") > threshold, F.lit(False)))
            .drop("_m", "_s"))


def chi_square_test(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson chi-square test of independence of two categorical columns
    (no continuity correction): statistic, degrees of freedom, p-value.

    Cell counts and both margins are aggregates; expected counts come from
    joining each cell with its two margins, so only observed cells and the
    margins are materialised."""
    rows = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    cells = rows.groupBy(a, b).agg(F.count(F.lit(1)).alias("o"))
    ra = cells.groupBy(a).agg(F.sum("o").alias("ra"))
    cb = cells.groupBy(b).agg(F.sum("o").alias("cb"))
    n = cells.agg(F.sum("o")).scalar()
    # Cells never observed contribute their whole expected count:
    # sum over all cells of (o - e)^2 / e = sum over observed of o^2 / e - n.
    joined = cells.join(ra, a).join(cb, b)
    e = F.col("ra") * F.col("cb") / n
    stat = joined.agg(F.sum(F.col("o") * F.col("o") / e).alias("s"))
    dof = ((ra.agg(F.count(F.lit(1))).scalar() - 1)
           * (cb.agg(F.count(F.lit(1))).scalar() - 1))
    chi2 = F.when(dof > 0, F.col("s") - n)
    return stat.select(chi2.alias("chi2"), dof.cast("int").alias("dof"),
                       chi_square_upper_p(chi2, dof.cast("double")).alias("p_value"))


def ols_regression(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Ordinary least squares with intercept over complete rows.

    One row per ``term`` with ``coefficient``, ``std_error``, ``t`` and the
    two-sided ``p_value``; ``n``, ``r_squared`` and ``rmse`` are repeated.  All
    but ``n`` are NULL if there are not more rows than terms, the target is
    constant, or the features and the intercept are linearly dependent.

    Spark adds up means and covariances, a matrix of the number of features,
    and with the solution the squared errors.
    """
    features, terms = list(features), len(features) + 1
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in (*features, target)]).dropna()
    names = [*features, target]
    pairs = [(i, j) for i in range(terms) for j in range(i, terms)]
    sums = rows.agg(F.count(F.lit(1)), *[F.avg(F.col(c)) for c in names],
                    *[F.covar_pop(names[i], names[j]) for i, j in pairs]).first()
    n, out = sums[0], None
    if n > terms:
        means, covariances = np.array(sums[1:terms + 1]), np.zeros((terms, terms))
        for (i, j), value in zip(pairs, sums[terms + 1:]):
            covariances[i, j] = covariances[j, i] = value
        spread = np.sqrt(np.diag(covariances))
        # What rounding leaves of a constant's deviation counts as none.
        varies = spread > 1e-12 * np.maximum(np.abs(means), 1e-300)
        if varies.all():
            scaled = covariances / np.outer(spread, spread)
            if not features or np.linalg.eigvalsh(scaled[:-1, :-1])[0] > 1e-10:
                inverse = np.linalg.inv(scaled[:-1, :-1]) / np.outer(spread[:-1], spread[:-1])
                slopes = inverse @ covariances[:-1, -1]
                out = float(means[-1] - slopes @ means[:-1]), slopes, means[:-1], inverse
    spark = df.sparkSession
    schema = "term string, coefficient double, std_error double, n long, r_squared double, rmse double"
    if out is None:
        found = spark.createDataFrame([(c, None, None, n, None, None) for c in ("intercept", *features)], schema)
    else:
        intercept, slopes, centre, inverse = out
        fitted = sum((F.col(c) * float(b) for c, b in zip(features, slopes)), F.lit(intercept))
        errors = rows.agg(F.sum((F.col(target) - fitted) ** 2)).first()[0]
        variance = errors / (n - terms) / n
        deviations = [np.sqrt(variance * (1 + centre @ inverse @ centre)), *np.sqrt(variance * np.diag(inverse))]
        r_squared, rmse = 1 - errors / (n * covariances[-1, -1]), np.sqrt(errors / n)
        found = spark.createDataFrame(
            [(c, float(b), float(d), n, float(r_squared), float(rmse))
             for c, b, d in zip(("intercept", *features), (intercept, *slopes), deviations)], schema)
    return (found.withColumn("t", F.try_divide("coefficient", "std_error"))
            .withColumn("p_value", student_t_two_sided_p("t", F.col("n") - terms))
            .select("term", "coefficient", "std_error", "t", "p_value", "n", "r_squared", "rmse"))
