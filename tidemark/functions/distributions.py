"""Tail probabilities of the t and chi-square distributions as Column
expressions.

They call the regularised incomplete beta and gamma functions of Apache
Commons Math, which ships with Spark, through the SQL ``reflect`` function,
so the computation runs in the JVM next to the aggregate that produced the
statistic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(
        F.lit(cls), F.lit(method), *[a.cast("double") for a in args]
    ).cast("double")


def student_t_two_sided_p(t: Column | str, df: Column | str) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom.

    Uses P = I_x(df/2, 1/2) with x = df / (df + t^2).  NULL when either input
    is NULL or ``df`` is not positive.
    """
    t, df = _col(t), _col(df)
    x = df / (df + t * t)
    p = _reflect(_BETA, "regularizedBeta", x, df / 2.0, F.lit(0.5))
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), p)


def chi_square_upper_p(x: Column | str, df: Column | str) -> Column:
    """P(X >= x) for a chi-square variable with ``df`` degrees of freedom.

    Uses the regularised upper incomplete gamma Q(df/2, x/2).
    """
    x, df = _col(x), _col(df)
    p = _reflect(_GAMMA, "regularizedGammaQ", df / 2.0, x / 2.0)
    return F.when(x.isNotNull() & df.isNotNull() & (df > 0) & (x >= 0), p)
