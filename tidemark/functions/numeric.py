"""Arithmetic helpers with NULL instead of errors for undefined results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or either is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def clip(c: Column | str, lower: float, upper: float) -> Column:
    """Limit a value to ``[lower, upper]``; NULL stays NULL."""
    limited = F.least(F.greatest(_col(c), F.lit(lower)), F.lit(upper))
    return F.when(_col(c).isNotNull(), limited)
