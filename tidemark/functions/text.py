"""Normalising codes and labels that vendors spell inconsistently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def clean_code(c: Column | str) -> Column:
    """Ticker-style code: white space stripped, letters upper-cased."""
    return F.upper(strip(c))


def clean_label(c: Column | str) -> Column:
    """Category label: white space stripped, letters lower-cased."""
    return F.lower(strip(c))
