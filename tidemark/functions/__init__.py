"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from tidemark.functions.numeric import clip, ratio
from tidemark.functions.text import clean_code, clean_label
from tidemark.functions.time import (
    monday_of,
    utc_date,
    utc_floor,
    weekday_index,
)

__all__ = [
    "clip", "ratio", "clean_code", "clean_label", "monday_of", "utc_date",
    "utc_floor", "weekday_index",
]
