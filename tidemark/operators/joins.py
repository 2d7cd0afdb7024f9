"""Joining per-group results back to rows whose group may be NULL."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def join_groups(rows: DataFrame, groups: DataFrame, by: Sequence[str],
                on: Sequence[str] = (), how: str = "inner") -> DataFrame:
    """Equi-join in which NULL is a group like any other for the ``by``
    columns and matches nothing for the ``on`` columns.  Columns of both keep
    their names, and the keys come from ``rows``."""
    keys = [*by, *on]
    renamed = groups.withColumnsRenamed({k: f"_group_{k}" for k in keys})
    match = [rows[k].eqNullSafe(renamed[f"_group_{k}"]) for k in by] \
        + [rows[k] == renamed[f"_group_{k}"] for k in on]
    return rows.join(renamed, reduce(lambda a, b: a & b, match), how).drop(
        *(f"_group_{k}" for k in keys))
