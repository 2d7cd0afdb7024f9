"""Relational databases through Spark's JDBC source.

Reads are split into parallel ranges of a numeric key column so that no
single connection moves the whole table; each range is a half-open
interval, so rows at a boundary are read exactly once.  Writes replace the
content of a table in one job, keeping its definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_in_ranges(spark: SparkSession, url: str, table: str, column: str,
                   lower: int, upper: int, partitions: int,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``column``.

    ``lower`` and ``upper`` only shape the ranges; rows outside them are
    still read by the first and last range.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Minimum and maximum of a key column, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def replace_table(df: DataFrame, url: str, table: str,
                  properties: dict[str, str] | None = None,
                  column_types: str | None = None) -> None:
    """Replace the rows of ``table`` with ``df``; no earlier row survives."""
    writer = df.write.mode("overwrite").option("truncate", "true")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})
