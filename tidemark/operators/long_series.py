"""Order-dependent operators on series too long for one task.

The rows are range-partitioned by series and order, so a long series lies in
many tasks, each with a part of it that follows on the part before.  Exponential
smoothing over a part is an affine map of the value with which the part begins:
``end = decay * begin + offset``.  All parts compute their maps at the same
time; composing the maps of a series, of which there is one per part, gives the
value with which each part begins, and then all parts smooth their rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stage

PART = "series_part"


def cut_series(rows: DataFrame, by: Sequence[str], order: Sequence[str], parts: int | None = None) -> DataFrame:
    """The rows with the number of the part in which they lie, staged once.
    ``by`` and ``order`` together identify a row; ``parts`` defaults to the
    session's shuffle partitions, which a cluster sizes to its data."""
    parts = parts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stage(rows.repartitionByRange(parts, *by, *order).withColumn(PART, F.spark_partition_id()))


def previous_value(rows: DataFrame, by: Sequence[str], order: Sequence[str], col: str, name: str) -> DataFrame:
    """Add the value of the row before, over rows from ``cut_series``."""
    inside, across = Window.partitionBy(*by, PART).orderBy(*order), Window.partitionBy(*by).orderBy(PART)
    ends = (rows.groupBy(*by, PART).agg(F.max(F.struct(*order, F.col(col).alias("_value"))).alias("_end"))
            .select(*by, PART, F.lag("_end._value").over(across).alias("_before")))
    return (rows.join(ends, [*by, PART])
            .withColumn(name, F.when(F.row_number().over(inside) == 1, F.col("_before")).otherwise(F.lag(col).over(inside)))
            .drop("_before"))


def _smoothed(x: np.ndarray, alpha: float, begin: float) -> np.ndarray:
    """The smoothed values, continuing from ``begin`` unless that is missing."""
    follows = not np.isnan(begin)
    series = pd.Series(np.append(begin, x) if follows else x, dtype="float64")
    return series.ewm(alpha=alpha, adjust=False, ignore_na=True).mean().to_numpy()[int(follows):]


def smooth(rows: DataFrame, by: Sequence[str], order: Sequence[str],
           averages: Mapping[str, tuple[str, int]]) -> DataFrame:
    """Add exponential moving averages to rows from ``cut_series``.

    ``averages`` gives for each new column the one it smooths and its n:
    ``e = a * x + (1 - a) * e_before`` with ``a = 2 / (n + 1)``, beginning with
    the first value.  A missing value leaves the average as it was."""
    by, order = list(by), list(order)
    rates = {name: (col, 2.0 / (n + 1)) for name, (col, n) in averages.items()}
    keys, found_columns = rows.select(*by, PART).schema, [*rows.columns, *rates]
    fields = lambda names: ", ".join(f"`{name}` double" for name in names)
    key_fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keys)

    def maps(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(order)
        out = part[[*by, PART]].head(1).copy()
        for name, (col, rate) in rates.items():
            x = part[col].to_numpy(dtype="float64")
            out[f"{name}_decay"] = (1 - rate) ** np.count_nonzero(~np.isnan(x))
            out[f"{name}_offset"] = _smoothed(x, rate, 0.0)[-1]
            out[f"{name}_alone"] = _smoothed(x, rate, np.nan)[-1]
        return out

    def compose(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values(PART)
        out = parts[[*by, PART]].copy()
        for name in rates:
            begin, begins = np.nan, []
            for decay, offset, alone in parts[[f"{name}_decay", f"{name}_offset", f"{name}_alone"]].to_numpy():
                begins.append(begin)
                begin = alone if np.isnan(begin) else decay * begin + offset
            out[f"{name}_begin"] = begins
        return out

    def finish(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(order)
        for name, (col, rate) in rates.items():
            part[name] = _smoothed(part[col].to_numpy(dtype="float64"), rate, part[f"{name}_begin"].iloc[0])
        return part[found_columns]

    begins = stage(rows.groupBy(*by, PART).applyInPandas(
        maps, f"{key_fields}, " + fields(f"{name}_{k}" for name in rates for k in ("decay", "offset", "alone")))
        .groupBy(*by).applyInPandas(compose, f"{key_fields}, " + fields(f"{name}_begin" for name in rates)))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    found = (rows.join(begins, [*by, PART]).groupBy(*by, PART)
             .applyInPandas(finish, f"{columns}, " + fields(rates)))
    # pandas has NaN where there is no value yet.
    return found.withColumns({name: F.nanvl(name, F.lit(None).cast("double")) for name in rates})
