"""NULL groups, late dates and optional fractions, on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.numeric import clip
from tidemark.operators import frames, statistics, timeseries
from tidemark.plans.trades import with_usd_rate


def test_clip_keeps_null(spark):
    rows = spark.createDataFrame([(None,), (-5.0,), (0.05,), (5.0,)], "x double")
    assert [r[0] for r in rows.select(clip("x", -0.1, 0.1)).collect()] == [None, -0.1, 0.05, 0.1]


def test_last_fixing_holds_for_all_later_dates(spark):
    day = dt.date(2024, 3, 1)
    fx = spark.createDataFrame([("EUR", day, 1.1)], "currency string, rate_date date, usd_per_unit double")
    later = dt.date.today() + dt.timedelta(days=400)
    rows = spark.createDataFrame([("EUR", day - dt.timedelta(days=1)), ("EUR", day), ("EUR", later), ("USD", later)],
                                 "currency string, exec_date date")
    got = {(r["currency"], r["exec_date"]): r["usd_per_unit"] for r in with_usd_rate(rows, fx, "exec_date").collect()}
    assert got == {("EUR", day - dt.timedelta(days=1)): None, ("EUR", day): 1.1, ("EUR", later): 1.1, ("USD", later): 1.0}


def test_null_group_is_a_group(spark):
    rows = spark.createDataFrame([(None, 1.0), (None, 2.0), (None, None), ("a", 5.0), ("a", 7.0)], "g string, x double")
    filled = frames.fill_missing(rows, ["x"], "median", by=["g"]).where("g is null")
    assert sorted(r["x"] for r in filled.collect()) == [1.0, 1.5, 2.0]
    assert {r["x"]: r["rank"] for r in frames.rank_rows(rows, "x", ["g"]).where("g is null").collect()} == {1.0: 1, 2.0: 2, None: None}
    assert statistics.zscore_outliers(rows, "x", by=["g"]).count() == 5
    assert statistics.describe_columns(rows, ["x"], ["g"]).where("g is null").first()["median"] == 1.5
    assert statistics.equal_width_histogram(rows, "g", "x", 2).where("g is null").agg(F.sum("count")).first()[0] == 2
    assert statistics.box_statistics(rows, "g", "x").count() == 2
    timed = rows.where("x is not null").withColumn("t", F.timestamp_seconds(F.col("x") * 60))
    counts = timeseries.resample(timed, "t", 60, {"n": ("count", "x")}, ["g"]).where("g is null")
    assert [r["n"] for r in counts.collect()] == [1, 1]
