"""Watching forecasts and their inputs: prices that were revised after a
forecast was made, and features that no longer look like those of training."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ranking import value_counts_with_offsets
from tidemark.plans.models import CUTOFF, RAW_FEATURES, ModelData, raw_feature_rows
from tidemark.plans.prices import PRICE_CTES, clean_daily_bars
from tidemark.plans.research import PRICE_VERSIONS_SQL, price_versions
from tidemark.session import stage
from tidemark.sources.tables import MarketTables


def audit_prices(predictions: DataFrame, versions: DataFrame, bars: DataFrame) -> DataFrame:
    """Each forecast with the close known when it was made and today's.

    ``versions`` are those of ``price_versions`` and ``bars`` the clean bars.
    ``status`` is ``no_price`` without either close, ``late`` if the bar came
    after the forecast, ``withdrawn`` if it no longer stands, else ``unchanged``
    or ``revised``."""
    known = versions.where("accepted").select(
        "instrument_id", F.col("trade_date").alias("as_of_date"), "valid_from", "valid_to", F.col("close").alias("known_close"))
    current = bars.select("instrument_id", F.col("trade_date").alias("as_of_date"), F.col("close").alias("current_close"))
    # At most one version was current at a time, so this adds no rows.
    made = F.col("p.created_at")
    then = ((F.col("p.instrument_id") == F.col("k.instrument_id")) & (F.col("p.as_of_date") == F.col("k.as_of_date"))
            & (F.col("valid_from") <= made) & (F.col("valid_to").isNull() | (F.col("valid_to") > made)))
    status = (F.when(F.col("known_close").isNull() & F.col("current_close").isNull(), "no_price")
              .when(F.col("known_close").isNull(), "late").when(F.col("current_close").isNull(), "withdrawn")
              .when(F.col("known_close") == F.col("current_close"), "unchanged").otherwise("revised"))
    return (predictions.alias("p").join(known.alias("k"), then, "left").select("p.*", "known_close")
            .join(current, ["instrument_id", "as_of_date"], "left")
            .select("prediction_id", "model_name", "model_version", "instrument_id", "as_of_date", "created_at",
                    "known_close", "current_close", status.alias("status")))


def distribution_distance(samples: DataFrame, reference: DataFrame, by: list[str], sample: str) -> DataFrame:
    """The greatest distance (``ks``) between the distribution function of each
    ``sample`` and that of the ``reference`` in the same ``by`` group, over their
    column ``value``.

    Between two values of a sample only the reference's function rises, so the
    distance is greatest just below or at one of the sample's own values.  The
    reference is therefore ranked once, together with all samples, and not once
    for each of them."""
    columns = [*by, "value"]
    known = samples.where("value is not null")
    every = value_counts_with_offsets(reference.select(*columns).unionByName(known.select(*columns)), by, "value")
    pooled = value_counts_with_offsets(known, by, "value").select(
        *columns, F.col("cnt").alias("pooled_cnt"), F.col("below").alias("pooled_below"), F.col("n").alias("pooled_n"))
    # What the samples together do not account for is the reference's.
    ranked = every.join(pooled, columns).select(
        *columns, (F.col("below") - F.col("pooled_below")).alias("base_below"),
        (F.col("cnt") - F.col("pooled_cnt")).alias("base_cnt"), (F.col("n") - F.col("pooled_n")).alias("base_n"))
    share = lambda part, whole: F.try_divide(part.cast("double"), F.col(whole))
    under = F.abs(share(F.col("below"), "n") - share(F.col("base_below"), "base_n"))
    upto = F.abs(share(F.col("below") + F.col("cnt"), "n") - share(F.col("base_below") + F.col("base_cnt"), "base_n"))
    return (value_counts_with_offsets(known, [*by, sample], "value").join(ranked, columns)
            .groupBy(*by, sample).agg(F.max(F.greatest(under, upto)).alias("ks")))


def drift(rows: DataFrame, reference: DataFrame, columns: list[str], since: dt.date) -> DataFrame:
    """How far each month's values of ``columns`` are from the ``reference``.

    ``mean_shift`` is the difference of the means in standard deviations of the
    reference, and ``ks`` the greatest distance between the two distribution
    functions.  Both are NULL if either side has no values, and ``mean_shift``
    also if the reference is constant."""
    month = F.trunc("trade_date", "month").alias("month")
    values = rows.where(F.col("trade_date") >= F.lit(since)).select(month, *columns).unpivot("month", columns, "feature", "value")
    base = reference.select(*columns).unpivot([], columns, "feature", "value").where("value is not null")
    months = values.groupBy("feature", "month").agg(
        F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("missing"), F.avg("value").alias("mean"))
    trained = base.groupBy("feature").agg(
        F.avg("value").alias("base_mean"), F.when(F.min("value") < F.max("value"), F.stddev_pop("value")).alias("deviation"))
    # Rounding keeps equal values equal.
    value = F.round("value", 9).alias("value")
    distance = distribution_distance(values.select("feature", "month", value), base.select("feature", value), ["feature"], "month")
    return (months.join(trained, "feature", "left").join(distance, ["feature", "month"], "left")
            .select("feature", "month", "n", "missing",
                    F.try_divide(F.col("mean") - F.col("base_mean"), F.col("deviation")).alias("mean_shift"), "ks"))


# ---------------------------------------------------------------- jobs


def forecast_price_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every stored forecast against the price known when it was made and the
    price that stands now."""
    t = MarketTables(spark, root)
    prices = t.daily_prices, t.instruments, t.exchange_calendar
    return audit_prices(t.model_predictions, price_versions(*prices), clean_daily_bars(*prices))


def feature_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Each month's model features since the end of training, against the
    training rows."""
    d = ModelData(spark, root)
    rows = stage(raw_feature_rows(d.features_data.features()))
    train = d.assignment().where("split = 'train'").select("instrument_id", "trade_date")
    return drift(rows, stage(rows.join(train, ["instrument_id", "trade_date"])), RAW_FEATURES, CUTOFF.replace(day=1))


# --------------------------------------------------- DuckDB statements

PRICE_AUDIT_SQL = f"""WITH {PRICE_CTES},
versions AS ({PRICE_VERSIONS_SQL})
SELECT p.prediction_id, p.model_name, p.model_version, p.instrument_id, p.as_of_date, p.created_at,
       v.close AS known_close, b.close AS current_close,
       CASE WHEN v.close IS NULL AND b.close IS NULL THEN 'no_price' WHEN v.close IS NULL THEN 'late'
            WHEN b.close IS NULL THEN 'withdrawn' WHEN v.close = b.close THEN 'unchanged' ELSE 'revised' END AS status
FROM model_predictions p
LEFT JOIN versions v ON v.accepted AND v.instrument_id = p.instrument_id AND v.trade_date = p.as_of_date
  AND v.valid_from <= p.created_at AND coalesce(v.valid_to > p.created_at, true)
LEFT JOIN bars b ON b.instrument_id = p.instrument_id AND b.trade_date = p.as_of_date
"""
