"""The market tables: declared schemas and readers.

Every table lives in one Parquet file (or folder) named after the table under
a root folder.  Readers select only the columns a job needs so that Parquet
column pruning applies; filters written on the returned DataFrame are pushed
into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
DATE = T.DateType()
TS = T.TimestampType()
BOOL = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


INSTRUMENTS = _schema(
    ("instrument_id", LONG), ("symbol", STRING), ("name", STRING),
    ("asset_class", STRING), ("exchange", STRING), ("sector", STRING),
    ("currency", STRING), ("listed_on", DATE), ("delisted_on", DATE),
    ("lot_size", INT))

EXCHANGE_CALENDAR = _schema(
    ("exchange", STRING), ("cal_date", DATE), ("is_open", BOOL),
    ("open_utc", TS), ("close_utc", TS), ("early_close", BOOL))

FX_RATES = _schema(
    ("currency", STRING), ("rate_date", DATE), ("usd_per_unit", DOUBLE),
    ("source", STRING))

DAILY_PRICES = _schema(
    ("symbol", STRING), ("exchange", STRING), ("trade_date", DATE),
    ("open", DOUBLE), ("high", DOUBLE), ("low", DOUBLE), ("close", DOUBLE),
    ("adj_close", DOUBLE), ("volume", LONG), ("vendor", STRING),
    ("loaded_at", TS))

TRADES = _schema(
    ("trade_id", LONG), ("instrument_id", LONG), ("symbol", STRING),
    ("venue", STRING), ("exec_ts", TS), ("price", DOUBLE), ("quantity", LONG),
    ("side", STRING), ("conditions", T.ArrayType(STRING)),
    ("received_ts", TS))

TRADE_CORRECTIONS = _schema(
    ("correction_id", LONG), ("trade_id", LONG), ("action", STRING),
    ("new_price", DOUBLE), ("new_quantity", LONG), ("corrected_at", TS))

CORPORATE_ACTIONS = _schema(
    ("action_id", LONG), ("instrument_id", LONG), ("action_type", STRING),
    ("ex_date", DATE), ("split_ratio", DOUBLE), ("cash_amount", DOUBLE),
    ("currency", STRING), ("announced_at", TS), ("description", STRING))

MODEL_PREDICTIONS = _schema(
    ("prediction_id", LONG), ("model_name", STRING), ("model_version", STRING),
    ("instrument_id", LONG), ("as_of_date", DATE), ("predicted_up", INT),
    ("prob_up", DOUBLE), ("created_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "instruments": INSTRUMENTS,
    "exchange_calendar": EXCHANGE_CALENDAR,
    "fx_rates": FX_RATES,
    "daily_prices": DAILY_PRICES,
    "trades": TRADES,
    "trade_corrections": TRADE_CORRECTIONS,
    "corporate_actions": CORPORATE_ACTIONS,
    "model_predictions": MODEL_PREDICTIONS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table, keeping only ``columns`` when given.  Market tables
    are read with their declared schema rather than whatever the files
    say, so a drifting delivery fails loudly instead of changing types."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


class MarketTables:
    """The raw tables under one root folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def use(self, name: str, table: DataFrame) -> None:
        """Read ``table`` in place of the stored one of that name."""
        self._cache[name] = table

    @property
    def instruments(self) -> DataFrame:
        return self.table("instruments")

    @property
    def exchange_calendar(self) -> DataFrame:
        return self.table("exchange_calendar")

    @property
    def fx_rates(self) -> DataFrame:
        return self.table("fx_rates")

    @property
    def daily_prices(self) -> DataFrame:
        return self.table("daily_prices")

    @property
    def trades(self) -> DataFrame:
        return self.table("trades")

    @property
    def trade_corrections(self) -> DataFrame:
        return self.table("trade_corrections")

    @property
    def corporate_actions(self) -> DataFrame:
        return self.table("corporate_actions")

    @property
    def model_predictions(self) -> DataFrame:
        return self.table("model_predictions")
