"""Readers for the input tables, each projected to a fixed schema.

Tables live as ``<tables_dir>/<name>.parquet`` (a file or a folder of parts).
Raw sheet exports keep their text cells as strings; cleaning happens in the
ingest jobs. Columns that an export lacks are added as nulls, except the
required ones, whose absence is an error naming them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOLDINGS_RAW_SCHEMA = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("row_seq", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("shares", T.StringType()),
        T.StructField("avg_cost", T.StringType()),
        T.StructField("target_weight", T.StringType()),
        T.StructField("strategy_role", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("stop_price", T.StringType()),
        T.StructField("stop_loss_price", T.StringType()),
    ]
)
HOLDINGS_REQUIRED = ("portfolio_id", "exported_at", "row_seq", "ticker", "shares", "avg_cost")

LEDGER_RAW_SCHEMA = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("row_seq", T.LongType()),
        T.StructField("snap_date", T.StringType()),
        T.StructField("total_value", T.StringType()),
        T.StructField("capital", T.StringType()),
    ]
)
LEDGER_REQUIRED = ("portfolio_id", "row_seq", "snap_date", "total_value", "capital")

PRICES_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price_date", T.DateType()),
        T.StructField("close", T.DoubleType()),
    ]
)

TICKS_SCHEMA = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

BUCKET_TARGETS_SCHEMA = T.StructType(
    [T.StructField("bucket", T.StringType()), T.StructField("strategic_pct", T.DoubleType())]
)
FX_FALLBACK_SCHEMA = T.StructType(
    [T.StructField("currency", T.StringType()), T.StructField("rate", T.DoubleType())]
)
HIGH_BETA_SCHEMA = T.StructType([T.StructField("ticker", T.StringType())])

SCHEMAS = {
    "holdings": (HOLDINGS_RAW_SCHEMA, HOLDINGS_REQUIRED),
    "ledger": (LEDGER_RAW_SCHEMA, LEDGER_REQUIRED),
    "prices": (PRICES_SCHEMA, ("symbol", "price_date", "close")),
    "ticks": (TICKS_SCHEMA, ("tick_id", "symbol", "ts", "price")),
    "bucket_targets": (BUCKET_TARGETS_SCHEMA, ("bucket", "strategic_pct")),
    "fx_fallback": (FX_FALLBACK_SCHEMA, ("currency", "rate")),
    "high_beta": (HIGH_BETA_SCHEMA, ("ticker",)),
}


class MissingColumnsError(ValueError):
    """An input lacks columns the job cannot do without."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType, required=()) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, add absent ones as null.

    Raises :class:`MissingColumnsError` naming any absent ``required`` column.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema."""
    schema, required = SCHEMAS[name]
    return conform(spark.read.parquet(table_path(tables_dir, name)), schema, required)


class Tables:
    """The input tables of one run, read lazily from ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one input table's files with its fixed schema.

    A table stored as a folder is streamed as that folder; a single file
    among other tables is picked out of ``tables_dir`` by name.
    """
    schema = SCHEMAS[name][0]
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(tables_dir)
