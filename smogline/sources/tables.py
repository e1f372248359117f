"""Readers for the landing-zone tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder.  Readers select only the columns a job needs so that Parquet column
pruning reaches the scan; filters written after them are pushed down by
Catalyst.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# Tables of the air-quality landing zone.
LANDING_TABLES = (
    "stations",
    "geocode_log",
    "fetch_log",
    "forecast_log",
    "model_specs",
    "network_weights",
)


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one landing table, optionally only some of its columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_log")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def geocode_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geocode_log")


def forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log")


def model_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_specs")


def network_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "network_weights")
