"""File sources and sinks: tables split by outcome, JSON envelopes, CSV with a header, and landing tables as streams."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.functions import json_fields as jf
from smogline.sources.tables import table_path

# An envelope as landed: request keys plus the two provider bodies as nested JSON.
ENVELOPE_SCHEMA = (
    "request_id bigint, station_id bigint, slot_start bigint, "
    f"aqi struct<{jf.AQI_BODY_SCHEMA.replace(' array<', ': array<', 1)}>, "
    f"weather struct<{jf.WEATHER_BODY_SCHEMA.replace(' struct<', ': struct<', 1)}>"
)


def envelope_text(df: DataFrame) -> DataFrame:
    """One JSON envelope per row and line: keys and both bodies with all their fields.

    Bodies are written anew as variants, which keep every field and take one
    line whatever line breaks they had.  A body that only the tolerant parser
    reads keeps the fields of the declared schema.
    """
    def whole(body: str, parsed) -> Column:
        return F.coalesce(F.try_parse_json(body), F.to_variant_object(parsed))

    envelope = F.struct(
        "request_id", "station_id", "slot_start",
        whole("aqi_body", jf.parse_aqi_body("aqi_body")).alias("aqi"),
        whole("weather_body", jf.parse_weather_body("weather_body")).alias("weather"),
    )
    return df.select(F.to_json(envelope).alias("value"))


def json_sink(envelopes: DataFrame, path: str) -> None:
    """Land JSON envelopes (one per line), replacing earlier files in the folder."""
    envelope_text(envelopes).write.mode("overwrite").text(path)


def json_scan(spark: SparkSession, path: str, schema: str = ENVELOPE_SCHEMA) -> DataFrame:
    """Read landed envelopes with a declared schema; one object per line or a top-level array."""
    return spark.read.schema(schema).options(**jf.STRICT_NUMBERS).json(path)


def write_by(df: DataFrame, column: str, path: str) -> Callable[[str], DataFrame]:
    """Write a table once, split by the values of ``column``; the result reads the part of one value."""
    df.write.mode("overwrite").partitionBy(column).parquet(path)
    whole = df.sparkSession.read.schema(df.schema).parquet(path)
    return lambda value: whole.where(F.col(column) == value).select(*df.columns)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write CSV with one header line and no index column; nulls as empty fields; folder replaced."""
    df.write.mode("overwrite").option("header", True).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, list[str]]:
    """Read CSV with a header, binding columns to the declared schema by header name.

    Returns the rows (schema order; fields that do not convert are null) and
    the header names that are not in the schema.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(f"`{field.name}`").try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    unknown = [c for c in raw.columns if c not in {f.name for f in schema.fields}]
    return raw.select(*cols), unknown


def landing_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A landing table read as a stream (files in landing order), with its batch schema."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    folder, file_name = posixpath.split(path)
    pattern = posixpath.join(folder, file_name.replace(".", "[.]"))
    return (
        spark.readStream.schema(schema)
        .option("basePath", folder)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(pattern)
    )
