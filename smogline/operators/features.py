"""The 56-column feature table: 19 observation columns and 37 derived ones.

Derived columns, in order: calendar labels (season, is_weekend,
time_of_day), lags, rolling statistics, changes, interactions, trailing sums
(named ``cumulative_*``: a trailing n-row sum, not a running total), alerts
and squares.  All window columns come out of one windowed pass over one
partitioning and order; the row-local columns are plain projections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions import calendar as cal
from smogline.operators import series
from smogline.operators.responses import OBSERVATION_COLUMNS

DERIVED_COLUMNS = [
    "season", "is_weekend", "time_of_day",
    "aqi_lag_1", "co_lag_1", "no2_lag_1", "pm2_5_lag_1", "pm10_lag_1",
    "aqi_rolling_std", "aqi_rolling_min", "aqi_rolling_max",
    "co_rolling_avg", "co_rolling_std", "no2_rolling_avg", "no2_rolling_std",
    "pm2_5_rolling_avg", "pm2_5_rolling_std", "pm10_rolling_avg", "pm10_rolling_std",
    "co_change_rate", "no2_change_rate", "pm2_5_change_rate", "pm10_change_rate",
    "temperature_change_rate", "humidity_change_rate", "wind_speed_change_rate",
    "temp_humidity_interaction", "wind_pm2_5_interaction",
    "cumulative_precipitation", "cumulative_co", "cumulative_no2", "cumulative_pm2_5", "cumulative_pm10",
    "high_pollution_alert", "rain_alert", "temperature_squared", "humidity_squared",
]

FEATURE_TABLE_COLUMNS = OBSERVATION_COLUMNS + DERIVED_COLUMNS

TEXT_FEATURES = ("season", "time_of_day")


def _window_columns(n: int):
    def build(w, frame):
        cols = {}
        for fn in (
            series.lag_columns,
            series.rolling_std_columns,
            series.rolling_min_columns,
            series.rolling_max_columns,
            series.rolling_mean_columns,
            series.change_columns,
            series.rolling_sum_columns,
        ):
            cols.update(fn(w, frame, n))
        return cols

    return build


def derive_features(
    observations: DataFrame,
    n: int = 24,
    alert_threshold: float = 150,
    keys: Sequence[str] = ("station_id",),
    order: Sequence[str] = ("timestamp", "request_id"),
    split_long_series: bool = True,
    rows_per_bucket: int = series.DEFAULT_ROWS_PER_BUCKET,
    time_col: str = "timestamp",
) -> DataFrame:
    """Observation rows plus the 37 derived columns; rolling columns need n non-null values."""
    base_cols = observations.columns
    windowed = series.apply_series_windows(
        observations, _window_columns(n), n, keys=keys, order=order,
        split_long_series=split_long_series, rows_per_bucket=rows_per_bucket, time_col=time_col,
    )
    local = {
        "season": cal.season("month"),
        "is_weekend": cal.is_weekend("weekday"),
        "time_of_day": cal.time_of_day("hour"),
        **cal.interaction_columns(),
        "high_pollution_alert": cal.high_pollution_alert("aqi", alert_threshold),
        "rain_alert": cal.rain_alert("precipitation"),
        **cal.square_columns(),
    }
    return windowed.select(
        *base_cols,
        *[(local[c].alias(c) if c in local else F.col(c)) for c in DERIVED_COLUMNS],
    )


def feature_table(observations: DataFrame, n: int = 24, alert_threshold: float = 150, **kwargs) -> DataFrame:
    """The 58-column feature table (keys, 19 observation columns, 37 derived)."""
    return derive_features(observations.select(*OBSERVATION_COLUMNS), n, alert_threshold, **kwargs)


def write_feature_table(features: DataFrame, path: str) -> None:
    """Write the table as Parquet partitioned by the UTC date of each reading.

    A rebalance on the date lets adaptive execution merge small partitions
    and split a date that is too large, so each date gets few, well-sized
    files without one task per date.
    """
    (
        features.withColumn("date", cal.utc_date("timestamp"))
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .partitionBy("date")
        .parquet(path)
    )


def read_feature_table(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*FEATURE_TABLE_COLUMNS)
