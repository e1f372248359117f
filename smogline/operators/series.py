"""Row-based windows over per-station series that do not put a whole series in one task.

A series is every row of one station, ordered by (timestamp, request_id).
Lags, differences and trailing n-row statistics count rows, not hours.

Partitioning a window by station alone sends a station's whole series to a
single task; one busy monitor can hold a third of all rows.  Instead:

1. Each row gets its 0-based position in its series.  Rows are counted per
   station and day (a small partial aggregate), a running sum over the days
   gives each day's first position, and a row number inside the station-day
   adds the rest.  No step sees more than one station-day of raw rows.
2. Positions are cut into buckets of ``rows_per_bucket`` rows.  The last
   ``n - 1`` rows of each bucket are also copied into the next bucket, so
   every frame of n rows is complete inside one bucket.
3. The windows run partitioned by (station, bucket) and ordered by position;
   the copies are dropped afterwards.

The result equals the plain per-station window exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Rows per window bucket: large enough that the copied halo is negligible,
# small enough that one bucket is a comfortable task.
DEFAULT_ROWS_PER_BUCKET = 200_000

# Width of the counting ranges used to number rows (one UTC day of epoch seconds).
POSITION_RANGE_SECONDS = 86_400

ColumnsFn = Callable[[WindowSpec, WindowSpec], dict[str, Column]]


def series_positions(
    df: DataFrame,
    keys: Sequence[str] = ("station_id",),
    order: Sequence[str] = ("timestamp", "request_id"),
    time_col: str = "timestamp",
    range_seconds: int = POSITION_RANGE_SECONDS,
) -> DataFrame:
    """Add ``_pos``, the 0-based position of each row within its series."""
    keys = list(keys)
    # One column for series and range: the join and the window then share a shuffle, and nulls meet nulls.
    span = F.floor(F.col(time_col) / F.lit(range_seconds)).cast("long")
    rows = df.withColumn("_range", F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], span.alias("span")))
    counts = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*[f"_range.k{i}" for i in range(len(keys))]).orderBy(
        F.col("_range.span").asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    placed = rows.join(offsets, "_range").withColumn("_pos", F.col("_offset") + F.row_number().over(within) - 1)
    return placed.select(*df.columns, "_pos")


def trailing_frame(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the n-1 rows before it."""
    return w.rowsBetween(-(n - 1), 0)


def apply_series_windows(
    df: DataFrame,
    columns_fn: ColumnsFn,
    n: int,
    keys: Sequence[str] = ("station_id",),
    order: Sequence[str] = ("timestamp", "request_id"),
    time_col: str = "timestamp",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    split_long_series: bool = True,
) -> DataFrame:
    """Add the window columns built by ``columns_fn(row_window, trailing_n_frame)``.

    With ``split_long_series`` the windows run on position buckets with a
    halo of n-1 copied rows; otherwise they run partitioned by ``keys``
    (fine for series known to be short, such as one forecast's days).
    """
    keys = list(keys)
    if not split_long_series:
        w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
        cols = columns_fn(w, trailing_frame(w, n))
        return df.select("*", *[c.alias(k) for k, c in cols.items()])

    halo = max(n - 1, 1)
    size = max(rows_per_bucket, halo)
    pos = series_positions(df, keys, order, time_col)
    bucket = F.floor(F.col("_pos") / F.lit(size)).cast("long")
    copied_forward = F.pmod(F.col("_pos"), F.lit(size)) >= F.lit(size - halo)
    spread = pos.withColumn("_home", bucket).withColumn(
        "_bucket",
        F.explode(F.when(copied_forward, F.array(bucket, bucket + 1)).otherwise(F.array(bucket))),
    )
    w = Window.partitionBy(*keys, "_bucket").orderBy("_pos")
    cols = columns_fn(w, trailing_frame(w, n))
    out = spread.select("*", *[c.alias(k) for k, c in cols.items()])
    return out.where(F.col("_bucket") == F.col("_home")).drop("_pos", "_home", "_bucket")


def guarded(agg: Callable[[Column], Column], column: str, frame: WindowSpec, n: int) -> Column:
    """A trailing statistic that is null unless all n values in the frame are non-null."""
    c = F.col(column)
    return F.when(F.count(c).over(frame) == F.lit(n), agg(c).over(frame))


# ------------------------------------------------------------------ feature families

LAG_COLUMNS = ("aqi", "co", "no2", "pm2_5", "pm10")
CHANGE_COLUMNS = ("co", "no2", "pm2_5", "pm10", "temperature", "humidity", "wind_speed")
ROLLING_MEAN_COLUMNS = ("co", "no2", "pm2_5", "pm10")
ROLLING_STD_COLUMNS = ("aqi", "co", "no2", "pm2_5", "pm10")
ROLLING_SUM_COLUMNS = ("precipitation", "co", "no2", "pm2_5", "pm10")


def lag_columns(w: WindowSpec, frame: WindowSpec, n: int) -> dict[str, Column]:
    return {f"{c}_lag_1": F.lag(F.col(c).cast("double"), 1).over(w) for c in LAG_COLUMNS}


def change_columns(w: WindowSpec, frame: WindowSpec, n: int) -> dict[str, Column]:
    return {f"{c}_change_rate": F.col(c) - F.lag(F.col(c), 1).over(w) for c in CHANGE_COLUMNS}


def rolling_mean_columns(w: WindowSpec, frame: WindowSpec, n: int) -> dict[str, Column]:
    return {f"{c}_rolling_avg": guarded(F.avg, c, frame, n) for c in ROLLING_MEAN_COLUMNS}


def rolling_std_columns(w: WindowSpec, frame: WindowSpec, n: int) -> dict[str, Column]:
    return {f"{c}_rolling_std": guarded(F.stddev_samp, c, frame, n) for c in ROLLING_STD_COLUMNS}


def rolling_min_columns(w: WindowSpec, frame: WindowSpec, n: int) -> dict[str, Column]:
    return {"aqi_rolling_min": guarded(F.min, "aqi", frame, n).cast("double")}


def rolling_max_columns(w: WindowSpec, frame: WindowSpec, n: int) -> dict[str, Column]:
    return {"aqi_rolling_max": guarded(F.max, "aqi", frame, n).cast("double")}


def rolling_sum_columns(w: WindowSpec, frame: WindowSpec, n: int) -> dict[str, Column]:
    return {f"cumulative_{c}": guarded(F.sum, c, frame, n).cast("double") for c in ROLLING_SUM_COLUMNS}


def _family(fn, n):
    return lambda w, frame: fn(w, frame, n)


def series_family(
    df: DataFrame, fn, n: int, out_keys: Sequence[str] = ("station_id", "request_id"), **kwargs
) -> DataFrame:
    """Compute one feature family and return the keys plus its columns."""
    out = apply_series_windows(df, _family(fn, n), n, **kwargs)
    names = list(fn(Window.partitionBy(), Window.partitionBy(), n).keys())
    return out.select(*out_keys, *names)
