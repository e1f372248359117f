"""Calendar and label expressions over epoch seconds.

All parts are UTC and computed from the epoch value itself, so they do not
depend on the session time zone.  Every function returns a Column and stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(epoch: str | Column) -> Column:
    """UTC calendar date of epoch seconds (DATE)."""
    return F.date_from_unix_date(F.floor(_col(epoch) / SECONDS_PER_DAY).cast("int"))


def utc_hour(epoch: str | Column) -> Column:
    """UTC hour 0-23 of epoch seconds."""
    return (F.pmod(_col(epoch), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def epoch_to_timestamp(epoch: str | Column) -> Column:
    """Epoch seconds as a TIMESTAMP instant."""
    return F.timestamp_seconds(_col(epoch))


def calendar_columns(epoch: str | Column = "timestamp") -> dict[str, Column]:
    """year, month, day, hour and weekday (Monday 0 ... Sunday 6) in UTC."""
    d = utc_date(epoch)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "hour": utc_hour(epoch),
        "weekday": F.weekday(d),
    }


def season(month: str | Column = "month") -> Column:
    """Months 12-2 winter, 3-5 spring, 6-8 summer, anything else (null too) fall."""
    m = _col(month)
    return (
        F.when(m.isin(12, 1, 2), F.lit("winter"))
        .when(m.isin(3, 4, 5), F.lit("spring"))
        .when(m.isin(6, 7, 8), F.lit("summer"))
        .otherwise(F.lit("fall"))
    )


def is_weekend(weekday: str | Column = "weekday") -> Column:
    """1 for Saturday and Sunday (weekday 5, 6), else 0; null gives 0."""
    return F.when(_col(weekday) >= 5, F.lit(1)).otherwise(F.lit(0))


def time_of_day(hour: str | Column = "hour") -> Column:
    """Hours 6-11 morning, 12-17 afternoon, 18-23 evening, anything else night."""
    h = _col(hour)
    return (
        F.when((h >= 6) & (h < 12), F.lit("morning"))
        .when((h >= 12) & (h < 18), F.lit("afternoon"))
        .when((h >= 18) & (h < 24), F.lit("evening"))
        .otherwise(F.lit("night"))
    )


def above_threshold_flag(value: str | Column, threshold: float) -> Column:
    """1 when value > threshold, else 0; null gives 0."""
    return F.when(_col(value) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def high_pollution_alert(aqi: str | Column = "aqi", threshold: float = 150) -> Column:
    return above_threshold_flag(aqi, threshold)


def rain_alert(precipitation: str | Column = "precipitation") -> Column:
    return above_threshold_flag(precipitation, 0)


def interaction_columns() -> dict[str, Column]:
    return {
        "temp_humidity_interaction": F.col("temperature") * F.col("humidity"),
        "wind_pm2_5_interaction": F.col("wind_speed") * F.col("pm2_5"),
    }


def square_columns() -> dict[str, Column]:
    return {
        "temperature_squared": F.col("temperature") * F.col("temperature"),
        "humidity_squared": F.col("humidity") * F.col("humidity"),
    }


def date_from_parts(year: str | Column = "year", month: str | Column = "month", day: str | Column = "day") -> Column:
    """Calendar date from its parts; null parts give null, impossible dates raise (ANSI)."""
    return F.make_date(_col(year), _col(month), _col(day))


def local_time_columns(epoch: str | Column, zone: str | Column) -> dict[str, Column]:
    """Hour, day of month and month of epoch seconds in the given zone name."""
    local = F.from_utc_timestamp(epoch_to_timestamp(epoch), _col(zone))
    return {
        "local_hour": F.hour(local),
        "local_day": F.dayofmonth(local),
        "local_month": F.month(local),
    }
