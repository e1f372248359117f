"""Schemas of the provider responses and helpers to read numbers out of them.

Bodies are parsed with ``from_json`` against declared schemas.  Measures are
declared DOUBLE: Spark's JSON reader keeps the other fields of a record when
one field has the wrong type, so a string such as ``"22.8"``, a boolean, an
object or a JSON null in a measure becomes NULL on its own, while the rest of
the response still parses.  A body that is not JSON at all parses to nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pollutant keys of an air-quality reading, in output order.
POLLUTANTS = ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")

# Daily weather fields and the names they take in observation rows.
DAY_WEATHER_FIELDS = (
    ("avgtemp_c", "temperature"),
    ("avghumidity", "humidity"),
    ("maxwind_kph", "wind_speed"),
    ("totalprecip_mm", "precipitation"),
)

# Hourly forecast fields and the names they take in forecast rows.
HOUR_WEATHER_FIELDS = (
    ("temp_c", "temperature"),
    ("humidity", "humidity"),
    ("wind_kph", "wind_speed"),
    ("precip_mm", "precipitation"),
)

_COMPONENTS = ", ".join(f"{p}: double" for p in POLLUTANTS)
_DAY = ", ".join(f"{src}: double" for src, _ in DAY_WEATHER_FIELDS)
_HOUR = ", ".join(f"{src}: double" for src, _ in HOUR_WEATHER_FIELDS)

AQI_BODY_SCHEMA = (
    "list array<struct<dt: double, main: struct<aqi: double>, "
    f"components: struct<{_COMPONENTS}>>>"
)

WEATHER_BODY_SCHEMA = (
    "forecast struct<forecastday: array<struct<date: string, date_epoch: double, "
    f"day: struct<{_DAY}>>>>"
)

FORECAST_BODY_SCHEMA = (
    "location struct<name: string, lat: double, lon: double, tz_id: string, localtime_epoch: double>, "
    "forecast struct<forecastday: array<struct<date: string, date_epoch: double, "
    f"day: struct<{_DAY}>, "
    f"hour: array<struct<time_epoch: double, time: string, {_HOUR}>>>>>"
)

GEOCODE_BODY_SCHEMA = "array<struct<name: string, lat: double, lon: double, country: string>>"


# The strings "NaN" and "Infinity" are not numbers.
STRICT_NUMBERS = {"allowNonNumericNumbers": "false"}


def parse_aqi_body(body: str | Column = "aqi_body") -> Column:
    return F.from_json(F.col(body) if isinstance(body, str) else body, AQI_BODY_SCHEMA, STRICT_NUMBERS)


def parse_weather_body(body: str | Column = "weather_body") -> Column:
    return F.from_json(F.col(body) if isinstance(body, str) else body, WEATHER_BODY_SCHEMA, STRICT_NUMBERS)


def parse_forecast_body(body: str | Column = "body") -> Column:
    return F.from_json(F.col(body) if isinstance(body, str) else body, FORECAST_BODY_SCHEMA, STRICT_NUMBERS)


def parse_geocode_body(body: str | Column = "body") -> Column:
    return F.from_json(F.col(body) if isinstance(body, str) else body, GEOCODE_BODY_SCHEMA, STRICT_NUMBERS)


def whole_number(value: Column, to: str = "int") -> Column:
    """A parsed JSON number as an integer when it is whole (3.0 is 3) and in range, else null."""
    return F.when(value == F.floor(value), value.try_cast(to))


def is_json_object(body: Column) -> Column:
    """True when the text is a JSON object; evaluated only where needed by callers."""
    return F.json_object_keys(body).isNotNull()
