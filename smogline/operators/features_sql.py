"""DuckDB statements for the series features and the feature table.

Windows are stated the plain way, partitioned by station and ordered by
(timestamp, request_id); the Spark operators compute the same values on
position buckets.
"""

from __future__ import annotations

from smogline.operators.responses_sql import OBSERVATIONS_SQL

_S = "PARTITION BY station_id ORDER BY timestamp, request_id"


def _frame(n: int) -> str:
    return f"({_S} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _guard(fn: str, col: str, n: int) -> str:
    return f"CASE WHEN count({col}) OVER {_frame(n)} = {n} THEN CAST({fn}({col}) OVER {_frame(n)} AS DOUBLE) END"


def lag_select() -> list[str]:
    return [f"CAST(lag({c}) OVER ({_S}) AS DOUBLE) AS {c}_lag_1" for c in ("aqi", "co", "no2", "pm2_5", "pm10")]


def change_select() -> list[str]:
    return [
        f"{c} - lag({c}) OVER ({_S}) AS {c}_change_rate"
        for c in ("co", "no2", "pm2_5", "pm10", "temperature", "humidity", "wind_speed")
    ]


def rolling_mean_select(n: int) -> list[str]:
    return [f"{_guard('avg', c, n)} AS {c}_rolling_avg" for c in ("co", "no2", "pm2_5", "pm10")]


def rolling_std_select(n: int) -> list[str]:
    return [f"{_guard('stddev_samp', c, n)} AS {c}_rolling_std" for c in ("aqi", "co", "no2", "pm2_5", "pm10")]


def rolling_sum_select(n: int) -> list[str]:
    return [f"{_guard('sum', c, n)} AS cumulative_{c}" for c in ("precipitation", "co", "no2", "pm2_5", "pm10")]


def _family_sql(select: list[str]) -> str:
    cols = ",\n  ".join(select)
    return f"WITH observations AS ({OBSERVATIONS_SQL})\nSELECT station_id, request_id,\n  {cols}\nFROM observations"


LAG_FEATURES_SQL = _family_sql(lag_select())
CHANGE_RATES_SQL = _family_sql(change_select())
ROLLING_MEAN_SQL = _family_sql(rolling_mean_select(24))
ROLLING_STD_SQL = _family_sql(rolling_std_select(24))
ROLLING_MIN_SQL = _family_sql([f"{_guard('min', 'aqi', 24)} AS aqi_rolling_min"])
ROLLING_MAX_SQL = _family_sql([f"{_guard('max', 'aqi', 24)} AS aqi_rolling_max"])
ROLLING_SUM_SQL = _family_sql(rolling_sum_select(24))


def _feature_table_sql(n: int) -> str:
    std = {s.split(" AS ")[-1]: s for s in rolling_std_select(n)}
    avg = {s.split(" AS ")[-1]: s for s in rolling_mean_select(n)}
    derived = [
        "CASE WHEN month IN (12, 1, 2) THEN 'winter' WHEN month IN (3, 4, 5) THEN 'spring' "
        "WHEN month IN (6, 7, 8) THEN 'summer' ELSE 'fall' END AS season",
        "CASE WHEN weekday >= 5 THEN 1 ELSE 0 END AS is_weekend",
        "CASE WHEN hour >= 6 AND hour < 12 THEN 'morning' WHEN hour >= 12 AND hour < 18 THEN 'afternoon' "
        "WHEN hour >= 18 AND hour < 24 THEN 'evening' ELSE 'night' END AS time_of_day",
        *lag_select(),
        std["aqi_rolling_std"],
        f"{_guard('min', 'aqi', n)} AS aqi_rolling_min",
        f"{_guard('max', 'aqi', n)} AS aqi_rolling_max",
    ]
    for p in ("co", "no2", "pm2_5", "pm10"):
        derived += [avg[f"{p}_rolling_avg"], std[f"{p}_rolling_std"]]
    derived += change_select()
    derived += [
        "temperature * humidity AS temp_humidity_interaction",
        "wind_speed * pm2_5 AS wind_pm2_5_interaction",
        *rolling_sum_select(n),
        "CASE WHEN aqi > 150 THEN 1 ELSE 0 END AS high_pollution_alert",
        "CASE WHEN precipitation > 0 THEN 1 ELSE 0 END AS rain_alert",
        "temperature * temperature AS temperature_squared",
        "humidity * humidity AS humidity_squared",
    ]
    cols = ",\n  ".join(derived)
    return f"WITH observations AS ({OBSERVATIONS_SQL})\nSELECT observations.*,\n  {cols}\nFROM observations"


# The 58-column feature table with a 24-row window.
FEATURE_TABLE_SQL = _feature_table_sql(24)
