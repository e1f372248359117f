"""DuckDB statements for the preparation of the training matrix."""

from __future__ import annotations

from smogline.operators.features_sql import FEATURE_TABLE_SQL
from smogline.operators.prepare import MODEL_FEATURES, NUMERIC_FEATURES

_F = f"WITH f AS ({FEATURE_TABLE_SQL})"


def _imputed(c: str) -> str:
    return f'coalesce(CAST("{c}" AS DOUBLE), avg(CAST("{c}" AS DOUBLE)) OVER ()) AS "{c}"'


def _code(c: str) -> str:
    return f"CAST(dense_rank() OVER (ORDER BY coalesce({c}, 'Unknown')) - 1 AS INTEGER) AS {c}"


FEATURE_TARGET_SPLIT_SQL = f"""{_F}
SELECT station_id, request_id, {', '.join(f'"{c}"' for c in MODEL_FEATURES)}, aqi AS label FROM f
"""

IMPUTE_MEAN_SQL = f"""{_F}
SELECT station_id, request_id, {', '.join(_imputed(c) for c in NUMERIC_FEATURES)}, season, time_of_day, aqi AS label
FROM f
"""

FILL_UNKNOWN_SQL = f"""{_F}
SELECT station_id, request_id, coalesce(season, 'Unknown') AS season, coalesce(time_of_day, 'Unknown') AS time_of_day
FROM f
"""

LABEL_ENCODE_SQL = f"""{_F}
SELECT station_id, request_id,
       CAST(dense_rank() OVER (ORDER BY coalesce(season, 'Unknown')) - 1 AS INTEGER) AS season_code,
       CAST(dense_rank() OVER (ORDER BY coalesce(time_of_day, 'Unknown')) - 1 AS INTEGER) AS time_of_day_code
FROM f
"""

# 54 prepared features (means over all rows, text coded by sorted position) with aqi last.
MODEL_MATRIX_SQL = f"""{_F}
SELECT station_id, request_id,
  {', '.join(_code(c) if c in ('season', 'time_of_day') else _imputed(c) for c in MODEL_FEATURES)},
  aqi
FROM f
"""

RECOMBINE_SPLITS_SQL = MODEL_MATRIX_SQL

# Persistence guess (previous AQI, imputed) against the AQI over the training matrix.
REGRESSION_METRICS_SQL = f"""
WITH mm AS ({MODEL_MATRIX_SQL}), e AS (
  SELECT CAST(aqi AS DOUBLE) AS y, aqi_lag_1 AS p FROM mm WHERE aqi IS NOT NULL AND aqi_lag_1 IS NOT NULL
)
SELECT count(*) AS n, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2
FROM e
"""
