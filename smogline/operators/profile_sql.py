"""DuckDB statements for the profile of the feature table."""

from __future__ import annotations

from smogline.operators.features import FEATURE_TABLE_COLUMNS
from smogline.operators.features_sql import FEATURE_TABLE_SQL

_TEXT = {"season", "time_of_day"}
_TYPES = {"station_id": "bigint", "request_id": "bigint", "timestamp": "bigint",
          "year": "int", "month": "int", "day": "int", "hour": "int", "weekday": "int", "aqi": "int",
          "is_weekend": "int", "high_pollution_alert": "int", "rain_alert": "int"}


def _type(c: str) -> str:
    return "string" if c in _TEXT else _TYPES.get(c, "double")


NUMERIC = [c for c in FEATURE_TABLE_COLUMNS if c not in _TEXT and c not in ("station_id", "request_id")]

SELECT_BY_TYPE_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{c}', '{_type(c)}', {'false' if c in _TEXT else 'true'})" for c in FEATURE_TABLE_COLUMNS
) + ') t("column", data_type, is_numeric)'

_TYPE_CASE = "CASE \"column\" " + " ".join(f"WHEN '{c}' THEN '{_type(c)}'" for c in FEATURE_TABLE_COLUMNS) + " END"

COLUMN_PROFILE_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
counts AS (SELECT {', '.join(f'count("{c}") AS "{c}"' for c in FEATURE_TABLE_COLUMNS)}, count(*) AS _rows FROM f),
long AS (UNPIVOT counts ON {', '.join(f'"{c}"' for c in FEATURE_TABLE_COLUMNS)} INTO NAME "column" VALUE non_null)
SELECT "column", {_TYPE_CASE} AS data_type, CAST(non_null AS BIGINT) AS non_null, CAST(_rows AS BIGINT) AS rows FROM long
"""

_LONG = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
long AS (
  UNPIVOT (SELECT {', '.join(f'CAST("{c}" AS DOUBLE) AS "{c}"' for c in NUMERIC)} FROM f)
  ON {', '.join(f'"{c}"' for c in NUMERIC)} INTO NAME "column" VALUE value
)
"""

DESCRIBE_NUMERIC_SQL = _LONG + """
SELECT "column", count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM long GROUP BY "column"
"""

HISTOGRAM_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
v AS (SELECT CAST(aqi AS DOUBLE) AS x FROM f WHERE aqi IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
e AS (SELECT lo, hi, (hi - lo) / 20 AS w FROM r),
c AS (SELECT CAST(least(floor((x - lo) / w), 19) AS INTEGER) AS bin, count(*) AS n FROM v, e GROUP BY 1)
SELECT CAST(b.range AS INTEGER) AS bin, lo + b.range * w AS lower, lo + (b.range + 1) * w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM range(20) b CROSS JOIN e LEFT JOIN c ON c.bin = b.range
"""

KERNEL_DENSITY_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
v AS (SELECT CAST(aqi AS DOUBLE) AS x FROM f WHERE aqi IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd FROM v),
p AS (SELECT n, lo, hi, sd, sd * pow(n, -0.2) AS h, (hi - lo) / 199 AS step, (hi - lo) / 20 AS w FROM s WHERE sd > 0),
vals AS (SELECT x, count(*) AS c FROM v GROUP BY x)
SELECT CAST(g.range AS INTEGER) AS k, lo + g.range * step AS x,
       (w / h) * sum(c * exp(-0.5 * pow((lo + g.range * step - vals.x) / h, 2)) / sqrt(2 * pi())) AS density
FROM p CROSS JOIN range(200) g CROSS JOIN vals
GROUP BY g.range, lo, step, w, h
"""

BIVARIATE_COUNTS_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL})
SELECT temperature, aqi, count(*) AS n FROM f
WHERE temperature IS NOT NULL AND aqi IS NOT NULL GROUP BY 1, 2
"""

_PAIRS = [(a, b) for a in NUMERIC for b in NUMERIC]

CORRELATION_MATRIX_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
w AS (SELECT {', '.join(f'corr(CAST("{b}" AS DOUBLE), CAST("{a}" AS DOUBLE)) AS "{a}|{b}"' for a, b in _PAIRS)} FROM f),
long AS (UNPIVOT w ON COLUMNS(*) INTO NAME pair VALUE r)
SELECT split_part(pair, '|', 1) AS col_a, split_part(pair, '|', 2) AS col_b,
       CASE WHEN isnan(r) THEN NULL ELSE r END AS r
FROM long
"""
