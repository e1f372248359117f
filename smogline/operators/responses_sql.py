"""DuckDB statements stating what the response and trend operators return.

Each constant is a query over the landing tables registered as views under
their own names (``fetch_log``, ``stations``, ...).  The test suite runs them
with DuckDB and compares the results with the Spark operators.
"""

from __future__ import annotations

_NUMBER_TYPES = "('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT')"


def _num(doc: str, path: str) -> str:
    """A JSON number at ``path`` as DOUBLE; anything else (string, null, object) is NULL."""
    return f"(CASE WHEN json_type({doc}, '{path}') IN {_NUMBER_TYPES} THEN json_extract({doc}, '{path}')::DOUBLE END)"


def _whole(expr: str) -> str:
    return f"(CASE WHEN {expr} = floor({expr}) THEN CAST({expr} AS INTEGER) END)"


_POLLUTANTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]
_DAY_FIELDS = [("avgtemp_c", "temperature"), ("avghumidity", "humidity"),
               ("maxwind_kph", "wind_speed"), ("totalprecip_mm", "precipitation")]

_POLLUTANT_SELECT = ",\n    ".join(f"{_num('a', f'$.list[0].components.{p}')} AS {p}" for p in _POLLUTANTS)
_WEATHER_SELECT = ",\n    ".join(f"{_num('w', f'$.forecast.forecastday[0].day.{s}')} AS {n}" for s, n in _DAY_FIELDS)

# One observation row per kept response (first reading, first weather day), earliest landed copy.
OBSERVATIONS_SQL = f"""
WITH kept AS (
  SELECT request_id, station_id, slot_start, requested_at, landed_at, aqi_status, weather_status,
         CASE WHEN json_valid(aqi_body) THEN aqi_body END AS a,
         CASE WHEN json_valid(weather_body) THEN weather_body END AS w
  FROM fetch_log
  WHERE aqi_status = 200 AND weather_status = 200
), present AS (
  SELECT *, CAST(trunc({_num('a', '$.list[0].dt')}) AS BIGINT) AS ts
  FROM kept
  WHERE json_array_length(a, '$.list') > 0
    AND json_array_length(w, '$.forecast.forecastday') > 0
    AND {_num('a', '$.list[0].dt')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id
          ORDER BY landed_at, requested_at, station_id, slot_start, aqi_status, weather_status) = 1
)
SELECT station_id, request_id, ts AS timestamp,
    CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year,
    CAST(month(make_timestamp(ts * 1000000)) AS INTEGER) AS month,
    CAST(day(make_timestamp(ts * 1000000)) AS INTEGER) AS day,
    CAST(hour(make_timestamp(ts * 1000000)) AS INTEGER) AS hour,
    CAST(isodow(make_timestamp(ts * 1000000)) - 1 AS INTEGER) AS weekday,
    {_whole(_num('a', '$.list[0].main.aqi'))} AS aqi,
    {_POLLUTANT_SELECT},
    {_WEATHER_SELECT}
FROM present
"""

DAILY_MEAN_SQL = f"""
WITH observations AS ({OBSERVATIONS_SQL})
SELECT station_id, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS date, avg(aqi) AS avg_aqi
FROM observations GROUP BY 1, 2
"""

LATEST_DAY_SQL = f"""
WITH observations AS ({OBSERVATIONS_SQL})
SELECT station_id, max(CAST(make_timestamp(timestamp * 1000000) AS DATE)) AS latest_date
FROM observations GROUP BY 1
"""

TRAILING_DAYS_SQL = f"""
WITH daily AS ({DAILY_MEAN_SQL})
SELECT station_id, date, avg_aqi FROM daily
QUALIFY date >= max(date) OVER (PARTITION BY station_id) - INTERVAL 30 DAY
"""

DAILY_TREND_SQL = f"""
WITH observations AS ({OBSERVATIONS_SQL}),
daily AS (
  SELECT station_id, make_date(year, month, day) AS date, avg(aqi) AS avg_aqi
  FROM observations GROUP BY 1, 2
)
SELECT station_id, date, avg_aqi FROM daily
QUALIFY date >= max(date) OVER (PARTITION BY station_id) - INTERVAL 30 DAY
ORDER BY station_id, date
"""

CALENDAR_PARTS_SQL = f"""
WITH observations AS ({OBSERVATIONS_SQL})
SELECT request_id, make_timestamp(timestamp * 1000000) AS ts, year, month, day, hour, weekday
FROM observations
"""

SEASON_SQL = f"""
WITH observations AS ({OBSERVATIONS_SQL})
SELECT request_id, month,
  CASE WHEN month IN (12, 1, 2) THEN 'winter' WHEN month IN (3, 4, 5) THEN 'spring'
       WHEN month IN (6, 7, 8) THEN 'summer' ELSE 'fall' END AS season
FROM observations
"""

IS_WEEKEND_SQL = f"""
WITH observations AS ({OBSERVATIONS_SQL})
SELECT request_id, weekday, CASE WHEN weekday >= 5 THEN 1 ELSE 0 END AS is_weekend
FROM observations
"""

TIME_OF_DAY_SQL = f"""
WITH observations AS ({OBSERVATIONS_SQL})
SELECT request_id, hour,
  CASE WHEN hour >= 6 AND hour < 12 THEN 'morning' WHEN hour >= 12 AND hour < 18 THEN 'afternoon'
       WHEN hour >= 18 AND hour < 24 THEN 'evening' ELSE 'night' END AS time_of_day
FROM observations
"""

INTERACTIONS_SQL = f"""
WITH observations AS ({OBSERVATIONS_SQL})
SELECT request_id, temperature * humidity AS temp_humidity_interaction,
       wind_speed * pm2_5 AS wind_pm2_5_interaction
FROM observations
"""

SQUARES_SQL = f"""
WITH observations AS ({OBSERVATIONS_SQL})
SELECT request_id, temperature * temperature AS temperature_squared, humidity * humidity AS humidity_squared
FROM observations
"""

HIGH_POLLUTION_ALERT_SQL = f"""
WITH observations AS ({OBSERVATIONS_SQL})
SELECT request_id, aqi, CASE WHEN aqi > 150 THEN 1 ELSE 0 END AS high_pollution_alert
FROM observations
"""

RAIN_ALERT_SQL = f"""
WITH observations AS ({OBSERVATIONS_SQL})
SELECT request_id, precipitation, CASE WHEN precipitation > 0 THEN 1 ELSE 0 END AS rain_alert
FROM observations
"""

DATE_FROM_PARTS_SQL = f"""
WITH observations AS ({OBSERVATIONS_SQL})
SELECT request_id, make_date(year, month, day) AS date FROM observations
"""

TRIAGE_RESPONSES_SQL = """
WITH attempts AS (
  SELECT * FROM fetch_log
  QUALIFY row_number() OVER (PARTITION BY request_id
          ORDER BY landed_at, requested_at, station_id, slot_start, aqi_status, weather_status) = 1
)
SELECT request_id, station_id, slot_start,
  CASE WHEN aqi_status = 200 AND weather_status = 200 THEN 'keep'
       WHEN aqi_status = 429 OR weather_status = 429 THEN 'retry' ELSE 'drop' END AS decision,
  CASE WHEN NOT (aqi_status = 200 AND weather_status = 200) AND (aqi_status = 429 OR weather_status = 429)
       THEN requested_at + to_seconds(coalesce(retry_after, 60)) END AS retry_at
FROM attempts
"""

DROP_EMPTY_READINGS_SQL = """
WITH kept AS (
  SELECT request_id, station_id, slot_start,
         json_array_length(CASE WHEN json_valid(aqi_body) THEN aqi_body END, '$.list') AS n
  FROM fetch_log WHERE aqi_status = 200 AND weather_status = 200
  QUALIFY row_number() OVER (PARTITION BY request_id
          ORDER BY landed_at, requested_at, station_id, slot_start, aqi_status, weather_status) = 1
)
SELECT request_id, station_id, slot_start, CAST(n AS INTEGER) AS n_readings FROM kept
WHERE n > 0
"""

EPOCH_AND_DATE_KEYS_SQL = """
WITH r AS (
  SELECT * FROM fetch_log
  QUALIFY row_number() OVER (PARTITION BY request_id
          ORDER BY landed_at, requested_at, station_id, slot_start, aqi_status, weather_status) = 1
)
SELECT request_id, make_timestamp(slot_start * 1000000) AS slot_ts,
       strftime(make_timestamp(slot_start * 1000000), '%Y-%m-%d') AS slot_date,
       slot_start + 3600 AS next_slot, CAST(floor(epoch(requested_at)) AS BIGINT) AS requested_epoch
FROM r
"""

# Hourly spine: every station of stations, 2024-01-01 00:00 UTC to 365 days later, inclusive.
TIME_SPINE_SQL = """
SELECT s.station_id, t.slot_start, t.slot_start + 3600 AS slot_end
FROM (SELECT DISTINCT station_id FROM stations WHERE station_id IS NOT NULL) s
CROSS JOIN (SELECT range AS slot_start FROM range(1704067200, 1704067200 + 365 * 86400 + 1, 3600)) t
"""

# Earliest reading inside each spine slot of each station.
FIRST_READING_IN_SLOT_SQL = f"""
WITH kept AS (
  SELECT request_id, station_id, slot_start, requested_at, landed_at, aqi_status, weather_status,
         CASE WHEN json_valid(aqi_body) THEN aqi_body END AS a
  FROM fetch_log WHERE aqi_status = 200 AND weather_status = 200
), present AS (
  SELECT * FROM kept WHERE json_type(a, '$.list') = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY request_id
          ORDER BY landed_at, requested_at, station_id, slot_start, aqi_status, weather_status) = 1
), lists AS (
  SELECT station_id, request_id, json_extract(a, '$.list[*]') AS l FROM present
  WHERE station_id IN (SELECT station_id FROM stations)
), items AS (
  SELECT station_id, request_id, generate_subscripts(l, 1) - 1 AS pos, unnest(l) AS r FROM lists
), readings AS (
  SELECT station_id, request_id, pos,
         CAST(trunc({_num('r', '$.dt')}) AS BIGINT) AS dt,
         {_whole(_num('r', '$.main.aqi'))} AS aqi
  FROM items
), candidates AS (
  SELECT station_id, request_id, pos, dt, aqi, j.range AS j
  FROM readings, range(
      CAST(greatest(ceil((dt - 1704067200 - 3600) / 3600), 0) AS BIGINT),
      CAST(least(floor((dt - 1704067200) / 3600), 8760) AS BIGINT) + 1) j
  WHERE dt IS NOT NULL
)
SELECT station_id, 1704067200 + j * 3600 AS slot_start, dt AS reading_dt, request_id, aqi
FROM candidates
QUALIFY row_number() OVER (PARTITION BY station_id, j ORDER BY dt, request_id, pos) = 1
"""

REGULAR_GRID_SQL = f"""
WITH spine AS ({TIME_SPINE_SQL}), firsts AS ({FIRST_READING_IN_SLOT_SQL})
SELECT spine.station_id, spine.slot_start, firsts.request_id IS NOT NULL AS has_reading,
       firsts.reading_dt, firsts.request_id, firsts.aqi
FROM spine LEFT JOIN firsts USING (station_id, slot_start)
"""

# Latest successful geocoder response per station whose body is a JSON array; first hit decides.
RESOLVE_LOCATIONS_SQL = f"""
WITH ok AS (
  SELECT station_id, request_id, requested_at, body FROM geocode_log
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT station_id,
       CASE WHEN json_array_length(body) > 0 THEN {_num('body', '$[0].lat')} END AS lat,
       CASE WHEN json_array_length(body) > 0 THEN {_num('body', '$[0].lon')} END AS lon,
       json_array_length(body) > 0 AS found,
       requested_at AS resolved_at
FROM ok
"""

_COPY = "ORDER BY landed_at, requested_at, station_id, slot_start, aqi_status, weather_status"
_STORE_MEASURES = ["aqi", "co", "no2", "o3", "pm2_5", "pm10", "temperature", "humidity", "wind_speed", "precipitation"]
_STORE_SELECT = ", ".join(["station_id", "request_id", "timestamp", *_STORE_MEASURES])

# Every landed hourly row flattened strictly; accepted when the list, the day and all ten measures are present.
STORE_ROWS_SQL = f"""
WITH h AS (
  SELECT request_id, station_id, slot_start, requested_at, landed_at, aqi_status, weather_status,
         CASE WHEN json_valid(aqi_body) THEN aqi_body END AS a,
         CASE WHEN json_valid(weather_body) THEN weather_body END AS w
  FROM fetch_log WHERE mode = 'hourly' AND aqi_status = 200 AND weather_status = 200
), v AS (
  SELECT station_id, request_id, slot_start AS timestamp,
         {_whole(_num('a', '$.list[0].main.aqi'))} AS aqi,
         {", ".join(f"{_num('a', f'$.list[0].components.{p}')} AS {p}" for p in ["co", "no2", "o3", "pm2_5", "pm10"])},
         {_WEATHER_SELECT},
         coalesce(json_array_length(a, '$.list') > 0, false)
           AND coalesce(json_array_length(w, '$.forecast.forecastday') > 0, false) AS has_parts,
         landed_at, requested_at, slot_start, aqi_status, weather_status
  FROM h
)
SELECT *, has_parts AND {" AND ".join(f"{m} IS NOT NULL" for m in _STORE_MEASURES)} AS accepted FROM v
"""

FLATTEN_CURRENT_SQL = f"""
WITH s AS ({STORE_ROWS_SQL}), one AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY request_id {_COPY}) = 1)
SELECT {_STORE_SELECT} FROM one WHERE accepted
"""

REJECTED_CURRENT_COUNT_SQL = f"""
WITH s AS ({STORE_ROWS_SQL}), one AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY request_id {_COPY}) = 1)
SELECT count(*) AS n FROM one WHERE NOT accepted
"""

# The whole store after ingesting every landed hourly row: a bag, repeats kept.
HOURLY_INGEST_SQL = f"WITH s AS ({STORE_ROWS_SQL}) SELECT {_STORE_SELECT} FROM s WHERE accepted"

STORE_DEDUP_SQL = f"""
WITH s AS ({STORE_ROWS_SQL})
SELECT {_STORE_SELECT} FROM s WHERE accepted
QUALIFY row_number() OVER (PARTITION BY station_id, timestamp ORDER BY landed_at, request_id) = 1
"""

DEDUP_INGEST_STREAM_SQL = f"""
WITH s AS ({STORE_ROWS_SQL}), a AS (SELECT * FROM s WHERE accepted),
g AS (SELECT *, lag(landed_at) OVER (PARTITION BY station_id, timestamp ORDER BY landed_at, request_id) AS prev FROM a)
SELECT {_STORE_SELECT}, landed_at FROM g
WHERE prev IS NULL OR epoch_us(landed_at) - epoch_us(prev) > CAST(86400000000 AS BIGINT)
"""

UNION_BY_NAME_SQL = f"""
WITH c AS ({FLATTEN_CURRENT_SQL}), o AS ({OBSERVATIONS_SQL})
SELECT station_id, request_id, timestamp, CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month,
       CAST(NULL AS INTEGER) AS day, CAST(NULL AS INTEGER) AS hour, CAST(NULL AS INTEGER) AS weekday, aqi,
       co, CAST(NULL AS DOUBLE) AS no, no2, o3, CAST(NULL AS DOUBLE) AS so2, pm2_5, pm10, CAST(NULL AS DOUBLE) AS nh3,
       temperature, humidity, wind_speed, precipitation FROM c
UNION ALL SELECT * FROM o
"""

# The latest weather response per station and date (first forecast day), one copy per request.
STATION_DAILY_WEATHER_SQL = f"""
WITH r AS (
  SELECT request_id, station_id, slot_start, requested_at, landed_at, aqi_status, weather_status,
         CASE WHEN json_valid(weather_body) THEN weather_body END AS w
  FROM fetch_log WHERE weather_status = 200
), one AS (
  SELECT * FROM r WHERE coalesce(json_array_length(w, '$.forecast.forecastday') > 0, false)
  QUALIFY row_number() OVER (PARTITION BY request_id {_COPY}) = 1
), d AS (
  SELECT station_id, request_id, requested_at,
         try_strptime(json_extract_string(w, '$.forecast.forecastday[0].date'), '%Y-%m-%d')::DATE AS date,
         {_WEATHER_SELECT}
  FROM one
)
SELECT station_id, date, temperature, humidity, wind_speed, precipitation FROM d
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY requested_at DESC, request_id DESC) = 1
"""

ENRICH_DAILY_WEATHER_SQL = f"""
WITH r AS (
  SELECT request_id, station_id, slot_start, requested_at, landed_at, aqi_status, weather_status,
         CASE WHEN json_valid(aqi_body) THEN aqi_body END AS a
  FROM fetch_log WHERE aqi_status = 200
), one AS (
  SELECT * FROM r WHERE coalesce(json_array_length(a, '$.list') > 0, false)
  QUALIFY row_number() OVER (PARTITION BY request_id {_COPY}) = 1
), readings AS (
  SELECT request_id, station_id, CAST(trunc({_num('a', '$.list[0].dt')}) AS BIGINT) AS timestamp,
         {_whole(_num('a', '$.list[0].main.aqi'))} AS aqi, {_num('a', '$.list[0].components.pm2_5')} AS pm2_5,
         CAST(make_timestamp(slot_start * 1000000) AS DATE) AS date
  FROM one
), weather AS ({STATION_DAILY_WEATHER_SQL})
SELECT r.request_id, r.station_id, r.timestamp, r.aqi, r.pm2_5, r.date,
       w.temperature, w.humidity, w.wind_speed, w.precipitation
FROM readings r JOIN weather w ON r.station_id = w.station_id AND r.date = w.date
"""

_HOUR_FIELDS = [("temp_c", "temperature"), ("humidity", "humidity"), ("wind_kph", "wind_speed"),
                ("precip_mm", "precipitation")]

# One row per forecast day and hour of each successful forecast response.
EXPLODE_HOURLY_FORECAST_SQL = f"""
WITH r AS (
  SELECT request_id, station_id, body FROM forecast_log
  WHERE status = 200 AND json_valid(body) AND json_type(body, '$.forecast') = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at, station_id) = 1
), days AS (
  SELECT request_id, station_id, generate_subscripts(l, 1) - 1 AS day_index, unnest(l) AS d
  FROM (SELECT *, json_extract(body, '$.forecast.forecastday[*]') AS l FROM r)
), hours AS (
  SELECT request_id, station_id, day_index, generate_subscripts(hl, 1) - 1 AS hour_index, unnest(hl) AS h
  FROM (SELECT *, json_extract(d, '$.hour[*]') AS hl FROM days)
)
SELECT station_id, request_id, CAST(day_index AS INTEGER) AS day_index, CAST(hour_index AS INTEGER) AS hour_index,
       CAST(trunc({_num('h', '$.time_epoch')}) AS BIGINT) AS timestamp,
       {", ".join(f"{_num('h', f'$.{s}')} AS {n}" for s, n in _HOUR_FIELDS)}
FROM hours
"""

HORIZON_DATES_SQL = """
WITH r AS (
  SELECT request_id, station_id, requested_at, body FROM forecast_log
  WHERE status = 200 AND json_valid(body) AND json_type(body, '$.forecast') = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at, station_id) = 1
), days AS (
  SELECT request_id, requested_at, generate_subscripts(l, 1) - 1 AS day_index
  FROM (SELECT *, json_extract(body, '$.forecast.forecastday[*]') AS l FROM r)
)
SELECT request_id, CAST(day_index AS INTEGER) AS day_index,
       CAST(CAST(make_timestamp(CAST(floor(epoch(requested_at)) AS BIGINT) * 1000000) AS DATE)
            + CAST(day_index + 1 AS INTEGER) AS DATE) AS date
FROM days
"""

# Hour, day and month of each forecast hour in its station's zone (UTC when the zone is missing).
LOCAL_TIME_PARTS_SQL = f"""
WITH h AS ({EXPLODE_HOURLY_FORECAST_SQL}),
z AS (SELECT station_id, any_value(timezone) AS tz FROM stations GROUP BY station_id),
l AS (
  SELECT h.request_id, h.day_index, h.hour_index,
         timezone(coalesce(z.tz, 'UTC'), to_timestamp(h.timestamp)) AS t
  FROM h LEFT JOIN z ON h.station_id = z.station_id
)
SELECT request_id, day_index, hour_index,
       CAST(hour(t) AS INTEGER) AS local_hour, CAST(day(t) AS INTEGER) AS local_day,
       CAST(month(t) AS INTEGER) AS local_month
FROM l
"""
