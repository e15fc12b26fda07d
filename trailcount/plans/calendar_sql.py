"""Plain SQL statements of the calendar and weather jobs' results, over the landed tables as views."""

_CLEAN_CALENDAR = r"""
kept AS (
  SELECT * FROM centre_days
  WHERE coalesce(day::VARCHAR, weekday, visitors_main::VARCHAR, visitors_second::VARCHAR, cars::VARCHAR,
                 buses::VARCHAR, school_holiday::VARCHAR, school_holiday_abroad::VARCHAR, public_holiday::VARCHAR,
                 public_holiday_abroad::VARCHAR, centre_open::VARCHAR, hut_open::VARCHAR, foliage::VARCHAR,
                 temp_mean::VARCHAR, precip_mm::VARCHAR, snow_cm::VARCHAR, sunshine_h::VARCHAR) IS NOT NULL
    AND day IS NOT NULL),
redated AS (
  SELECT * REPLACE (CASE WHEN day = lag(day) OVER (PARTITION BY site ORDER BY row_no) THEN day + 1 ELSE day END AS day)
  FROM kept),
typed AS (
  SELECT site, day,
         ['Montag', 'Dienstag', 'Mittwoch', 'Donnerstag', 'Freitag', 'Samstag', 'Sonntag'][isodow(day)] AS weekday,
         isodow(day) IN (6, 7) AS weekend, month(day) AS month, year(day) AS year,
         (month(day) % 12 + 3) // 3 AS season,
         CAST(ceil(visitors_main) AS BIGINT) AS visitors_main, CAST(ceil(visitors_second) AS BIGINT) AS visitors_second,
         cars, buses,
         coalesce(CASE WHEN school_holiday = 11 THEN 1 ELSE school_holiday END = 1, false) AS school_holiday,
         coalesce(CASE WHEN school_holiday_abroad = 11 THEN 1 ELSE school_holiday_abroad END = 1, false) AS school_holiday_abroad,
         coalesce(CASE WHEN public_holiday = 11 THEN 1 ELSE public_holiday END = 1, false) AS public_holiday,
         coalesce(CASE WHEN public_holiday_abroad = 11 THEN 1 ELSE public_holiday_abroad END = 1, false) AS public_holiday_abroad,
         coalesce(CASE WHEN centre_open = 11 THEN 1 ELSE centre_open END = 1, false) AS centre_open,
         coalesce(CASE WHEN hut_open = 11 THEN 1 ELSE hut_open END = 1, false) AS hut_open,
         coalesce(CASE WHEN foliage = 11 THEN 1 ELSE foliage END = 1, false) AS foliage,
         temp_mean, precip_mm, snow_cm, sunshine_h
  FROM redated),
calendar AS (
  SELECT * REPLACE (
    CASE WHEN visitors_main < avg(visitors_main) OVER s - 7 * stddev_samp(visitors_main) OVER s
           OR visitors_main > avg(visitors_main) OVER s + 7 * stddev_samp(visitors_main) OVER s THEN NULL
         ELSE visitors_main END AS visitors_main,
    CASE WHEN visitors_second < avg(visitors_second) OVER s - 7 * stddev_samp(visitors_second) OVER s
           OR visitors_second > avg(visitors_second) OVER s + 7 * stddev_samp(visitors_second) OVER s THEN NULL
         ELSE visitors_second END AS visitors_second,
    CASE WHEN cars < avg(cars) OVER s - 7 * stddev_samp(cars) OVER s
           OR cars > avg(cars) OVER s + 7 * stddev_samp(cars) OVER s THEN NULL ELSE cars END AS cars,
    CASE WHEN buses < avg(buses) OVER s - 7 * stddev_samp(buses) OVER s
           OR buses > avg(buses) OVER s + 7 * stddev_samp(buses) OVER s THEN NULL ELSE buses END AS buses)
  FROM typed WINDOW s AS (PARTITION BY site))
"""

CLEAN_CALENDAR_SQL = "WITH " + _CLEAN_CALENDAR + "SELECT * FROM calendar"

CALENDAR_HOURLY_SQL = "WITH " + _CLEAN_CALENDAR + """
SELECT site, CAST(day AS TIMESTAMP) + h * INTERVAL 1 HOUR AS ts, day, weekday, weekend, season, visitors_main,
       visitors_second, school_holiday, school_holiday_abroad, public_holiday, public_holiday_abroad, centre_open,
       hut_open, foliage
FROM calendar, range(24) AS hours(h)
"""

CALENDAR_SIGMA_OUTLIERS_SQL = """
WITH s AS (SELECT site, avg(visitors_main) AS mean, stddev_samp(visitors_main) AS sd FROM centre_days GROUP BY site)
SELECT c.site, c.row_no, c.day, c.visitors_main, s.mean, s.sd
FROM centre_days c JOIN s USING (site)
WHERE c.visitors_main < s.mean - 7 * s.sd OR c.visitors_main > s.mean + 7 * s.sd
"""

NEAREST_HOLIDAY_DISTANCE_SQL = "WITH " + _CLEAN_CALENDAR + """
SELECT c.site, c.day,
       CAST((SELECT min(abs(h.day - c.day)) FROM calendar h WHERE h.site = c.site AND h.public_holiday) AS INTEGER)
         AS days_to_holiday,
       CAST((SELECT min(abs(h.day - c.day)) FROM calendar h WHERE h.site = c.site AND h.public_holiday_abroad) AS INTEGER)
         AS days_to_holiday_abroad
FROM calendar c
"""

_WEATHER = r"""
weather AS (
  SELECT station_id, ts, temperature, humidity, wind_speed, condition FROM (
    SELECT station_id, timezone('Europe/Berlin', obs_time) AS ts, obs_time, issued_at,
           CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temperature,
           CASE WHEN isnan(rhum) THEN NULL ELSE rhum END AS humidity,
           CASE WHEN isnan(wspd) THEN NULL ELSE wspd END AS wind_speed,
           CASE WHEN coco IN (1, 2) THEN 1 WHEN coco IN (3, 4, 5) THEN 2
                WHEN coco IN (7, 8, 9, 17, 18, 19) THEN 3 WHEN coco IN (14, 15, 16, 21, 22) THEN 4
                WHEN coco IN (6, 10, 11, 12, 13, 20) THEN 5 WHEN coco IN (23, 24, 25, 26, 27) THEN 6 END AS condition
    FROM weather_obs WHERE kind = 'observed')
  QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY issued_at DESC, obs_time DESC,
    temperature DESC NULLS LAST, humidity DESC NULLS LAST, wind_speed DESC NULLS LAST, condition DESC NULLS LAST) = 1)
"""

INGEST_WEATHER_SQL = "WITH " + _WEATHER + "SELECT * FROM weather"

WEATHER_PEAKS_SQL = "WITH " + _WEATHER + """
SELECT station_id, ts, temperature, temperature > 26 AS hot FROM (
  SELECT *, lag(temperature) OVER w AS p, lead(temperature) OVER w AS n FROM weather
  WINDOW w AS (PARTITION BY station_id ORDER BY ts))
WHERE temperature > p AND temperature > n
"""

ROLLING_WEATHER_ZSCORE_SQL = "WITH " + _WEATHER + """,
daily AS (
  SELECT station_id, CAST(ts AS DATE) AS day, max(temperature) AS max_temperature, max(humidity) AS max_humidity,
         max(wind_speed) AS max_wind_speed
  FROM weather GROUP BY ALL)
SELECT station_id, day, max_temperature, max_humidity, max_wind_speed,
  CASE WHEN count(max_temperature) OVER w = 5
       THEN (max_temperature - avg(max_temperature) OVER w) / (stddev_samp(max_temperature) OVER w + 1e-8) END AS z_temperature,
  CASE WHEN count(max_humidity) OVER w = 5
       THEN (max_humidity - avg(max_humidity) OVER w) / (stddev_samp(max_humidity) OVER w + 1e-8) END AS z_humidity,
  CASE WHEN count(max_wind_speed) OVER w = 5
       THEN (max_wind_speed - avg(max_wind_speed) OVER w) / (stddev_samp(max_wind_speed) OVER w + 1e-8) END AS z_wind_speed
FROM daily WINDOW w AS (PARTITION BY station_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

FILL_FORWARD_BACKWARD_SQL = "WITH " + _WEATHER + """
SELECT station_id, ts, last_value(condition IGNORE NULLS) OVER up AS condition_ffill,
       coalesce(last_value(condition IGNORE NULLS) OVER up, first_value(condition IGNORE NULLS) OVER down) AS condition_filled
FROM weather
WINDOW up AS (PARTITION BY station_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       down AS (PARTITION BY station_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""


def _imputed(col: str) -> str:
    return f"""
    CASE WHEN count(*) OVER s = count({col}) OVER s THEN {col}
         WHEN count(*) FILTER (WHERE {col} = 0) OVER s / count(*) OVER s > 0.6 THEN coalesce({col}, 0)
         ELSE CAST(round_even(CAST(CASE
           WHEN {col} IS NOT NULL THEN {col}
           WHEN max(CASE WHEN {col} IS NOT NULL THEN pos END) OVER up IS NOT NULL
            AND min(CASE WHEN {col} IS NOT NULL THEN pos END) OVER down IS NOT NULL
           THEN last_value({col} IGNORE NULLS) OVER up
                + (first_value({col} IGNORE NULLS) OVER down - last_value({col} IGNORE NULLS) OVER up)
                  * (pos - max(CASE WHEN {col} IS NOT NULL THEN pos END) OVER up)
                  / (min(CASE WHEN {col} IS NOT NULL THEN pos END) OVER down
                     - max(CASE WHEN {col} IS NOT NULL THEN pos END) OVER up)
           ELSE last_value({col} IGNORE NULLS) OVER up END AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS {col}"""


_IMPUTE_NUMBERED = """
numbered AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts) AS pos FROM weather)
"""

_IMPUTE_SELECT = """
SELECT station_id, ts,""" + ",".join(_imputed(c) for c in ["temperature", "humidity", "wind_speed"]) + """,
       last_value(condition IGNORE NULLS) OVER up AS condition
FROM numbered
WINDOW s AS (PARTITION BY station_id),
       up AS (PARTITION BY station_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       down AS (PARTITION BY station_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

IMPUTE_WEATHER_SQL = "WITH " + _WEATHER + "," + _IMPUTE_NUMBERED + _IMPUTE_SELECT

# Observed and forecast hours merged: newest issue first, then the observed row, then the later hour.
_OUTLOOK = r"""
typed AS (
  SELECT station_id, timezone('Europe/Berlin', obs_time) AS ts, issued_at, kind = 'observed' AS observed, obs_time,
         CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temperature,
         CASE WHEN isnan(rhum) THEN NULL ELSE rhum END AS humidity,
         CASE WHEN isnan(wspd) THEN NULL ELSE wspd END AS wind_speed,
         CASE WHEN coco IN (1, 2) THEN 1 WHEN coco IN (3, 4, 5) THEN 2
              WHEN coco IN (7, 8, 9, 17, 18, 19) THEN 3 WHEN coco IN (14, 15, 16, 21, 22) THEN 4
              WHEN coco IN (6, 10, 11, 12, 13, 20) THEN 5 WHEN coco IN (23, 24, 25, 26, 27) THEN 6 END AS condition
  FROM weather_obs),
weather AS (
  SELECT station_id, ts, temperature, humidity, wind_speed, condition FROM typed
  QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY issued_at DESC, observed DESC, obs_time DESC,
    temperature DESC NULLS LAST, humidity DESC NULLS LAST, wind_speed DESC NULLS LAST, condition DESC NULLS LAST) = 1)
"""

STREAM_WEATHER_SQL = "WITH " + _OUTLOOK + "," + _IMPUTE_NUMBERED + ", imputed AS (" + _IMPUTE_SELECT + """)
SELECT *, coalesce(temperature > lag(temperature) OVER w AND temperature > lead(temperature) OVER w, false) AS peak,
       coalesce(temperature > lag(temperature) OVER w AND temperature > lead(temperature) OVER w, false)
         AND temperature > 26 AS hot
FROM imputed WINDOW w AS (PARTITION BY station_id ORDER BY ts)
"""

NEAREST_STATIONS_SQL = """
WITH centres AS (
  SELECT site, avg(latitude) AS lat, avg(longitude) AS lon FROM sensors
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY site),
pairs AS (
  SELECT c.site, s.station_id,
         2 * 6371 * asin(sqrt(pow(sin(radians(s.latitude - c.lat) / 2), 2)
                              + cos(radians(c.lat)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - c.lon) / 2), 2)))
           AS distance_km
  FROM centres c, stations s WHERE s.country IN ('DE', 'AT', 'CZ'))
SELECT site, CAST(rank AS INTEGER) AS rank, station_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY distance_km, station_id) AS rank FROM pairs)
WHERE rank <= 3
"""

_CELLS = ["visitors_main", "visitors_second", "cars", "buses", "school_holiday", "school_holiday_abroad", "public_holiday",
          "public_holiday_abroad", "centre_open", "hut_open", "foliage", "temp_mean", "precip_mm", "snow_cm", "sunshine_h"]
_WHOLE = _CELLS[2:11]

CORRECT_CALENDAR_SQL = f"""
WITH named AS (SELECT *, lower(trim(field, E' \\t\\n\\r')) AS name FROM calendar_corrections),
valid AS (
  SELECT * FROM named
  WHERE name IN {tuple(_CELLS)}
    AND (value IS NULL OR (isfinite(value) AND (name NOT IN {tuple(_WHOLE)} OR (value = trunc(value) AND abs(value) < 9e18))))
  QUALIFY row_number() OVER (PARTITION BY site, day, name ORDER BY entered_at DESC, correction_id DESC) = 1)
SELECT s.site, s.row_no, s.day, s.weekday,
       {", ".join(f"CASE WHEN {c}_.name IS NULL THEN s.{c} ELSE {c}_.value END AS {c}" for c in _CELLS)},
       {" + ".join(f"CASE WHEN {c}_.name IS NULL THEN 0 ELSE 1 END" for c in _CELLS)} AS n_corrected
FROM centre_days s
{" ".join(f"LEFT JOIN valid {c}_ ON {c}_.site = s.site AND {c}_.day = s.day AND {c}_.name = '{c}'" for c in _CELLS)}
"""

INFER_FLAG_COLUMNS_SQL = " UNION ALL ".join(f"""
SELECT site, '{c}' AS column_name, count(v) FILTER (v NOT IN (0, 1)) = 0 AS is_flag, count(*) - count(v) AS n_null,
       count(*) FILTER (v = 0) AS n_zero, count(*) FILTER (v = 1) AS n_one, count(*) FILTER (v NOT IN (0, 1)) AS n_other
FROM (SELECT site, CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN {c} END AS v FROM centre_days) GROUP BY site""" for c in _CELLS)

WEATHER_FORECAST_ACCURACY_SQL = r"""
WITH long AS (
  SELECT station_id, obs_time, issued_at, kind,
         CASE WHEN NOT isnan(temp) THEN temp END AS t, CASE WHEN NOT isnan(rhum) THEN rhum END AS h,
         CASE WHEN NOT isnan(wspd) THEN wspd END AS w
  FROM weather_obs),
truth AS (
  SELECT * FROM long WHERE kind = 'observed'
  QUALIFY row_number() OVER (PARTITION BY station_id, obs_time
    ORDER BY issued_at DESC, t DESC NULLS LAST, h DESC NULLS LAST, w DESC NULLS LAST) = 1),
forecasts AS (
  SELECT * FROM long WHERE kind = 'forecast' AND issued_at < obs_time
  QUALIFY row_number() OVER (PARTITION BY station_id, obs_time, issued_at
    ORDER BY t DESC NULLS LAST, h DESC NULLS LAST, w DESC NULLS LAST) = 1),
errors AS (
  SELECT f.station_id, CAST(ceil((epoch_us(f.obs_time) - epoch_us(f.issued_at)) / 864e8) AS INT) AS lead_day,
         unnest([{'m': 'temperature', 'e': f.t - o.t}, {'m': 'humidity', 'e': f.h - o.h}, {'m': 'wind_speed', 'e': f.w - o.w}]) AS x
  FROM forecasts f JOIN truth o USING (station_id, obs_time))
SELECT station_id, x.m AS measure, lead_day, count(*) AS n, avg(x.e) AS bias, avg(abs(x.e)) AS mae, sqrt(avg(x.e * x.e)) AS rmse
FROM errors WHERE x.e IS NOT NULL GROUP BY ALL
"""


HOLIDAY_CHECK_SQL = """
WITH dated AS (
  SELECT * REPLACE (CASE WHEN day = lag(day) OVER (PARTITION BY site ORDER BY row_no) THEN CAST(day + 1 AS DATE) ELSE day END AS day)
  FROM centre_days WHERE day IS NOT NULL),
cells AS (
""" + " UNION ALL ".join(f"SELECT site, row_no, day, '{flag}' AS field, {flag} AS value FROM dated" for flag in (
    "school_holiday", "school_holiday_abroad", "public_holiday", "public_holiday_abroad")) + """),
votes AS (SELECT day, field, count(*) FILTER (WHERE value IN (1, 11)) AS n_yes, count(*) FILTER (WHERE value = 0) AS n_no FROM cells GROUP BY ALL)
SELECT site, row_no, day, field, value, CAST(n_yes > n_no AS INTEGER) AS agreed, n_yes, n_no FROM cells JOIN votes USING (day, field)
WHERE n_yes > n_no AND (value IS NULL OR value NOT IN (1, 11)) OR n_yes < n_no AND (value IS NULL OR value <> 0)
"""
