"""Plain SQL statements of the report, query-page and board jobs' results, over the landed tables as views."""

from trailcount.plans.calendar_sql import _WEATHER, CALENDAR_HOURLY_SQL, IMPUTE_WEATHER_SQL, NEAREST_STATIONS_SQL
from trailcount.plans.counts_sql import _SERIES

_COUNTS = _SERIES + """,
counts AS (SELECT site, ts, in_count, out_count, in_count + out_count AS total FROM clean)"""


def _resample(label: str, step: str, first: str = "a", last: str = "b", to_end: str = "") -> str:
    return f""",
labelled AS (SELECT site, {label} AS period_end, in_count, out_count, total FROM counts),
sums AS (SELECT site, period_end, sum(in_count) AS in_count, sum(out_count) AS out_count, sum(total) AS total
         FROM labelled GROUP BY site, period_end),
bounds AS (SELECT site, min(period_end) AS a, max(period_end) AS b FROM sums GROUP BY site),
grid AS (SELECT site, {to_end or 'CAST(p AS DATE)'} AS period_end
         FROM bounds, unnest(generate_series({first}, {last}, {step})) AS g(p)),
resampled AS (
  SELECT g.site, g.period_end, coalesce(s.in_count, 0) AS in_count, coalesce(s.out_count, 0) AS out_count,
         coalesce(s.total, 0) AS total
  FROM grid g LEFT JOIN sums s USING (site, period_end))
"""


_WEEKLY = _resample("CAST(ts AS DATE) + CAST(7 - isodow(CAST(ts AS DATE)) AS INTEGER)", "INTERVAL 7 DAY")
_MONTHLY = _resample("last_day(CAST(ts AS DATE))", "INTERVAL 1 MONTH", "date_trunc('month', a)", "date_trunc('month', b)",
                     "last_day(CAST(p AS DATE))")
_YEARLY = _resample("make_date(year(ts), 12, 31)", "INTERVAL 1 YEAR", "date_trunc('year', a)", "date_trunc('year', b)",
                    "make_date(year(p), 12, 31)")

RESAMPLE_TOTALS_SQL = _COUNTS + _WEEKLY + "SELECT * FROM resampled"

MONTHLY_PROFILE_SQL = _COUNTS + _MONTHLY + """
SELECT site, month(period_end) AS month, count(*) AS n_months, avg(total) AS mean_total FROM resampled GROUP BY ALL
"""

YEARLY_GROWTH_SQL = _COUNTS + _YEARLY + """
SELECT site, year(period_end) AS year, total,
       100 * (total / nullif(lag(total) OVER (PARTITION BY site ORDER BY period_end), 0) - 1) AS growth_pct
FROM resampled
"""

SEASONAL_DECOMPOSE_SQL = _COUNTS + _MONTHLY + """,
trended AS (
  SELECT site, period_end, total,
         CASE WHEN count(total) OVER (PARTITION BY site ORDER BY period_end ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) = 13
              THEN (0.5 * lag(total, 6) OVER w + sum(total) OVER (PARTITION BY site ORDER BY period_end
                    ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) + 0.5 * lead(total, 6) OVER w) / 12 END AS trend
  FROM resampled WINDOW w AS (PARTITION BY site ORDER BY period_end)),
monthly_effect AS (
  SELECT site, month(period_end) AS m, avg(total - trend) AS s FROM trended GROUP BY ALL),
centred AS (
  SELECT site, m, s - avg(s) OVER (PARTITION BY site) AS seasonal FROM monthly_effect)
SELECT t.site, t.period_end, t.total, t.trend, c.seasonal, t.total - t.trend - c.seasonal AS residual
FROM trended t LEFT JOIN centred c ON c.site = t.site AND c.m = month(t.period_end)
"""

SENSOR_CORRELATION_SQL = _SERIES + """,
daily AS (SELECT site, sensor, CAST(ts AS DATE) AS day, sum(value) AS v FROM series GROUP BY ALL HAVING count(value) > 0),
pairs AS (
  SELECT a.site, a.sensor AS sensor_a, b.sensor AS sensor_b, a.v AS x, b.v AS y
  FROM daily a JOIN daily b ON a.site = b.site AND a.day = b.day AND a.sensor < b.sensor)
SELECT a.site, a.sensor AS sensor_a, b.sensor AS sensor_b, count(x) AS n_days,
       CASE WHEN count(x) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS corr
FROM (SELECT DISTINCT site, sensor FROM series) a JOIN (SELECT DISTINCT site, sensor FROM series) b ON a.site = b.site AND a.sensor < b.sensor
LEFT JOIN pairs p ON p.site = a.site AND p.sensor_a = a.sensor AND p.sensor_b = b.sensor
GROUP BY ALL
"""

_DETECTIONS = """
d AS (SELECT DISTINCT detection_id, location_id, CAST(recorded_at AS DATE) AS day, category, recorded_at, x, y
      FROM detections)
"""

DETECTION_COUNTS_SQL = "WITH " + _DETECTIONS + """,
per AS (SELECT location_id, day, count(DISTINCT detection_id) AS n FROM d GROUP BY ALL),
per_grid AS (SELECT location_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
             FROM per GROUP BY location_id),
overall AS (SELECT day, count(DISTINCT detection_id) AS n FROM d GROUP BY day),
all_grid AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM overall)
SELECT g.location_id, g.day, coalesce(p.n, 0) AS n FROM per_grid g LEFT JOIN per p USING (location_id, day)
UNION ALL
SELECT NULL, g.day, coalesce(o.n, 0) FROM all_grid g LEFT JOIN overall o USING (day)
"""

ACTIVITY_COUNTS_SQL = "WITH " + _DETECTIONS + """
SELECT category, n, CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS rank FROM (
  SELECT category, count(DISTINCT detection_id) AS n FROM d WHERE category IS NOT NULL GROUP BY category)
"""

LOCATION_TOTALS_SQL = "WITH " + _DETECTIONS + """
SELECT location_id, count(DISTINCT detection_id) AS n,
       arg_min(x, (recorded_at, detection_id)) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS x,
       arg_min(y, (recorded_at, detection_id)) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS y
FROM d GROUP BY location_id
"""

PROFILE_COLUMNS_SQL = """
WITH """ + _WEATHER + """,
w AS (SELECT * FROM weather),
long AS (
  SELECT 'temperature' AS "column", 'double' AS spark_type, temperature AS v FROM w
  UNION ALL SELECT 'humidity', 'double', humidity FROM w
  UNION ALL SELECT 'wind_speed', 'double', wind_speed FROM w
  UNION ALL SELECT 'condition', 'int', CAST(condition AS DOUBLE) FROM w)
SELECT "column", spark_type, count(*) AS n_rows, count(*) - count(v) AS nulls, count(DISTINCT v) AS "distinct",
       count(*) FILTER (WHERE v = 0) AS zeros, min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_samp(v) AS sd,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75
FROM long GROUP BY ALL
"""

RUNNING_OCCUPANCY_SQL = _COUNTS + """
SELECT site, ts, in_count - out_count AS net,
       sum(in_count - out_count) OVER (PARTITION BY site ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
FROM counts
"""

REGULARIZE_GRID_SQL = _COUNTS + """,
hourly AS (SELECT * FROM counts WHERE minute(ts) = 0 AND second(ts) = 0),
grid AS (SELECT site, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM hourly GROUP BY site)
SELECT g.site, g.ts, h.in_count, h.out_count, h.total FROM grid g LEFT JOIN hourly h USING (site, ts)
"""

LATEST_COUNTS_SQL = _COUNTS + """
SELECT site, CAST(position AS INTEGER) AS position, ts, in_count, out_count, total FROM (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY ts DESC) AS position FROM counts)
WHERE position <= 24
"""

FUTURE_GRID_SQL = """
SELECT site, unnest(generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-01-07 23:00:00', INTERVAL 1 HOUR)) AS ts
FROM (SELECT DISTINCT site FROM sensors)
"""

QUERY_DATE_RANGE_SQL = _COUNTS + """
SELECT site, ts, in_count, out_count, total, monthname(ts) AS month_name, year(ts) AS year,
       (month(ts) % 12 + 3) // 3 AS season
FROM counts WHERE CAST(ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
"""

QUERY_MONTH_SQL = _COUNTS + """
SELECT * FROM counts WHERE ts >= TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2024-02-01 00:00:00'
"""

QUERY_SEASON_SQL = _COUNTS + """
SELECT * FROM counts WHERE year(ts) = 2024 AND month(ts) IN (1, 2, 12)
"""

PIVOT_DIRECTION_SQL = _SERIES + """
SELECT site, sensor, ts, sum(value) FILTER (WHERE direction = 'IN') AS in_count,
       sum(value) FILTER (WHERE direction = 'OUT') AS out_count
FROM series GROUP BY site, sensor, ts
"""

SENSOR_MONTHLY_AVAILABILITY_SQL = _SERIES + """
SELECT site, sensor, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS rows, count(value) AS present,
       count(value) / count(*) AS share
FROM series GROUP BY ALL
"""

STABLE_SENSOR_PANEL_SQL = _SERIES + """,
panel AS (SELECT DISTINCT site, sensor FROM series WHERE ts = TIMESTAMP '2023-08-15 12:00:00' AND value IS NOT NULL),
sizes AS (SELECT site, count(*) AS n_panel FROM panel GROUP BY site)
SELECT s.site, s.ts, coalesce(sum(s.value) FILTER (WHERE p.sensor IS NOT NULL), 0) AS panel_total, z.n_panel
FROM series s JOIN sizes z USING (site) LEFT JOIN panel p ON p.site = s.site AND p.sensor = s.sensor
WHERE s.ts >= TIMESTAMP '2023-08-15 12:00:00'
GROUP BY s.site, s.ts, z.n_panel
"""

_TARGETS = """,
regions AS (SELECT DISTINCT site, region FROM sensors),
region_sums AS (
  SELECT s.site, s.ts, r.region, s.direction, sum(s.value) AS value
  FROM series s JOIN sensors r USING (site, sensor) GROUP BY ALL),
wk AS (SELECT CAST(date_trunc('week', max(ts)) AS TIMESTAMP) AS s FROM clean),
week AS (SELECT clean.* FROM clean, wk WHERE ts >= wk.s AND ts < wk.s + INTERVAL 7 DAY),
areas AS (
  SELECT w.site, r.region AS area, w.ts,
         (SELECT value FROM region_sums x WHERE x.site = w.site AND x.ts = w.ts AND x.region = r.region AND x.direction = 'IN')
         + (SELECT value FROM region_sums x WHERE x.site = w.site AND x.ts = w.ts AND x.region = r.region AND x.direction = 'OUT')
           AS traffic
  FROM week w JOIN regions r USING (site)
  UNION ALL
  SELECT site, 'site', ts, in_count + out_count FROM week),
board AS (
  SELECT site, area, ts, traffic,
         CASE WHEN traffic IS NULL THEN NULL WHEN max(traffic) OVER a = min(traffic) OVER a THEN 0.0
              ELSE (traffic - min(traffic) OVER a) / (max(traffic) OVER a - min(traffic) OVER a) END AS relative
  FROM areas WINDOW a AS (PARTITION BY site, area))
"""

TRAFFIC_BOARD_SQL = _SERIES + _TARGETS + """
SELECT site, area, ts, traffic, relative,
       CASE WHEN relative > 0.40 THEN 'red' WHEN relative < 0.05 THEN 'green' ELSE 'blue' END AS band,
       strftime(ts, '%d-%m-%Y') AS day_label
FROM board
"""

HORIZON_PEAK_SQL = _SERIES + _TARGETS + """
SELECT site, region || ' ' || direction AS target, max(value) AS peak
FROM region_sums r SEMI JOIN week w USING (site, ts)
GROUP BY ALL
UNION ALL
SELECT w.site, g.region || ' ' || d.direction, NULL
FROM (SELECT DISTINCT site FROM week) w JOIN regions g USING (site), (VALUES ('IN'), ('OUT')) d(direction)
WHERE NOT EXISTS (SELECT 1 FROM region_sums r SEMI JOIN week x USING (site, ts)
                  WHERE r.site = w.site AND r.region = g.region AND r.direction = d.direction)
"""

FORECAST_DAY_VIEW_SQL = _SERIES + _TARGETS + """
SELECT ts, relative AS value,
       CASE WHEN relative > 0.40 THEN 'red' WHEN relative < 0.05 THEN 'green' ELSE 'blue' END AS band
FROM board
WHERE site = (SELECT min(site) FROM board) AND area = 'site' AND CAST(ts AS DATE) = (SELECT CAST(s AS DATE) FROM wk)
"""

STREAM_DETECTION_COUNTS_SQL = "WITH " + _DETECTIONS + """
SELECT location_id, day, count(DISTINCT detection_id) AS n FROM d GROUP BY location_id, day
"""



_ALIGNED = _COUNTS + """,
hourly AS (""" + CALENDAR_HOURLY_SQL + """),
imputed AS (""" + IMPUTE_WEATHER_SQL + """),
nearest AS (""" + NEAREST_STATIONS_SQL + """),
site_weather AS (SELECT n.site, i.* EXCLUDE (station_id) FROM nearest n JOIN imputed i USING (station_id) WHERE n.rank = 1),
hour_keys AS (SELECT site, ts FROM counts UNION SELECT site, ts FROM site_weather UNION SELECT site, ts FROM hourly),
aligned AS (
  SELECT k.site, k.ts, c.in_count, c.out_count, c.total, w.temperature, w.humidity, w.wind_speed, w.condition,
         h.visitors_main, h.public_holiday, h.school_holiday, h.centre_open
  FROM hour_keys k LEFT JOIN counts c USING (site, ts) LEFT JOIN site_weather w USING (site, ts)
  LEFT JOIN hourly h USING (site, ts))
"""

ALIGN_HOURLY_SOURCES_SQL = _ALIGNED + "SELECT * FROM aligned"

TRIM_LEADING_NULLS_SQL = _ALIGNED + """
SELECT site, ts, temperature, total FROM (
  SELECT *, min(ts) FILTER (WHERE temperature IS NOT NULL) OVER (PARTITION BY site) AS first_known FROM aligned)
WHERE ts >= first_known
"""

ONE_HOT_ENCODE_SQL = _ALIGNED + """
SELECT site, ts,
       CAST(coalesce(condition = 1, false) AS INTEGER) AS condition_1, CAST(coalesce(condition = 2, false) AS INTEGER) AS condition_2,
       CAST(coalesce(condition = 3, false) AS INTEGER) AS condition_3, CAST(coalesce(condition = 4, false) AS INTEGER) AS condition_4,
       CAST(coalesce(condition = 5, false) AS INTEGER) AS condition_5, CAST(coalesce(condition = 6, false) AS INTEGER) AS condition_6,
       CAST((month(ts) % 12 + 3) // 3 = 1 AS INTEGER) AS season_1, CAST((month(ts) % 12 + 3) // 3 = 2 AS INTEGER) AS season_2,
       CAST((month(ts) % 12 + 3) // 3 = 3 AS INTEGER) AS season_3, CAST((month(ts) % 12 + 3) // 3 = 4 AS INTEGER) AS season_4
FROM aligned
"""

CYCLIC_ENCODE_SQL = _COUNTS + """
SELECT site, ts, sin(2 * pi() * day(ts) / 31) AS day_sin, cos(2 * pi() * day(ts) / 31) AS day_cos,
       sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos,
       sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
       sin(2 * pi() * isodow(ts) / 7) AS weekday_sin, cos(2 * pi() * isodow(ts) / 7) AS weekday_cos
FROM counts
"""

STANDARDIZE_FEATURES_SQL = _ALIGNED + """,
stats AS (
  SELECT site, avg(temperature) AS mt, stddev_samp(temperature) AS st, avg(humidity) AS mh, stddev_samp(humidity) AS sh,
         avg(wind_speed) AS mw, stddev_samp(wind_speed) AS sw
  FROM aligned WHERE ts BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-12-31 23:00:00' GROUP BY site)
SELECT a.site, a.ts, (a.temperature - s.mt) / nullif(s.st, 0) AS temperature_std,
       (a.humidity - s.mh) / nullif(s.sh, 0) AS humidity_std, (a.wind_speed - s.mw) / nullif(s.sw, 0) AS wind_speed_std
FROM aligned a LEFT JOIN stats s USING (site)
"""

REGION_COVARIATES_SQL = _ALIGNED + """
SELECT s.site, r.region, s.ts, sum(s.value) FILTER (WHERE s.direction = 'IN') AS in_count,
       sum(s.value) FILTER (WHERE s.direction = 'OUT') AS out_count,
       count(DISTINCT s.sensor) FILTER (WHERE s.value IS NOT NULL) AS n_sensors,
       any_value(a.temperature) AS temperature, any_value(a.condition) AS condition, any_value(a.public_holiday) AS public_holiday
FROM series s JOIN sensors r ON r.site = s.site AND r.sensor = s.sensor
LEFT JOIN aligned a ON a.site = s.site AND a.ts = s.ts
WHERE r.region IS NOT NULL
GROUP BY s.site, r.region, s.ts
"""


ENTRY_EXIT_GAPS_SQL = "WITH hours AS (" + PIVOT_DIRECTION_SQL + """),
sums AS (SELECT site, sensor, count(*) AS n_hours, sum(in_count) AS in_total, sum(out_count) AS out_total FROM hours
         WHERE in_count IS NOT NULL AND out_count IS NOT NULL GROUP BY site, sensor)
SELECT *, in_total - out_total AS gap, abs(in_total - out_total) / nullif(sum(abs(in_total - out_total)) OVER (PARTITION BY site), 0) AS gap_share,
       CAST(row_number() OVER (PARTITION BY site ORDER BY abs(in_total - out_total) DESC, sensor) AS INTEGER) AS rank
FROM sums
"""
