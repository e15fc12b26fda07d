"""Plain SQL statements of the parking jobs' results, over the landed tables as views."""

_HISTORY = r"""
points AS (
  SELECT lot, metric, fetched_at, unnest(from_json(json_extract(body, '$.data'), '["JSON"]')) AS p
  FROM lot_history WHERE json_valid(body) AND json_type(json_extract(body, '$.data')) = 'ARRAY'),
typed AS (
  SELECT lot, metric, fetched_at,
         CASE WHEN regexp_full_match(p ->> 0, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})')
              THEN try_cast(p ->> 0 AS TIMESTAMPTZ) END AS ts,
         CASE WHEN json_type(p -> 1) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(p -> 1 AS DOUBLE) END AS value
  FROM points),
resolved AS (
  SELECT lot, metric, ts, value FROM typed WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lot, metric, ts ORDER BY fetched_at DESC, value DESC NULLS LAST) = 1),
history AS (
  SELECT o.lot, o.ts, o.value AS occupancy, r.value AS rate, c.value AS capacity
  FROM resolved o
  JOIN resolved r ON r.lot = o.lot AND r.ts = o.ts AND r.metric = 'rate'
  JOIN resolved c ON c.lot = o.lot AND c.ts = o.ts AND c.metric = 'capacity'
  WHERE o.metric = 'occupancy')
"""

INGEST_PARKING_HISTORY_SQL = "WITH " + _HISTORY + "SELECT * FROM history"

INGEST_OCCUPANCY_SNAPSHOTS_SQL = r"""
WITH polls AS (SELECT DISTINCT lot, polled_at, body FROM lot_polls),
raw AS (
  SELECT lot, polled_at,
         try_cast(json_extract(body, '$."@graph"[0]."dcls:currentOccupancy"') AS DOUBLE) AS occ,
         try_cast(json_extract(body, '$."@graph"[0]."dcls:currentCapacity"') AS DOUBLE) AS cap,
         try_cast(json_extract(body, '$."@graph"[0]."dcls:currentOccupancyRate"') AS DOUBLE) AS rate
  FROM polls),
filled AS (
  SELECT lot, polled_at, coalesce(cap, 40) AS cap2, coalesce(occ, coalesce(cap, 40)) AS occ2, rate FROM raw),
rated AS (
  SELECT *, coalesce(rate, CASE WHEN cap2 <> 0 THEN 100 * occ2 / cap2 END) AS rate2 FROM filled)
SELECT r.lot, r.polled_at, l.site, l.latitude, l.longitude, CAST(trunc(occ2) AS BIGINT) AS occupancy,
       CAST(trunc(cap2) AS BIGINT) AS capacity, rate2 AS rate,
       CAST(trunc(cap2) AS BIGINT) - CAST(trunc(occ2) AS BIGINT) AS availability,
       CASE WHEN rate2 >= 80 THEN 'high' WHEN rate2 >= 60 THEN 'moderate' ELSE 'low' END AS status
FROM rated r LEFT JOIN lots l USING (lot)
"""

CAP_OCCUPANCY_SQL = "WITH " + _HISTORY + """
SELECT h.lot, h.ts, CASE WHEN m.cap IS NULL THEN h.occupancy ELSE least(coalesce(h.occupancy, m.cap), m.cap) END AS occupancy,
       m.cap
FROM history h JOIN (SELECT lot, max(capacity) AS cap FROM history GROUP BY lot) m USING (lot)
"""

OVER_CAPACITY_ROWS_SQL = "WITH " + _HISTORY + """
SELECT lot, ts, occupancy, capacity FROM history
WHERE lot IN (SELECT lot FROM history GROUP BY lot HAVING max(occupancy) > max(capacity)) AND occupancy > capacity
"""

OVER_RATE_ROWS_SQL = "WITH " + _HISTORY + "SELECT lot, ts, rate, occupancy, capacity FROM history WHERE rate > 100"

RATE_CONSISTENCY_SQL = "WITH " + _HISTORY + """
SELECT * FROM (
  SELECT lot, ts, occupancy, capacity, rate, CASE WHEN capacity <> 0 THEN 100 * occupancy / capacity END AS expected_rate
  FROM history)
WHERE rate IS NULL OR expected_rate IS NULL OR abs(rate - expected_rate) > 0.1
"""

SAMPLING_INTERVALS_SQL = "WITH " + _HISTORY + """,
gaps AS (
  SELECT lot, epoch_us(ts) / 1e6 - epoch_us(lag(ts) OVER (PARTITION BY lot ORDER BY ts)) / 1e6 AS gap
  FROM (SELECT DISTINCT lot, ts FROM history))
SELECT lot, count(gap) AS n_gaps, avg(gap) AS mean_s, stddev_samp(gap) AS sd_s, min(gap) AS min_s,
       quantile_cont(gap, 0.25) AS q25_s, quantile_cont(gap, 0.5) AS median_s, quantile_cont(gap, 0.75) AS q75_s,
       max(gap) AS max_s
FROM gaps GROUP BY lot
"""

RATE_OF_CHANGE_ANOMALIES_SQL = "WITH " + _HISTORY + """
SELECT * FROM (
  SELECT lot, ts, lag(ts) OVER w AS prev_ts, occupancy, lag(occupancy) OVER w AS prev_occupancy,
         (occupancy - lag(occupancy) OVER w) / (epoch_us(ts) / 1e6 - epoch_us(lag(ts) OVER w) / 1e6) AS change_per_s
  FROM history WINDOW w AS (PARTITION BY lot ORDER BY ts))
WHERE abs(change_per_s) > 0.03
"""

LOT_CENTROID_SQL = """
SELECT site, count(*) AS n_lots, avg(latitude) AS latitude, avg(longitude) AS longitude FROM lots GROUP BY site
"""


def _interp(col: str) -> str:
    return f"""
    CASE WHEN {col} IS NOT NULL THEN {col}
         WHEN max(CASE WHEN {col} IS NOT NULL THEN pos END) OVER up IS NOT NULL
          AND min(CASE WHEN {col} IS NOT NULL THEN pos END) OVER down IS NOT NULL
         THEN last_value({col} IGNORE NULLS) OVER up
              + (first_value({col} IGNORE NULLS) OVER down - last_value({col} IGNORE NULLS) OVER up)
                * (pos - max(CASE WHEN {col} IS NOT NULL THEN pos END) OVER up)
                / (min(CASE WHEN {col} IS NOT NULL THEN pos END) OVER down - max(CASE WHEN {col} IS NOT NULL THEN pos END) OVER up)
         ELSE last_value({col} IGNORE NULLS) OVER up END AS {col}"""


INTERPOLATE_PARKING_HISTORY_SQL = "WITH " + _HISTORY + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY lot ORDER BY ts) AS pos FROM history)
SELECT lot, ts,""" + ",".join(_interp(c) for c in ["occupancy", "rate", "capacity"]) + """
FROM numbered
WINDOW up AS (PARTITION BY lot ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       down AS (PARTITION BY lot ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

PARKING_QUALITY_CHECK_SQL = "WITH " + _HISTORY + """,
long AS (
  SELECT lot, ts, 'occupancy' AS metric, occupancy AS value FROM history
  UNION ALL SELECT lot, ts, 'rate', rate FROM history
  UNION ALL SELECT lot, ts, 'capacity', capacity FROM history)
SELECT lot, metric, count(*) AS rows, count(*) - count(value) AS nulls, (count(*) - count(value)) / count(*) AS null_share,
       min(ts) FILTER (WHERE value IS NULL) AS first_null_ts,
       count(*) FILTER (WHERE metric = 'rate' AND value > 100) AS over_100
FROM long GROUP BY lot, metric
"""

FLOOR_TIME_SQL = """
SELECT lot, polled_at, local, time_bucket(INTERVAL 15 MINUTE, local) AS quarter, date_trunc('hour', local) AS hour,
       CAST(CAST(local AS DATE) AS TIMESTAMP) AS midnight
FROM (SELECT DISTINCT lot, polled_at, timezone('Europe/Berlin', polled_at) AS local FROM lot_polls)
"""

STREAM_OCCUPANCY_SQL = """
WITH snapshots AS (""" + INGEST_OCCUPANCY_SNAPSHOTS_SQL + """)
SELECT lot, time_bucket(INTERVAL 15 MINUTE, polled_at) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, polled_at) + INTERVAL 15 MINUTE AS window_end,
       polled_at, site, occupancy, capacity, rate, availability, status
FROM snapshots
QUALIFY row_number() OVER (PARTITION BY lot, time_bucket(INTERVAL 15 MINUTE, polled_at) ORDER BY polled_at DESC) = 1
"""

STORE_HISTORY_BY_LOT_SQL = "WITH " + _HISTORY + "SELECT * FROM history WHERE lot = (SELECT min(lot) FROM lots)"

LOT_STATUS_MAP_SQL = """
WITH snapshots AS (""" + INGEST_OCCUPANCY_SNAPSHOTS_SQL + """),
latest AS (SELECT * FROM snapshots QUALIFY row_number() OVER (PARTITION BY lot ORDER BY polled_at DESC) = 1),
centres AS (SELECT site, avg(latitude) AS site_latitude, avg(longitude) AS site_longitude FROM lots GROUP BY site)
SELECT l.lot, l.site, l.polled_at, l.latitude, l.longitude, l.occupancy, l.capacity, l.availability, l.status,
       CASE WHEN l.rate IS NOT NULL THEN least(greatest(l.rate, 5.0), 100.0) END AS display_rate,
       CASE WHEN l.rate IS NULL THEN 'N/A' ELSE printf('%.2f', l.rate) END AS rate_label,
       CASE WHEN l.rate >= 80 THEN 'red' WHEN l.rate >= 60 THEN 'yellow' ELSE 'green' END AS colour,
       c.site_latitude, c.site_longitude
FROM latest l LEFT JOIN centres c USING (site)
"""

FULL_LOT_EPISODES_SQL = "WITH " + _HISTORY + r""",
rated AS (
  SELECT lot, ts, rate, lag(rate) OVER w AS rate_before, lag(ts) OVER w AS ts_before
  FROM history WHERE rate IS NOT NULL WINDOW w AS (PARTITION BY lot ORDER BY ts)),
numbered AS (
  SELECT *, sum(CASE WHEN rate_before >= 80 AND ts - ts_before <= INTERVAL 60 MINUTE THEN 0 ELSE 1 END)
            OVER (PARTITION BY lot ORDER BY ts) AS episode
  FROM rated WHERE rate >= 80)
SELECT lot, min(ts) AS started_at, max(ts) AS ended_at, (epoch_us(max(ts)) - epoch_us(min(ts))) / 6e7 AS minutes,
       max(rate) AS peak_rate, count(*) AS n_readings
FROM numbered GROUP BY lot, episode
"""


HOURLY_PARKING_SQL = "WITH " + _HISTORY + """,
readings AS (SELECT lot, occupancy, epoch_us(ts) AS a, lead(epoch_us(ts)) OVER (PARTITION BY lot ORDER BY ts) AS following FROM history WHERE occupancy IS NOT NULL),
held AS (SELECT lot, occupancy, a, least(a + 3600000000, coalesce(following, a + 3600000000)) AS b FROM readings),
pieces AS (SELECT *, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h FROM held),
timed AS (SELECT lot, h, occupancy, least(b, (h + 1) * 3600000000) - greatest(a, h * 3600000000) AS us FROM pieces)
SELECT lot, to_timestamp(h * 3600) AS hour, timezone('Europe/Berlin', to_timestamp(h * 3600)) AS local_hour, sum(us) / 60000000 AS covered_minutes,
       sum(occupancy * us) / sum(us) AS mean_occupancy, max(occupancy) AS max_occupancy
FROM timed GROUP BY lot, h
"""
