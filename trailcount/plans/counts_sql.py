"""Plain SQL statements of the counter jobs' results, over the landed tables as views.

They restate each job's rules set-wise (window functions, grouping, anti joins) and
serve as an independent check of the DataFrame plans in ``counts.py``.
"""


_MONTHS = "['Jan.', 'Feb.', 'März', 'Apr.', 'Mai', 'Juni', 'Juli', 'Aug.', 'Sep.', 'Okt.', 'Nov.', 'Dez.']"
_GERMAN = r"(\d{1,2})\. (Jan\.|Feb\.|März|Apr\.|Mai|Juni|Juli|Aug\.|Sep\.|Okt\.|Nov\.|Dez\.) (\d{4}) (\d{1,2}):(\d{2})"


def _parsed_time(t: str) -> str:
    """SQL expression: the wall-clock time of trimmed cell text ``t``, NULL when unreadable."""
    g = f"regexp_extract({t}, '{_GERMAN}', ['d', 'mon', 'y', 'h', 'mi'])"
    return f"""CASE WHEN {g}.y <> '' THEN try_strptime(
              {g}.y || '-' || lpad(CAST(list_position({_MONTHS}, {g}.mon) AS VARCHAR), 2, '0')
              || '-' || lpad({g}.d, 2, '0') || ' ' || lpad({g}.h, 2, '0') || ':' || {g}.mi, '%Y-%m-%d %H:%M')
            WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d %H:%M')
       END"""

# Landed cells resolved (latest landing wins, a corrected file wins a tie), times typed.
_CELLS = r"""
landed AS (
  SELECT site, regexp_replace(source_file, '_korrigiert\.csv$', '.csv') AS source_file, line_no, channel,
         trim(time_text) AS t, CASE WHEN isnan(reading) THEN NULL ELSE reading END AS reading, landed_at,
         ends_with(source_file, '_korrigiert.csv') AS corrected
  FROM counter_rows),
latest AS (
  SELECT * FROM landed
  QUALIFY row_number() OVER (PARTITION BY site, source_file, line_no, channel
                             ORDER BY landed_at DESC, corrected DESC, reading DESC NULLS LAST, t) = 1),
cells AS (SELECT site, source_file, line_no, channel, reading, """ + _parsed_time("t") + r""" AS ts FROM latest),
kept AS (SELECT * FROM cells WHERE ts IS NOT NULL),
empty_unnamed AS (
  SELECT site, channel FROM kept WHERE starts_with(channel, 'Unnamed') GROUP BY site, channel HAVING count(reading) = 0),
readings AS (
  SELECT site, source_file, line_no, ts, channel, reading FROM kept ANTI JOIN empty_unnamed USING (site, channel))
"""

# Channel mapping, dropped channels, built all-mode series.
_CANONICAL = r"""
mapped AS (
  SELECT r.site, r.source_file, r.line_no, r.ts, r.channel, c.device, c.mode, c.direction, r.reading
  FROM readings r LEFT JOIN channels c USING (site, channel)
  WHERE c.dropped IS NOT TRUE),
to_build AS (
  SELECT site, device, direction FROM channels WHERE NOT dropped GROUP BY site, device, direction
  HAVING bool_or(mode = 'pedestrian') AND bool_or(mode = 'cyclist') AND NOT bool_or(mode = 'all')),
built AS (
  SELECT site, source_file, line_no, min(ts) AS ts, device || ' ' || direction AS channel, device, 'all' AS mode,
         direction,
         CASE WHEN count(*) FILTER (WHERE mode = 'pedestrian') > 0
               AND count(*) FILTER (WHERE mode = 'pedestrian') = count(reading) FILTER (WHERE mode = 'pedestrian')
               AND count(*) FILTER (WHERE mode = 'cyclist') > 0
               AND count(*) FILTER (WHERE mode = 'cyclist') = count(reading) FILTER (WHERE mode = 'cyclist')
              THEN sum(reading) END AS reading
  FROM mapped SEMI JOIN to_build USING (site, device, direction)
  WHERE mode IN ('pedestrian', 'cyclist')
  GROUP BY site, source_file, line_no, device, direction),
canonical AS (SELECT * FROM mapped UNION ALL SELECT * FROM built)
"""


def _repair(source: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT site, source_file, line_no, channel, device, mode, direction,
         CASE WHEN ts = lag(ts) OVER w + INTERVAL 2 HOUR AND lead(ts) OVER w = ts THEN ts - INTERVAL 1 HOUR ELSE ts END AS ts,
         CASE WHEN ts = lag(ts) OVER w + INTERVAL 2 HOUR AND lead(ts) OVER w = ts THEN lead(reading) OVER w ELSE reading END
           AS reading
  FROM {source}
  WINDOW w AS (PARTITION BY site, channel ORDER BY ts, line_no, source_file))
"""


def _mask(source: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT s.site, s.source_file, s.line_no, s.ts, s.channel, s.device, s.mode, s.direction,
         CASE WHEN s.ts < d.installed_at OR (d.valid_through IS NOT NULL AND s.ts > d.valid_through)
                OR (d.valid_after IS NOT NULL AND s.ts <= d.valid_after) THEN NULL ELSE s.reading END AS reading
  FROM {source} s LEFT JOIN devices d USING (site, device))
"""


def _stitch(source: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT m.site, d.sensor, m.mode, m.direction, m.source_file, m.line_no, min(m.ts) AS ts,
         arg_min(m.reading, d.priority) FILTER (WHERE m.reading IS NOT NULL) AS value
  FROM {source} m JOIN devices d USING (site, device)
  WHERE d.sensor IS NOT NULL
  GROUP BY m.site, d.sensor, m.mode, m.direction, m.source_file, m.line_no)
"""


_READINGS_SINCE_START = """
readings_from AS (
  SELECT site, source_file, line_no, ts, channel, reading FROM readings WHERE ts >= TIMESTAMP '2016-05-10 03:00:00'),
"""

# The cleaned per-sensor all-mode series after the 800 limit.
_SERIES = ("WITH " + _CELLS + "," + _READINGS_SINCE_START
           + _CANONICAL.replace("FROM readings r", "FROM readings_from r") + ","
           + _repair("canonical", "repaired") + "," + _mask("repaired", "masked") + "," + _stitch("masked", "stitched")
           + """,
series AS (
  SELECT site, sensor, direction, source_file, line_no, ts, CASE WHEN value <= 800 THEN value END AS value
  FROM stitched WHERE mode = 'all'),
clean AS (
  SELECT site, ts, coalesce(sum(value) FILTER (WHERE direction = 'IN'), 0) AS in_count,
         coalesce(sum(value) FILTER (WHERE direction = 'OUT'), 0) AS out_count
  FROM series GROUP BY site, ts)
""")

PARSE_COUNTER_TIMES_SQL = """
SELECT time_text, """ + _parsed_time("trim(time_text)") + """ AS ts
FROM (SELECT DISTINCT time_text FROM counter_rows WHERE time_text IS NOT NULL)
"""

INGEST_COUNTER_EXPORTS_SQL = "WITH " + _CELLS + "SELECT * FROM readings"

CANONICAL_CHANNEL_READINGS_SQL = ("WITH " + _CELLS + "," + _CANONICAL
                                  + "SELECT site, source_file, line_no, ts, channel, device, mode, direction, reading FROM canonical")

REPAIR_CLOCK_GAP_SQL = ("WITH " + _CELLS + ","
                        + _repair("(SELECT *, NULL AS device, NULL AS mode, NULL AS direction FROM readings)", "repaired")
                        + "SELECT site, channel, source_file, line_no, ts, reading FROM repaired")

MASK_DEVICE_VALIDITY_SQL = ("WITH " + _CELLS + "," + _CANONICAL + "," + _mask("canonical", "masked")
                            + "SELECT * FROM masked")

STITCH_DEVICES_SQL = ("WITH " + _CELLS + "," + _CANONICAL + "," + _mask("canonical", "masked") + ","
                      + _stitch("masked", "stitched") + "SELECT * FROM stitched")

CLEAN_COUNTS_SQL = _SERIES + "SELECT site, ts, in_count, out_count, in_count + out_count AS total FROM clean"

REGION_TRAFFIC_TARGETS_SQL = _SERIES + """,
regions AS (SELECT DISTINCT site, region FROM sensors),
region_sums AS (
  SELECT s.site, s.ts, r.region || ' ' || s.direction AS target, sum(s.value) AS value
  FROM series s JOIN sensors r USING (site, sensor) GROUP BY ALL)
SELECT site, ts, 'traffic' AS target, in_count + out_count AS value FROM clean
UNION ALL SELECT site, ts, 'in', in_count FROM clean
UNION ALL SELECT site, ts, 'out', out_count FROM clean
UNION ALL
SELECT c.site, c.ts, t.target, rs.value
FROM clean c
JOIN (SELECT site, region || ' IN' AS target FROM regions UNION ALL SELECT site, region || ' OUT' FROM regions) t USING (site)
LEFT JOIN region_sums rs ON rs.site = c.site AND rs.ts = c.ts AND rs.target = t.target
"""

COUNTER_QUALITY_REPORT_SQL = "WITH " + _CELLS + """
SELECT site, channel, count(*) AS rows, count(*) - count(reading) AS nulls,
       (count(*) - count(reading)) / count(*) AS null_share,
       min(ts) FILTER (WHERE reading IS NOT NULL) AS first_ts, max(ts) FILTER (WHERE reading IS NOT NULL) AS last_ts,
       min(ts) FILTER (WHERE reading IS NULL) AS first_null_ts, count(*) - count(DISTINCT ts) AS surplus_rows
FROM readings GROUP BY site, channel
"""

FLATTEN_REGISTRY_SQL = """
SELECT c.site, s.region, d.sensor, c.direction,
       array_to_string(list_sort(list(DISTINCT c.channel)), ', ') AS channel_list, count(DISTINCT c.channel) AS n_channels
FROM channels c JOIN devices d ON d.site = c.site AND d.device = c.device
LEFT JOIN sensors s ON s.site = d.site AND s.sensor = d.sensor
WHERE NOT c.dropped AND d.sensor IS NOT NULL
GROUP BY c.site, s.region, d.sensor, c.direction
"""

MASK_COUNT_OUTLIERS_SQL = ("WITH " + _CELLS + "SELECT site, source_file, line_no, ts, channel, "
                           "CASE WHEN reading > 800 THEN NULL ELSE reading END AS reading FROM readings")

DUPLICATE_TIMESTAMPS_SQL = "WITH " + _CELLS + """,
g AS (SELECT *, count(*) OVER (PARTITION BY site, channel, ts) AS n FROM readings)
SELECT site, source_file, line_no, channel, ts, reading, n - 1 AS surplus FROM g WHERE n > 1
"""

SELECT_CHANNELS_SQL = ("WITH " + _CELLS + "," + _CANONICAL
                       + "SELECT site, source_file, line_no, ts, channel, device, mode, direction, reading FROM canonical "
                       "WHERE direction = 'IN' AND mode = 'all'")

NORMALIZE_CHANNEL_NAMES_SQL = r"""
SELECT channel, replace(lower(trim(regexp_replace(replace(channel, 'MERGED', ''), ' +', ' ', 'g'))), ' ', '_') AS name
FROM (SELECT DISTINCT channel FROM counter_rows)
"""

SPLIT_CHANNEL_NAMES_SQL = r"""
SELECT r.site, r.channel,
       CASE WHEN contains(r.channel, ' ') THEN regexp_extract(r.channel, '^(.*) [^ ]*$', 1) ELSE r.channel END AS sensor_part,
       CASE WHEN contains(r.channel, ' ') THEN regexp_extract(r.channel, ' ([^ ]*)$', 1) END AS direction_part,
       EXISTS (SELECT 1 FROM channels c WHERE c.site = r.site AND c.channel = r.channel) AS in_registry
FROM (SELECT DISTINCT site, channel FROM counter_rows) r
"""

MODE_SPLIT_SQL = "WITH stitched AS (" + STITCH_DEVICES_SQL + r"""),
pairs AS (
  SELECT p.site, p.sensor, CAST(date_trunc('month', p.ts) AS DATE) AS month, p.value AS p, c.value AS c
  FROM stitched p JOIN stitched c USING (site, sensor, direction, source_file, line_no)
  WHERE p.mode = 'pedestrian' AND c.mode = 'cyclist' AND p.value <= 800 AND c.value <= 800)
SELECT site, sensor, month, count(*) AS n_pairs, sum(p) AS pedestrians, sum(c) AS cyclists,
       CASE WHEN sum(p) + sum(c) > 0 THEN sum(c) / (sum(p) + sum(c)) END AS cyclist_share
FROM pairs GROUP BY site, sensor, month
"""
