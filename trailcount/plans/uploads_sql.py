"""Plain SQL statements of the upload jobs' results, over the landed tables as views."""

from trailcount.plans.calendar_sql import _CLEAN_CALENDAR

_LINES = r"""
u AS (
  SELECT *, list_filter(list_transform(string_split(content, chr(10)), lambda x: regexp_replace(x, '\r$', '')), lambda x: x <> '')
              AS lines
  FROM upload_files),
h AS (SELECT *, string_split(lines[1], ',') AS header FROM u),
data_lines AS (
  SELECT upload_id, site, category, file_name, uploaded_at, header, CAST(i AS INTEGER) AS line_no, lines[i + 1] AS line,
         string_split(lines[i + 1], ',') AS cells
  FROM h, range(1, len(lines)) AS r(i))
"""

_CONTRACT = _LINES + r""",
checked AS (SELECT * FROM h WHERE category IN ('counts', 'calendar', 'weather')),
expected AS (
  SELECT c.upload_id, 'Time' AS "column" FROM checked c WHERE c.category = 'counts'
  UNION SELECT c.upload_id, ch.channel FROM checked c JOIN channels ch ON ch.site = c.site AND NOT ch.dropped
        WHERE c.category = 'counts'
  UNION SELECT c.upload_id, unnest(['Datum', 'Wochentag', 'Besucher_Haupt', 'Besucher_Zweit', 'Parkplatz_PKW',
        'Parkplatz_Bus', 'Schulferien', 'Schulferien_Ausland', 'Feiertag', 'Feiertag_Ausland', 'Zentrum_geoeffnet',
        'Huette_geoeffnet', 'Laubfaerbung', 'Temperatur', 'Niederschlag', 'Schneehoehe', 'Sonnenstunden'])
        FROM checked c WHERE c.category = 'calendar'
  UNION SELECT c.upload_id, unnest(['time', 'temp', 'rhum', 'wspd', 'coco']) FROM checked c WHERE c.category = 'weather'),
header_cols AS (
  SELECT upload_id, header[p] AS "column", p FROM checked, range(1, len(header) + 1) AS r(p)),
filled_unnamed AS (
  SELECT DISTINCT d.upload_id, hc."column"
  FROM header_cols hc JOIN data_lines d USING (upload_id)
  WHERE starts_with(hc."column", 'Unnamed') AND trim(coalesce(d.cells[hc.p], '')) <> ''),
problems AS (
  SELECT upload_id, "column", 'missing' AS problem FROM (
    SELECT * FROM expected EXCEPT SELECT upload_id, "column" FROM header_cols)
  UNION ALL
  SELECT upload_id, "column", 'extra' FROM (
    SELECT upload_id, "column" FROM header_cols EXCEPT SELECT * FROM expected) x
  WHERE NOT starts_with("column", 'Unnamed')
     OR EXISTS (SELECT 1 FROM filled_unnamed f WHERE f.upload_id = x.upload_id AND f."column" = x."column")),
status AS (
  SELECT h.upload_id, h.category,
         CASE WHEN h.category = 'other' THEN 'archived'
              WHEN (SELECT count(*) FROM problems p WHERE p.upload_id = h.upload_id) = 0 THEN 'accepted'
              ELSE 'quarantined' END AS status,
         (SELECT count(*) FROM problems p WHERE p.upload_id = h.upload_id AND p.problem = 'missing') AS n_missing,
         (SELECT count(*) FROM problems p WHERE p.upload_id = h.upload_id AND p.problem = 'extra') AS n_extra,
         greatest(len(h.lines) - 1, 0) AS n_lines
  FROM h)
"""

_NUMBER = r"regexp_full_match(trim({x}), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"


def _num(x: str) -> str:
    return f"CASE WHEN {_NUMBER.format(x=x)} THEN CAST(trim({x}) AS DOUBLE) END"


def _cell(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


_TIME = r"""
CASE WHEN regexp_extract(trim({x}), '(\d{{1,2}})\. (Jan\.|Feb\.|März|Apr\.|Mai|Juni|Juli|Aug\.|Sep\.|Okt\.|Nov\.|Dez\.) (\d{{4}}) (\d{{1,2}}):(\d{{2}})', 3) <> ''
     THEN try_strptime(
       regexp_extract(trim({x}), '(\d{{1,2}})\. (\S+) (\d{{4}}) (\d{{1,2}}):(\d{{2}})', 3) || '-'
       || lpad(CAST(list_position(['Jan.', 'Feb.', 'März', 'Apr.', 'Mai', 'Juni', 'Juli', 'Aug.', 'Sep.', 'Okt.', 'Nov.', 'Dez.'],
                                  regexp_extract(trim({x}), '(\d{{1,2}})\. (Jan\.|Feb\.|März|Apr\.|Mai|Juni|Juli|Aug\.|Sep\.|Okt\.|Nov\.|Dez\.) (\d{{4}})', 2)) AS VARCHAR), 2, '0')
       || '-' || lpad(regexp_extract(trim({x}), '(\d{{1,2}})\. (Jan\.|Feb\.|März|Apr\.|Mai|Juni|Juli|Aug\.|Sep\.|Okt\.|Nov\.|Dez\.) (\d{{4}})', 1), 2, '0')
       || ' ' || lpad(regexp_extract(trim({x}), '(\d{{4}}) (\d{{1,2}}):(\d{{2}})', 2), 2, '0')
       || ':' || regexp_extract(trim({x}), '(\d{{4}}) (\d{{1,2}}):(\d{{2}})', 3), '%Y-%m-%d %H:%M')
     WHEN regexp_full_match(trim({x}), '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') THEN try_strptime(trim({x}), '%Y-%m-%d %H:%M:%S')
     WHEN regexp_full_match(trim({x}), '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}') THEN try_strptime(trim({x}), '%Y-%m-%d %H:%M')
END"""

UPLOAD_CONTRACT_CHECK_SQL = "WITH " + _CONTRACT + "SELECT * FROM problems"

ROUTE_UPLOADS_SQL = "WITH " + _CONTRACT + "SELECT * FROM status"

UPLOAD_MANIFEST_SQL = "WITH " + _LINES + """
SELECT upload_id, category, file_name, uploaded_at, octet_length(encode(content)) AS size_bytes, len(lines) AS n_lines FROM u
"""

LATEST_UPLOAD_PER_CATEGORY_SQL = "WITH " + _LINES + """
SELECT category, upload_id, file_name, line_no, line FROM data_lines
WHERE (category, upload_id) IN (
  SELECT category, arg_max(upload_id, (uploaded_at, upload_id)) FROM upload_files GROUP BY category)
"""

_COUNT_ROWS = _CONTRACT + """,
accepted_counts AS (SELECT d.* FROM data_lines d JOIN status s USING (upload_id) WHERE s.status = 'accepted' AND d.category = 'counts'),
count_rows AS (
  SELECT upload_id, site, uploaded_at, line_no, """ + _TIME.format(x="cells[list_position(header, 'Time')]") + """ AS ts,
         header[p] AS channel, cells[p] AS raw
  FROM accepted_counts, range(1, len(header) + 1) AS r(p)
  WHERE header[p] <> 'Time' AND NOT starts_with(header[p], 'Unnamed')),
typed_counts AS (
  SELECT upload_id, site, line_no, ts, channel,
         CASE WHEN trim(coalesce(raw, '')) = '' THEN 0 ELSE CAST(round_even(""" + _num("raw") + """, 0) AS BIGINT) END AS count,
         uploaded_at
  FROM count_rows)
"""

COERCE_UPLOAD_COUNTS_SQL = "WITH " + _COUNT_ROWS + "SELECT upload_id, site, line_no, ts, channel, count FROM typed_counts"

UPSERT_COUNTS_BY_TIME_SQL = "WITH " + _COUNT_ROWS + """,
winners AS (
  SELECT site, ts, arg_max(upload_id, (uploaded_at, upload_id, line_no)) AS upload_id,
         max((uploaded_at, upload_id, line_no)) AS w
  FROM typed_counts WHERE ts IS NOT NULL GROUP BY site, ts)
SELECT t.site, t.ts, t.channel, t.count, t.upload_id, t.uploaded_at
FROM typed_counts t JOIN winners w ON w.site = t.site AND w.ts = t.ts AND w.w = (t.uploaded_at, t.upload_id, t.line_no)
"""


def _flag(src: str) -> str:
    return f"CASE WHEN {_num(_cell(src))} > 0 THEN 1 ELSE 0 END"


_CALENDAR_ROWS = _CONTRACT + """,
accepted_calendar AS (SELECT d.* FROM data_lines d JOIN status s USING (upload_id) WHERE s.status = 'accepted' AND d.category = 'calendar'),
calendar_rows AS (
  SELECT upload_id, site, line_no,
         CASE WHEN regexp_full_match(trim(""" + _cell("Datum") + r"""), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(""" + _cell("Datum") + """), '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(trim(""" + _cell("Datum") + r"""), '\d{2}\.\d{2}\.\d{4}') THEN CAST(try_strptime(trim(""" + _cell("Datum") + """), '%d.%m.%Y') AS DATE)
         END AS day,
         nullif(trim(""" + _cell("Wochentag") + """), '') AS weekday,
         coalesce(CAST(trunc(""" + _num(_cell("Besucher_Haupt")) + """) AS BIGINT), 0) AS visitors_main,
         coalesce(CAST(trunc(""" + _num(_cell("Besucher_Zweit")) + """) AS BIGINT), 0) AS visitors_second,
         coalesce(CAST(trunc(""" + _num(_cell("Parkplatz_PKW")) + """) AS BIGINT), 0) AS cars,
         coalesce(CAST(trunc(""" + _num(_cell("Parkplatz_Bus")) + """) AS BIGINT), 0) AS buses,
         """ + _flag("Schulferien") + """ AS school_holiday, """ + _flag("Schulferien_Ausland") + """ AS school_holiday_abroad,
         """ + _flag("Feiertag") + """ AS public_holiday, """ + _flag("Feiertag_Ausland") + """ AS public_holiday_abroad,
         """ + _flag("Zentrum_geoeffnet") + """ AS centre_open, """ + _flag("Huette_geoeffnet") + """ AS hut_open,
         """ + _flag("Laubfaerbung") + """ AS foliage,
         """ + _num(_cell("Temperatur")) + """ AS temp_mean, """ + _num(_cell("Niederschlag")) + """ AS precip_mm,
         """ + _num(_cell("Schneehoehe")) + """ AS snow_cm, """ + _num(_cell("Sonnenstunden")) + """ AS sunshine_h,
         uploaded_at
  FROM accepted_calendar)
"""

COERCE_CALENDAR_UPLOAD_SQL = "WITH " + _CALENDAR_ROWS + "SELECT * EXCLUDE (uploaded_at) FROM calendar_rows"

TIME_EXTENT_SQL = "WITH " + _CALENDAR_ROWS.replace(_CONTRACT, _COUNT_ROWS) + """
SELECT s.upload_id, strftime(min(x.d), '%Y-%m-%d') AS first_date, strftime(max(x.d), '%Y-%m-%d') AS last_date
FROM status s LEFT JOIN (
  SELECT upload_id, CAST(ts AS DATE) AS d FROM typed_counts UNION ALL SELECT upload_id, day FROM calendar_rows) x
  USING (upload_id)
WHERE s.status = 'accepted' AND s.category IN ('counts', 'calendar')
GROUP BY s.upload_id
"""

OVERLAY_BY_TIME_SQL = "WITH " + _CLEAN_CALENDAR + "," + _CALENDAR_ROWS + """,
newest AS (
  SELECT * FROM calendar_rows WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site, day ORDER BY uploaded_at DESC, upload_id DESC, line_no DESC) = 1)
SELECT c.site, c.day, coalesce(n.visitors_main, c.visitors_main) AS visitors_main,
       coalesce(n.visitors_second, c.visitors_second) AS visitors_second, coalesce(n.cars, c.cars) AS cars,
       coalesce(n.buses, c.buses) AS buses, coalesce(n.temp_mean, c.temp_mean) AS temp_mean,
       coalesce(n.precip_mm, c.precip_mm) AS precip_mm, coalesce(n.snow_cm, c.snow_cm) AS snow_cm,
       coalesce(n.sunshine_h, c.sunshine_h) AS sunshine_h
FROM calendar c LEFT JOIN newest n ON n.site = c.site AND n.day = c.day
"""
