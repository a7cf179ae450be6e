r"""DuckDB SQL stating what the jobs return, over views named after the tables.

Each constant is an independent statement of one job's result, written for
DuckDB in a UTC session with the tables registered as views ``log_lines``,
``pings``, ``cube_batches`` and ``map_requests``. Tests run them and compare
with the Spark jobs row for row. Means use the exact integer form
(2 * sum * 1000 + count) // (2 * count), which rounds half up without any
binary fraction in between.
"""

from __future__ import annotations


def _mean(total: str, count: str) -> str:
    return f"CAST((2 * CAST({total} * 1000 AS BIGINT) + {count}) // (2 * {count}) AS DOUBLE) / 1000"


def _bucket(total: str, count: str) -> str:
    return (f"CASE WHEN {total} < 10 * {count} THEN 1 "
            f"WHEN {total} BETWEEN 10 * {count} AND 14 * {count} THEN 2 "
            f"WHEN {total} BETWEEN 15 * {count} AND 29 * {count} THEN 3 "
            f"WHEN {total} BETWEEN 30 * {count} AND 44 * {count} THEN 4 ELSE 5 END")


def _contiguous_bucket(total: str, count: str) -> str:
    return (f"CASE WHEN {total} < 10 * {count} THEN 1 WHEN {total} < 15 * {count} THEN 2 "
            f"WHEN {total} < 30 * {count} THEN 3 WHEN {total} < 45 * {count} THEN 4 ELSE 5 END")


def _snap(col: str, places: int = 3) -> str:
    """Round a coordinate half away from zero on its decimal text, as Spark's round does."""
    return f"CAST(round(CAST(CAST({col} AS VARCHAR) AS DECIMAL(18,9)), {places}) AS DOUBLE)"


X = "CAST(round(6028 * CAST(longitude AS DECIMAL(18,6)) + 738496.3, 3) AS DOUBLE)"
Y = "CAST(round(6371 * CAST(latitude AS DECIMAL(18,6)) - 240244, 3) AS DOUBLE)"


def _map_select(total: str = "total", count: str = "n", bucket=_bucket) -> str:
    return (f"{X} AS x, {Y} AS y, CAST({bucket(total, count)} AS INTEGER) AS bucket, "
            f"longitude, latitude, {_mean(total, count)} AS speed")


MILLI = "CAST(CAST(speed AS VARCHAR) AS DECIMAL(10,3))"
DIRECTION = "CASE WHEN isnan(heading) THEN 0 ELSE CAST(floor(heading / 180) AS BIGINT) END"
IN_REGION = ("longitude > -122.513 AND longitude < -122.358 AND latitude > 37.709 AND latitude < 37.807")
MOVING = "speed > 9 AND speed < 70"

# Observations of the typed feed: moving in-region deliveries with slot, direction and cell.
OBSERVATIONS = f"""
  SELECT ping_id, vehicle_tag, report_time, received_at, speed, {MILLI} AS milli,
         CAST(dayofweek(report_time) + 1 AS INTEGER) AS dayofweek,
         CAST(hour(report_time) AS INTEGER) AS hour,
         {DIRECTION} AS direction,
         {_snap('latitude')} AS latitude, {_snap('longitude')} AS longitude
  FROM pings WHERE {MOVING} AND {IN_REGION}"""

# One row per ping_id, the earliest delivery.
REPORTS = """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ping_id ORDER BY received_at, report_time NULLS LAST,
      speed NULLS LAST, longitude NULLS LAST, latitude NULLS LAST, heading NULLS LAST, vehicle_tag NULLS LAST,
      rev NULLS LAST, train_assignment NULLS LAST, predictable NULLS LAST) AS rn FROM pings) WHERE rn = 1"""

CURRENT = """
  SELECT b.* FROM cube_batches b
  JOIN (SELECT batch_id, max(loaded_at) AS loaded_at FROM cube_batches GROUP BY batch_id) l
  USING (batch_id, loaded_at)"""


def _number(text: str) -> str:
    clean = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({text}, '\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?|[Nn][Aa][Nn])\\s*') "
            f"THEN TRY_CAST({clean} AS DOUBLE) END")


# Every log line, cleaned, split and typed by the nine-field schema.
TYPED_LINES = f"""
  SELECT file_name, line_no, value, file_time, len(f) = 9 AS well_formed,
         f[1] AS rev, try_strptime(f[2], '%m/%d/%Y %H:%M:%S') AS report_time, f[3] AS vehicle_tag,
         {_number('f[4]')} AS longitude, {_number('f[5]')} AS latitude,
         {_number('f[6]')} AS speed, {_number('f[7]')} AS heading,
         f[8] AS train_assignment, f[9] AS predictable
  FROM (SELECT *, string_split(regexp_replace(value, '[^\\x00-\\x7F]', '', 'g'), ',') AS f FROM log_lines)"""

CUBE_SELECT = f"""
  SELECT CAST(dayofweek(report_time) + 1 AS INTEGER) AS dayofweek, CAST(hour(report_time) AS INTEGER) AS hour,
         {DIRECTION} AS direction, {_snap('latitude')} AS latitude, {_snap('longitude')} AS longitude,
         CAST(sum({MILLI}) AS DECIMAL(18,3)) AS speed_sum, count(*) AS speed_count"""

BUILD_CUBE = f"""
WITH t AS ({TYPED_LINES})
{CUBE_SELECT}
FROM t WHERE well_formed AND {MOVING} AND {IN_REGION}
GROUP BY ALL"""

PARSE_LOG_LINES = f"""
WITH t AS ({TYPED_LINES})
SELECT file_name, line_no, rev, report_time, vehicle_tag, longitude, latitude, speed, heading,
       train_assignment, predictable
FROM t WHERE well_formed"""

REJECT_LOG_LINES = f"""
WITH t AS ({TYPED_LINES})
SELECT file_name, line_no, reason FROM (
  SELECT file_name, line_no,
         CASE WHEN NOT well_formed THEN 'fields'
              WHEN NOT coalesce({MOVING}, false) THEN 'speed'
              WHEN NOT coalesce({IN_REGION}, false) THEN 'region' END AS reason
  FROM t) WHERE reason IS NOT NULL"""

LOG_QUALITY_REPORT = f"""
WITH t AS ({TYPED_LINES})
SELECT file_name, max(file_time) AS file_time, count(*) AS n_lines,
       count(*) FILTER (WHERE well_formed) AS n_parsed,
       count(*) FILTER (WHERE well_formed AND coalesce({MOVING} AND {IN_REGION}, false)) AS n_counted,
       count(*) FILTER (WHERE well_formed AND report_time IS NULL) AS n_bad_time,
       count(*) FILTER (WHERE regexp_full_match(value, '\\s*')) AS n_blank
FROM t GROUP BY file_name"""

DUPLICATE_LOG_FILES = """
WITH content AS (
  SELECT file_name, string_agg(value, chr(10) ORDER BY line_no) AS body, count(*) AS n_lines
  FROM log_lines GROUP BY file_name),
groups AS (SELECT body, n_lines, min(file_name) AS original, count(*) AS n_copies
           FROM content GROUP BY body, n_lines HAVING count(*) > 1)
SELECT c.file_name, g.original, g.n_copies, c.n_lines FROM content c JOIN groups g USING (body, n_lines)"""

PROJECT_OBSERVATIONS = f"""
SELECT ping_id, dayofweek, hour, direction, latitude, longitude, speed FROM ({OBSERVATIONS})"""

CUBE_FROM_PINGS = f"""
SELECT dayofweek, hour, direction, latitude, longitude,
       CAST(sum(milli) AS DECIMAL(18,3)) AS speed_sum, count(*) AS speed_count
FROM ({OBSERVATIONS}) GROUP BY ALL"""

PING_SPEED_MAP = f"""
SELECT {_map_select()} FROM (
  SELECT longitude, latitude, sum(milli) AS total, count(*) AS n
  FROM ({OBSERVATIONS}) WHERE direction = 0 GROUP BY ALL)"""

COARSE_GRID_MAP = f"""
SELECT {_map_select()} FROM (
  SELECT {_snap('lon', 2)} AS longitude, {_snap('lat', 2)} AS latitude, sum({MILLI}) AS total, count(*) AS n
  FROM (SELECT *, longitude AS lon, latitude AS lat FROM pings WHERE {MOVING} AND {IN_REGION}
        AND {DIRECTION} = 0) GROUP BY ALL)"""


def _cube_map(where: str, bucket=_bucket) -> str:
    return f"""
SELECT {_map_select(bucket=bucket)} FROM (
  SELECT longitude, latitude, sum(speed_sum) AS total, sum(speed_count) AS n
  FROM ({CURRENT}) WHERE {where} GROUP BY longitude, latitude)"""


SPEED_MAP = _cube_map("direction = 0 AND dayofweek = 2 AND hour BETWEEN 7 AND 11")
SPEED_MAP_CONTIGUOUS_BUCKETS = _cube_map("direction = 0", bucket=_contiguous_bucket)

DISPLAY_MAP = f"""
SELECT *, CASE bucket WHEN 1 THEN '#F8766D' WHEN 2 THEN '#F9DC5C' WHEN 3 THEN '#00BA38' ELSE '#619CFF' END AS color,
       1000.0 * x / 925.0 AS cx, 910.0 * (1.0 - y / 625.0) AS cy,
       printf('(%.3f, %.3f): %.3f mph', longitude, latitude, speed) AS label
FROM ({_cube_map("direction = 0 AND dayofweek = 2 AND hour BETWEEN 7 AND 11")})"""

EXPORT_MAP_JSON = f"""
SELECT '{{"x":"' || printf('%.3f', x) || '","y":"' || printf('%.3f', y) || '","bucket":' || bucket
       || ',"longitude":' || CAST(longitude AS VARCHAR) || ',"latitude":' || CAST(latitude AS VARCHAR)
       || ',"speed":"' || printf('%.3f', speed) || '"}}' AS json
FROM ({_cube_map("direction = 0")})"""

REQUEST_ERROR = """
  CASE WHEN day IS NOT NULL AND (daymin IS NOT NULL OR daymax IS NOT NULL OR day NOT BETWEEN 0 AND 6) THEN 'day'
       WHEN (daymin IS NOT NULL OR daymax IS NOT NULL)
            AND NOT coalesce(daymin IS NOT NULL AND daymax IS NOT NULL AND 0 <= daymin AND daymin <= daymax
                             AND daymax <= 6, false) THEN 'daymin and daymax'
       WHEN (hourmin IS NOT NULL OR hourmax IS NOT NULL)
            AND NOT coalesce(hourmin IS NOT NULL AND hourmax IS NOT NULL AND 0 <= hourmin AND hourmin <= hourmax
                             AND hourmax <= 23, false) THEN 'hourmin and hourmax'
       WHEN (lonmin IS NOT NULL OR lonmax IS NOT NULL OR latmin IS NOT NULL OR latmax IS NOT NULL)
            AND NOT coalesce(lonmin IS NOT NULL AND lonmax IS NOT NULL AND latmin IS NOT NULL AND latmax IS NOT NULL
                             AND lonmin <= lonmax AND latmin <= latmax AND lonmin >= -122.513
                             AND lonmax <= -122.358 AND latmin >= 37.709 AND latmax <= 37.807, false)
            THEN 'lat and lon' END"""

VALIDATE_MAP_REQUESTS = f"""
SELECT request_id, error IS NULL AS valid, error FROM (SELECT request_id, {REQUEST_ERROR} AS error FROM map_requests)"""

SPEED_MAPS_FOR_REQUESTS = f"""
WITH v AS (SELECT * FROM map_requests WHERE ({REQUEST_ERROR}) IS NULL),
c AS ({CURRENT})
SELECT request_id, {_map_select()} FROM (
  SELECT v.request_id, c.longitude, c.latitude, sum(c.speed_sum) AS total, sum(c.speed_count) AS n
  FROM v JOIN c ON c.direction = 0
   AND (v.day IS NULL OR c.dayofweek = v.day + 1)
   AND (v.daymin IS NULL OR c.dayofweek BETWEEN v.daymin + 1 AND v.daymax + 1)
   AND (v.hourmin IS NULL OR c.hour BETWEEN v.hourmin AND v.hourmax)
   AND (v.lonmin IS NULL OR (c.longitude BETWEEN v.lonmin AND v.lonmax AND c.latitude BETWEEN v.latmin AND v.latmax))
  GROUP BY ALL)"""

REQUEST_LOAD_BY_HOUR = f"""
SELECT CAST(hour(requested_at) AS INTEGER) AS hour, coalesce({REQUEST_ERROR}, 'valid') AS outcome,
       count(*) AS n_requests, count(*) FILTER (WHERE display) AS n_display
FROM map_requests GROUP BY ALL"""

POPULAR_REQUESTS_TOP_K = f"""
SELECT * FROM (
  SELECT day, daymin, daymax, hourmin, hourmax, lonmin, lonmax, latmin, latmax, count(*) AS n_requests,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM map_requests WHERE ({REQUEST_ERROR}) IS NULL GROUP BY ALL) WHERE rank <= 10"""

MERGE_CUBE_BATCHES = f"""
SELECT dayofweek, hour, direction, latitude, longitude, CAST(sum(speed_sum) AS DECIMAL(18,3)) AS speed_sum,
       CAST(sum(speed_count) AS BIGINT) AS speed_count, count(DISTINCT batch_id) AS n_batches
FROM ({CURRENT}) GROUP BY ALL"""

CUBE_QUALITY_REPORT = """
SELECT batch_id, loaded_at, max(period_start) AS period_start, count(*) AS n_rows,
       CAST(sum(speed_count) AS BIGINT) AS n_pings,
       count(*) FILTER (WHERE dayofweek IS NULL OR hour IS NULL) AS n_null_slot,
       count(*) FILTER (WHERE direction IS NULL OR direction NOT IN (0, 1)) AS n_odd_direction,
       count(*) FILTER (WHERE NOT (longitude BETWEEN -122.513 AND -122.358 AND latitude BETWEEN 37.709 AND 37.807))
         AS n_outside,
       loaded_at = max(loaded_at) OVER (PARTITION BY batch_id) AS is_current
FROM cube_batches GROUP BY batch_id, loaded_at"""

PRECOMPUTE_SLOT_MAPS = f"""
SELECT dayofweek, hour, {_map_select()}, CAST(n AS BIGINT) AS speed_count FROM (
  SELECT dayofweek, hour, longitude, latitude, sum(speed_sum) AS total, sum(speed_count) AS n
  FROM ({CURRENT}) WHERE direction = 0 AND dayofweek IS NOT NULL AND hour IS NOT NULL GROUP BY ALL)"""

WEEKDAY_WEEKEND_DIFF = f"""
SELECT longitude, latitude, {_mean('wt', 'wc')} AS weekday_speed, {_mean('et', 'ec')} AS weekend_speed,
       CAST(CAST({_mean('et', 'ec')} AS DECIMAL(20,3)) - CAST({_mean('wt', 'wc')} AS DECIMAL(20,3)) AS DOUBLE)
         AS diff,
       CAST(wc AS BIGINT) AS weekday_count, CAST(ec AS BIGINT) AS weekend_count
FROM (SELECT longitude, latitude,
             sum(speed_sum) FILTER (WHERE dayofweek BETWEEN 2 AND 6) AS wt,
             sum(speed_count) FILTER (WHERE dayofweek BETWEEN 2 AND 6) AS wc,
             sum(speed_sum) FILTER (WHERE dayofweek IN (1, 7)) AS et,
             sum(speed_count) FILTER (WHERE dayofweek IN (1, 7)) AS ec
      FROM ({CURRENT}) WHERE direction = 0 GROUP BY ALL)
WHERE wc IS NOT NULL AND ec IS NOT NULL"""

HOURLY_PROFILE_BY_CELL = f"""
SELECT longitude, latitude, hour, {_mean('t', 'n')} AS speed, CAST(n AS BIGINT) AS speed_count
FROM (SELECT longitude, latitude, hour, sum(speed_sum) AS t, sum(speed_count) AS n
      FROM ({CURRENT}) WHERE direction = 0 AND hour IS NOT NULL GROUP BY ALL)"""

CITYWIDE_SLOT_PROFILE = f"""
SELECT direction, dayofweek, hour, {_mean('t', 'n')} AS speed, CAST(n AS BIGINT) AS speed_count, n_cells
FROM (SELECT direction, dayofweek, hour, sum(speed_sum) AS t, sum(speed_count) AS n,
             count(DISTINCT (longitude, latitude)) AS n_cells
      FROM ({CURRENT}) WHERE direction IN (0, 1) AND dayofweek IS NOT NULL AND hour IS NOT NULL GROUP BY ALL)"""

SLOWEST_CELLS_TOP_K = f"""
SELECT dayofweek, rank, longitude, latitude, speed, speed_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY dayofweek ORDER BY speed, longitude, latitude) AS INTEGER) AS rank
  FROM (SELECT dayofweek, longitude, latitude, {_mean('t', 'n')} AS speed, CAST(n AS BIGINT) AS speed_count
        FROM (SELECT dayofweek, longitude, latitude, sum(speed_sum) AS t, sum(speed_count) AS n
              FROM ({CURRENT}) WHERE direction = 0 AND dayofweek IS NOT NULL GROUP BY ALL)
        WHERE n >= 5))
WHERE rank <= 20"""

BUCKET_COUNTS_BY_DAY = f"""
SELECT CAST(dayofweek - 1 AS INTEGER) AS day, CAST({_bucket('t', 'n')} AS INTEGER) AS bucket, count(*) AS n_cells
FROM (SELECT dayofweek, longitude, latitude, sum(speed_sum) AS t, sum(speed_count) AS n
      FROM ({CURRENT}) WHERE direction = 0 AND dayofweek IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""

CELL_COVERAGE = f"""
SELECT longitude, latitude,
       count(DISTINCT CASE WHEN dayofweek IS NOT NULL AND hour IS NOT NULL THEN (dayofweek, hour) END) AS n_slots,
       CAST(sum(speed_count) AS BIGINT) AS speed_count, count(DISTINCT batch_id) AS n_batches,
       min(period_start) AS first_period, max(period_start) AS last_period
FROM ({CURRENT}) WHERE direction = 0 GROUP BY ALL"""

DIRECTION_SPLIT = f"""
SELECT longitude, latitude,
       CASE WHEN c0 IS NOT NULL THEN {_mean('t0', 'c0')} END AS speed_0,
       CASE WHEN c1 IS NOT NULL THEN {_mean('t1', 'c1')} END AS speed_1,
       CAST(coalesce(c0, 0) AS BIGINT) AS count_0, CAST(coalesce(c1, 0) AS BIGINT) AS count_1
FROM (SELECT longitude, latitude,
             sum(speed_sum) FILTER (WHERE direction = 0) AS t0, sum(speed_count) FILTER (WHERE direction = 0) AS c0,
             sum(speed_sum) FILTER (WHERE direction = 1) AS t1, sum(speed_count) FILTER (WHERE direction = 1) AS c1
      FROM ({CURRENT}) WHERE direction IN (0, 1) GROUP BY ALL)"""

CELL_MONTHLY_SPEED = f"""
SELECT *, lag(speed) OVER (PARTITION BY longitude, latitude ORDER BY period_start) AS prev_speed
FROM (SELECT period_start, longitude, latitude, {_mean('t', 'n')} AS speed, CAST(n AS BIGINT) AS speed_count
      FROM (SELECT period_start, longitude, latitude, sum(speed_sum) AS t, sum(speed_count) AS n
            FROM ({CURRENT}) WHERE direction = 0 GROUP BY ALL))"""

RUSH_HOUR_SLOWDOWN = f"""
SELECT longitude, latitude, rush_speed, midday_speed, rush_speed / midday_speed AS ratio,
       CAST(rc AS BIGINT) AS rush_count, CAST(mc AS BIGINT) AS midday_count,
       CAST(rank() OVER (ORDER BY rush_speed / midday_speed) AS INTEGER) AS rank
FROM (SELECT longitude, latitude, CAST(CAST(rt AS DECIMAL(38,18)) / rc AS DOUBLE) AS rush_speed,
             CAST(CAST(mt AS DECIMAL(38,18)) / mc AS DOUBLE) AS midday_speed, rc, mc
      FROM (SELECT longitude, latitude,
                   sum(speed_sum) FILTER (WHERE hour BETWEEN 7 AND 9 OR hour BETWEEN 16 AND 18) AS rt,
                   sum(speed_count) FILTER (WHERE hour BETWEEN 7 AND 9 OR hour BETWEEN 16 AND 18) AS rc,
                   sum(speed_sum) FILTER (WHERE hour BETWEEN 10 AND 15) AS mt,
                   sum(speed_count) FILTER (WHERE hour BETWEEN 10 AND 15) AS mc
            FROM ({CURRENT}) WHERE direction = 0 AND dayofweek BETWEEN 2 AND 6 GROUP BY ALL)
      WHERE rc IS NOT NULL AND mc IS NOT NULL)"""

SPEED_HISTOGRAM = f"""
SELECT CAST(hour(report_time) AS INTEGER) AS hour, CAST(floor(speed / 5) * 5 AS INTEGER) AS bin, count(*) AS n_reports
FROM pings WHERE report_time IS NOT NULL AND speed IS NOT NULL AND NOT isnan(speed) AND {IN_REGION}
GROUP BY ALL"""

LATE_PING_REPORT = """
SELECT CAST(date_trunc('month', report_time) AS DATE) AS month_start, count(*) AS n_deliveries,
       count(DISTINCT ping_id) AS n_pings, count(*) - count(DISTINCT ping_id) AS n_repeats,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(report_time) > 600000000) AS n_late,
       count(*) FILTER (WHERE received_at < report_time) AS n_early,
       CAST(floor(max(epoch_us(received_at) - epoch_us(report_time)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM pings GROUP BY ALL"""

VEHICLE_REPORT_SHARE_TOP_K = """
SELECT CAST(row_number() OVER (ORDER BY n_deliveries DESC, vehicle_tag) AS INTEGER) AS rank, vehicle_tag,
       n_deliveries, n_pings, n_deliveries / (SELECT count(*) FROM pings) AS share
FROM (SELECT vehicle_tag, count(*) AS n_deliveries, count(DISTINCT ping_id) AS n_pings FROM pings GROUP BY ALL)
ORDER BY rank LIMIT 10"""

VEHICLE_DAILY_SUMMARY = f"""
SELECT vehicle_tag, CAST(report_time AS DATE) AS report_date, count(*) AS n_reports,
       count(*) FILTER (WHERE {MOVING} AND {IN_REGION}) AS n_moving,
       min(report_time) AS first_report, max(report_time) AS last_report,
       CASE WHEN count(*) FILTER (WHERE {MOVING} AND {IN_REGION}) > 0 THEN
         {_mean(f'sum({MILLI}) FILTER (WHERE {MOVING} AND {IN_REGION})',
                f'count(*) FILTER (WHERE {MOVING} AND {IN_REGION})')} END AS moving_speed
FROM ({REPORTS}) WHERE report_time IS NOT NULL GROUP BY ALL"""

MONTHLY_CITY_SPEED = f"""
SELECT CAST(date_trunc('month', report_time) AS DATE) AS month_start, {_mean(f'sum({MILLI})', 'count(*)')} AS speed,
       count(*) AS n_reports, count(DISTINCT vehicle_tag) AS n_vehicles
FROM ({REPORTS}) WHERE report_time IS NOT NULL AND {MOVING} AND {IN_REGION} GROUP BY ALL"""

YEARLY_CELL_TREND = f"""
WITH y AS (
  SELECT CAST(year(report_time) AS INTEGER) AS year, {_snap('longitude')} AS lon, {_snap('latitude')} AS lat,
         {_mean(f'sum({MILLI})', 'count(*)')} AS speed, count(*) AS n_reports
  FROM ({REPORTS}) WHERE report_time IS NOT NULL AND {MOVING} AND {IN_REGION} AND {DIRECTION} = 0
  GROUP BY ALL)
SELECT a.year, a.lon AS longitude, a.lat AS latitude, a.speed, a.n_reports,
       CAST(CAST(a.speed AS DECIMAL(20,3)) - CAST(b.speed AS DECIMAL(20,3)) AS DOUBLE) AS change
FROM y a LEFT JOIN y b ON b.year = a.year - 1 AND b.lon = a.lon AND b.lat = a.lat"""

IDLE_SHARE_BY_CELL = f"""
SELECT {_snap('longitude')} AS longitude, {_snap('latitude')} AS latitude, count(*) AS n_reports,
       count(*) FILTER (WHERE speed <= 9) AS n_idle, count(*) FILTER (WHERE speed <= 9) / count(*) AS idle_share
FROM ({REPORTS}) WHERE speed >= 0 AND speed < 70 AND NOT isnan(speed) AND {IN_REGION} GROUP BY ALL"""

ROUTE_SPEED_BY_HOUR = f"""
SELECT route, hour, {_mean('t', 'n')} AS speed, n AS n_reports, v AS n_vehicles FROM (
  SELECT trim(split_part(train_assignment, '-', 1)) AS route, CAST(hour(report_time) AS INTEGER) AS hour,
         sum({MILLI}) AS t, count(*) AS n, count(DISTINCT vehicle_tag) AS v
  FROM ({REPORTS}) WHERE report_time IS NOT NULL AND {MOVING} AND {IN_REGION}
  GROUP BY ALL) WHERE route IS NOT NULL AND route <> ''"""

MEDIAN_SPEED_BY_CELL = f"""
WITH o AS (SELECT longitude, latitude, speed,
                  row_number() OVER (PARTITION BY longitude, latitude ORDER BY speed) AS rn,
                  count(*) OVER (PARTITION BY longitude, latitude) AS n
           FROM ({OBSERVATIONS}))
SELECT longitude, latitude, max(n) AS n_reports,
       max(speed) FILTER (WHERE rn = (n + 1) // 2) AS median,
       max(speed) FILTER (WHERE rn = (9 * n + 9) // 10) AS p90,
       min(speed) AS min_speed, max(speed) AS max_speed
FROM o GROUP BY ALL"""

MIN_SPEED_SENSITIVITY = f"""
SELECT lo, count(*) AS n_reports,
       count(DISTINCT CASE WHEN {DIRECTION} = 0 THEN ({_snap('longitude')}, {_snap('latitude')}) END) AS n_cells,
       {_mean(f'sum({MILLI})', 'count(*)')} AS speed
FROM pings, (SELECT CAST(range AS INTEGER) AS lo FROM range(6, 13))
WHERE speed > lo AND speed < 70 AND {IN_REGION}
GROUP BY lo"""

DEDUPE_PINGS = REPORTS

VEHICLE_TRIPS = f"""
WITH r AS (SELECT vehicle_tag, report_time, speed FROM ({REPORTS}) WHERE report_time IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(report_time) OVER w IS NULL
                       OR epoch(report_time) - epoch(lag(report_time) OVER w) > 600 THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY vehicle_tag ORDER BY report_time)),
g AS (SELECT *, sum(s) OVER (PARTITION BY vehicle_tag ORDER BY report_time
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip FROM f)
SELECT vehicle_tag, min(report_time) AS trip_start, max(report_time) AS trip_end, count(*) AS n_reports,
       count(*) FILTER (WHERE {MOVING}) AS n_moving
FROM g GROUP BY vehicle_tag, trip"""

STUCK_VEHICLE_DETECTION = f"""
WITH r AS (SELECT vehicle_tag, ping_id, report_time, longitude, latitude FROM ({REPORTS})
           WHERE report_time IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ping_id) OVER w IS NULL OR lag(longitude) OVER w <> longitude
                       OR lag(latitude) OVER w <> latitude THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY vehicle_tag ORDER BY report_time, ping_id)),
g AS (SELECT *, sum(s) OVER (PARTITION BY vehicle_tag ORDER BY report_time, ping_id) AS run FROM f)
SELECT vehicle_tag, min(report_time) AS run_start, max(report_time) AS run_end, any_value(longitude) AS longitude,
       any_value(latitude) AS latitude, count(*) AS n_reports
FROM g GROUP BY vehicle_tag, run
HAVING epoch(max(report_time)) - epoch(min(report_time)) >= 1800"""

GPS_JUMP_DETECTION = f"""
WITH r AS (SELECT vehicle_tag, ping_id, report_time, longitude, latitude FROM ({REPORTS})
           WHERE report_time IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL),
p AS (SELECT *, lag(ping_id) OVER w AS prev_ping_id, lag(report_time) OVER w AS prev_time,
             lag(longitude) OVER w AS plon, lag(latitude) OVER w AS plat
      FROM r WINDOW w AS (PARTITION BY vehicle_tag ORDER BY report_time, ping_id)),
d AS (SELECT vehicle_tag, ping_id, prev_ping_id,
             CAST(epoch(report_time) - epoch(prev_time) AS BIGINT) AS gap_seconds,
             2 * 3958.8 * asin(least(1.0, sqrt(pow(sin(radians(latitude - plat) / 2), 2)
               + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2))))
               AS distance_miles
      FROM p WHERE prev_ping_id IS NOT NULL)
SELECT *, distance_miles / (gap_seconds / 3600.0) AS implied_mph FROM d
WHERE gap_seconds > 0 AND distance_miles / (gap_seconds / 3600.0) > 100"""

STREAM_LATE_PINGS = f"""
SELECT ping_id, vehicle_tag, report_time, received_at, date_trunc('hour', report_time) AS window_start,
       CAST(floor((epoch_us(received_at) - epoch_us(report_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM ({OBSERVATIONS})
WHERE report_time IS NOT NULL AND received_at > date_trunc('hour', report_time) + INTERVAL 3 HOUR"""

STREAM_HOURLY_CELL_SPEED = f"""
SELECT date_trunc('hour', report_time) AS window_start, direction, longitude, latitude,
       CAST(sum(milli) AS DECIMAL(18,3)) AS speed_sum, count(*) AS speed_count
FROM ({OBSERVATIONS})
WHERE report_time IS NOT NULL AND received_at <= date_trunc('hour', report_time) + INTERVAL 3 HOUR
GROUP BY ALL"""

STREAM_VEHICLE_LAST_POSITION = """
SELECT vehicle_tag, ping_id, report_time, longitude, latitude, speed, heading, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_tag ORDER BY report_time DESC, received_at DESC,
      ping_id DESC, longitude DESC NULLS LAST, latitude DESC NULLS LAST, speed DESC NULLS LAST,
      heading DESC NULLS LAST) AS rn
  FROM pings WHERE report_time IS NOT NULL) WHERE rn = 1"""

STREAM_DEDUPE_PINGS = """
SELECT * EXCLUDE (prev) FROM (
  SELECT *, lag(received_at) OVER (PARTITION BY ping_id ORDER BY received_at, report_time NULLS LAST,
      speed NULLS LAST, longitude NULLS LAST, latitude NULLS LAST, heading NULLS LAST, vehicle_tag NULLS LAST,
      rev NULLS LAST, train_assignment NULLS LAST, predictable NULLS LAST) AS prev FROM pings)
WHERE prev IS NULL OR received_at > prev + INTERVAL 3 DAY"""

STREAM_FEED_HEALTH = """
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS n_deliveries,
       count(DISTINCT vehicle_tag) AS n_vehicles,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(report_time) > 600000000) AS n_late,
       count(*) FILTER (WHERE received_at < report_time) AS n_early,
       count(*) FILTER (WHERE report_time IS NULL) AS n_no_time
FROM pings GROUP BY ALL"""

REFERENCE_SQL: dict[str, str] = {
    "build_cube": BUILD_CUBE,
    "rebuild_cube_after_stop": BUILD_CUBE,
    "ingest_new_log_files": BUILD_CUBE,
    "stream_log_files_to_cube": BUILD_CUBE,
    "parse_log_lines": PARSE_LOG_LINES,
    "reject_log_lines": REJECT_LOG_LINES,
    "log_quality_report": LOG_QUALITY_REPORT,
    "duplicate_log_files": DUPLICATE_LOG_FILES,
    "project_observations": PROJECT_OBSERVATIONS,
    "cube_from_pings": CUBE_FROM_PINGS,
    "stream_cube_from_pings": CUBE_FROM_PINGS,
    "ping_speed_map": PING_SPEED_MAP,
    "coarse_grid_map": COARSE_GRID_MAP,
    "speed_map": SPEED_MAP,
    "speed_map_contiguous_buckets": SPEED_MAP_CONTIGUOUS_BUCKETS,
    "display_map": DISPLAY_MAP,
    "export_map_json": EXPORT_MAP_JSON,
    "validate_map_requests": VALIDATE_MAP_REQUESTS,
    "speed_maps_for_requests": SPEED_MAPS_FOR_REQUESTS,
    "stream_requests_answered": SPEED_MAPS_FOR_REQUESTS,
    "request_load_by_hour": REQUEST_LOAD_BY_HOUR,
    "popular_requests_top_k": POPULAR_REQUESTS_TOP_K,
    "merge_cube_batches": MERGE_CUBE_BATCHES,
    "cube_quality_report": CUBE_QUALITY_REPORT,
    "precompute_slot_maps": PRECOMPUTE_SLOT_MAPS,
    "weekday_weekend_diff": WEEKDAY_WEEKEND_DIFF,
    "hourly_profile_by_cell": HOURLY_PROFILE_BY_CELL,
    "citywide_slot_profile": CITYWIDE_SLOT_PROFILE,
    "slowest_cells_top_k": SLOWEST_CELLS_TOP_K,
    "bucket_counts_by_day": BUCKET_COUNTS_BY_DAY,
    "cell_coverage": CELL_COVERAGE,
    "direction_split": DIRECTION_SPLIT,
    "cell_monthly_speed": CELL_MONTHLY_SPEED,
    "rush_hour_slowdown": RUSH_HOUR_SLOWDOWN,
    "speed_histogram": SPEED_HISTOGRAM,
    "late_ping_report": LATE_PING_REPORT,
    "vehicle_report_share_top_k": VEHICLE_REPORT_SHARE_TOP_K,
    "vehicle_daily_summary": VEHICLE_DAILY_SUMMARY,
    "monthly_city_speed": MONTHLY_CITY_SPEED,
    "yearly_cell_trend": YEARLY_CELL_TREND,
    "idle_share_by_cell": IDLE_SHARE_BY_CELL,
    "route_speed_by_hour": ROUTE_SPEED_BY_HOUR,
    "median_speed_by_cell": MEDIAN_SPEED_BY_CELL,
    "min_speed_sensitivity": MIN_SPEED_SENSITIVITY,
    "dedupe_pings": DEDUPE_PINGS,
    "vehicle_trips": VEHICLE_TRIPS,
    "stuck_vehicle_detection": STUCK_VEHICLE_DETECTION,
    "gps_jump_detection": GPS_JUMP_DETECTION,
    "stream_late_pings": STREAM_LATE_PINGS,
    "stream_hourly_cell_speed": STREAM_HOURLY_CELL_SPEED,
    "stream_vehicle_last_position": STREAM_VEHICLE_LAST_POSITION,
    "stream_dedupe_pings": STREAM_DEDUPE_PINGS,
    "stream_feed_health": STREAM_FEED_HEALTH,
}
