"""Reference SQL for DuckDB, one statement per job, over the input tables
registered as views under their own names (``hour_readings``,
``station_snapshots``, ``landed_lines``, ``landed_files``, ``load_log``,
``load_runs``).

Each statement restates what a job returns in plain SQL, independently of the
Spark plan, and the tests compare the two. Decimal measures are computed with
scaled integers and explicit half-up rounding, since DuckDB divides decimals
in floating point.
"""

from __future__ import annotations

# Shared steps ---------------------------------------------------------------

_DEDUPED = """
deduped AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT station_id, sample_datetime, district, freeway, direction_of_travel, lane_type,
               station_length_mi, samples, pct_observed, total_flow_veh, avg_occupancy,
               avg_speed_mph, ingest_batch_id,
               row_number() OVER (PARTITION BY station_id, sample_datetime
                                  ORDER BY ingest_ts DESC, file_name DESC,
                                           file_row_number DESC) AS rn
        FROM hour_readings)
    WHERE rn = 1
)"""

_LATEST = """
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT station_id, freeway, direction_of_travel, district, lane_type, sample_datetime,
               min(sample_datetime) OVER (PARTITION BY station_id) AS first_seen,
               max(sample_datetime) OVER (PARTITION BY station_id) AS last_seen,
               count(*) OVER (PARTITION BY station_id) AS hours,
               row_number() OVER (PARTITION BY station_id ORDER BY sample_datetime DESC) AS rn
        FROM deduped)
    WHERE rn = 1
)"""

_PAIRS = """
pairs AS (
    SELECT DISTINCT freeway, direction_of_travel FROM latest
    WHERE freeway IS NOT NULL AND direction_of_travel IS NOT NULL
)"""

# Scaled integers: speed and flow in hundredths, length in thousandths.
_SCALED = """
scaled AS (
    SELECT d.*,
           CAST(d.avg_speed_mph * 100 AS HUGEINT) AS v,
           CAST(coalesce(d.station_length_mi, 0.5) * 1000 AS HUGEINT) AS len,
           CAST(coalesce(d.total_flow_veh, 0) * 100 AS HUGEINT) AS q
    FROM deduped d
)"""


def _half_up(n: str, d: str) -> str:
    return f"((2 * ({n}) + ({d})) // (2 * ({d})))"


_MEASURES = f"""
    CAST(CASE WHEN v IS NULL OR v = 0 THEN NULL WHEN v >= 6500 THEN 0
              ELSE {_half_up('(6500 - v) * len * 60', '65 * v')} END * 0.001
         AS DECIMAL(8,3)) AS delay_min_per_veh,
    CAST(CASE WHEN v IS NULL OR v = 0 THEN NULL WHEN v >= 6500 THEN 0
              ELSE {_half_up('(6500 - v) * len * q', '6500 * v')} END * 0.001
         AS DECIMAL(12,3)) AS delay_veh_hours,
    CAST({_half_up('q * len', '100')} * 0.001 AS DECIMAL(14,3)) AS vmt,
    CAST(CASE WHEN v IS NULL OR v = 0 THEN NULL
              ELSE {_half_up('q * len', 'v')} END * 0.001 AS DECIMAL(14,3)) AS vht"""

_DATE_KEY = """CASE WHEN CAST(sample_datetime AS DATE) BETWEEN DATE '2015-01-01' AND DATE '2030-12-31'
         THEN CAST(strftime(sample_datetime, '%Y%m%d') AS BIGINT) ELSE 19000101 END"""

_FACT = f"""
fact AS (
    SELECT s.station_id, s.sample_datetime, s.freeway, s.direction_of_travel,
           coalesce(s.district, 0) AS district,
           {_DATE_KEY} AS date_key,
           CAST(hour(s.sample_datetime) AS INTEGER) AS hour_of_day,
           s.samples, s.pct_observed, s.total_flow_veh, s.avg_occupancy, s.avg_speed_mph,
           CAST(65 AS DECIMAL(6,2)) AS free_flow_speed_mph,
           {_MEASURES},
           s.ingest_batch_id
    FROM scaled s JOIN pairs p
      ON s.freeway = p.freeway AND s.direction_of_travel = p.direction_of_travel
)"""

# Rounded means as scaled integers: occupancy in millionths, speed in hundredths.
_ROLLUP = f"""
rollup AS (
    SELECT station_id, freeway, direction_of_travel, district, date_key,
           CAST(count(*) AS INTEGER) AS hours_observed,
           CAST(sum(total_flow_veh) AS DECIMAL(14,2)) AS total_flow_veh,
           CAST({_half_up('sum(CAST(avg_occupancy * 1000000 AS HUGEINT))',
                          'count(avg_occupancy)')} * 0.000001 AS DECIMAL(8,6)) AS avg_occupancy,
           CAST({_half_up('sum(CAST(avg_speed_mph * 100 AS HUGEINT))',
                          'count(avg_speed_mph)')} * 0.01 AS DECIMAL(6,2)) AS avg_speed_mph,
           CAST(min(avg_speed_mph) AS DECIMAL(6,2)) AS peak_hour_speed_mph,
           CAST(sum(delay_veh_hours) AS DECIMAL(14,3)) AS total_delay_veh_hours,
           CAST(sum(vmt) AS DECIMAL(16,3)) AS total_vmt,
           CAST(sum(vht) AS DECIMAL(16,3)) AS total_vht
    FROM fact
    GROUP BY station_id, freeway, direction_of_travel, district, date_key
)"""

_DISTRICTS = """
districts AS (
    SELECT * FROM (VALUES
        (1, 'North Coast', 'NorCal', 'Eureka'), (2, 'Northeast', 'NorCal', 'Redding'),
        (3, 'Marysville/Sacramento', 'NorCal', 'Marysville'), (4, 'Bay Area', 'NorCal', 'Oakland'),
        (5, 'Central Coast', 'Central', 'San Luis Obispo'), (6, 'Central Valley', 'Central', 'Fresno'),
        (7, 'Los Angeles County', 'SoCal', 'Los Angeles'),
        (8, 'Inland Empire', 'SoCal', 'San Bernardino'), (9, 'Eastern Sierra', 'Central', 'Bishop'),
        (10, 'San Joaquin Valley', 'Central', 'Stockton'),
        (11, 'San Diego/Imperial', 'SoCal', 'San Diego'), (12, 'Orange County', 'SoCal', 'Irvine'))
        AS t(district, district_name, region, hq_city)
)"""

# Calendar fields of a date key (the unknown-date key has its own values).
_CALENDAR = """
calendar AS (
    SELECT date_key,
           CASE WHEN date_key = 19000101 THEN DATE '1900-01-01'
                ELSE strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE END AS full_date,
           CAST(date_key // 10000 AS INTEGER) AS year,
           CAST(CASE WHEN date_key = 19000101 THEN 1 ELSE (date_key // 100) % 100 END AS INTEGER) AS month,
           CASE WHEN date_key = 19000101 THEN 'Unknown'
                ELSE strftime(strptime(CAST(date_key AS VARCHAR), '%Y%m%d'), '%b') END AS month_name,
           CASE WHEN date_key = 19000101 THEN 'Unknown'
                ELSE strftime(strptime(CAST(date_key AS VARCHAR), '%Y%m%d'), '%a') END AS day_name,
           CASE WHEN date_key = 19000101 THEN false
                ELSE dayofweek(strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) IN (0, 6) END AS is_weekend
    FROM (SELECT DISTINCT date_key FROM fact)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_FACT_CHAIN = (_DEDUPED, _LATEST, _PAIRS, _SCALED, _FACT)

# Staging and stations ------------------------------------------------------

MERGE_STAGING_BATCHES = _with(_DEDUPED) + "\nSELECT * FROM deduped"

STATION_LATEST_ATTRIBUTES = _with(_DEDUPED, _LATEST) + """
SELECT station_id, freeway, direction_of_travel, district, lane_type, first_seen, last_seen, hours
FROM latest"""

STATION_LATEST_SNAPSHOT = """
SELECT station_id, meta_effective_date, freeway, direction_of_travel, district, county_id,
       city_id, state_pm, abs_pm, latitude, longitude, length_mi, station_type, lane_count,
       station_name, snapshots FROM (
    SELECT *, count(DISTINCT meta_effective_date) OVER (PARTITION BY station_id) AS snapshots,
           row_number() OVER (PARTITION BY station_id
                              ORDER BY meta_effective_date DESC, ingest_ts DESC,
                                       file_name DESC) AS rn
    FROM station_snapshots)
WHERE rn = 1"""

MERGE_FREEWAYS_PAIRS = _with(_DEDUPED, _LATEST) + """
SELECT freeway AS freeway_number, direction_of_travel,
       'SR-' || CAST(freeway AS VARCHAR) || ' ' || direction_of_travel AS freeway_label,
       min(district) AS district
FROM latest
WHERE freeway IS NOT NULL AND direction_of_travel IS NOT NULL
GROUP BY freeway, direction_of_travel"""

# Fact and rollup -----------------------------------------------------------

READING_MEASURES = _with(_DEDUPED, _SCALED) + f"""
SELECT station_id, sample_datetime, {_MEASURES}
FROM scaled"""

LOAD_FACT_HOURLY = _with(*_FACT_CHAIN) + "\nSELECT * FROM fact"

DAILY_STATION_ROLLUP = _with(*_FACT_CHAIN, _ROLLUP) + "\nSELECT * FROM rollup"

UNLOADABLE_READINGS = _with(_DEDUPED, _LATEST, _PAIRS) + """
SELECT station_id, sample_datetime, reason, ingest_batch_id FROM (
    SELECT d.station_id, d.sample_datetime, d.ingest_batch_id,
           CASE WHEN d.freeway IS NULL OR d.direction_of_travel IS NULL THEN 'null_freeway'
                WHEN p.freeway IS NULL THEN 'unknown_pair'
                WHEN d.district IS NULL THEN 'no_district'
                WHEN CAST(d.sample_datetime AS DATE) NOT BETWEEN DATE '2015-01-01'
                     AND DATE '2030-12-31' THEN 'off_calendar' END AS reason
    FROM deduped d LEFT JOIN pairs p
      ON d.freeway = p.freeway AND d.direction_of_travel = p.direction_of_travel)
WHERE reason IS NOT NULL"""

TABLE_ROW_COUNTS = _with(*_FACT_CHAIN, _ROLLUP) + """
SELECT (SELECT count(*) FROM fact) AS fact_rows, (SELECT count(*) FROM rollup) AS daily_rows"""

DAILY_ROWS_BY_YEAR = _with(*_FACT_CHAIN, _ROLLUP) + """
SELECT CAST(date_key // 10000 AS INTEGER) AS year, count(*) AS daily_rows
FROM rollup GROUP BY 1 ORDER BY 1"""

YEARLY_DELAY_TREND = _with(*_FACT_CHAIN) + """,
yearly AS (
    SELECT CAST(date_key // 10000 AS INTEGER) AS year, count(*) AS fact_rows,
           sum(delay_veh_hours) AS total_delay_veh_hours
    FROM fact GROUP BY 1
),
base AS (SELECT fact_rows AS b_rows, total_delay_veh_hours AS b_delay FROM yearly WHERE year = 2019)
SELECT y.year, y.fact_rows, y.total_delay_veh_hours,
       CAST(y.fact_rows AS DOUBLE) / nullif(b.b_rows, 0) AS rows_vs_baseline,
       CAST(y.total_delay_veh_hours AS DOUBLE) / nullif(CAST(b.b_delay AS DOUBLE), 0)
           AS delay_vs_baseline
FROM yearly y LEFT JOIN base b ON true"""

LOAD_HEALTH_CHECKS = _with(*_FACT_CHAIN) + """,
counts AS (
    SELECT (SELECT count(*) FROM hour_readings) AS raw_rows,
           (SELECT count(*) FROM deduped) AS deduped_rows,
           (SELECT count(DISTINCT station_id) FROM hour_readings) AS stations,
           (SELECT count(*) FROM fact) AS fact_rows,
           (SELECT count(*) FROM fact WHERE date_key = 19000101) AS sentinel_rows
)
SELECT *, CASE WHEN raw_rows = 0 THEN 'NO_ROWS' WHEN stations = 0 THEN 'NO_STATIONS'
               WHEN fact_rows > 0 AND sentinel_rows = fact_rows THEN 'ALL_SENTINEL'
               WHEN fact_rows = 0 THEN 'NO_FACTS' ELSE 'OK' END AS status
FROM counts"""

# Views ---------------------------------------------------------------------

DAY_VS_NIGHT = _with(*_FACT_CHAIN, _DISTRICTS, _CALENDAR) + """
SELECT c.full_date, c.year, c.month, c.day_name, c.is_weekend, f.district, d.district_name,
       d.region, f.time_class, f.avg_speed_mph, f.avg_delay_min_per_veh,
       f.total_delay_veh_hours, f.total_flow_veh, f.hourly_rows
FROM (
    SELECT date_key, district,
           CASE WHEN hour_of_day BETWEEN 6 AND 19 THEN 'DAYLIGHT' ELSE 'NIGHT' END AS time_class,
           avg(avg_speed_mph) AS avg_speed_mph, avg(delay_min_per_veh) AS avg_delay_min_per_veh,
           sum(delay_veh_hours) AS total_delay_veh_hours, sum(total_flow_veh) AS total_flow_veh,
           count(*) AS hourly_rows
    FROM fact WHERE district BETWEEN 1 AND 12 GROUP BY 1, 2, 3) f
JOIN districts d ON d.district = f.district
JOIN calendar c ON c.date_key = f.date_key"""

WAIT_BY_FREEWAY_HOUR = _with(*_FACT_CHAIN, _DISTRICTS, _CALENDAR) + """
SELECT f.date_key, c.full_date, c.year, c.month, c.day_name, c.is_weekend,
       'SR-' || CAST(f.freeway AS VARCHAR) || ' ' || f.direction_of_travel AS freeway_label,
       f.freeway AS freeway_number, f.direction_of_travel, f.district, d.district_name, d.region,
       f.hour_of_day, lpad(CAST(f.hour_of_day AS VARCHAR), 2, '0') || ':00' AS hour_label,
       CASE WHEN f.hour_of_day BETWEEN 6 AND 8 THEN 'AM_PEAK'
            WHEN f.hour_of_day BETWEEN 9 AND 14 THEN 'MIDDAY'
            WHEN f.hour_of_day BETWEEN 15 AND 18 THEN 'PM_PEAK'
            WHEN f.hour_of_day BETWEEN 19 AND 21 THEN 'EVENING' ELSE 'OVERNIGHT' END AS peak_period,
       f.hour_of_day BETWEEN 6 AND 8 OR f.hour_of_day BETWEEN 15 AND 18 AS is_peak,
       f.hour_of_day BETWEEN 6 AND 19 AS is_daylight_approx,
       f.avg_speed_mph, f.avg_delay_min_per_veh, f.total_delay_veh_hours, f.total_flow_veh
FROM (
    SELECT date_key, freeway, direction_of_travel, district, hour_of_day,
           avg(avg_speed_mph) AS avg_speed_mph, avg(delay_min_per_veh) AS avg_delay_min_per_veh,
           sum(delay_veh_hours) AS total_delay_veh_hours, sum(total_flow_veh) AS total_flow_veh
    FROM fact WHERE district BETWEEN 1 AND 12 GROUP BY 1, 2, 3, 4, 5) f
JOIN districts d ON d.district = f.district
JOIN calendar c ON c.date_key = f.date_key"""

DISTRICT_SUMMARY = _with(*_FACT_CHAIN, _ROLLUP, _DISTRICTS, _CALENDAR) + """
SELECT c.year, c.month, c.month_name, r.district, d.district_name, d.region,
       count(DISTINCT r.station_id) AS stations_observed,
       count(DISTINCT r.date_key) AS days_observed,
       avg(r.avg_speed_mph) AS avg_speed_mph,
       sum(r.total_delay_veh_hours) AS total_delay_veh_hours,
       sum(r.total_flow_veh) AS total_flow_veh, sum(r.total_vmt) AS total_vmt
FROM rollup r JOIN calendar c ON c.date_key = r.date_key
JOIN districts d ON d.district = r.district
GROUP BY c.year, c.month, c.month_name, r.district, d.district_name, d.region"""

_SNAPSHOT_LATEST = """
snap AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id
                                     ORDER BY meta_effective_date DESC, ingest_ts DESC,
                                              file_name DESC) AS rn
        FROM station_snapshots)
    WHERE rn = 1
)"""

ENRICH_CURRENT_STATIONS = _with(_DEDUPED, _LATEST, _SNAPSHOT_LATEST) + """
SELECT l.station_id,
       coalesce(s.station_name, 'Station ' || CAST(l.station_id AS VARCHAR)) AS station_name,
       s.latitude, s.longitude, s.length_mi, s.lane_count, s.state_pm, s.abs_pm, s.county_id,
       s.city_id
FROM latest l LEFT JOIN snap s ON s.station_id = l.station_id"""

CURRENT_STATION_DIRECTORY = _with(_DEDUPED, _LATEST, _SNAPSHOT_LATEST, _DISTRICTS) + """
SELECT l.station_id,
       coalesce(s.station_name, 'Station ' || CAST(l.station_id AS VARCHAR)) AS station_name,
       l.freeway, l.direction_of_travel, l.district, d.district_name, d.region,
       l.lane_type AS station_type, s.lane_count, s.latitude, s.longitude,
       coalesce(l.lane_type = 'ML', false) AS is_mainline
FROM latest l LEFT JOIN snap s ON s.station_id = l.station_id
LEFT JOIN districts d ON d.district = l.district"""

TOP_BOTTLENECKS = _with(*_FACT_CHAIN, _ROLLUP, _DISTRICTS, _SNAPSHOT_LATEST) + """
SELECT l.station_id,
       coalesce(s.station_name, 'Station ' || CAST(l.station_id AS VARCHAR)) AS station_name,
       l.freeway, l.direction_of_travel, l.lane_type AS station_type, s.lane_count, s.latitude,
       s.longitude, d.district_name, d.region, CAST(r.date_key // 10000 AS INTEGER) AS year,
       count(*) AS days_observed, avg(r.avg_speed_mph) AS avg_speed_mph,
       avg(r.peak_hour_speed_mph) AS avg_peak_hour_speed_mph,
       avg(r.total_delay_veh_hours) AS avg_daily_delay_veh_hours,
       sum(r.total_delay_veh_hours) AS sum_delay_veh_hours,
       sum(r.total_flow_veh) AS sum_total_flow_veh
FROM rollup r JOIN latest l ON l.station_id = r.station_id
JOIN districts d ON d.district = r.district
LEFT JOIN snap s ON s.station_id = l.station_id
WHERE r.total_delay_veh_hours IS NOT NULL AND l.lane_type = 'ML'
GROUP BY ALL
HAVING count(*) >= 10
ORDER BY sum_delay_veh_hours DESC NULLS LAST, station_id, year"""

DELAY_BY_DAY_OF_MONTH = _with(*_FACT_CHAIN, _DISTRICTS, _CALENDAR) + """,
dvn AS (""" + DAY_VS_NIGHT.split(_CALENDAR, 1)[1] + """)
SELECT CAST(day(full_date) AS INTEGER) AS day_of_month, time_class,
       sum(total_delay_veh_hours) AS total_delay_veh_hours
FROM dvn GROUP BY 1, 2"""

WEEKDAY_TIME_CLASS_HEATMAP = _with(*_FACT_CHAIN, _DISTRICTS, _CALENDAR) + """,
dvn AS (""" + DAY_VS_NIGHT.split(_CALENDAR, 1)[1] + """)
SELECT day_name,
       sum(CASE WHEN time_class = 'DAYLIGHT' THEN avg_delay_min_per_veh END) AS daylight_delay,
       sum(CASE WHEN time_class = 'NIGHT' THEN avg_delay_min_per_veh END) AS night_delay
FROM dvn GROUP BY 1"""

WEEKDAY_VS_WEEKEND = _with(*_FACT_CHAIN, _DISTRICTS, _CALENDAR) + """,
dvn AS (""" + DAY_VS_NIGHT.split(_CALENDAR, 1)[1] + """)
SELECT is_weekend, time_class, sum(avg_delay_min_per_veh) AS delay_sum
FROM dvn GROUP BY 1, 2"""

# Monitoring ----------------------------------------------------------------

LATE_ROWS_BY_BATCH = """
SELECT ingest_batch_id, max(ingest_ts) AS batch_ingest_ts, count(*) AS raw_rows,
       count(*) FILTER (WHERE sample_datetime < ingest_ts - INTERVAL 45 DAY) AS late_rows,
       count(*) FILTER (WHERE sample_datetime > ingest_ts) AS future_rows,
       min(sample_datetime) AS oldest_sample, max(sample_datetime) AS newest_sample
FROM hour_readings GROUP BY ingest_batch_id"""

STATION_FEED_VOLUME = """
SELECT station_id, count(*) AS raw_rows,
       count(*) / (SELECT count(*) FROM hour_readings)::DOUBLE AS share,
       count(DISTINCT sample_datetime) AS distinct_hours,
       count(*) / count(DISTINCT sample_datetime)::DOUBLE AS rows_per_hour,
       count(DISTINCT ingest_batch_id) AS batches
FROM hour_readings GROUP BY station_id"""

RUN_ATTEMPTS = """
SELECT ingest_batch_id, count(*) AS attempts,
       arg_max(state, attempt) AS final_state, min(started_at) AS first_started,
       arg_max(ended_at, attempt) AS last_ended,
       bool_or(state = 'failed') AND arg_max(state, attempt) = 'success' AS recovered
FROM load_runs GROUP BY ingest_batch_id"""

STATION_METADATA_COVERAGE = """
WITH r AS (SELECT station_id, count(*) AS n FROM hour_readings GROUP BY 1),
     m AS (SELECT station_id, count(DISTINCT meta_effective_date) AS d,
                  max(meta_effective_date) AS latest FROM station_snapshots GROUP BY 1)
SELECT coalesce(r.station_id, m.station_id) AS station_id, coalesce(r.n, 0) AS raw_rows,
       coalesce(m.d, 0) AS snapshot_dates, coalesce(r.n, 0) > 0 AS has_readings,
       coalesce(m.d, 0) > 0 AS has_metadata, m.latest AS latest_snapshot
FROM r FULL OUTER JOIN m ON r.station_id = m.station_id"""

RAW_ROWS_BY_YEAR = """
SELECT y.year, count(h.station_id) AS raw_rows
FROM (SELECT CAST(range AS INTEGER) AS year FROM range(2019, 2026)) y
LEFT JOIN hour_readings h ON year(h.sample_datetime) = y.year
GROUP BY y.year"""

FILE_INVENTORY = """
WITH f AS (
    SELECT path, size_bytes, regexp_extract(path, '[^/]*$') AS name FROM landed_files),
k AS (
    SELECT *, CASE WHEN regexp_full_match(name, 'd[0-9]{2}_text_station_hour_[0-9]{4}_[0-9]{2}\\.txt\\.gz')
                   THEN 'hourly'
                   WHEN regexp_full_match(name, 'd[0-9]{2}_text_meta_[0-9]{4}_[0-9]{2}_[0-9]{2}\\.txt')
                   THEN 'meta' END AS kind,
              CAST(regexp_extract(name, '_([0-9]{4})_', 1) AS INTEGER) AS year
    FROM f)
SELECT kind, year, count(DISTINCT path) AS files, sum(size_bytes) AS total_bytes
FROM k WHERE kind IS NOT NULL GROUP BY kind, year"""

INGEST_NEW_FILES = """
WITH f AS (
    SELECT path, size_bytes, modified_at, regexp_extract(path, '[^/]*$') AS name
    FROM landed_files),
k AS (
    SELECT *, CASE WHEN regexp_full_match(name, 'd[0-9]{2}_text_station_hour_[0-9]{4}_[0-9]{2}\\.txt\\.gz')
                   THEN 'hourly'
                   WHEN regexp_full_match(name, 'd[0-9]{2}_text_meta_[0-9]{4}_[0-9]{2}_[0-9]{2}\\.txt')
                   THEN 'meta' END AS kind
    FROM f)
SELECT path, size_bytes, modified_at, kind,
       CASE WHEN EXISTS (SELECT 1 FROM load_log l WHERE l.file_path = k.path
                         AND l.size_bytes = k.size_bytes AND l.modified_at = k.modified_at
                         AND l.status = 'LOAD_FAILED') THEN 'failed'
            WHEN EXISTS (SELECT 1 FROM load_log l WHERE l.file_path = k.path) THEN 'changed'
            ELSE 'new' END AS reason
FROM k
WHERE kind IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM load_log l WHERE l.file_path = k.path
                  AND l.size_bytes = k.size_bytes AND l.modified_at = k.modified_at
                  AND l.status IN ('LOADED', 'PARTIALLY_LOADED'))"""

LOAD_LOG_LATEST_STATUS = """
WITH d AS (SELECT DISTINCT * FROM load_log),
l AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY loaded_at DESC, status DESC,
                                     ingest_batch_id DESC, rows_loaded DESC) AS rn FROM d)
    WHERE rn = 1),
a AS (
    SELECT file_path, count(DISTINCT (loaded_at, status)) AS attempts,
           bool_or(status = 'LOAD_FAILED') AS ever_failed
    FROM d GROUP BY file_path)
SELECT l.file_path, l.status, l.loaded_at, l.ingest_batch_id, l.rows_loaded,
       l.rows_parsed - l.rows_loaded AS rows_rejected, l.first_error, a.attempts, a.ever_failed
FROM l JOIN a USING (file_path)"""

DEDUPE_LATEST_BATCH = """
WITH b AS (SELECT ingest_batch_id FROM hour_readings
           GROUP BY ingest_batch_id ORDER BY max(ingest_ts) DESC, ingest_batch_id DESC LIMIT 1)
SELECT * EXCLUDE (rn) FROM (
    SELECT station_id, sample_datetime, district, freeway, direction_of_travel, lane_type,
           station_length_mi, samples, pct_observed, total_flow_veh, avg_occupancy,
           avg_speed_mph, ingest_batch_id,
           row_number() OVER (PARTITION BY station_id, sample_datetime
                              ORDER BY ingest_ts DESC, file_name DESC,
                                       file_row_number DESC) AS rn
    FROM hour_readings WHERE ingest_batch_id = (SELECT ingest_batch_id FROM b))
WHERE rn = 1"""

# Patterns of stations --------------------------------------------------------

_MAINLINE = """
mainline AS (
    SELECT f.*, date_trunc('hour', f.sample_datetime) AS hour FROM fact f
    WHERE date_key <> 19000101 AND station_id IN (SELECT station_id FROM latest WHERE lane_type = 'ML')
)"""

CONGESTION_EPISODES = _with(*_FACT_CHAIN, _MAINLINE) + """, slow AS (
    SELECT station_id, hour, min(avg_speed_mph) AS speed, sum(delay_veh_hours) AS delay
    FROM mainline WHERE avg_speed_mph > 0 AND avg_speed_mph < 45 GROUP BY ALL),
marked AS (
    SELECT *, hour - lag(hour) OVER (PARTITION BY station_id ORDER BY hour) IS DISTINCT FROM INTERVAL 1 HOUR AS starts FROM slow),
runs AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY station_id ORDER BY hour) AS run FROM marked)
SELECT station_id, min(hour) AS episode_start, max(hour) AS episode_end, count(*) AS hours,
       min(speed) AS min_speed_mph, sum(delay) AS total_delay_veh_hours
FROM runs GROUP BY station_id, run"""

DETECTOR_OUTAGES = """
WITH sent AS (
    SELECT DISTINCT station_id, date_trunc('hour', sample_datetime) AS hour FROM hour_readings
    WHERE CAST(sample_datetime AS DATE) BETWEEN DATE '2015-01-01' AND DATE '2030-12-31'),
silent AS (
    SELECT station_id, unnest(generate_series(min(hour), (SELECT max(hour) FROM sent), INTERVAL 1 HOUR)) AS hour
    FROM sent GROUP BY station_id
    EXCEPT SELECT station_id, hour FROM sent),
runs AS (
    SELECT *, epoch(hour) // 3600 - row_number() OVER (PARTITION BY station_id ORDER BY hour) AS run FROM silent)
SELECT station_id, min(hour) AS outage_start, max(hour) AS outage_end, count(*) AS missing_hours,
       max(hour) = (SELECT max(hour) FROM sent) AS ongoing
FROM runs GROUP BY station_id, run"""

STATION_DELAY_TREND = _with(*_FACT_CHAIN, _ROLLUP) + """, daily AS (
    SELECT * FROM rollup
    WHERE date_key <> 19000101 AND station_id IN (SELECT station_id FROM latest WHERE lane_type = 'ML')),
years AS (
    SELECT station_id, CAST(date_key // 10000 AS INTEGER) AS year, count(DISTINCT date_key) AS days_observed,
           sum(total_delay_veh_hours) AS total FROM daily GROUP BY ALL),
spans AS (SELECT station_id, min(date_key) AS a, max(date_key) AS b FROM daily GROUP BY ALL),
base AS (
    SELECT y.station_id, min(year) AS baseline_year, arg_min(total, year) AS base
    FROM years y JOIN spans s ON y.station_id = s.station_id AND a <= year * 10000 + 101 AND b >= year * 10000 + 1231
    WHERE total IS NOT NULL GROUP BY ALL)
SELECT station_id, year, days_observed, total AS total_delay_veh_hours, baseline_year,
       CAST(total AS DOUBLE) / nullif(CAST(base AS DOUBLE), 0) AS delay_ratio
FROM years LEFT JOIN base USING (station_id)"""

EXPLAIN_TOTAL_REVISIONS = f"""
WITH deduped AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, sample_datetime, ingest_batch_id
                                     ORDER BY ingest_ts DESC, file_name DESC, file_row_number DESC) AS rn
        FROM hour_readings)
    WHERE rn = 1),{_SCALED},
batches AS (SELECT ingest_batch_id, row_number() OVER (ORDER BY max(ingest_ts), ingest_batch_id) AS b
            FROM hour_readings GROUP BY ingest_batch_id),
copies AS (
    SELECT station_id, sample_datetime, ingest_batch_id, b, coalesce(delay_veh_hours, 0) AS delay,
           lag(coalesce(delay_veh_hours, 0)) OVER (PARTITION BY station_id, sample_datetime ORDER BY b) AS old
    FROM (SELECT *, {_MEASURES} FROM scaled) JOIN batches USING (ingest_batch_id)),
moved AS (
    SELECT ingest_batch_id, b, CAST(year(sample_datetime) AS INTEGER) AS year,
           count(*) FILTER (old IS NULL) AS new_hours, coalesce(sum(delay) FILTER (old IS NULL), 0) AS added_delay,
           count(*) FILTER (old <> delay) AS revised_hours, coalesce(sum(delay - old), 0) AS revised_delay
    FROM copies GROUP BY ALL)
SELECT * EXCLUDE (b), sum(added_delay + revised_delay) OVER (PARTITION BY year ORDER BY b) AS total_delay FROM moved"""

FILL_MISSING_HOURS = _with(*_FACT_CHAIN, _MAINLINE) + """, hours AS (
    SELECT station_id, hour, sum(delay_veh_hours) AS delay FROM mainline GROUP BY ALL),
span AS (
    SELECT station_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM hours GROUP BY station_id),
filled AS (
    SELECT station_id, year(hour) AS year, delay,
           avg(CAST(delay AS DOUBLE)) OVER (PARTITION BY station_id, year(hour), hour(hour), isodow(hour) > 5) AS usual
    FROM span LEFT JOIN hours USING (station_id, hour))
SELECT station_id, CAST(year AS INTEGER) AS year, count(*) AS span_hours, count(delay) AS known_hours,
       count(*) FILTER (delay IS NULL AND usual IS NOT NULL) AS filled_hours, sum(delay) AS measured_delay,
       sum(coalesce(CAST(delay AS DOUBLE), usual)) AS complete_delay
FROM filled GROUP BY ALL"""

# Every reference statement, by the name of the job it checks.
BY_JOB = {
    "congestion_episodes": CONGESTION_EPISODES,
    "detector_outages": DETECTOR_OUTAGES,
    "station_delay_trend": STATION_DELAY_TREND,
    "explain_total_revisions": EXPLAIN_TOTAL_REVISIONS,
    "fill_missing_hours": FILL_MISSING_HOURS,
    "merge_staging_batches": MERGE_STAGING_BATCHES,
    "dedupe_batch": DEDUPE_LATEST_BATCH,
    "station_latest_attributes": STATION_LATEST_ATTRIBUTES,
    "station_latest_snapshot": STATION_LATEST_SNAPSHOT,
    "reading_measures": READING_MEASURES,
    "load_fact_hourly": LOAD_FACT_HOURLY,
    "daily_station_rollup": DAILY_STATION_ROLLUP,
    "unloadable_readings": UNLOADABLE_READINGS,
    "table_row_counts": TABLE_ROW_COUNTS,
    "daily_rows_by_year": DAILY_ROWS_BY_YEAR,
    "yearly_delay_trend": YEARLY_DELAY_TREND,
    "load_health_checks": LOAD_HEALTH_CHECKS,
    "day_vs_night": DAY_VS_NIGHT,
    "wait_by_freeway_hour": WAIT_BY_FREEWAY_HOUR,
    "district_summary": DISTRICT_SUMMARY,
    "enrich_current_stations": ENRICH_CURRENT_STATIONS,
    "current_station_directory": CURRENT_STATION_DIRECTORY,
    "top_bottlenecks": TOP_BOTTLENECKS,
    "delay_by_day_of_month": DELAY_BY_DAY_OF_MONTH,
    "weekday_time_class_heatmap": WEEKDAY_TIME_CLASS_HEATMAP,
    "weekday_vs_weekend": WEEKDAY_VS_WEEKEND,
    "late_rows_by_batch": LATE_ROWS_BY_BATCH,
    "station_feed_volume": STATION_FEED_VOLUME,
    "run_attempts": RUN_ATTEMPTS,
    "station_metadata_coverage": STATION_METADATA_COVERAGE,
    "raw_rows_by_year": RAW_ROWS_BY_YEAR,
    "file_inventory": FILE_INVENTORY,
    "ingest_new_files": INGEST_NEW_FILES,
    "load_log_latest_status": LOAD_LOG_LATEST_STATUS,
}
