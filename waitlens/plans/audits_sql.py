"""DuckDB SQL reference queries for the `audits` plans."""

from waitlens.plans.curation_sql import (
    ADAPT_API_DUMP,
    ADAPT_LEGACY_EXPORT,
    ADAPT_SPLIT_EXPORT,
    DEDUPE_PER_MINUTE,
)
from waitlens.plans.sql_parts import (
    FILE_LINES_CTE,
    FILE_NAMES_CTE,
    READINGS_CTE,
    floor_timestamp,
    listed,
    local,
    stored,
    parse_date,
    parse_time,
    is_within_operating_hours,
)

POLL_FILE_AUDIT = f"""
WITH {FILE_LINES_CTE}, loadable AS (
    SELECT file_path, delimiter, header, count(*) AS data_lines,
           count(*) FILTER (len(fields) > len(header)) AS long_lines,
           count(*) FILTER (len(fields) < len(header)) AS short_lines, data_lines - long_lines AS rows_read
    FROM file_lines WHERE list_contains(header, 'id') GROUP BY file_path, delimiter, header
)
SELECT file_path,
       CASE WHEN file_path NOT LIKE '%.csv' THEN 'not_csv' WHEN content IS NULL THEN 'unreadable'
            WHEN file_path NOT IN (SELECT file_path FROM file_lines) THEN 'empty'
            WHEN header IS NULL THEN 'no_id' ELSE 'ok' END AS status,
       delimiter, header, data_lines, long_lines, short_lines, rows_read
FROM poll_files LEFT JOIN loadable USING (file_path)
"""

ROUTE_POLL_FILES = f"""
WITH {FILE_NAMES_CTE}
SELECT file_path, file_name, park_id, count(park_id) OVER (PARTITION BY file_path)::INT AS matches, file_date,
       park_id IS NOT NULL AND file_date IS NOT NULL
           AND file_date BETWEEN coalesce(backfill_start, '2026-04-01') AND coalesce(backfill_end, '2026-04-30')
           AS in_window
FROM file_names LEFT JOIN parks ON contains(file_name, slug) OR contains(file_name, old_slug)
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY priority, park_id) = 1
"""

CURATED_FILE_LINEAGE = rf"""
SELECT file_path, year_file, month_file, count(*) AS row_count, count(*) - count(local_date) AS bad_dates,
       min(local_date) AS first_date, max(local_date) AS last_date,
       count(local_date) FILTER (
           strftime(local_date, '%Y') IS DISTINCT FROM year_file OR strftime(local_date, '%m') != month_file
       ) AS misfiled
FROM (
    SELECT file_path, string_split(file_path, '/')[-2] AS year_file,
           regexp_replace(string_split(file_path, '/')[-1], '\.[^.]*$', '') AS month_file,
           {parse_date("data_local")} AS local_date
    FROM curated_waits
)
GROUP BY file_path, year_file, month_file
"""

UNLOADED_POLLS = f"""
SELECT file_path, line_no, park_id, id, {floor_timestamp("collected_at", 1)} AS second_utc, wait_time
FROM raw_polls b
WHERE id IS NOT NULL AND collected_at IS NOT NULL AND NOT {stored("b.park_id", "b.id", floor_timestamp("b.collected_at", 1))}
"""

LOAD_AUDIT = f"""
SELECT file_path, count(*) AS rows_read, count(minute_utc) AS rows_unique,
       count(minute_utc) FILTER (second_utc IS NOT NULL) AS rows_unloaded
FROM raw_polls
LEFT JOIN ({DEDUPE_PER_MINUTE}) USING (file_path, line_no) LEFT JOIN ({UNLOADED_POLLS}) USING (file_path, line_no)
GROUP BY file_path
"""

LOAD_OPERATING_CALENDAR = f"""
SELECT park_id, cal_date, park_open,
       cal_date + {parse_time("park_opening_time", require_seconds=True)} AS opens_at,
       cal_date + {parse_time("park_closing_time", require_seconds=True)} AS closes_at,
       CASE WHEN cal_date IS NULL THEN 'no_date' WHEN park_open IS NULL THEN 'no_flag'
            WHEN NOT park_open THEN 'closed' WHEN opens_at IS NULL OR closes_at IS NULL THEN 'bad_time'
            WHEN closes_at < opens_at THEN 'overnight' ELSE 'open' END AS status,
       count(*) OVER (PARTITION BY park_id, cal_date) AS entries
FROM park_calendar
"""

_CALENDAR_DAY_LOOKUP = "FROM park_calendar c WHERE c.park_id = b.park_id AND c.cal_date = b.local_time::DATE"

CLEANING_FUNNEL = f"""
WITH assessed AS (
    SELECT file_path,
           CASE WHEN NOT {listed("b.park_id", "b.id")} THEN 'unlisted_ride'
                WHEN local_time IS NULL THEN 'no_time'
                WHEN NOT EXISTS (SELECT 1 {_CALENDAR_DAY_LOOKUP}) THEN 'no_calendar'
                WHEN NOT EXISTS (SELECT 1 {_CALENDAR_DAY_LOOKUP} AND c.park_open) THEN 'park_closed'
                WHEN NOT {is_within_operating_hours("b.park_id", "b.local_time")} THEN 'outside_hours'
                WHEN wait_time IS NULL THEN 'no_wait' WHEN wait_time < 0 THEN 'negative_wait'
                WHEN wait_time > 300 THEN 'outlier' ELSE 'kept' END AS verdict
    FROM (SELECT *, {local("last_updated_api")} AS local_time FROM raw_polls LEFT JOIN parks p USING (park_id)) b
)
SELECT file_path, verdict, count(*) AS row_count FROM assessed GROUP BY ALL
"""

FEED_STALENESS = """
SELECT park_id, timezone('UTC', collected_at)::DATE AS utc_date, count(*) AS readings,
       count(*) FILTER (lag > 900) AS stale, count(*) FILTER (lag < 0) AS ahead, median(lag)::DOUBLE AS median_lag,
       max(lag) AS max_lag
FROM (SELECT *, epoch_us(collected_at) // 1000000 - epoch_us(last_updated_api) // 1000000 AS lag FROM raw_polls)
WHERE lag IS NOT NULL GROUP BY ALL
"""

SOURCE_OVERLAP = f"""
WITH merged AS (
    SELECT 1 AS rank, 'legacy_export' AS source, * FROM ({ADAPT_LEGACY_EXPORT})
    UNION ALL BY NAME SELECT 2 AS rank, 'api_dump' AS source, * FROM ({ADAPT_API_DUMP})
    UNION ALL BY NAME SELECT 3 AS rank, 'split_export' AS source, * FROM ({ADAPT_SPLIT_EXPORT})
), firsts AS (
    SELECT *, left(hora_local, 5) AS clock_minute FROM merged
    QUALIFY row_number() OVER (
        PARTITION BY source, park_id, id, data_local, clock_minute ORDER BY file_path, line_no
    ) = 1
)
SELECT park_id, a.source AS winner, b.source AS loser, count(*) AS shared,
       count(*) FILTER (a.wait_time IS DISTINCT FROM b.wait_time) AS disagree,
       avg(abs(a.wait_time - b.wait_time)) AS mean_gap
FROM firsts a JOIN firsts b USING (park_id, id, data_local, clock_minute) WHERE a.rank < b.rank GROUP BY ALL
"""

OPEN_FLAG_POLICIES = """
SELECT park_id, ride_id, count(*) AS readings, count(*) FILTER (is_open) AS by_flag,
       count(*) FILTER (is_open AND wait_time IS DISTINCT FROM 0) AS by_zero_closes,
       count(*) FILTER (wait_time > 0) AS by_positive_wait, count(*) FILTER (wait_time >= 0) AS by_non_negative,
       count(*) FILTER (is_open AND wait_time > 0) AS by_flag_and_wait
FROM observations WHERE park_id IS NOT NULL AND ride_id IS NOT NULL GROUP BY ALL
"""

LOCAL_TIME_AUDIT = f"""
WITH {READINGS_CTE}
SELECT park_id, local_date, count(*) AS readings, min(date_diff('minute', utc, local_time))::INT AS min_offset,
       max(date_diff('minute', utc, local_time))::INT AS max_offset,
       count(*) FILTER (shifted != local_time) AS wrong_clock,
       count(*) FILTER (shifted::DATE != local_date) AS wrong_date,
       count(*) FILTER (timezone IS DISTINCT FROM zone) AS wrong_zone
FROM (SELECT *, timezone('UTC', timestamp_utc) AS utc, utc - INTERVAL 3 HOUR AS shifted FROM readings)
GROUP BY park_id, local_date
"""

COLLECTION_GAPS = f"""
WITH {READINGS_CTE}, gaps AS (
    SELECT park_id, local_date + 1 AS gap_start,
           lead(local_date) OVER (PARTITION BY park_id ORDER BY local_date) - 1 AS gap_end
    FROM (SELECT DISTINCT park_id, local_date FROM readings) QUALIFY gap_start <= gap_end
), backup AS (
    SELECT park_id, {local("collected_at")}::DATE AS local_date FROM raw_polls LEFT JOIN parks p USING (park_id)
)
SELECT g.park_id, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS missing_days,
       (SELECT count(DISTINCT cal_date) FROM park_calendar c
        WHERE c.park_id = g.park_id AND park_open AND cal_date BETWEEN gap_start AND gap_end) AS open_days,
       count(b.local_date) AS backup_rows, count(DISTINCT b.local_date) AS backup_days
FROM gaps g LEFT JOIN backup b ON b.park_id = g.park_id AND b.local_date BETWEEN gap_start AND gap_end
GROUP BY g.park_id, gap_start, gap_end
"""

WAIT_SPIKES = """
WITH points AS (
    SELECT park_id, ride_id, timestamp_utc, max(wait_time) AS wait_time FROM observations
    WHERE park_id IS NOT NULL AND ride_id IS NOT NULL AND timestamp_utc IS NOT NULL AND wait_time > 0 GROUP BY ALL
)
SELECT *, lag(wait_time) OVER series AS previous_wait, lead(wait_time) OVER series AS next_wait,
       wait_time > 300 AS over_limit
FROM points WINDOW series AS (PARTITION BY park_id, ride_id ORDER BY timestamp_utc)
QUALIFY wait_time - previous_wait >= 60 AND wait_time - next_wait >= 60
    AND epoch_us(timestamp_utc) - epoch_us(lag(timestamp_utc) OVER series) <= 1800000000
    AND epoch_us(lead(timestamp_utc) OVER series) - epoch_us(timestamp_utc) <= 1800000000
"""

# The exact counts that `approx_distinct_readings` estimates.
DISTINCT_READINGS = """
SELECT park_id, period, count(*) AS row_count,
       count(DISTINCT (ride_id, epoch_us(timestamp_utc) // 1000000)) AS distinct_keys
FROM (SELECT *, unnest([strftime(timezone('UTC', timestamp_utc), '%Y-%m'), 'all']) AS period FROM observations)
WHERE park_id IS NOT NULL AND ride_id IS NOT NULL AND timestamp_utc IS NOT NULL GROUP BY ALL
"""
