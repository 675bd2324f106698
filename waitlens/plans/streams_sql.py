"""DuckDB SQL queries that reproduce the final results of the `streams` plans.

Where a stream deduplicates by arrival order, the query assumes that all rows arrive in one micro-batch.
"""

from waitlens.plans.audits_sql import ROUTE_POLL_FILES
from waitlens.plans.curation_sql import DEDUPE_PER_MINUTE
from waitlens.plans.sql_parts import (
    CHART_READINGS_CTE,
    CURRENT_RIDES_CTE,
    FEED_ENTRIES_CTE,
    POLL_LINES_CTE,
    READINGS_CTE,
    floor_timestamp,
    listed,
    local,
    stored,
    is_within_operating_hours,
)

STREAM_COLLECT_SNAPSHOTS = f"""
WITH {FEED_ENTRIES_CTE}
SELECT park_id, park_name, coalesce(land, 'N/A') AS land, ride_id, ride_name, wait_time, is_open,
       collected_at AS timestamp_utc, coalesce(timezone, 'UTC') AS timezone
FROM entries LEFT JOIN parks USING (park_id)
"""

STREAM_POLL_FILES = f"""
WITH {POLL_LINES_CTE}, arrivals AS (
    SELECT l.*, park_id, {floor_timestamp("collected_at", 1)} AS second_utc
    FROM poll_lines l JOIN ({ROUTE_POLL_FILES}) USING (file_path)
    WHERE park_id IS NOT NULL AND id IS NOT NULL AND collected_at IS NOT NULL
)
SELECT park_id, id AS ride_id, second_utc, name AS ride_name, wait_time, is_open
FROM arrivals a WHERE NOT {stored("a.park_id", "a.id", "a.second_utc")}
QUALIFY row_number() OVER (
    PARTITION BY park_id, id, second_utc
    ORDER BY collected_at, coalesce(land, 'N/A'), name NULLS FIRST, wait_time NULLS FIRST, is_open NULLS FIRST
) = 1
"""

STREAM_DEDUPE = f"SELECT park_id, id, minute_utc, name, wait_time, last_updated_api FROM ({DEDUPE_PER_MINUTE})"

STREAM_CLEAN_POLLS = f"""
SELECT file_path, line_no, park_id, id, name, if(wait_time = 0, false, is_open) AS is_open, wait_time, local_time
FROM (SELECT *, {local("last_updated_api")} AS local_time FROM raw_polls LEFT JOIN parks p USING (park_id)) b
WHERE wait_time BETWEEN 0 AND 300 AND {listed("b.park_id", "b.id")} AND {is_within_operating_hours("b.park_id", "b.local_time")}
"""

STREAM_LIVE_BOARD = f"""
WITH {CURRENT_RIDES_CTE}
SELECT park_id, row_number() OVER (PARTITION BY park_id ORDER BY c.position)::INT AS position, collected_at, ride_id,
       ride_name, wait_time, really_open
FROM current_rides c
"""

STREAM_BUCKETS = f"""
WITH {CHART_READINGS_CTE}
SELECT park_id, name, {floor_timestamp("timestamp_utc", 900)} AS window_start, count(*) AS readings,
       round(avg(wait_time))::BIGINT AS wait, wait IS NULL OR wait <= 0 AS stopped
FROM charted GROUP BY 1, 2, 3
"""

STREAM_DAILY_AVERAGE = f"""
WITH {READINGS_CTE}
SELECT park_id, local_date, count(*) AS readings, round(avg(wait_time))::BIGINT AS wait,
       max(timestamp_utc) AS latest_reading
FROM readings WHERE wait_time > 0 GROUP BY ALL
"""

STREAM_STATUS_CHANGES = """
WITH points AS (
    SELECT park_id, id, collected_at, bool_or(is_open AND wait_time > 0) AS running FROM raw_polls
    WHERE id IS NOT NULL AND collected_at IS NOT NULL AND is_open IS NOT NULL AND wait_time IS NOT NULL GROUP BY ALL
)
SELECT park_id, id, collected_at AS changed_at, lag(collected_at) OVER series AS previous_at,
       if(running, 'reopened', 'stopped') AS change
FROM points WINDOW series AS (PARTITION BY park_id, id ORDER BY collected_at)
QUALIFY running != lag(running) OVER series AND epoch_us(collected_at) - epoch_us(previous_at) <= 1800000000
"""
