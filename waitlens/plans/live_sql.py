"""DuckDB SQL reference queries for the `live` plans."""

from waitlens.plans.sql_parts import (
    CURRENT_RIDES_CTE,
    FEED_ENTRIES_CTE,
    READINGS_CTE,
    local,
)

_TITLE_CASE_NAME = r"""array_to_string([
    CASE run[1] WHEN 'ß' THEN 'Ss' WHEN 'ﬁ' THEN 'Fi' ELSE upper(run[1]) END || lower(run[2:])
    FOR run IN regexp_extract_all(ride_name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')
], '')"""

FLATTEN_SNAPSHOTS = f"WITH {FEED_ENTRIES_CTE} SELECT * FROM entries"

LIVE_STATUS_BOARD = f"""
WITH {CURRENT_RIDES_CTE}
SELECT park_id,
       row_number() OVER (
           PARTITION BY park_id ORDER BY really_open DESC, wait_time DESC NULLS LAST, c.position
       )::INT AS position,
       ride_id, {_TITLE_CASE_NAME} AS display_name, wait_time, really_open,
       CASE WHEN is_open AND wait_time != 0 THEN wait_time || ' min' ELSE 'Fechado' END AS status
FROM current_rides c
"""

LONGEST_QUEUES = f"""
WITH {CURRENT_RIDES_CTE}, ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY park_id ORDER BY wait_time DESC NULLS LAST, ride_id NULLS LAST, position
    )::INT AS place
    FROM current_rides WHERE is_open
)
SELECT park_id, place AS position, ride_id, ride_name, wait_time FROM ranked WHERE place <= 4
"""

OPEN_CLOSED_COUNTS = f"""
WITH {CURRENT_RIDES_CTE}
SELECT newest.park_id, newest.collected_at, count(*) FILTER (really_open) AS open_rides,
       count(*) FILTER (NOT really_open) AS closed_rides
FROM newest LEFT JOIN current_rides USING (snapshot_id) GROUP BY ALL
"""

LIVE_VS_TYPICAL = f"""
WITH {CURRENT_RIDES_CTE}, {READINGS_CTE}, live AS (
    SELECT park_id, ride_id, hour({local("collected_at")})::INT AS local_hour, max(wait_time) AS live_wait
    FROM current_rides LEFT JOIN parks p USING (park_id) WHERE really_open AND ride_id IS NOT NULL GROUP BY ALL
)
SELECT park_id, ride_id, local_hour, live_wait, count(wait_time) AS history_rows, avg(wait_time) AS typical_wait,
       avg((wait_time > live_wait)::INT) AS share_longer
FROM live LEFT JOIN (SELECT * FROM readings WHERE wait_time > 0) USING (park_id, ride_id, local_hour)
GROUP BY park_id, ride_id, local_hour, live_wait
"""
