"""DuckDB SQL equivalents of the `warehouse` plans."""

from waitlens.plans.calendars_sql import DAILY_AVERAGE
from waitlens.plans.curation_sql import UNIFY_SOURCES
from waitlens.plans.dashboard_sql import (
    DAY_HEATMAP,
    HOURLY_PROFILE,
    INTRADAY_CURVE,
    LIST_PARKS,
    PEAK_HOURS,
)
from waitlens.plans.live_sql import LIVE_STATUS_BOARD
from waitlens.plans.sql_parts import (
    FILE_NAMES_CTE,
    POLL_LINES_CTE,
    READINGS_CTE,
    apply_alias,
    allowed,
    floor_timestamp,
    local_to_utc,
    parse_integer,
    local,
    stored,
    parse_date,
    parse_time,
    is_within_operating_hours,
)

BACKFILL_CURATED = f"""
WITH {POLL_LINES_CTE}, {FILE_NAMES_CTE}
SELECT p.park_id, p.park_name, coalesce(r.land, 'Outros') AS land, r.ride_id,
       {apply_alias("l.name", "contains")} AS ride_name, l.wait_time, if(l.wait_time = 0, false, l.is_open) AS is_open,
       {floor_timestamp("l.collected_at", 1)} AS timestamp_utc, p.timezone
FROM poll_lines l JOIN file_names f USING (file_path)
JOIN parks p ON f.spelt = p.slug || '_' || f.file_date || '.csv'
JOIN rides r ON r.park_id = p.park_id AND r.ride_id = l.id
WHERE f.file_date BETWEEN '2026-04-09' AND '2026-05-11' AND l.wait_time <= 300
  AND hour({local("l.collected_at")}) BETWEEN 10 AND 18
"""

_UNCURATED_LINES = f"""
WITH {POLL_LINES_CTE}, {FILE_NAMES_CTE}, routed AS (
    SELECT f.*, p.* FROM file_names f JOIN parks p ON contains(f.file_name, p.slug)
    WHERE NOT EXISTS (
        SELECT 1 FROM parks curated WHERE curated.park_id IN (SELECT park_id FROM rides)
        AND (contains(f.file_name, curated.slug) OR contains(f.file_name, curated.old_slug))
    )
    QUALIFY row_number() OVER (PARTITION BY f.file_path ORDER BY p.priority, p.park_id) = 1
)
SELECT park_id, park_name, coalesce(land, 'N/A') AS land, id AS ride_id, name AS ride_name, wait_time, is_open,
       collected_at AS timestamp_utc, timezone
FROM poll_lines JOIN routed USING (file_path)
"""

BACKFILL_PARKS = (
    f"{_UNCURATED_LINES} WHERE file_date BETWEEN '2026-01-01' AND '2026-05-11'"
)

RESUME_BACKFILL = f"""{_UNCURATED_LINES}
WHERE file_date BETWEEN coalesce(backfill_start, '2026-04-01') AND coalesce(backfill_end, '2026-04-30')
"""

LOAD_INCREMENTAL = f"""
WITH typed AS (
    SELECT c.*, p.park_name, coalesce(p.timezone, 'UTC') AS zone, coalesce({parse_integer("c.id")}, 0) AS ride_id,
           {parse_date("data_local")} + {parse_time("hora_local")} AS local_time
    FROM curated_waits c LEFT JOIN parks p USING (park_id)
), incoming AS (
    SELECT park_id, park_name, coalesce(r.land, 'Outros') AS land, ride_id, name AS ride_name, wait_time, is_open,
           {local_to_utc("local_time", "zone")} AS timestamp_utc, zone AS timezone
    FROM typed LEFT JOIN rides r USING (park_id, ride_id) WHERE local_time IS NOT NULL
)
SELECT * FROM incoming i WHERE NOT {stored("i.park_id", "i.ride_id", "i.timestamp_utc")}
"""

# Key filters only affect which data is scanned, not which rows are loaded.
LOAD_THROUGH_KEY_FILTERS = LOAD_INCREMENTAL

REBUILD_HISTORY = f"""
WITH {READINGS_CTE}, unified AS (
    SELECT u.*, year(data_local)::INT AS year, coalesce(p.timezone, 'UTC') AS zone,
           data_local + hora_local::TIME AS local_time
    FROM ({UNIFY_SOURCES}) u LEFT JOIN parks p USING (park_id) WHERE year(data_local) BETWEEN 2023 AND 2026
), checked AS (
    SELECT *, {stored("u.park_id", "u.id", "u.instant")} AS known
    FROM (SELECT *, {local_to_utc("local_time", "zone")} AS instant FROM unified) u
), means AS (
    SELECT park_id, year, avg(wait_time) AS mean_wait
    FROM (
        SELECT park_id, year(local_date) AS year, wait_time FROM readings
        UNION ALL SELECT park_id, year(timezone(zone, instant)), wait_time FROM checked WHERE NOT known
    )
    WHERE wait_time > 0 GROUP BY ALL
)
SELECT park_id, year, count(*) AS unified_rows, count(*) FILTER (known) AS already_stored,
       count(*) FILTER (NOT known) AS appended, any_value(mean_wait) AS mean_wait
FROM checked LEFT JOIN means USING (park_id, year) GROUP BY park_id, year
"""

COMPACT_OBSERVATIONS = f"""
SELECT park_id, ride_id, second_utc, count(*) OVER reading AS copies,
       count(DISTINCT wait_time) OVER reading > 1 AS conflict, ride_name, wait_time, is_open
FROM (SELECT *, {floor_timestamp("timestamp_utc", 1)} AS second_utc FROM observations)
WHERE park_id IS NOT NULL AND ride_id IS NOT NULL AND second_utc IS NOT NULL
WINDOW reading AS (PARTITION BY park_id, ride_id, second_utc)
QUALIFY row_number() OVER (
    PARTITION BY park_id, ride_id, second_utc
    ORDER BY wait_time NULLS LAST, park_name NULLS FIRST, land NULLS FIRST, ride_name NULLS FIRST, is_open NULLS FIRST
) = 1
"""

CURATE_ALL_PARKS = f"""
WITH {READINGS_CTE}
SELECT park_id, park_name, coalesce(land, 'N/A') AS land, ride_id, {apply_alias("r.ride_name")} AS ride_name, wait_time,
       if(wait_time = 0, false, is_open) AS is_open, timestamp_utc, zone AS timezone
FROM readings r
WHERE ride_id IS NOT NULL AND wait_time BETWEEN 0 AND 300 AND {allowed("r.park_id", "r.ride_id")}
  AND if(park_id IN (SELECT park_id FROM park_calendar), {is_within_operating_hours("r.park_id", "r.local_time")},
         local_hour BETWEEN 8 AND 22)
"""

EXPORT_JSONL = f"SELECT * REPLACE ({floor_timestamp('timestamp_utc', 1)} AS timestamp_utc) FROM observations"

PUBLISH_DASHBOARD = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, park_id, count(*) AS row_count FROM ({query}) GROUP BY park_id"
    for name, query in {
        "list_parks": LIST_PARKS,
        "peak_hours": PEAK_HOURS,
        "daily_average": DAILY_AVERAGE,
        "day_heatmap": DAY_HEATMAP,
        "intraday_curve": INTRADAY_CURVE,
        "live_status_board": LIVE_STATUS_BOARD,
    }.items()
)

REFRESH_ROLLUPS = f"""
SELECT park_id, ride_name, time_bucket(INTERVAL 15 MINUTE, {local("instant")}) AS bucket_start,
       count(*) AS readings, count(wait_time) AS wait_count, coalesce(sum(wait_time), 0)::BIGINT AS wait_sum,
       count(*) FILTER (wait_time > 0) AS positive_count,
       coalesce(sum(wait_time) FILTER (wait_time > 0), 0)::BIGINT AS positive_sum
FROM (
    SELECT park_id, ride_name, wait_time, timestamp_utc AS instant FROM observations
    UNION ALL SELECT park_id, name, wait_time, collected_at FROM raw_polls
) LEFT JOIN parks p USING (park_id)
WHERE park_id IS NOT NULL AND instant IS NOT NULL GROUP BY ALL
"""

HOURLY_PROFILE_FROM_ROLLUP = HOURLY_PROFILE
