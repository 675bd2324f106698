"""DuckDB SQL equivalents of the `rides` plans."""

from waitlens.plans.sql_parts import (
    READINGS_CTE,
    apply_alias,
    listed,
    local,
    is_within_operating_hours,
)

_SAME_RIDE_BUCKETS_SUBQUERY = (
    "SELECT 1 FROM buckets b WHERE b.park_id = e.park_id AND b.ride_id = e.ride_id"
)

DOWNTIME_EPISODES = f"""
WITH {READINGS_CTE}, buckets AS (
    SELECT park_id, ride_id, time_bucket(INTERVAL 15 MINUTE, local_time) AS start, round(avg(wait_time)) AS wait
    FROM readings WHERE ride_id IS NOT NULL AND wait_time IS NOT NULL AND local_hour BETWEEN 8 AND 22 GROUP BY ALL
), episodes AS (
    SELECT park_id, ride_id, min(start) AS started_at, max(start) + INTERVAL 15 MINUTE AS ended_at,
           (15 * count(*))::INT AS minutes
    FROM (
        SELECT *, epoch(start) / 900 - row_number() OVER (PARTITION BY park_id, ride_id ORDER BY start) AS run
        FROM buckets WHERE wait <= 0
    )
    GROUP BY park_id, ride_id, run
)
SELECT *, EXISTS ({_SAME_RIDE_BUCKETS_SUBQUERY} AND b.start = e.started_at - INTERVAL 15 MINUTE) AS ran_before,
       EXISTS ({_SAME_RIDE_BUCKETS_SUBQUERY} AND b.start = e.ended_at) AS ran_after
FROM episodes e
"""

RIDE_AVAILABILITY = f"""
WITH {READINGS_CTE}
SELECT park_id, ride_id, year(local_date)::INT AS year, month(local_date)::INT AS month, count(*) AS readings,
       count(*) FILTER (is_open AND wait_time > 0) AS running, running / count(*) AS availability,
       count(DISTINCT local_date) - count(DISTINCT local_date) FILTER (is_open AND wait_time > 0) AS days_down
FROM readings r WHERE {listed("r.park_id", "r.ride_id")} AND {is_within_operating_hours("r.park_id", "r.local_time")}
GROUP BY 1, 2, 3, 4
"""

INFER_OPERATING_HOURS = f"""
WITH {READINGS_CTE}, quarters AS (
    SELECT park_id, local_date, time_bucket(INTERVAL 15 MINUTE, local_time) AS start,
           count(DISTINCT ride_id) FILTER (is_open AND wait_time BETWEEN 1 AND 300) >= 2 AS active
    FROM readings WHERE ride_id IS NOT NULL GROUP BY ALL
)
SELECT park_id, local_date, bool_or(active) AS seen_open, min(start) FILTER (active) AS opened_at,
       max(start) FILTER (active) + INTERVAL 15 MINUTE AS closed_at,
       (SELECT max(park_open) FROM park_calendar c WHERE c.park_id = q.park_id AND c.cal_date = q.local_date)
           AS calendar_open
FROM quarters q GROUP BY park_id, local_date
"""

TIME_WEIGHTED_WAIT = f"""
WITH points AS (
    SELECT park_id, ride_id, epoch_us(timestamp_utc) // 1000000 AS moment, max(wait_time) AS wait FROM observations
    WHERE park_id IS NOT NULL AND ride_id IS NOT NULL AND timestamp_utc IS NOT NULL AND wait_time IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT *, least(lead(moment) OVER (PARTITION BY park_id, ride_id ORDER BY moment) - moment, 900) AS held
    FROM points
)
SELECT park_id, ride_id, {local("to_timestamp(moment)")}::DATE AS local_date, sum(held)::BIGINT AS covered_seconds,
       sum(wait * held) / sum(held) AS weighted_wait
FROM spans LEFT JOIN parks p USING (park_id) WHERE wait > 0 GROUP BY ALL
"""

LAND_ROLLUP = """
WITH queues AS (
    SELECT park_id, ride_id, wait_time,
           if(park_id IN (SELECT park_id FROM rides), coalesce(r.land, 'Outros'), coalesce(o.land, 'N/A')) AS land
    FROM observations o LEFT JOIN rides r USING (park_id, ride_id)
    WHERE park_id IS NOT NULL AND ride_id IS NOT NULL AND wait_time > 0
)
SELECT CASE grouping(land, ride_id) WHEN 0 THEN 'ride' WHEN 1 THEN 'land' ELSE 'park' END AS level, park_id, land,
       ride_id, count(*) AS readings, count(DISTINCT ride_id) AS ride_count, avg(wait_time) AS mean_wait,
       max(wait_time) AS max_wait
FROM queues GROUP BY park_id, ROLLUP (land, ride_id)
"""

BUSIEST_RIDES_MONTHLY = f"""
WITH {READINGS_CTE}, months AS (
    SELECT park_id, year(local_date)::INT AS year, month(local_date)::INT AS month, name,
           avg(wait_time) AS mean_wait, count(*) AS readings
    FROM (SELECT *, {apply_alias("ride_name")} AS name FROM readings)
    WHERE name IS NOT NULL AND wait_time BETWEEN 1 AND 300 GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY park_id, year, month ORDER BY mean_wait DESC, name)::INT AS position
    FROM months
)
SELECT now.park_id, now.year, now.month, now.position, now.name, now.mean_wait, now.readings,
       past.position AS previous_position
FROM ranked now
LEFT JOIN ranked past ON past.park_id = now.park_id AND past.name = now.name
    AND past.year * 12 + past.month = now.year * 12 + now.month - 1
WHERE now.position <= 4
"""

RIDE_CORRELATION = f"""
WITH {READINGS_CTE}, hours AS (
    SELECT park_id, ride_id, local_date, local_hour, round(avg(wait_time)) AS wait FROM readings
    WHERE ride_id IS NOT NULL AND wait_time BETWEEN 1 AND 300 AND local_hour BETWEEN 8 AND 22 GROUP BY ALL
)
SELECT park_id, a.ride_id AS ride_a, b.ride_id AS ride_b, count(*) AS shared_hours,
       CASE WHEN min(a.wait) < max(a.wait) AND min(b.wait) < max(b.wait) THEN round(corr(a.wait, b.wait), 6) END
           AS correlation
FROM hours a JOIN hours b USING (park_id, local_date, local_hour) WHERE a.ride_id < b.ride_id
GROUP BY ALL HAVING count(*) >= 10
"""

# The sorted wait times that each row of `approx_wait_percentiles` is computed from.
HOURLY_WAIT_LISTS = f"""
WITH {READINGS_CTE}
SELECT park_id, ride_id, local_hour, list(wait_time ORDER BY wait_time) AS waits FROM readings
WHERE ride_id IS NOT NULL AND wait_time > 0 AND local_hour BETWEEN 8 AND 22 GROUP BY ALL
"""
