"""DuckDB SQL reference queries for the `dashboard` plans."""

from waitlens.plans.sql_parts import CHART_READINGS_CTE, READINGS_CTE

LIST_PARKS = """
SELECT park_id, seen.park_name, coalesce(p.timezone, 'UTC') AS timezone,
       row_number() OVER (ORDER BY seen.park_name NULLS FIRST, park_id)::INT AS position
FROM (SELECT DISTINCT park_id, park_name FROM observations WHERE park_id IS NOT NULL) seen
LEFT JOIN parks p USING (park_id)
"""

SELECTOR_VALUES = f"""
WITH {CHART_READINGS_CTE}, offered AS (
    SELECT park_id, 'year' AS kind, year(local_date)::VARCHAR AS value FROM readings WHERE wait_time > 0
    UNION
    SELECT park_id, 'ride', name FROM charted WHERE wait_time > 0 AND name IS NOT NULL
)
SELECT *, row_number() OVER (PARTITION BY park_id, kind ORDER BY value)::INT AS position FROM offered
"""

HOURLY_PROFILE = f"""
WITH {CHART_READINGS_CTE}
SELECT park_id, name, local_hour, avg(wait_time) AS mean_wait, count(*) AS readings
FROM charted WHERE wait_time > 0 GROUP BY ALL
"""

PEAK_HOURS = f"""
SELECT park_id, name, local_hour, mean_wait,
       row_number() OVER (PARTITION BY park_id, name ORDER BY mean_wait DESC, local_hour)::INT AS hour_rank,
       hour_rank <= 3 AND count(*) OVER (PARTITION BY park_id, name) >= 3 AS is_peak
FROM ({HOURLY_PROFILE})
"""

DAY_HEATMAP = f"""
WITH {CHART_READINGS_CTE}, cells AS (
    SELECT park_id, local_date, bucket_minutes, name,
           printf('%02d:%02d', local_hour, minute(local_time) // bucket_minutes * bucket_minutes) AS bucket,
           round(avg(wait_time))::BIGINT AS wait
    FROM (SELECT *, unnest([15, 30, 60]) AS bucket_minutes FROM charted) GROUP BY ALL
)
SELECT *, wait IS NULL OR wait <= 0 AS stopped,
       CASE WHEN wait > 0 THEN (least(greatest(wait, 10), 90) - 10) / 80 END AS heat
FROM cells
"""

_HOUR_COLUMNS = ", ".join(
    f"nullif(greatest(round(avg(wait_time) FILTER (local_hour = {hour})), 0), 0)::BIGINT AS h{hour:02d}"
    for hour in range(8, 23)
)

HEATMAP_BY_RIDE = f"""
WITH {CHART_READINGS_CTE}
SELECT park_id, local_date, name,
       row_number() OVER (PARTITION BY park_id, local_date ORDER BY name NULLS FIRST)::INT AS position,
       {_HOUR_COLUMNS}
FROM charted GROUP BY park_id, local_date, name
"""

HEATMAP_BY_TIME = f"""
WITH {CHART_READINGS_CTE}, cells AS (
    SELECT park_id, local_date, name, printf('%02d:%02d', local_hour, minute(local_time) // 30 * 30) AS bucket,
           round(avg(wait_time))::BIGINT AS wait
    FROM charted WHERE name IS NOT NULL GROUP BY ALL
)
SELECT park_id, local_date, bucket, list(name ORDER BY name) AS names,
       list(CASE WHEN wait > 0 THEN wait END ORDER BY name) AS waits
FROM (SELECT DISTINCT park_id, local_date, bucket FROM cells)
JOIN (SELECT DISTINCT park_id, local_date, name FROM cells) USING (park_id, local_date)
LEFT JOIN cells USING (park_id, local_date, bucket, name)
GROUP BY ALL
"""

INTRADAY_CURVE = f"""
WITH {READINGS_CTE}
SELECT park_id, local_date, strftime(local_time, '%H:%M') AS local_minute, avg(wait_time) AS mean_wait
FROM readings GROUP BY ALL
"""

LATEST_DAY_READINGS = f"""
WITH {READINGS_CTE}
SELECT park_id, ride_id, ride_name, wait_time, is_open, timestamp_utc, local_time
FROM readings QUALIFY local_date = max(local_date) OVER (PARTITION BY park_id)
"""
