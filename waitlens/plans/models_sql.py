"""DuckDB SQL reference queries for the `models` plan outputs that do not depend on a trained model."""

from waitlens.plans.sql_parts import READINGS_CTE

_VALID_WAITS_CTE = f"{READINGS_CTE}, queues AS (SELECT * FROM readings WHERE wait_time BETWEEN 1 AND 300)"

_HOURLY_WAITS_CTE = f"""{_VALID_WAITS_CTE}, cells AS (
    SELECT park_id, ride_id, local_date, local_hour, avg(wait_time) AS actual_wait FROM queues
    WHERE ride_id IS NOT NULL AND local_hour BETWEEN 8 AND 22 GROUP BY ALL
)"""

_FIT_ITERATION_CTES = ", ".join(f"""levels_{iteration} AS (
        SELECT park_id, local_date, count(*) AS ride_count, avg(cell - effect) AS level
        FROM cells JOIN effects_{iteration - 1} USING (park_id, ride_id) GROUP BY ALL
    ), effects_{iteration} AS (
        SELECT park_id, ride_id, avg(cell - level) AS effect
        FROM cells JOIN levels_{iteration} USING (park_id, local_date) GROUP BY ALL
    )""" for iteration in range(1, 11))

ADJUSTED_CROWD_INDEX = f"""
WITH {_VALID_WAITS_CTE}, cells AS MATERIALIZED (
    SELECT park_id, ride_id, local_date, ln(avg(wait_time)) AS cell FROM queues WHERE ride_id IS NOT NULL GROUP BY ALL
), effects_0 AS (SELECT DISTINCT park_id, ride_id, 0 AS effect FROM cells), {_FIT_ITERATION_CTES}
SELECT park_id, local_date, ride_count, exp(level) AS adjusted_wait FROM levels_10
"""

HELD_OUT_HOURS = f"""
WITH {_HOURLY_WAITS_CTE}, training AS (SELECT * FROM cells WHERE local_date < '2026-04-01')
SELECT *, coalesce(
    (SELECT avg(t.actual_wait) FROM training t WHERE t.park_id = c.park_id AND t.ride_id = c.ride_id),
    (SELECT avg(t.actual_wait) FROM training t)
) AS baseline_wait
FROM cells c WHERE local_date >= '2026-04-01' AND EXISTS (SELECT 1 FROM training)
"""

HELD_OUT_NEXT_HOURS = f"""
WITH {_HOURLY_WAITS_CTE}
SELECT now.*, past.actual_wait AS previous_wait
FROM cells now JOIN cells past USING (park_id, ride_id, local_date)
WHERE past.local_hour = now.local_hour - 1 AND local_date >= '2026-04-01'
"""

HELD_OUT_DAYS = f"""
WITH {_VALID_WAITS_CTE}, days AS (SELECT park_id, local_date, avg(wait_time) AS actual_wait FROM queues GROUP BY ALL),
training AS (SELECT * FROM days WHERE local_date < '2026-04-01')
SELECT *, coalesce(
    (SELECT avg(t.actual_wait) FROM training t WHERE t.park_id = d.park_id),
    (SELECT avg(t.actual_wait) FROM training t)
) AS baseline_wait
FROM days d WHERE local_date >= '2026-04-01' AND EXISTS (SELECT 1 FROM training)
"""

RIDE_PROFILES = f"""
WITH {_VALID_WAITS_CTE}, parts AS (
    SELECT park_id, ride_id, avg(wait_time) FILTER (local_hour BETWEEN 8 AND 12) AS early,
           avg(wait_time) FILTER (local_hour BETWEEN 13 AND 16) AS midday,
           avg(wait_time) FILTER (local_hour BETWEEN 17 AND 22) AS late, (early + midday + late) / 3 AS usual
    FROM queues WHERE ride_id IS NOT NULL GROUP BY park_id, ride_id
)
SELECT park_id, ride_id, early / usual AS morning, midday / usual AS afternoon, late / usual AS evening
FROM parts WHERE usual IS NOT NULL
"""
