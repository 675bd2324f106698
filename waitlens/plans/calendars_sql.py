"""DuckDB SQL reference queries for the `calendars` plans."""

from waitlens.plans.sql_parts import (
    DAILY_WAITS_CTE,
    READINGS_CTE,
    allowed,
    listed,
    parse_date,
)

# Month and weekday display names. Weeks start on Monday.
_MONTHS = """['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
              'Outubro', 'Novembro', 'Dezembro']"""
_WEEKDAYS = "['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo']"

_CROWD_LEVEL = """CASE WHEN wait < 25 THEN 'Vazio' WHEN wait < 35 THEN 'Tranquilo' WHEN wait < 45 THEN 'Médio'
                 WHEN wait < 55 THEN 'Movimentado' ELSE 'Lotado' END"""
_WEEK_ROW = (
    "((day(local_date) + isodow(date_trunc('month', local_date)) - 2) // 7)::INT"
)
_WAIT_PER_WEEKDAY = ", ".join(
    f"max(wait) FILTER (isodow(local_date) = {weekday}) AS {column_name}"
    for weekday, column_name in enumerate(
        ("mon", "tue", "wed", "thu", "fri", "sat", "sun"), start=1
    )
)
_DATE_PER_WEEKDAY = ", ".join(
    f"max(local_date) FILTER (isodow(local_date) = {weekday})"
    for weekday in range(1, 8)
)

_CURATED_DAILY = f"""curated_daily AS (
    SELECT park_id, local_date, year(local_date)::INT AS year, strftime(local_date, '%W')::INT AS week,
           round_even(avg(wait_time), 0)::BIGINT AS wait
    FROM (SELECT *, {parse_date("data_local")} AS local_date FROM curated_waits)
    WHERE wait_time > 0 AND local_date IS NOT NULL GROUP BY park_id, local_date
)"""

DAILY_AVERAGE = f"""
WITH {DAILY_WAITS_CTE}
SELECT *, year(local_date)::INT AS year, month(local_date)::INT AS month, day(local_date)::INT AS day,
       dayname(local_date) AS day_of_week,
       if(month(local_date) = 1 AND week(local_date) > 50, 0, week(local_date))::INT AS week_of_year
FROM daily
"""

OPEN_DAY_AVERAGE = f"""
WITH {READINGS_CTE}
SELECT park_id, local_date, round(avg(wait_time))::BIGINT AS wait, count(*) AS readings
FROM readings r
WHERE wait_time > 0 AND {listed("r.park_id", "r.ride_id")}
  AND EXISTS (SELECT 1 FROM park_calendar c WHERE c.park_id = r.park_id AND cal_date = local_date AND park_open)
GROUP BY ALL
"""

MONTH_GRID = f"""
WITH {DAILY_WAITS_CTE}, placed AS (
    SELECT *, year(local_date)::INT AS year, month(local_date)::INT AS month, {_WEEK_ROW} AS week_row FROM daily
), page_rows AS (
    SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS week_row FROM (SELECT DISTINCT park_id, year, month FROM placed)
)
SELECT park_id, year, month, week_row, {_MONTHS}[month] AS month_name, {_WAIT_PER_WEEKDAY},
       [day(cell)::INT FOR cell IN [{_DATE_PER_WEEKDAY}]] AS days
FROM page_rows LEFT JOIN placed USING (park_id, year, month, week_row) GROUP BY park_id, year, month, week_row
"""

CALENDAR_CELLS = f"""
WITH {DAILY_WAITS_CTE}
SELECT park_id, local_date, {_MONTHS}[month(local_date)] AS month_name, {_WEEK_ROW} AS week_row,
       {_WEEKDAYS}[isodow(local_date)] AS weekday_name,
       strftime(local_date, '%d') || chr(10) || wait || 'm' AS label, {_CROWD_LEVEL} AS level
FROM daily
"""

CROWD_LEVELS = f"""
WITH {DAILY_WAITS_CTE}, shown AS (
    SELECT park_id, if(bool_or(year(local_date) = 2025), 2025, max(year(local_date))) AS year FROM daily GROUP BY ALL
)
SELECT park_id, local_date, wait, (least(greatest(wait, 20), 60) - 20) / 40 AS scale_position,
       {_CROWD_LEVEL} AS level, shown.year != 2025 AS fell_back
FROM daily JOIN shown USING (park_id) WHERE year(local_date) = shown.year
"""

QUARTILE_CALENDAR = f"""
WITH {READINGS_CTE}, daily AS (
    SELECT park_id, local_date, round(avg(wait_time))::BIGINT AS wait
    FROM readings r WHERE wait_time > 0 AND {allowed("r.park_id", "r.ride_id")} GROUP BY ALL
), quartiles AS (
    SELECT park_id, quantile_cont(wait, 0.25) AS q1, quantile_cont(wait, 0.5) AS q2, quantile_cont(wait, 0.75) AS q3
    FROM daily GROUP BY ALL
)
SELECT *, 1 + (wait > q1)::INT + (wait > q2)::INT + (wait > q3)::INT AS band FROM daily JOIN quartiles USING (park_id)
"""

WEEKDAY_SEASONALITY = f"""
WITH {DAILY_WAITS_CTE}, cells AS (
    SELECT park_id, month(local_date)::INT AS month, isodow(local_date)::INT AS weekday, count(*) AS day_count,
           avg(wait) AS mean_wait
    FROM daily GROUP BY ALL
)
SELECT *, mean_wait / (SELECT avg(wait) FROM daily WHERE daily.park_id = cells.park_id) AS relative_wait,
       row_number() OVER (PARTITION BY park_id ORDER BY mean_wait, month, weekday)::INT AS quiet_rank
FROM cells
"""

CROWD_TREND = f"""
WITH {DAILY_WAITS_CTE}
SELECT today.park_id, today.local_date, today.wait,
       avg(past.wait) FILTER (today.local_date - past.local_date < 7) AS mean_7d,
       avg(past.wait) FILTER (today.local_date - past.local_date < 28) AS mean_28d,
       count(*) FILTER (today.local_date - past.local_date < 28) AS days_28d,
       max(past.wait) FILTER (today.local_date - past.local_date = 364) AS last_year_wait,
       today.wait / last_year_wait AS year_ratio
FROM daily today
JOIN daily past ON past.park_id = today.park_id AND today.local_date - past.local_date BETWEEN 0 AND 364
GROUP BY today.park_id, today.local_date, today.wait
"""

DAY_VS_TYPICAL = f"""
WITH {READINGS_CTE}, hours AS (
    SELECT park_id, local_date, local_hour, sum(wait_time) AS total, count(*) AS size
    FROM readings WHERE wait_time > 0 AND local_hour BETWEEN 8 AND 22 GROUP BY ALL
)
SELECT now.park_id, now.local_date, now.local_hour, now.total / now.size AS mean_wait,
       sum(past.total) / sum(past.size) AS typical_wait,
       CASE sign(now.total * sum(past.size) - sum(past.total) * now.size)
           WHEN 1 THEN 'Alta' WHEN -1 THEN 'Baixa' END AS trend
FROM hours now
LEFT JOIN hours past
    ON past.park_id = now.park_id AND past.local_hour = now.local_hour AND past.local_date < now.local_date
GROUP BY now.park_id, now.local_date, now.local_hour, now.total, now.size
"""

PERCENTILE_CROWD_CALENDAR = f"""
WITH {_CURATED_DAILY}, percentiles AS (
    SELECT park_id, round(quantile_cont(wait, 0.05), 6) AS p5, round(quantile_cont(wait, 0.9), 6) AS p90,
           round(quantile_cont(wait, 0.95), 6) AS p95
    FROM curated_daily GROUP BY ALL
)
SELECT park_id, local_date, week, isodow(local_date)::INT AS weekday, wait, p5, p90, p95,
       CASE WHEN wait <= p95 AND p5 < p95 THEN (greatest(wait, p5) - p5) / (p95 - p5) END AS score,
       wait > p95 AS extreme, wait > p90 OR wait < 17 AS highlight
FROM curated_daily JOIN percentiles USING (park_id)
"""

YEAR_GRID = f"""
WITH {_CURATED_DAILY}
SELECT park_id, year, week, {_WAIT_PER_WEEKDAY},
       [coalesce(day(cell) || '/' || month(cell), '') FOR cell IN [{_DATE_PER_WEEKDAY}]] AS labels
FROM curated_daily GROUP BY park_id, year, week
"""

WEEK_MONTH_LABELS = f"""
WITH {_CURATED_DAILY}, weeks AS (
    SELECT park_id, year, week, sum(days)::INT AS data_days, first(month ORDER BY days DESC, month) AS month
    FROM (SELECT park_id, year, week, month(local_date)::INT AS month, count(*) AS days FROM curated_daily GROUP BY ALL)
    GROUP BY park_id, year, week
)
SELECT *, CASE WHEN week = max(week) OVER (PARTITION BY park_id, year, month) THEN upper({_MONTHS}[month]) END AS label
FROM weeks
"""
