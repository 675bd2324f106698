"""DuckDB SQL reference queries for the `curation` plans."""

from waitlens.plans.sql_parts import (
    POLL_LINES_CTE,
    apply_alias,
    floor_timestamp,
    folded,
    parse_integer,
    listed,
    local,
    parse_date,
    parse_time,
    is_within_operating_hours,
)

READ_POLL_FILES = f"WITH {POLL_LINES_CTE} SELECT * FROM poll_lines"

ADAPT_LEGACY_EXPORT = f"""
SELECT e.file_path, e.line_no, e.park_id, r.ride_id AS id, r.ride_name AS name, true AS is_open, e.wait_time,
       e.date_time::DATE AS data_local, strftime(e.date_time, '%H:%M:%S') AS hora_local
FROM legacy_export e JOIN rides r ON r.park_id = e.park_id AND {folded("r.ride_name")} = {folded("e.ride")}
QUALIFY row_number() OVER (PARTITION BY e.file_path, e.line_no ORDER BY r.ride_id DESC) = 1
"""

ADAPT_API_DUMP = f"""
SELECT file_path, line_no, park_id, id, {apply_alias("d.name")} AS name, wait_time,
       if(last_updated_api IS NULL, d.data_local, {local("last_updated_api")}::DATE) AS data_local,
       if(last_updated_api IS NULL, ({parse_time("d.hora_local")})::VARCHAR,
          strftime({local("last_updated_api")}, '%H:%M:%S')) AS hora_local
FROM api_dump d LEFT JOIN parks p USING (park_id)
"""

_RENAMED_EXPORT = (
    f"renamed AS (SELECT *, {apply_alias('ride_name')} AS name FROM split_export)"
)
_RESOLVED_EXPORT = f"""
SELECT file_path, line_no, park_id, id, name, coalesce(wait_time >= 0, false) AS is_open, wait_time,
       local_date AS data_local, ({parse_time("local_time", require_seconds=True)})::VARCHAR AS hora_local
FROM resolved WHERE id IS NOT NULL
"""

ADAPT_SPLIT_EXPORT = f"""
WITH {_RENAMED_EXPORT}, resolved AS (
    SELECT *, coalesce(
        (SELECT max(ride_id) FROM rides r WHERE r.park_id = e.park_id AND r.ride_name = e.name),
        (SELECT max(ride_id) FROM rides r
         WHERE r.park_id = e.park_id AND strip_accents(r.ride_name) = strip_accents(e.name))
    ) AS id
    FROM renamed e
)
{_RESOLVED_EXPORT}
"""

RECOVER_WITH_LEARNED_IDS = f"""
WITH {_RENAMED_EXPORT}, sightings AS (
    SELECT *, row_number() OVER (ORDER BY file_path, line_no) AS seen
    FROM api_dump WHERE name IS NOT NULL AND id IS NOT NULL
), dictionary AS (
    SELECT park_id, name, arg_max(id, first_seen) AS id, min(first_seen) AS name_seen
    FROM (SELECT park_id, name, id, min(seen) AS first_seen FROM sightings GROUP BY ALL) GROUP BY park_id, name
), resolved AS (
    SELECT *, coalesce(
        (SELECT d.id FROM dictionary d WHERE d.park_id = e.park_id AND d.name = e.name),
        (SELECT arg_max(d.id, d.name_seen) FROM dictionary d
         WHERE d.park_id = e.park_id AND strip_accents(d.name) = strip_accents(e.name))
    ) AS id
    FROM renamed e
)
{_RESOLVED_EXPORT}
"""

DEDUPE_PER_MINUTE = f"""
SELECT park_id, id, minute_utc, file_path, line_no, name, is_open, wait_time, last_updated_api,
       count(*) OVER (PARTITION BY park_id, id, minute_utc) - 1 AS removed
FROM (SELECT *, {floor_timestamp("last_updated_api", 60)} AS minute_utc FROM raw_polls)
WHERE id IS NOT NULL AND last_updated_api IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY park_id, id, minute_utc ORDER BY file_path, line_no) = 1
"""

_LISTED_POLLS = f"""{POLL_LINES_CTE}, listed_polls AS (
    SELECT l.*, r.park_id, p.slug, p.old_slug, {local("l.last_updated_api")} AS local_time
    FROM poll_lines l JOIN rides r ON r.ride_id = l.id LEFT JOIN parks p ON p.park_id = r.park_id
)"""

CLEAN_MONTHLY = f"""
WITH {_LISTED_POLLS}
SELECT park_id, id, name, if(wait_time = 0, false, is_open) AS is_open, wait_time, local_time::DATE AS data_local,
       strftime(local_time, '%H:%M:%S') AS hora_local
FROM listed_polls l WHERE wait_time BETWEEN 0 AND 300 AND {is_within_operating_hours("l.park_id", "l.local_time")}
"""

_MERGED_COLUMNS = "file_path, line_no, park_id, id, name, wait_time"

UNIFY_SOURCES = f"""
WITH {_LISTED_POLLS}, merged AS (
    SELECT 1 AS source, {_MERGED_COLUMNS}, date_trunc('second', local_time) AS local_time FROM listed_polls
    WHERE contains(split_part(file_path, '/', -1), slug) OR contains(split_part(file_path, '/', -1), old_slug)
    UNION ALL SELECT 2, {_MERGED_COLUMNS}, data_local + hora_local::TIME FROM ({ADAPT_LEGACY_EXPORT})
    UNION ALL SELECT 3, {_MERGED_COLUMNS}, data_local + hora_local::TIME FROM ({ADAPT_API_DUMP})
    UNION ALL SELECT 4, {_MERGED_COLUMNS}, data_local + hora_local::TIME FROM ({ADAPT_SPLIT_EXPORT})
), firsts AS (
    SELECT * FROM merged WHERE id IS NOT NULL AND local_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY park_id, id, date_trunc('minute', local_time) ORDER BY source, file_path, line_no
    ) = 1
)
SELECT park_id, id, {apply_alias("f.name", "folded")} AS name, wait_time > 0 AS is_open, wait_time,
       local_time::DATE AS data_local, strftime(local_time, '%H:%M:%S') AS hora_local
FROM firsts f WHERE wait_time BETWEEN 0 AND 300 AND {is_within_operating_hours("f.park_id", "f.local_time")}
"""

REPLACE_MONTHS = f"""
WITH candidates AS (
    SELECT false AS fresh, park_id, {parse_date("data_local")} AS local_date, wait_time FROM curated_waits
    UNION ALL
    SELECT true, park_id, {local("last_updated_api")}::DATE, wait_time
    FROM raw_polls b LEFT JOIN parks p USING (park_id)
    WHERE wait_time BETWEEN 0 AND 300 AND {listed("b.park_id", "b.id")}
), versions AS (
    SELECT park_id, year(local_date)::INT AS year, month(local_date)::INT AS month, fresh, count(*) AS row_count,
           count(DISTINCT local_date) AS day_count, coalesce(sum(wait_time), 0)::BIGINT AS wait_sum
    FROM candidates WHERE local_date IS NOT NULL GROUP BY ALL
)
SELECT park_id, year, month,
       CASE WHEN count(*) OVER same_month = 2 THEN 'replaced' WHEN fresh THEN 'added' ELSE 'kept' END AS action,
       row_count, day_count, wait_sum
FROM versions WINDOW same_month AS (PARTITION BY park_id, year, month) QUALIFY fresh = max(fresh) OVER same_month
"""

CONSOLIDATE_YEARS = rf"""
SELECT park_id, split_part(file_path, '/', -2)::INT AS year, nullif(id, '') AS id, nullif(name, '') AS name, is_open,
       wait_time, {parse_date("data_local")} AS data_local, nullif(hora_local, '') AS hora_local
FROM curated_waits WHERE regexp_matches(file_path, '/202[3-6]/(0[1-9]|1[0-2])\.csv$')
"""

VALIDATE_CURATED_ROWS = f"""
SELECT file_path, line_no, park_id, coalesce(typed_id, 0) AS ride_id, typed_date + typed_time AS local_time,
       [problem FOR problem IN [
           if(typed_id IS NULL, 'bad_id', NULL), if(typed_date IS NULL, 'bad_date', NULL),
           if(typed_time IS NULL, 'bad_time', NULL), if(wait_time BETWEEN 0 AND 300, NULL, 'bad_wait')
       ] IF problem IS NOT NULL] AS problems
FROM (
    SELECT *, {parse_integer("id")} AS typed_id, {parse_date("data_local")} AS typed_date,
           {parse_time("hora_local")} AS typed_time
    FROM curated_waits
)
"""
