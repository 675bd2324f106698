"""DuckDB SQL reference queries for the `names` plans, except those that need Unicode functions DuckDB lacks."""

from waitlens.plans.sql_parts import READINGS_CTE, apply_alias, folded, to_upper_case

_STORED_NAMES_CTE = """stored_names AS (
    SELECT park_id, ride_name, count(*) AS readings FROM observations
    WHERE park_id IS NOT NULL AND ride_name IS NOT NULL GROUP BY ALL
)"""

APPLY_ALIAS_RULES = f"""
WITH {_STORED_NAMES_CTE}
SELECT park_id, ride_name, {apply_alias("ride_name")} AS by_exact, {apply_alias("ride_name", "folded")} AS by_folded,
       {apply_alias("ride_name", "contains")} AS by_contains, readings
FROM stored_names
"""

AUDIT_SUBSTRING_RULES = f"""
WITH rules AS (
    SELECT rule_no, pattern, canonical FROM ride_aliases WHERE match_kind = 'contains'
), matches AS (
    SELECT rule_no, ride_name, readings, rule_no = min(rule_no) OVER (PARTITION BY ride_name) AS won
    FROM (SELECT ride_name, count(*) AS readings FROM observations GROUP BY ALL)
    JOIN rules ON contains({to_upper_case("ride_name")}, pattern)
), usage AS (
    SELECT rule_no, pattern, canonical, count(ride_name) AS names_matched,
           coalesce(sum(readings), 0)::BIGINT AS readings_matched, count(*) FILTER (won) AS names_won,
           coalesce(sum(readings) FILTER (won), 0)::BIGINT AS readings_won,
           coalesce(sum(readings) FILTER (won AND ride_name != canonical), 0)::BIGINT AS readings_renamed
    FROM rules LEFT JOIN matches USING (rule_no) GROUP BY 1, 2, 3
), shadows AS (
    SELECT later.rule_no, min(earlier.rule_no) AS shadowed_by
    FROM rules later JOIN rules earlier ON earlier.rule_no < later.rule_no AND contains(later.pattern, earlier.pattern)
    GROUP BY 1
)
SELECT *, CASE WHEN names_won > 0 THEN 'used' WHEN pattern != {to_upper_case("pattern")} THEN 'not_upper_case'
               WHEN shadowed_by IS NOT NULL THEN 'shadowed' WHEN names_matched > 0 THEN 'outranked'
               ELSE 'unmatched' END AS verdict
FROM usage LEFT JOIN shadows USING (rule_no)
"""

FOLLOW_ALIAS_CHAINS = f"""
WITH RECURSIVE {_STORED_NAMES_CTE}, steps AS (
    SELECT pattern, arg_min(canonical, rule_no) AS next_name FROM ride_aliases WHERE match_kind = 'exact'
    GROUP BY pattern HAVING next_name != pattern
), walks AS (
    SELECT DISTINCT ride_name, ride_name AS reached, []::VARCHAR[] AS trail FROM stored_names
    UNION ALL
    SELECT ride_name, next_name, list_append(trail, reached) FROM walks JOIN steps ON pattern = reached
    WHERE NOT list_contains(trail, reached)
), ends AS (
    SELECT *, list_contains(trail, reached) AS loops FROM walks
    QUALIFY row_number() OVER (PARTITION BY ride_name ORDER BY len(trail) DESC) = 1
)
SELECT park_id, ride_name, if(loops, NULL, reached) AS final_name, if(loops, NULL, len(trail))::INT AS hops, loops,
       readings
FROM stored_names JOIN ends USING (ride_name)
"""

LEARN_RIDE_DICTIONARY = """
SELECT park_id, name, last(id ORDER BY file_path, line_no) FILTER (sighting = 1) AS id,
       count(DISTINCT id) AS id_count, count(*) AS row_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY park_id, name, id ORDER BY file_path, line_no) AS sighting
    FROM api_dump WHERE name IS NOT NULL AND id IS NOT NULL
)
GROUP BY park_id, name
"""

UNMATCHED_NAMES = f"""
SELECT 'legacy_export' AS source, park_id, ride AS name, count(*) AS row_count FROM legacy_export e
WHERE NOT EXISTS (SELECT 1 FROM rides r WHERE r.park_id = e.park_id AND {folded("r.ride_name")} = {folded("e.ride")})
GROUP BY ALL
UNION ALL
SELECT 'split_export', park_id, name, count(*) FROM (SELECT *, {apply_alias("ride_name")} AS name FROM split_export) e
WHERE NOT EXISTS (
    SELECT 1 FROM rides r WHERE r.park_id = e.park_id AND strip_accents(r.ride_name) = strip_accents(e.name)
)
GROUP BY ALL
"""

RIDE_NAME_HISTORY = f"""
WITH {READINGS_CTE}, days AS (
    SELECT park_id, ride_id, local_date, ride_name FROM readings
    WHERE ride_id IS NOT NULL AND ride_name IS NOT NULL GROUP BY park_id, ride_id, local_date, ride_name
    QUALIFY row_number() OVER (PARTITION BY park_id, ride_id, local_date ORDER BY count(*) DESC, ride_name) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY park_id, ride_id ORDER BY local_date)
            - row_number() OVER (PARTITION BY park_id, ride_id, ride_name ORDER BY local_date) AS run
    FROM days
), versions AS (
    SELECT park_id, ride_id, ride_name, min(local_date) AS valid_from, count(*) AS day_count
    FROM runs GROUP BY park_id, ride_id, ride_name, run
)
SELECT park_id, ride_id, (row_number() OVER history)::INT AS version, ride_name, valid_from,
       lead(valid_from) OVER history AS valid_to, day_count
FROM versions WINDOW history AS (PARTITION BY park_id, ride_id ORDER BY valid_from)
"""
