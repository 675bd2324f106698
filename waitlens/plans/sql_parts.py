"""DuckDB expressions and CTEs shared by the plans' SQL queries.

The queries expect each input table to be registered as a view with the same name.
"""

_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"


def parse_integer(text: str) -> str:
    """Build SQL that parses `text` as an integer, allowing a trailing `.0`."""
    return rf"TRY_CAST(regexp_extract({text}, '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT)"


def parse_date(text: str) -> str:
    """Build SQL that parses a curated `data_local` string as a date."""
    pattern = "([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( 00:00:00)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST(left({text}, 10) AS DATE) END"


def parse_time(text: str, require_seconds: bool = False) -> str:
    """Build SQL that parses an `HH:mm:ss` time, also accepting `HH:mm` unless `require_seconds` is set."""
    pattern = f"{_HOUR_MINUTE_PATTERN}(:[0-5][0-9]){'' if require_seconds else '?'}"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS TIME) END"


def parse_utc_timestamp(text: str) -> str:
    """Build SQL that parses an ISO 8601 string from a poll file as a UTC timestamp."""
    pattern = rf"^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](\.[0-9]+)?)(Z|\+00:00)?$"
    return f"timezone('UTC', TRY_CAST(left(regexp_extract({text}, '{pattern}', 1), 26) AS TIMESTAMP))"


def floor_timestamp(timestamp: str, seconds: int) -> str:
    """Build SQL that rounds a timestamp down to a multiple of `seconds`."""
    return f"to_timestamp(epoch_us({timestamp}) // {seconds}000000 * {seconds})"


def local(timestamp: str) -> str:
    """Build SQL that converts a timestamp to the time zone of the left-joined park `p`, defaulting to UTC."""
    return f"timezone(coalesce(p.timezone, 'UTC'), {timestamp})"


def local_to_utc(local_time: str, zone: str) -> str:
    """Build SQL that converts a local time to UTC.

    Ambiguous and nonexistent times use the offset in effect before the DST transition.
    """
    utc_prior_offset = f"to_timestamp(epoch(timezone({zone}, {local_time} - INTERVAL 5 HOUR)) + 5 * 3600)"
    utc_default = f"timezone({zone}, {local_time})"
    return f"""CASE
        WHEN timezone({zone}, {utc_prior_offset}) != {local_time} AND timezone({zone}, {utc_default}) = {local_time}
        THEN {utc_default} ELSE {utc_prior_offset} END"""


def to_upper_case(text: str) -> str:
    """Build SQL that uppercases `text`, emulating full Unicode case mapping for ride names.

    DuckDB maps characters one to one, so the sharp s and fi ligature found in ride names are expanded first.
    """
    return f"upper(replace(replace({text}, 'ß', 'ss'), 'ﬁ', 'fi'))"


def folded(text: str) -> str:
    """Build SQL that normalizes a name into its match key.

    DuckDB lacks NFKD normalization, so the compatibility characters found in ride names are replaced explicitly.
    """
    unaccented = f"strip_accents(replace(replace({text}, '™', 'TM'), chr(160), ' '))"
    return f"trim({to_upper_case(unaccented)}, ' ' || chr(9) || chr(10) || chr(13))"


def apply_alias(name: str, match_kind: str = "exact") -> str:
    """Build SQL that applies the first matching alias rule of `match_kind`, keeping the name if none matches."""
    match_condition = {
        "exact": f"rule.pattern = {name}",
        "folded": f"rule.pattern = {folded(name)}",
        "contains": f"contains({to_upper_case(name)}, rule.pattern)",
    }[match_kind]
    matching_rules = f"FROM ride_aliases rule WHERE rule.match_kind = '{match_kind}' AND {match_condition}"
    return f"coalesce((SELECT arg_min(rule.canonical, rule.rule_no) {matching_rules}), {name})"


def is_within_operating_hours(park_id: str, local_time: str) -> str:
    """Build a predicate that checks whether any calendar entry marks the park as open at `local_time`."""
    return f"""EXISTS (
        SELECT 1 FROM park_calendar entry
        WHERE entry.park_id = {park_id} AND entry.cal_date = ({local_time})::DATE AND entry.park_open
          AND ({local_time})::TIME >= {parse_time("entry.park_opening_time", require_seconds=True)}
          AND ({local_time})::TIME <= {parse_time("entry.park_closing_time", require_seconds=True)})"""


def listed(park_id: str, ride_id: str) -> str:
    """Build a predicate that checks whether a ride is in its park's ride list."""
    return f"EXISTS (SELECT 1 FROM rides listing WHERE listing.park_id = {park_id} AND listing.ride_id = {ride_id})"


def allowed(park_id: str, ride_id: str) -> str:
    """Build a predicate that checks whether a ride is listed or its park has no ride list."""
    return (
        f"({listed(park_id, ride_id)} OR {park_id} NOT IN (SELECT park_id FROM rides))"
    )


def stored(park_id: str, ride_id: str, second_utc: str) -> str:
    """Build a predicate that checks whether the reading key (park, ride, UTC second) exists in `observations`."""
    return f"""EXISTS (
        SELECT 1 FROM observations known
        WHERE known.park_id = {park_id} AND known.ride_id = {ride_id} AND {floor_timestamp("known.timestamp_utc", 1)} = {second_utc})"""


READINGS_CTE = f"""readings AS (
    SELECT o.*, coalesce(p.timezone, 'UTC') AS zone, {local("o.timestamp_utc")} AS local_time,
           local_time::DATE AS local_date, hour(local_time)::INT AS local_hour
    FROM observations o LEFT JOIN parks p USING (park_id)
    WHERE o.park_id IS NOT NULL AND o.timestamp_utc IS NOT NULL
)"""

CHART_READINGS_CTE = f"""{READINGS_CTE}, charted AS (
    SELECT *, {apply_alias("ride_name")} AS name FROM readings WHERE local_hour BETWEEN 8 AND 22
)"""

DAILY_WAITS_CTE = f"""{READINGS_CTE}, daily AS (
    SELECT park_id, local_date, round(avg(wait_time))::BIGINT AS wait, count(*) AS readings
    FROM readings WHERE wait_time > 0 GROUP BY ALL
)"""

FILE_LINES_CTE = """file_lines AS (
    WITH texts AS (
        SELECT file_path, regexp_split_to_array(regexp_replace(content, '^' || chr(65279), ''), '\\r?\\n') AS lines,
               if(contains(lines[1], ';'), ';', ',') AS delimiter
        FROM poll_files WHERE file_path LIKE '%.csv' AND content IS NOT NULL
    ), numbered AS (
        SELECT file_path, delimiter, unnest(lines) AS line, unnest(range(1, len(lines) + 1)) AS line_no FROM texts
    ), split AS (
        SELECT *, if(delimiter = ';', regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
                                      regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)) AS raw,
               [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) FOR field IN raw] AS fields
        FROM numbered
    )
    SELECT body.file_path, body.delimiter, body.line_no, body.fields, head.fields AS header
    FROM split body JOIN split head ON head.file_path = body.file_path AND head.line_no = 1
    WHERE body.line_no > 1 AND body.line != ''
)"""


def _extract_field(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


POLL_LINES_CTE = f"""{FILE_LINES_CTE}, poll_lines AS (
    SELECT file_path, line_no, {parse_integer(_extract_field("id"))} AS id, {_extract_field("name")} AS name,
           CASE lower({_extract_field("is_open")}) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_open,
           {parse_integer(_extract_field("wait_time"))} AS wait_time,
           {parse_utc_timestamp(_extract_field("last_updated_api"))} AS last_updated_api,
           {parse_utc_timestamp(_extract_field("collected_at"))} AS collected_at, {_extract_field("land")} AS land
    FROM file_lines WHERE list_contains(header, 'id') AND len(fields) <= len(header)
)"""

FILE_NAMES_CTE = r"""file_names AS (
    SELECT file_path, split_part(file_path, '/', -1) AS spelt, lower(spelt) AS file_name,
           TRY_CAST(regexp_extract(file_name, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1) AS DATE) AS file_date
    FROM poll_files
)"""

_FEED_RIDES_JSON_SCHEMA = (
    '[{"id": "BIGINT", "name": "VARCHAR", "is_open": "BOOLEAN", "wait_time": "BIGINT"}]'
)
_FEED_JSON_SCHEMA = f'{{"lands": [{{"name": "VARCHAR", "rides": {_FEED_RIDES_JSON_SCHEMA}}}], "rides": {_FEED_RIDES_JSON_SCHEMA}}}'

FEED_ENTRIES_CTE = f"""entries AS (
    WITH feeds AS (
        SELECT *, list_append(coalesce(feed.lands, []), {{'name': NULL::VARCHAR, 'rides': feed.rides}}) AS areas
        FROM (SELECT *, from_json(if(json_valid(payload), payload, NULL), '{_FEED_JSON_SCHEMA}') AS feed FROM live_snapshots)
    ), areas AS (
        SELECT snapshot_id, park_id, collected_at, unnest(areas) AS area, unnest(range(len(areas))) AS area_no
        FROM feeds
    ), listed AS (
        SELECT *, unnest(area.rides) AS ride, unnest(range(len(area.rides))) AS ride_no FROM areas
    )
    SELECT snapshot_id, row_number() OVER (PARTITION BY snapshot_id ORDER BY area_no, ride_no)::INT AS position,
           park_id, collected_at, area.name AS land, ride.id AS ride_id, ride.name AS ride_name,
           ride.is_open AS is_open, ride.wait_time AS wait_time
    FROM listed
)"""

CURRENT_RIDES_CTE = f"""{FEED_ENTRIES_CTE}, newest AS (
    SELECT * FROM live_snapshots
    QUALIFY row_number() OVER (PARTITION BY park_id ORDER BY collected_at DESC, snapshot_id DESC) = 1
), current_rides AS (
    SELECT *, coalesce(is_open AND wait_time > 0, false) AS really_open FROM entries e
    WHERE snapshot_id IN (SELECT snapshot_id FROM newest) AND {allowed("e.park_id", "e.ride_id")}
)"""
