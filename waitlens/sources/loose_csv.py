"""Read CSV files with varying delimiters, line endings and column order into one typed DataFrame.

Spark's CSV reader applies one dialect to all files and binds columns by position, so it would silently
misread these files. Here the dialect and column mapping come from each file's own header:

- a leading byte-order mark is ignored and lines end in LF or CRLF;
- the delimiter is `;` if the header contains one, otherwise `,`;
- double-quoted fields may contain delimiters, a doubled quote is literal, and no field spans lines;
- empty lines and lines with more fields than the header are dropped, and short lines are padded;
- a value that is missing, empty or invalid for its declared type is null. Values are not trimmed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    count,
    expr,
    isnull,
    size,
    when,
)
from pyspark.sql.types import StructType

from waitlens.functions.parsing import parse_as
from waitlens.operators.frames import compute_once
from waitlens.reports import Report, ObservedMetrics, report
from waitlens.scratch import materialize
from waitlens.sources.text_files import list_files, scan_text_lines

# Reasons a file can't be loaded, in the order they are checked.
SKIP_REASONS = ("not_csv", "unreadable", "empty", "no_id")

_LINES = r"split(content, '\r?\n')"
_HEADER_LINE = (
    r"regexp_replace(substring_index(content, '\n', 1), r'\A\x{FEFF}|\r\z', '')"
)
_HAS_DATA = r"content RLIKE r'\n(?!\r?\n|\z)'"

# Match a comma and the next field: group 1 is the content of a quoted field, and group 2 is an unquoted field.
# Possessive quantifiers prevent a stack overflow in the regex engine on long fields.
_QUOTED_FIELD = r'"([^"]*+(?:""[^"]*+)*+)"(?=,|\z)'
_COMMA_AND_FIELD = rf",(?:{_QUOTED_FIELD}|([^,]*))"


def _split_fields_sql(line: str) -> str:
    """Return a SQL expression that splits `line` on the `delimiter` column and unquotes the fields.

    Most lines have no quotes and are split directly. The rest are first rewritten with a line feed before
    each value, which is a safe separator because no field can contain one.
    """
    pattern = f"replace(r'{_COMMA_AND_FIELD}', ',', delimiter)"
    rewritten = rf"regexp_replace(concat(delimiter, {line}), {pattern}, '\n$1$2')"
    unescaped = f"""replace(substring({rewritten}, 2), '""', '"')"""
    return rf"""if(contains({line}, '"'), split({unescaped}, '\n'), split({line}, delimiter))"""


def _with_header(files: DataFrame, header_sql: str) -> DataFrame:
    """Add `delimiter` and the `header` array, given a SQL expression for the file's first line."""
    delimiter = "if(contains(header_line, ';'), ';', ',') AS delimiter"
    dialects_df = files.selectExpr("*", f"{header_sql} AS header_line").selectExpr(
        "*", delimiter
    )
    return compute_once(
        dialects_df, header=expr(_split_fields_sql("header_line"))
    ).drop("header_line")


def _with_column_positions(files: DataFrame, schema: StructType) -> DataFrame:
    """Replace `header` with its `width` and the `positions` of the schema's columns (-1 if missing)."""
    positions = array(
        *[array_position("header", name) - 1 for name in schema.names]
    ).cast("array<int>")
    return files.withColumns({"positions": positions, "width": size("header")}).drop(
        "header"
    )


def _parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse data lines into the columns of `schema`, dropping `line`, `delimiter`, `positions` and `width`."""
    data_lines_df = lines.filter("line_no > 1 AND line != ''")
    fields_df = compute_once(
        data_lines_df, fields=expr(_split_fields_sql("line"))
    ).filter("size(fields) <= width")
    raw_columns = [f"text_{index}" for index in range(len(schema))]
    raw_df = fields_df.selectExpr(
        "* EXCEPT (line, fields, delimiter, positions, width)",
        *[
            f"nullif(get(fields, positions[{index}]), '') AS {raw_column}"
            for index, raw_column in enumerate(raw_columns)
        ],
    )
    parsed_columns = {
        field.name: parse_as(raw_column, field.dataType)
        for raw_column, field in zip(raw_columns, schema)
    }
    return compute_once(raw_df, **parsed_columns).drop(*raw_columns)


def describe_files(files: DataFrame, key: str = "id") -> DataFrame:
    """Add each file's `delimiter`, its `header` as an array, and its `status`.

    The status is `ok`, or one of `SKIP_REASONS`; `no_id` means that no column is named exactly `key`.
    """
    status = (
        when(expr("NOT endswith(file_path, '.csv')"), "not_csv")
        .when(isnull("content"), "unreadable")
        .when(expr(f"NOT {_HAS_DATA}"), "empty")
        .when(array_contains("header", key), "ok")
        .otherwise("no_id")
    )
    return _with_header(files, _HEADER_LINE).withColumn("status", status)


def parse_described_files(described_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the files that `describe_files` marked as `ok`; see `parse_files`."""
    valid_df = _with_column_positions(described_df.filter("status = 'ok'"), schema)
    lines = valid_df.selectExpr(
        "* EXCEPT (content, status)", f"posexplode({_LINES}) AS (line_no, line)"
    )
    return _parse_lines(
        lines.withColumn("line_no", expr("bigint(line_no + 1)")), schema
    )


def parse_files(files: DataFrame, schema: StructType, key: str = "id") -> DataFrame:
    """Parse the `content` column of a DataFrame of small files, without a shuffle.

    Return one row per data line with the file's other columns, a 1-based `line_no`, and the columns of `schema`.
    Every schema column is parsed, so pass only the ones you need. Files that can't be loaded produce no rows;
    `skipped_files` lists them.
    """
    return parse_described_files(describe_files(files, key), schema)


@dataclass(frozen=True)
class CsvScanResult:
    """The parsed `rows` of a directory of CSV files, and metadata for all its `files`.

    `files` has each file's `file_path`, `status`, and counts of `data_lines` and `bad_lines` (invalid UTF-8). The
    status is `ok`, `unreadable`, `empty`, `no_id`, or `unknown_park` for a valid file whose rows match no park.
    """

    rows: DataFrame
    files: DataFrame

    def account(self) -> DataFrame:
        """Return each file's `status` and counts of parsed `rows`, `bad_lines` and `long_lines` (too many fields)."""
        row_counts_df = self.rows.groupBy("file_path").agg(count("*").alias("rows"))
        file_stats_df = self.files.join(row_counts_df, "file_path", "left").fillna(
            {"rows": 0}
        )
        long_lines = (
            "if(status IN ('ok', 'unknown_park'), data_lines - rows, 0) AS long_lines"
        )
        return file_stats_df.selectExpr(
            "file_path", "status", "rows", "bad_lines", long_lines
        )


def _summarise_splits(lines: DataFrame) -> DataFrame:
    """Return each file split's counts, the file's `first_line`, and the offset from `serial` to line number."""
    window_sql = "(PARTITION BY file_path ORDER BY split_start)"
    splits_df = lines.groupBy("file_path", "split_start").agg(
        count("*").alias("size"),
        F.sum("line_bytes").alias("bytes"),
        expr("min_by(line, serial) FILTER (WHERE split_start = 0) AS first_line"),
        expr("count_if(line != '') AS text_lines"),
        expr("count_if(line IS NULL) AS bad_lines"),
    )
    return splits_df.selectExpr(
        "*", f"sum(size) OVER {window_sql} - size + 1 AS serial_to_line"
    )


def _summarise_files(
    listing_df: DataFrame, splits_df: DataFrame, key: str
) -> DataFrame:
    """Add the `status`, `header`, `delimiter`, `data_lines` and `bad_lines` of each listed file."""
    totals_df = splits_df.groupBy("file_path").agg(
        F.max("first_line").alias("first_line"),
        F.sum("bytes").alias("bytes"),
        expr("sum(text_lines) - count_if(first_line != '') AS data_lines"),
        F.sum("bad_lines").alias("bad_lines"),
    )
    files = listing_df.join(totals_df, "file_path", "left").fillna(
        0, ["bytes", "data_lines", "bad_lines"]
    )
    status = (
        when(
            expr("bytes < length OR (first_line IS NULL AND bad_lines > 0)"),
            "unreadable",
        )
        .when(col("data_lines") == 0, "empty")
        .when(array_contains("header", key), "ok")
        .otherwise("no_id")
    )
    return (
        _with_header(files, "first_line")
        .withColumn("status", status)
        .drop("first_line", "bytes", "length")
    )


def scan_csv_tree(
    spark: SparkSession,
    root: str,
    schema: StructType,
    key: str = "id",
    describe: Callable[[DataFrame], DataFrame] = lambda files: files,
) -> CsvScanResult:
    """Recursively read CSV files of any size under `root`, using the same rules as `parse_files`.

    Lines with invalid UTF-8 are dropped and counted in `bad_lines` on the file's remaining rows. `describe` may add
    file-level columns derived from `file_path`, which are propagated to each file's rows.
    """
    listing_df = list_files(spark, root, ["*.csv"])
    lines = scan_text_lines(listing_df)
    splits_df = materialize(_summarise_splits(lines), "file-splits")
    files = materialize(describe(_summarise_files(listing_df, splits_df, key)), "files")
    layouts_df = _with_column_positions(files.filter("status = 'ok'"), schema).drop(
        "status", "data_lines"
    )
    with_offsets_df = lines.join(
        splits_df.select("file_path", "split_start", "serial_to_line"),
        ["file_path", "split_start"],
    )
    numbered_df = with_offsets_df.selectExpr(
        "file_path", "serial + serial_to_line AS line_no", "line"
    )
    return CsvScanResult(
        _parse_lines(numbered_df.join(layouts_df, "file_path"), schema),
        files.drop("header", "delimiter"),
    )


def with_input_file_stats(job_report: Report, *scans: CsvScanResult) -> Report:
    """Return `job_report` with totals and per-file statistics for `scans` added as `input_files`."""
    if not scans:
        return job_report
    file_stats_df = materialize(
        reduce(DataFrame.unionByName, [scan.account() for scan in scans]),
        "file-account",
    )
    statuses = ("unreadable", "empty", "no_id", "unknown_park")
    totals_df = file_stats_df.selectExpr(
        "count(*) AS found",
        *[f"count_if(status = '{status}') AS {status}" for status in statuses],
        *[
            f"ifnull(sum({column}), 0) AS {column}"
            for column in ("bad_lines", "long_lines")
        ],
    )
    metrics = job_report.figures | {"input_files": totals_df.first().asDict()}
    return report(
        job_report.job, metrics, **job_report.details, input_files=lambda: file_stats_df
    )


def observe_file_counts(described_df: DataFrame) -> ObservedMetrics:
    """Attach observed metrics that count the files found and the files skipped for each reason."""
    skip_counts = {
        f"files_{reason}": expr(f"count_if(status = '{reason}')")
        for reason in SKIP_REASONS
    }
    return ObservedMetrics(described_df, files_found=count("*"), **skip_counts)


def skipped_files(files: DataFrame, key: str = "id") -> DataFrame:
    """Return the `file_path` and `status` of each file that can't be loaded."""
    return (
        describe_files(files, key)
        .select("file_path", "status")
        .filter("status != 'ok'")
    )


def with_field_counts(described_df: DataFrame) -> DataFrame:
    """Add `widths`: the number of fields in each non-empty data line, or null if the file isn't `ok`."""
    data_lines = f"filter({_LINES}, (line, index) -> index > 0 AND line != '')"
    widths = f"CASE WHEN status = 'ok' THEN transform({data_lines}, line -> size({_split_fields_sql('line')})) END"
    return compute_once(described_df, widths=expr(widths))
