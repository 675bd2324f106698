"""Column functions that extract metadata from file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    split,
    substring_index,
    try_element_at,
)

from waitlens.functions.columns import ColumnOrName
from waitlens.functions.parsing import parse_date
from waitlens.functions.text import lower_case

_DATED_SUFFIX = r"_(\d{4}-\d\d-\d\d)\.csv\z"


def file_name(path: ColumnOrName) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def lower_file_name(path: ColumnOrName) -> Column:
    """Return the file name in lower case."""
    return lower_case(file_name(path))


def file_stem(path: ColumnOrName) -> Column:
    """Return the file name without its last extension."""
    return regexp_replace(file_name(path), r"\.[^.]*\z", "")


def folder_name(path: ColumnOrName, levels_up: int = 1) -> Column:
    """Return the name of the directory `levels_up` levels above the file, or null if the path is too short."""
    return try_element_at(split(path, "/"), lit(-1 - levels_up))


def file_date(path: ColumnOrName) -> Column:
    """Extract the date from a daily file named `..._yyyy-MM-dd.csv`. Other names and invalid dates yield null."""
    return parse_date(regexp_extract(path, _DATED_SUFFIX, 1))


def file_slug(path: ColumnOrName) -> Column:
    """Extract the prefix before the date in a daily file's name. Other names yield null."""
    return regexp_substr(file_name(path), lit(rf"(?s)\A.+(?={_DATED_SUFFIX})"))
