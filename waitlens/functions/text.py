"""Unicode-aware normalization of ride names for matching and display. All functions preserve nulls."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    collate,
    initcap,
    isnotnull,
    java_method,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    upper,
    when,
)

from waitlens.functions.columns import ColumnOrName

# Spark SQL has no Unicode normalization function, but it ships ICU and can call a static Java method.
_NORMALIZER = "com.ibm.icu.text.Normalizer"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
# All combining and whitespace characters are in the first two Unicode planes.
_CODE_POINTS = range(0x20000)


@cache
def _combining_char_pattern() -> str:
    """Build a regex matching one character with a non-zero combining class, a property Java regexes lack."""
    runs = groupby(_CODE_POINTS, key=lambda code: unicodedata.combining(chr(code)) > 0)
    spans = [list(codes) for is_combining, codes in runs if is_combining]
    ranges = "".join(rf"\x{{{span[0]:x}}}-\x{{{span[-1]:x}}}" for span in spans)
    return rf"(?!\p{{ASCII}})[{ranges}]"


@cache
def _whitespace_chars() -> str:
    return "".join(filter(str.isspace, map(chr, _CODE_POINTS)))


def _decompose(text: ColumnOrName, compatibility: bool) -> Column:
    return java_method(lit(_NORMALIZER), lit("decompose"), text, lit(compatibility))


def _in_root_locale(case_fn: Callable[[Column], Column], text: ColumnOrName) -> Column:
    """Apply `case_fn` in the root locale. The default collation uses the JVM locale, where Turkish maps `i` to U+0130."""
    return case_fn(collate(text, "UNICODE")).cast("string collate UTF8_BINARY")


def upper_case(name: ColumnOrName) -> Column:
    """Convert to upper case with full Unicode case mapping, which expands letters such as sharp s (U+00DF) to two."""
    return _in_root_locale(upper, name)


def lower_case(name: ColumnOrName) -> Column:
    """Convert to lower case with full Unicode case mapping."""
    return _in_root_locale(lower, name)


def fold_name(name: ColumnOrName) -> Column:
    """Normalize a name to a match key that ignores case, accents, ligatures and surrounding whitespace.

    The key is the NFKD form without combining characters, upper-cased and trimmed. It requires a Java call,
    which is slow and blocks predicate pushdown, so apply it to distinct names rather than to readings.
    """
    unaccented = regexp_replace(
        _decompose(name, compatibility=True), _combining_char_pattern(), ""
    )
    return when(
        isnotnull(name), btrim(upper_case(unaccented), lit(_whitespace_chars()))
    )


def strip_accents(name: ColumnOrName) -> Column:
    """Return the NFD form without non-spacing marks, preserving case, whitespace and ligatures."""
    return when(
        isnotnull(name),
        regexp_replace(_decompose(name, compatibility=False), r"\p{Mn}", ""),
    )


def title_case(name: ColumnOrName) -> Column:
    """Capitalize every run of cased letters, including those after a hyphen, digit or apostrophe."""
    runs = regexp_extract_all(name, lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    return array_join(transform(runs, lambda run: _in_root_locale(initcap, run)), "")
