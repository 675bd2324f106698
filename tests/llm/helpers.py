"""Helpers for building small test corpora. All texts, insults and questions in them are synthetic."""

from __future__ import annotations

import random
import re
from itertools import accumulate, product

from pyspark.sql import DataFrame

from tests.helpers import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

_SYLLABLES = "ba de ki lo mu ne pa ri so tu ve zo".split()
_VOCABULARY = [
    *"the of and to in is it as".split(),
    *map("".join, product(_SYLLABLES, repeat=3)),
]
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(2, len(_VOCABULARY) + 2))
)


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words with Zipf-distributed frequencies."""
    words = random.Random(seed).choices(
        _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
    )
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )


def documents(*texts: str | None) -> DataFrame:
    """Create a DataFrame of English documents from a single source, with ids starting at 0."""
    return create_df(
        DOCUMENT_SCHEMA,
        *[(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect a dict mapping `doc_id` to the column's value, or to a tuple of values for multiple columns."""
    records = df.select("doc_id", *columns).collect()
    return {
        doc_id: values[0] if len(values) == 1 else tuple(values)
        for doc_id, *values in records
    }


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters A to Z."""
    return (text or "").encode().lower().decode()


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "One",
    "one\n",
    "Ünï códe K İ 😀 語\x00 x\x0by",
    "w" * 5000,
)

# Covers nulls in every column, a duplicate row, a duplicate id with different text, and a very long text.
EDGE_CASE_ROWS = (
    *[(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    (None, generate_text(1), None, None),
    (None, None, None, None),
    (20, generate_text(2), "en", "books"),
    (20, generate_text(2), "en", "books"),
    (20, generate_text(3), "de", "web"),
    (21, generate_text(4, 60_000), "en", None),
)
