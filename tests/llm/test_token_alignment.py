"""Test token alignment against a brute-force reference that tokenizes each full text and scans the token bytes."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.helpers import create_df, rows
from tests.llm import brute_force
from tests.llm.helpers import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)
from waitlens.llm.token_alignment import align_tokens, count_id_pairs, score_links
from waitlens.llm.token_spans import ByteLevelSpans, PieceSpans, encode_with_end_offsets
from waitlens.llm.vocabularies import BYTE_LEVEL_FILE, PIECE_FILE, get_tokenizer_path

_WHITESPACE = [
    *" " * 6,
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    " ",
    "　",
]
_TEXT_FRAGMENTS = [
    *_WHITESPACE,
    *"the ing 's 'll ' 12 . -- é Á ß 語 ゴ 😀 𠜎 ́ � \x00 <|endoftext|> <s> <unk> <0x41>".split(),
]


def _load_tokenizers() -> tuple:
    return ByteLevelSpans.from_file(
        get_tokenizer_path(BYTE_LEVEL_FILE)
    ), PieceSpans.from_file(get_tokenizer_path(PIECE_FILE))


@pytest.fixture(scope="module")
def pair() -> tuple:
    return _load_tokenizers()


def _generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(
            rng.choices(_TEXT_FRAGMENTS + ["▁"] * (n % 9 == 0), k=rng.randrange(1, 30))
        )
        for n in range(count)
    ]


def test_tokens_within_a_multibyte_character_are_split_at_byte_offsets():
    text_bytes = np.frombuffer(" é𠜎x".encode(), np.uint8)
    for tokenizer in _load_tokenizers():
        _, coarse_ends, _ = tokenizer.coarse(text_bytes)
        ids, ends = encode_with_end_offsets(
            tokenizer, text_bytes, np.array([0, len(text_bytes)])
        )
        assert set(coarse_ends) <= {1, 3, 7, 8} and {4, 5, 6} <= set(ends)
        assert [
            span.tobytes() for span in np.split(text_bytes, ends[:-1])
        ] == tokenizer.entries.take(ids).to_pylist()


def test_alignment_matches_known_values(pair):
    [aligned] = align_tokens(documents("Hello 2024"), *pair).collect()
    (a_hello_id, a_year_id), (b_hello_id, *b_digit_ids) = aligned.a_ids, aligned.b_ids
    assert (aligned.a_ends, aligned.b_ends, aligned.n_groups) == (
        [6, 11],
        [6, 7, 8, 9, 10, 11],
        2,
    )
    assert (
        aligned.groups
        == f"{a_hello_id}|{b_hello_id};{a_year_id}|{','.join(map(str, b_digit_ids))}"
    )
    assert aligned.links == [
        a_hello_id << 32 | b_hello_id,
        *[a_year_id << 32 | digit_id for digit_id in b_digit_ids],
    ]


@pytest.mark.parametrize("by_words", [True, False])
def test_alignment_matches_brute_force_on_whitespace_unicode_and_special_tokens(
    pair, by_words
):
    texts = [
        *_generate_edge_case_texts(3000),
        *EDGE_CASE_TEXTS,
        "ends in ▁",
        "next word",
        "▁",
        " ",
        "a  ",
        "  a",
    ]
    aligned_df = align_tokens(
        documents(*texts), replace(pair[0], stops_at_spaces=by_words), pair[1]
    )
    actual = collect_by_id(
        aligned_df, "a_ids", "a_ends", "b_ids", "b_ends", "links", "groups", "n_groups"
    )
    assert pair[0].stops_at_spaces and pair[1].stops_at_spaces
    for doc_id, text in enumerate(texts):
        *tokens, links, groups, n_groups = actual[doc_id]
        assert (
            *tokens,
            [divmod(link, 1 << 32) for link in links],
            groups,
        ) == brute_force.alignment(text), text
        assert n_groups == groups.count("|")


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_link_scores_use_corpus_wide_counts_with_broadcast_or_shuffle_join(
    pair, broadcast_limit
):
    texts = [*_generate_edge_case_texts(200), generate_text(1), generate_text(1), None]
    scored_df = score_links(align_tokens(documents(*texts), *pair), broadcast_limit)
    expected = brute_force.alignment_summaries(dict(enumerate(texts)))
    assert collect_by_id(scored_df, "n_links", "n_best", "count_sum") == {
        doc_id: summary[3:6] for doc_id, summary in expected.items()
    }


def test_pairs_tied_for_highest_count_are_all_marked_best(pair):
    pair_counts_df = count_id_pairs(
        align_tokens(documents("17", "17", "18", "18", "19"), *pair)
    )
    digit_one_id = pair[1].entries.to_pylist().index(b"1", 300)
    assert rows(
        pair_counts_df.filter(col("b_id") == digit_one_id), "count", "best"
    ) == [(1, False), (2, True), (2, True)]


def test_handles_edge_case_rows_and_column_name_collisions(pair):
    docs = create_df(DOCUMENT_SCHEMA, *EDGE_CASE_ROWS).withColumns(
        {name: lit("mine") for name in ("links", "row", "groups")}
    )
    aligned_df = align_tokens(docs, *pair).withColumns(
        {name: lit("mine") for name in ("row", "link", "n_links")}
    )
    expected = [
        (doc_id, len(brute_force.alignment(text)[4]), "mine")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sorted(
        rows(score_links(aligned_df), "doc_id", "n_links", "row"), key=str
    ) == sorted(expected, key=str)


def test_handles_tables_without_tokens(pair):
    # The lone 0xE9 byte is deliberately invalid UTF-8.
    invalid_df = documents(None, "").withColumn(
        "text", expr("if(doc_id = 0, string(X'61E9'), text)")
    )
    assert (
        rows(
            score_links(align_tokens(invalid_df, *pair)), "a_ids", "groups", "count_sum"
        )
        == [([], "", 0)] * 2
    )
    assert rows(score_links(align_tokens(create_df(DOCUMENT_SCHEMA), *pair))) == []
