"""Test the vectorized tokenizer against a pure-Python reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import split
from waitlens.llm import tokens


def _decode_words(words: tokens.TokenizedTexts) -> list[str]:
    return [
        words.data[start : start + length].tobytes().decode()
        for start, length in zip(words.starts, words.lengths)
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00é語 \t\n", max_size=60) | st.text(), min_size=1, max_size=6)
)
def test_words_match_reference_and_hashes_map_one_to_one(texts):
    words = tokens.split_words(pa.array(["skipped", *texts])[1:], tokens.not_space)
    expected = [word for text in texts for word in split(text)]
    assert _decode_words(words) == expected
    assert words.per_text.tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_long_words_differing_only_in_order_or_suffix_hash_differently():
    text = " ".join(
        [
            "a" * 8 + "b" * 8 + "c" * 8,
            "a" * 8 + "c" * 8 + "b" * 8,
            "x" * 999 + "y",
            "x" * 999 + "z",
        ]
    )
    assert (
        len(set(tokens.split_words(pa.array([text]), tokens.not_space).hashes())) == 4
    )


def test_normalization_lowercases_and_strips_punctuation_but_preserves_numbers():
    words = tokens.split_normalized_words(
        pa.array(["“Élan” costs 1,250.5€—or 3, Zoë?"])
    )
    assert _decode_words(words) == ["élan", "costs", "1,250.5", "or", "3", "zoë"]


def test_lowercasing_preserves_word_count():
    texts = pa.array(
        [
            f"a{chr(code_point)}a"
            for code_point in range(0x20000)
            if not 0xD800 <= code_point < 0xE000
        ]
    )
    assert (
        tokens.split_normalized_words(texts).per_text
        == tokens.split_words(texts, tokens.alphanumeric).per_text
    ).all()


def test_ngrams_respect_text_boundaries_and_support_skip_grams():
    words = tokens.split_normalized_words(pa.array(["a x b", "", "a y b a"]))
    start_indices, ngram_hashes = tokens.hash_ngrams(
        words.hashes(), tokens.segment_ids(words.per_text), (0, 2)
    )
    assert start_indices.tolist() == [0, 3, 4]
    assert ngram_hashes[0] == ngram_hashes[1] != ngram_hashes[2]


def test_slices_cover_a_batch_without_splitting_a_text():
    texts = pa.array(["ab", "c" * 50, "", "de", "fgh"])
    slice_indices = [
        np.arange(5)[batch_slice].tolist()
        for batch_slice in tokens.iter_slices(texts, 10)
    ]
    assert slice_indices == [[0, 1], [2, 3, 4]]


@given(
    st.lists(
        st.one_of(
            st.integers(0, 20),
            st.integers(2**64 - 20, 2**64 - 1),
            st.integers(0, 2**64 - 1),
        )
    )
)
def test_hashes_differing_only_in_low_bits_are_sorted_and_counted(values):
    hashes = np.array(values, np.uint64)
    order = tokens.stable_argsort(hashes)
    assert order.tolist() == sorted(range(len(values)), key=values.__getitem__)
    assert tokens.run_lengths(hashes[order]).tolist() == [
        values.count(value) for value in sorted(set(values))
    ]
