"""Language-agnostic text quality statistics: length, character class frequencies and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from waitlens.llm import tokens

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "pauses": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&|<>{}[]\\^~",
    "line_ends": "\n",
}
STATISTICS = (
    "length",
    "word_length",
    *_CHARACTER_CLASSES,
    "short_words",
    "repeated_words",
    "commonest_word",
    "stutters",
    "repeated_triples",
)


def _count_repeats(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate hashes per text, excluding first occurrences: in total, and for the most frequent hash."""
    keys, counts = np.unique(
        text_ids.astype(np.uint64) << 44 | hashes >> 20, return_counts=True
    )
    key_text_ids = (keys >> 44).astype(np.intp)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, key_text_ids, counts - 1)
    return np.bincount(key_text_ids, counts - 1, n_texts), max_repeats


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text. Texts without words get all zeros.

    Lengths are log-transformed and proportions are square-root-transformed to stabilise their variance.
    """
    words = tokens.split_words(texts, tokens.not_space)
    n_texts = len(texts)
    hashes = words.hashes()
    text_ids = tokens.segment_ids(words.per_text)
    n_bytes = np.diff(words.text_bounds)
    n_words = np.maximum(words.per_text, 1)

    byte_to_class = np.zeros(256, np.intp)
    n_classes = len(_CHARACTER_CLASSES) + 1
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), start=1):
        byte_to_class[list(characters.encode())] = class_id
    bin_ids = (
        np.repeat(np.arange(n_texts) * n_classes, n_bytes) + byte_to_class[words.data]
    )
    characters = np.bincount(bin_ids, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )[:, 1:]

    trigram_starts, trigram_hashes = tokens.hash_ngrams(hashes, text_ids, range(3))
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    word_counts = [
        np.bincount(text_ids, (words.lengths == 2) | (words.lengths == 3), n_texts),
        *_count_repeats(hashes, text_ids, n_texts),
        np.bincount(text_ids[1:], is_adjacent_repeat, n_texts),
        _count_repeats(trigram_hashes, text_ids[trigram_starts], n_texts)[0],
    ]
    columns = [
        np.log1p(words.per_text),
        np.log1p(np.bincount(text_ids, words.lengths, n_texts) / n_words),
        np.sqrt(characters / n_bytes[:, None]),
        *[np.sqrt(counts / n_words) for counts in word_counts],
    ]
    return np.column_stack(columns) * (words.per_text > 0)[:, None]
