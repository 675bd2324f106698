"""Compute shingle sets and MinHash sketches for Arrow batches of texts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waitlens.llm import tokens

BAND_ROWS = 6
PARITY_WORDS = 16
_EMPTY_BIN = np.iinfo(np.uint64).max


def compute_num_bands(similarity: float, miss_rate: float) -> int:
    """Return the number of LSH bands needed for a false negative rate within `miss_rate` at this Jaccard similarity."""
    return (
        1
        if similarity == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(similarity**BAND_ROWS)))
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated into one array, and the shingle count per text.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with at least one word but fewer than
    `shingle_size` yields a single shingle.
    """
    words = tokens.split_words(pc.ascii_lower(texts), tokens.not_space)
    padded_sizes = np.where(
        words.per_text > 0, np.maximum(words.per_text, shingle_size), 0
    )
    padded_hashes = np.zeros(padded_sizes.sum(), np.uint64)
    padded_hashes[
        tokens.segment_positions(padded_sizes) < np.repeat(words.per_text, padded_sizes)
    ] = words.hashes()
    _, shingles = tokens.hash_ngrams(
        padded_hashes, tokens.segment_ids(padded_sizes), range(shingle_size)
    )
    *shingles_per_text, _ = np.split(
        shingles, np.cumsum(np.maximum(padded_sizes - shingle_size + 1, 0))
    )
    sets = [
        tokens.sorted_distinct(text_shingles) for text_shingles in shingles_per_text
    ]
    return np.concatenate([shingles[:0], *sets]), np.array(
        [len(shingle_set) for shingle_set in sets], np.int64
    )


def compute_parity_sketches(shingles: np.ndarray, set_sizes: np.ndarray) -> pa.Array:
    """Compute a bitmap of `PARITY_WORDS` 64-bit words per set, in which each shingle flips one bit.

    Shared shingles cancel out under XOR, so the Hamming distance between two bitmaps is a lower bound on the size of
    the sets' symmetric difference.
    """
    parity_words = np.zeros(len(set_sizes) * PARITY_WORDS, np.uint64)
    word_indices = tokens.segment_ids(set_sizes) * PARITY_WORDS + (
        (shingles >> 6) % PARITY_WORDS
    ).view(np.int64)
    np.bitwise_xor.at(parity_words, word_indices, np.uint64(1) << (shingles & 63))
    return tokens.to_list_array(parity_words, [PARITY_WORDS] * len(set_sizes))


def build_probe_order(num_bins: int) -> np.ndarray:
    """Build the densification probe order shared by all texts. Entry (i, j) is empty bin i's probe rank for bin j."""
    hashes = tokens.mix64(
        np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)
    ).reshape(num_bins, num_bins)
    return hashes.argsort(axis=1).astype(np.uint16)


def signatures(
    shingles: np.ndarray, set_sizes: np.ndarray, probe_order: np.ndarray
) -> np.ndarray:
    """Compute a MinHash signature per set using one-permutation hashing with optimal densification (Shrivastava, 2017).

    Each shingle is assigned to a bin by its hash, and each bin keeps its minimum hash. An empty bin copies the first
    non-empty bin in its own random probe sequence, as generated by `build_probe_order`.
    """
    num_bins = len(probe_order)
    min_hashes = np.full((len(set_sizes), num_bins), _EMPTY_BIN)
    flat_indices = tokens.segment_ids(set_sizes) * num_bins + (
        (shingles >> 32) * num_bins >> 32
    ).view(np.int64)
    np.minimum.at(min_hashes.reshape(-1), flat_indices, shingles)
    for signature in min_hashes:
        is_empty = signature == _EMPTY_BIN
        filled_bins = np.flatnonzero(~is_empty)
        if 0 < len(filled_bins) < num_bins:
            signature[is_empty] = signature[
                filled_bins[
                    probe_order[is_empty].take(filled_bins, axis=1).argmin(axis=1)
                ]
            ]
    return min_hashes


def sketch(texts: pa.Array, shingle_size: int, probe_order: np.ndarray) -> pa.Array:
    """Return each text's `n_shingles` and LSH `buckets`, one per band. Texts without words get no buckets."""
    shingles, set_sizes = shingle_sets(texts, shingle_size)
    num_bands = len(probe_order) // BAND_ROWS
    salted_hashes = tokens.mix64(
        signatures(shingles, set_sizes, probe_order)
        + np.arange(len(probe_order), dtype=np.uint64)
    )
    buckets = salted_hashes[set_sizes > 0].reshape(-1, BAND_ROWS).sum(axis=1)
    return pa.StructArray.from_arrays(
        [set_sizes, tokens.to_list_array(buckets, num_bands * (set_sizes > 0))],
        ["n_shingles", "buckets"],
    )
