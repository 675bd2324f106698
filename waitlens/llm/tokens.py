"""Vectorized word and n-gram hashing for Arrow text batches, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from waitlens.llm.documents import whole_text

_SLICE_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that distributes 64-bit values uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the sizes of consecutive segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes, this is several times faster than `np.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort the hashes, preserving the input order of equal values.

    Sorting values is several times faster than an argsort, so each index is packed into the low bits of its hash.
    The final stable sort then only has to reorder the few hashes that differ in those low bits alone.
    """
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.diff(np.flatnonzero(is_boundary))


def count_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in `hashes`."""
    order = stable_argsort(hashes)
    run_sizes = run_lengths(hashes[order])
    counts = np.empty(len(hashes), np.int64)
    counts[order] = np.repeat(run_sizes, run_sizes)
    return counts


def combine_hashes(first: np.ndarray, *hashes: np.ndarray) -> np.ndarray:
    """Combine columns into one order-dependent hash per row. The last column must be uniformly distributed."""
    for column in hashes:
        first = first * _HASH_MULTIPLIER + column
    return first


def to_list_array(values: np.ndarray, sizes: Sequence[int]) -> pa.Array:
    """Split values into lists of the given sizes for a Spark array column. uint64 hashes are reinterpreted as int64."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), signed
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of `data` between consecutive `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_ngrams(
    hashes: np.ndarray, text_ids: np.ndarray, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each n-gram formed by the words at relative `offsets` within one text."""
    count = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(count, np.uint64)
    for offset in offsets:
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + count]
    starts = np.flatnonzero(text_ids[:count] == text_ids[offsets[-1] :])
    return starts, mix64(combined[starts])


@dataclass(frozen=True)
class TokenizedTexts:
    """Word spans for a batch of texts. `data` holds the text bytes, with a line feed after each text."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    def load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to the first eight bytes of each span of `data` as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return (
            np.ndarray(len(self.data), "<u8", padded, strides=(1,))[starts]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(self.load(self.starts, self.lengths)) + self.lengths.astype(
            np.uint64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * (segment_positions(n_extra_blocks) + 1)
        blocks = self.load(
            self.starts[word_indices] + block_offsets,
            self.lengths[word_indices] - block_offsets,
        )
        np.add.at(
            hashes, word_indices, mix64(mix64(blocks) + block_offsets.astype(np.uint64))
        )
        return hashes


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII digits."""
    return (data >= ord("0")) & (data <= ord("9"))


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes of letters in any script and of numbers such as 1,250.5, excluding punctuation."""
    digit_mask = is_digit(data)
    lowercased = data | 0x20
    mask = (
        digit_mask
        | (data >= 0x80)
        | ((lowercased >= ord("a")) & (lowercased <= ord("z")))
    )
    mask[1:-1] |= (
        digit_mask[:-2]
        & digit_mask[2:]
        & ((data[1:-1] == ord(".")) | (data[1:-1] == ord(",")))
    )
    # Exclude U+0080 to U+00BF, U+2000 to U+20FF and U+21C0 to U+2BFF, which hold spaces, punctuation and symbols.
    mask[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    lead_positions = np.flatnonzero(data == 0xE2)
    second_byte = data[lead_positions + 1]
    mask[
        lead_positions[
            (second_byte <= 0x83) | ((second_byte >= 0x87) & (second_byte <= 0xAF))
        ][:, None]
        + np.arange(3)
    ] = False
    return mask


def split_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
) -> TokenizedTexts:
    """Split texts into maximal runs of bytes that satisfy `is_word_byte`. Texts must not be null."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    text_bounds = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    data = np.frombuffer(terminated.buffers()[2], np.uint8, text_bounds[-1])
    boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
    starts = boundaries[::2].copy()
    return TokenizedTexts(
        data,
        text_bounds,
        starts,
        boundaries[1::2] - starts,
        np.diff(np.searchsorted(starts, text_bounds)),
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, dropping punctuation."""
    return split_words(pc.utf8_lower(texts), alphanumeric)


def iter_slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about `slice_bytes` bytes to bound memory usage."""
    slice_ids = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // slice_bytes
    split_points = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(split_points))


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply `function` to the `text` column as an Arrow UDF, in slices of about `slice_bytes` bytes."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[span]) for span in iter_slices(texts, slice_bytes)]
        )

    # Mark the UDF as nondeterministic, or the optimizer may evaluate it a second time for a filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(whole_text())
