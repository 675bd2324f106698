"""Align the tokens of two tokenizers, A and B, by their byte spans.

The alignment can transfer labels, scores or embeddings between the two vocabularies. Token boundaries shared by both
tokenizers split a text into *groups*, and an overlapping pair of A and B tokens forms a *link*.

Most tokenizers never merge across the space before a word. In that case, each task aligns each distinct word once
and assembles the text alignments from the word alignments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    ifnull,
    lit,
    monotonically_increasing_id,
    nullif,
    shiftright,
    try_validate_utf8,
    zeroifnull,
)

from waitlens.llm import tokens
from waitlens.llm.documents import (
    LONG_ARRAY_PARQUET_OPTIONS,
    share,
    prefix_input_columns,
    restore_input_columns,
)
from waitlens.llm.token_spans import Spans, encode_with_end_offsets
from waitlens.scratch import materialize

# Maximum number of id pairs to broadcast (about 100 MB). Larger tables use a sort-merge join.
BROADCAST_LIMIT = 2_000_000

# Words are deduplicated before encoding, within batches of about this many bytes of text.
_DEDUPE_BATCH_BYTES = 16 << 20
_ID_BITS = 32
_ALIGNED_SCHEMA = (
    "doc_id bigint, a_ids array<int>, a_ends array<int>, b_ids array<int>, b_ends array<int>,"
    " links array<bigint>, n_groups bigint, groups string"
)
# First UTF-8 bytes of all whitespace characters, and last bytes of a space and of the space marker U+2581.
_SPACE_FIRST_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_SPACE_LAST_BYTES = [0x20, 0x81]


def _flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the offsets of the texts within it."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _find_safe_split_points(data: np.ndarray, a: Spans, b: Spans) -> np.ndarray:
    """Return a mask of offsets where splitting cannot change any token: before a single space that precedes a word."""
    is_safe = np.zeros(len(data) + 1, bool)
    if a.stops_at_spaces and b.stops_at_spaces:
        spaces = np.flatnonzero(data[1:-1] == 0x20) + 1
        is_safe[spaces] = ~(
            np.isin(data[spaces - 1], _SPACE_LAST_BYTES)
            | np.isin(data[spaces + 1], _SPACE_FIRST_BYTES)
        )
    return is_safe


def _split_words(texts: pa.Array, a: Spans, b: Spans) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe split points. Return the words and the offsets of each text in the word array."""
    data, text_offsets = _flatten_texts(texts)
    split_points = _find_safe_split_points(data, a, b)
    split_points[text_offsets] = True
    split_points = np.flatnonzero(split_points)
    return tokens.to_binary_array(data, split_points), np.searchsorted(
        split_points, text_offsets
    )


def _group_into_lists(
    values: np.ndarray | pa.Array, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return one list per interval between consecutive `offsets`, holding the values that end in that interval."""
    return pa.ListArray.from_arrays(
        np.searchsorted(ends, offsets, "right").astype(np.int32), values
    )


def _align_words(words: pa.Array, a: Spans, b: Spans) -> pa.RecordBatch:
    """Return each word's tokens, links and groups. `sound` is true if both tokenizations decode back to the word."""
    data, offsets = _flatten_texts(words)
    # Encode a few kilobytes of words per call, but only batch words that cannot affect each other's tokenization.
    chunk_offsets = offsets[
        ~_find_safe_split_points(data, a, b)[offsets]
        | (np.diff(offsets >> 12, prepend=0) > 0)
    ]
    columns = {}
    encodings = []
    is_lossless = np.ones(len(words), bool)
    for name, tokenizer in (("a", a), ("b", b)):
        ids, ends = encode_with_end_offsets(tokenizer, data, chunk_offsets)
        ends = np.maximum.accumulate(ends.clip(1, len(data)))
        decoded = pc.binary_join(
            _group_into_lists(tokenizer.entries.take(ids), ends, offsets), b""
        )
        is_lossless &= pc.equal(decoded, words).to_numpy(zero_copy_only=False)
        columns[f"{name}_ids"] = _group_into_lists(ids, ends, offsets)
        columns[f"{name}_sizes"] = _group_into_lists(
            np.diff(ends, prepend=0).astype(np.int32), ends, offsets
        )
        encodings.append((ids, ends))
    (a_ids, a_ends), (b_ids, b_ends) = encodings

    # Between consecutive token boundaries from either tokenizer, exactly one A token overlaps one B token.
    boundaries = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    is_shared = np.diff(boundaries, prepend=0) == 0
    link_ends = boundaries[~is_shared]
    group_offsets = np.append(0, boundaries[is_shared])
    link_a_ids, link_b_ids = (
        np.append(ids, 0)[np.searchsorted(ends, link_ends)] for ids, ends in encodings
    )
    id_strings = [
        pc.binary_join(
            _group_into_lists(pc.cast(ids, pa.string()), ends, group_offsets), ","
        )
        for ids, ends in encodings
    ]
    groups = _group_into_lists(
        pc.binary_join_element_wise(*id_strings, "|"), group_offsets[1:], offsets
    )
    links = _group_into_lists(link_a_ids << _ID_BITS | link_b_ids, link_ends, offsets)
    return pa.record_batch(
        columns
        | {
            "links": links,
            "n_groups": groups.value_lengths(),
            "groups": pc.binary_join(groups, ";"),
        }
    ).append_column("sound", pa.array(is_lossless))


def _assemble_alignments(
    aligned: pa.RecordBatch, word_ids: np.ndarray, text_offsets: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Concatenate word alignments per text. `word_ids` are row indices into `aligned`, delimited by `text_offsets`."""
    cumulative_errors = tokens.sizes_to_offsets(
        ~aligned["sound"].take(word_ids).to_numpy(zero_copy_only=False)
    )
    is_lossless = np.diff(cumulative_errors[text_offsets]) == 0
    sizes = np.diff(text_offsets)
    word_rows, text_offsets = aligned.take(
        word_ids[np.repeat(is_lossless, sizes)]
    ), tokens.sizes_to_offsets(sizes * is_lossless)

    def concat_per_text(name: str) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            word_rows[name].offsets.take(text_offsets), word_rows[name].values
        )

    def cumsum_per_text(lengths: pa.ListArray) -> pa.Array:
        totals = tokens.sizes_to_offsets(lengths.values.to_numpy())
        offsets = lengths.offsets.to_numpy()
        text_starts = np.repeat(totals[offsets[:-1]], np.diff(offsets))
        return pa.ListArray.from_arrays(
            offsets, (totals[1:] - text_starts).astype(np.int32)
        )

    return {
        "a_ids": concat_per_text("a_ids"),
        "a_ends": cumsum_per_text(concat_per_text("a_sizes")),
        "b_ids": concat_per_text("b_ids"),
        "b_ends": cumsum_per_text(concat_per_text("b_sizes")),
        "links": concat_per_text("links"),
        "n_groups": np.diff(
            tokens.sizes_to_offsets(word_rows["n_groups"].to_numpy())[text_offsets]
        ),
        "groups": pc.binary_join(
            pa.ListArray.from_arrays(
                text_offsets.astype(np.int32), word_rows["groups"]
            ),
            ";",
        ),
    }


def _align_texts(batch: pa.RecordBatch, a: Spans, b: Spans) -> Iterator[pa.RecordBatch]:
    """Align the distinct words of a batch, then assemble the text alignments. Each step runs on small chunks."""
    chunks = [batch[span] for span in tokens.iter_slices(batch["text"])]
    words, text_offsets = zip(*[_split_words(chunk["text"], a, b) for chunk in chunks])
    words = pa.chunked_array(words).dictionary_encode().combine_chunks()
    vocabulary = words.dictionary
    chunk_offsets = tokens.sizes_to_offsets([offsets[-1] for offsets in text_offsets])
    aligned = pa.concat_batches(
        [
            _align_words(vocabulary[span], a, b)
            for span in tokens.iter_slices(vocabulary, 1 << 17)
        ]
    )
    for chunk, word_ids, offsets in zip(
        chunks, np.split(words.indices.to_numpy(), chunk_offsets[1:-1]), text_offsets
    ):
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"]}
            | _assemble_alignments(aligned, word_ids, offsets)
        )


def align_tokens(docs: DataFrame, a: Spans, b: Spans) -> DataFrame:
    """Encode each full text, prefixed with a space, with both tokenizers and align the tokens without a shuffle.

    Special tokens are never added, and special token strings in the input are treated as plain text. Each input row
    produces one output row with `doc_id` and:

    - `a_ids`, `b_ids`, `a_ends` and `b_ends`: the token ids and their end byte offsets, including the leading space;
    - `links`: the id pairs of overlapping tokens in text order, packed as `a_id << 32 | b_id`;
    - `n_groups` and `groups`: the number of groups and their token ids, formatted as `a1,a2|b1;a3|b2,b3`.

    A text has no tokens, links or groups if it is null, empty or invalid UTF-8, or if either tokenizer is lossy on it,
    as SentencePiece is on U+2581. Duplicate rows and null ids are preserved. Other input columns are ignored
    regardless of their names, and empty input gives an empty result.
    """
    shared_tokenizers = share(docs.sparkSession, (a, b))

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in tokens.iter_slices(batch["text"], _DEDUPE_BATCH_BYTES):
                yield from _align_texts(batch[span], *shared_tokenizers.value)

    text = nullif(try_validate_utf8(col("text").cast("string")), lit(""))
    prefixed_text = ifnull(concat(lit(" "), text), lit("")).cast("binary")
    return docs.select(
        col("doc_id").cast("long"), prefixed_text.alias("text")
    ).mapInArrow(align_partition, _ALIGNED_SCHEMA)


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Count the occurrences of each id pair in `links`, returning `link`, `a_id`, `b_id`, `count` and `best`.

    `best` flags the most frequent pair for each B id, including ties, which maps B's vocabulary to A's.
    """
    pair_counts = aligned.select(explode("links").alias("link")).groupBy("link").count()
    id_columns = {
        "a_id": shiftright("link", _ID_BITS),
        "b_id": col("link") % (1 << _ID_BITS),
    }
    # A B id has at most one pair per A id, so window partitions are bounded in size.
    is_best = col("count") == F.max("count").over(Window.partitionBy("b_id"))
    return pair_counts.withColumns(id_columns).select(
        "link", *id_columns, "count", is_best.alias("best")
    )


def score_links(
    aligned: DataFrame, broadcast_limit: int = BROADCAST_LIMIT
) -> DataFrame:
    """Replace each row's `links` with scores based on their frequency in the whole table; see `count_id_pairs`.

    `n_links` is the number of links, `n_best` is the number whose pair is the best for its B id, and `count_sum` is
    the sum of their pair counts. All three are 0 for rows without links. Duplicate rows are counted separately.
    Other columns are preserved unless an output column has the same name. All input columns are materialized, so
    drop unneeded ones first.
    """
    rows = prefix_input_columns(
        aligned, row=monotonically_increasing_id(), links=col("links")
    ).drop("input_links")
    rows = materialize(rows, "token-links", layout=LONG_ARRAY_PARQUET_OPTIONS)
    pair_counts = materialize(
        count_id_pairs(rows).select("link", "count", "best"), "id-pairs"
    )
    pair_counts = pair_counts.hint(
        "broadcast" if pair_counts.count() <= broadcast_limit else "merge"
    )
    aggs = {
        "n_links": count("*"),
        "n_best": count_if("best"),
        "count_sum": F.sum("count"),
    }
    links_with_counts = rows.select("row", explode("links").alias("link")).join(
        pair_counts, "link"
    )
    scores = links_with_counts.groupBy("row").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    return restore_input_columns(
        rows.join(scores, "row", "left").withColumns(
            {name: zeroifnull(name) for name in aggs}
        ),
        *aggs,
    )
