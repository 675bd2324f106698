"""Language identification using unigram models over a fixed public subword vocabulary.

Each language assigns a probability to every subword piece. A text's likelihood is summed over *all* segmentations
with the forward algorithm, so no language depends on one particular tokenization. The probabilities are fitted by
expectation maximisation (Kudo, "Subword regularization", 2018).

Pieces never cross word boundaries, so the likelihood is a product over words. Training therefore iterates over a
word count table instead of the corpus, and inference scores each distinct word once per batch.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from sentencepiece import SentencePieceProcessor

from waitlens.llm import tokens
from waitlens.llm.documents import (
    share,
    prefix_input_columns,
    restore_input_columns,
    whole_text,
)
from waitlens.llm.piece_lattice import PieceTrie
from waitlens.llm.vocabularies import get_piece_vocab
from waitlens.scratch import materialize

UNDETERMINED = "und"
# The model is broadcast, so its size is capped at 256 MB, or about 2,000 languages with 32,000 pieces each.
MAX_PROBABILITIES = 1 << 26

# Batch sizes in bytes: text whose words are deduplicated together, and words per lattice. When scoring more than
# four languages, both are scaled down proportionally to keep memory per task constant.
_TEXT_BYTES = 8 << 20
_LATTICE_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModels:
    """Unigram model parameters: sorted `languages`, their `log_priors`, and a piece-by-language `log_probs` matrix."""

    vocabulary: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def _letter_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to letters or combining marks, which many scripts use for vowels."""
    lowercased = data | 0x20
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    mask = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    code_points = pa.array(
        np.frombuffer(
            data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
        )
    ).dictionary_encode()
    is_letter_or_mark = np.array(
        [
            unicodedata.category(chr(code))[0] in "LM"
            for code in code_points.dictionary.to_pylist()
        ],
        bool,
    )
    mask[non_ascii_indices] = is_letter_or_mark[code_points.indices.to_numpy()][
        np.cumsum(data[non_ascii_indices] >= 0xC0) - 1
    ]
    return mask


def _extract_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the lowercased words (runs of letters) of all texts, dictionary-encoded, and the word count per text."""
    words = tokens.split_words(pc.utf8_lower(texts), _letter_mask)
    offsets = np.append(
        np.column_stack([words.starts, words.starts + words.lengths]), len(words.data)
    )
    words_and_gaps = tokens.to_binary_array(words.data, offsets)
    return (
        words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)).dictionary_encode(),
        words.per_text,
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch], column: str, size: int
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield (language, batch) pairs, where each batch has a single `lang` and about `size` bytes in `column`."""
    for batch in batches:
        for language in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], language))
            yield from (
                (language.as_py(), lang_batch[row_slice])
                for row_slice in tokens.iter_slices(lang_batch[column], size)
            )


def count_language_words(docs: DataFrame) -> DataFrame:
    """Return the `count` of each `word` (as bytes) for each non-null `lang`."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, lang_batch in _split_by_language(batches, "text", _TEXT_BYTES):
            words, _ = _extract_words(lang_batch["text"])
            counts = np.bincount(words.indices.to_numpy())
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "word": words.dictionary,
                    "count": counts,
                }
            )

    labelled_df = docs.select(
        col("lang").cast("string"), whole_text().alias("text")
    ).filter("lang IS NOT NULL")
    partial_counts = labelled_df.mapInArrow(
        count_words, "lang string, word binary, count bigint"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def _expected_piece_counts(words: DataFrame, models: LanguageModels) -> np.ndarray:
    """Run the E-step: compute expected piece counts per language from the word counts in `words`, under `models`."""
    models_bc = share(words.sparkSession, models)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language, lang_batch in _split_by_language(batches, "word", _LATTICE_BYTES):
            lang_index = models_bc.value.languages.index(language)
            lattice = models_bc.value.vocabulary.lattice(lang_batch["word"])
            counts = lattice.expected_counts(
                models_bc.value.log_probs[:, lang_index].astype(float),
                lang_batch["count"].to_numpy(),
            )
            piece_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": piece_ids * len(models_bc.value.languages) + lang_index,
                    "count": counts[piece_ids],
                }
            )

    totals = (
        words.mapInArrow(compute_expected_counts, "cell bigint, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    models_bc.unpersist()
    counts = np.zeros(models.log_probs.shape)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def train_language_models(
    docs: DataFrame,
    piece_model_path: str | Path,
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModels:
    """Fit one unigram model per `lang` on all of `docs`, using the SentencePiece vocabulary at `piece_model_path`.

    Piece probabilities start uniform, and each of the EM `iterations` re-estimates them from expected counts. They are
    interpolated with a uniform distribution of weight `smoothing`, so a piece unseen in every language favours none.
    A language's prior is its fraction of the total word count.

    Rows with a null `lang` or no letters are ignored, and duplicate rows are each counted. Raises `ValueError` if the
    model would exceed `MAX_PROBABILITIES`.
    """
    if not 0 < smoothing < 1:
        raise ValueError("smoothing must lie between 0 and 1")
    vocabulary = PieceTrie.of(
        get_piece_vocab(SentencePieceProcessor(model_file=str(piece_model_path)))
    )
    vocab_size = len(vocabulary.pieces)
    word_counts = materialize(
        count_language_words(docs).sortWithinPartitions("lang"), "lang-words"
    )
    max_languages = MAX_PROBABILITIES // vocab_size
    lang_totals = dict(
        sorted(
            word_counts.groupBy("lang").sum("count").limit(max_languages + 1).collect()
        )
    )
    if len(lang_totals) > max_languages:
        raise ValueError(
            f"a vocabulary of {vocab_size} pieces allows at most {max_languages} languages"
        )
    priors = np.array(list(lang_totals.values()), float)
    uniform_log_probs = np.full(
        (vocab_size, len(lang_totals)), -np.log(vocab_size), np.float32
    )
    models = LanguageModels(
        vocabulary, list(lang_totals), np.log(priors / priors.sum()), uniform_log_probs
    )
    for _ in range(iterations if lang_totals else 0):
        counts = _expected_piece_counts(word_counts, models)
        probabilities = (1 - smoothing) * counts / counts.sum(
            axis=0
        ) + smoothing / vocab_size
        models = replace(models, log_probs=np.log(probabilities).astype(np.float32))
    return models


def _scale_batch_size(size: int, models: LanguageModels) -> int:
    return size * 4 // max(len(models.languages), 4)


def _predict_language(texts: pa.Array, models: LanguageModels) -> pa.Array:
    """Return the most likely language of each text and its posterior probability."""
    words, words_per_text = _extract_words(texts)
    chunks = [
        words.dictionary[word_slice]
        for word_slice in tokens.iter_slices(
            words.dictionary, _scale_batch_size(_LATTICE_BYTES, models)
        )
    ]
    word_log_probs = np.concatenate(
        [
            models.vocabulary.lattice(chunk).log_likelihoods(models.log_probs)
            for chunk in chunks
        ]
    )
    text_ids = tokens.segment_ids(words_per_text)
    word_ids = words.indices.to_numpy().astype(np.intp)
    text_log_probs = np.column_stack(
        [
            np.bincount(text_ids, column[word_ids], len(texts))
            for column in word_log_probs.T.copy()
        ]
    )
    log_joint = text_log_probs + models.log_priors
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    return pa.StructArray.from_arrays(
        [pc.take(models.languages, log_joint.argmax(axis=1)), posterior],
        ["lang", "score"],
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add each full text's predicted language (`lang_pred`) and its posterior among the trained languages (`score`).

    Only the letters in the text are used. Ties go to the first language in code point order. Texts that are null or
    have no letters get `und` with score 0, as does every text if no language was trained. There is no shuffle, so
    duplicate rows and null ids need no special handling. Input columns named like the output columns are
    overwritten, and empty input gives empty output.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    prediction = undetermined
    if models.languages:
        models_bc = share(docs.sparkSession, models)
        batch_bytes = _scale_batch_size(_TEXT_BYTES, models)
        top_language = tokens.map_texts(
            lambda texts: _predict_language(texts, models_bc.value),
            "lang string, score double",
            batch_bytes,
        )
        prediction = when(whole_text().rlike(r"\p{L}"), top_language).otherwise(
            undetermined
        )
    output_columns = {"lang_pred": col("guess.lang"), "score": col("guess.score")}
    return restore_input_columns(
        prefix_input_columns(docs, guess=prediction).withColumns(output_columns),
        *output_columns,
    )
