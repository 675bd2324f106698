"""Test language identification against brute-force segmentation and on synthetic languages."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import regex

from tests.helpers import create_df, rows
from tests.llm.helpers import DOCUMENT_SCHEMA, collect_by_id, documents
from waitlens.llm import language_id
from waitlens.llm.language_id import (
    count_language_words,
    identify_languages,
    train_language_models,
)
from waitlens.llm.piece_lattice import PieceTrie
from waitlens.llm.vocabularies import PIECE_FILE, get_tokenizer_path

# Syllables for each synthetic language. The first two share an alphabet, so only multi-character pieces distinguish them.
_SYLLABLES = {
    "forth": "an er in on st".split(),
    "back": "na re ni no ts".split(),
    "cyrillic": "на ре ни но ст".split(),
    "marks": "कि ते ना मु".split(),
    "bytes": "𠜎 𠜱 𠝹".split(),
}


def _generate_text(language: str, seed: int, length: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(length)
    )


def _train_models(*labelled_texts: tuple, **options):
    docs = create_df(
        DOCUMENT_SCHEMA,
        *[(None, text, language, None) for language, text in labelled_texts],
    )
    return train_language_models(docs, get_tokenizer_path(PIECE_FILE), **options)


def _segmentations(word: bytes, piece_ids: dict[bytes, int]) -> Iterator[list[int]]:
    if not word:
        yield []
    for length in range(1, len(word) + 1):
        if word[:length] in piece_ids:
            yield from (
                [piece_ids[word[:length]], *rest]
                for rest in _segmentations(word[length:], piece_ids)
            )


@pytest.fixture(scope="module")
def models():
    return _train_models(
        *[
            (language, _generate_text(language, seed, 100))
            for language in _SYLLABLES
            for seed in range(5)
        ]
    )


def test_lattice_likelihoods_and_expected_counts_match_brute_force():
    trie = PieceTrie.of(
        piece.encode()
        for piece in ["ab", "ba", "aba", " a", " ab", "bé", "é", "abab", "", "ab"]
    )
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(trie.pieces)}
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(piece_ids)))
    words = [word.encode() for word in ["ababab", "a", "béé", "z", "abbaab", "ab"]]
    counts = np.arange(1, 7)
    likelihoods = []
    expected = np.zeros(len(piece_ids))
    for word, count in zip(words, counts):
        paths = [
            (path, probabilities[path].prod())
            for path in _segmentations(b" " + word, piece_ids)
        ]
        likelihoods.append(sum(path_prob for _, path_prob in paths))
        for path, path_prob in paths:
            np.add.at(expected, path, count * path_prob / likelihoods[-1])
    lattice = trie.lattice(pa.array(words))
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(np.log(probabilities), counts) == pytest.approx(
        expected
    )


def test_scores_are_posteriors_over_all_segmentations(models):
    piece_ids = {
        piece: piece_id for piece_id, piece in enumerate(models.vocabulary.pieces)
    }
    texts = ["N", "nan, 12 non", "Erna ON", "на an", "कि", "ß"]
    actual = collect_by_id(
        identify_languages(documents(*texts), models), "lang_pred", "score"
    )
    for doc_id, text in enumerate(texts):
        joint = np.exp(models.log_priors)
        for word in regex.findall(r"[\p{L}\p{M}]+", text.lower()):
            paths = _segmentations(f" {word}".encode(), piece_ids)
            joint = joint * sum(
                np.exp(models.log_probs[path].sum(axis=0, dtype=float))
                for path in paths
            )
        assert actual[doc_id] == (
            models.languages[joint.argmax()],
            pytest.approx(joint.max() / joint.sum()),
        )


def test_classifies_unseen_texts_and_does_not_truncate_long_texts(models):
    labels = [language for language in _SYLLABLES for _ in range(20)]
    texts = [
        _generate_text(language, 100 + i, 8).upper()
        for i, language in enumerate(labels)
    ]
    long_mixed_text = (
        f"{_generate_text('forth', 0, 20_000)} {_generate_text('back', 0, 60_000)}"
    )
    predicted = collect_by_id(
        identify_languages(documents(*texts, long_mixed_text, "ст" * 3000), models),
        "lang_pred",
    )
    assert list(map(predicted.get, range(len(predicted)))) == [
        *labels,
        "back",
        "cyrillic",
    ]


def test_each_iteration_increases_training_likelihood():
    text = _generate_text("forth", 0, 300)
    fitted_models = [
        _train_models(("forth", text), iterations=count, smoothing=1e-9)
        for count in range(3)
    ]
    lattice = fitted_models[0].vocabulary.lattice(pa.array(text.encode().split()))
    first, second, third = (
        lattice.log_likelihoods(model.log_probs).sum() for model in fitted_models
    )
    assert first < second < third
    assert math.fsum(np.exp(fitted_models[2].log_probs[:, 0])) == pytest.approx(
        1, abs=1e-4
    )


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically():
    tied_models = _train_models(
        ("b", "same words"),
        ("a", "same words"),
        (None, "other"),
        ("mute", "123"),
        ("c", None),
    )
    docs = documents("same", None, "", "12 + 3 😀", "́")
    assert tied_models.languages == ["a", "b"]
    assert rows(identify_languages(docs, tied_models), "lang_pred", "score") == [
        ("a", 0.5),
        *[("und", 0)] * 4,
    ]
    assert (
        rows(identify_languages(docs, _train_models()), "lang_pred", "score")
        == [("und", 0)] * 5
    )


def test_counts_words_per_language_and_rejects_too_many_languages():
    docs = create_df(
        DOCUMENT_SCHEMA, *[(1, "Été, été—x2y", "fr", None)] * 2, (2, "x", "en", None)
    )
    expected = [
        ("en", b"x", 1),
        ("fr", b"x", 2),
        ("fr", b"y", 2),
        ("fr", "été".encode(), 4),
    ]
    assert rows(count_language_words(docs)) == expected
    with patch.object(language_id, "MAX_PROBABILITIES", 40_000), pytest.raises(
        ValueError, match="at most 1 lang"
    ):
        train_language_models(docs, get_tokenizer_path(PIECE_FILE))
