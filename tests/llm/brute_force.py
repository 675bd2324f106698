"""Brute-force reference implementations of the operators, used to compute expected results."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, combinations

import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.helpers import ascii_lower, split
from waitlens.llm.vocabularies import (
    BYTE_LEVEL_FILE,
    PIECE_FILE,
    get_byte_level_vocab,
    get_piece_vocab,
    get_tokenizer_path,
)


def windows(words: list[str], length: int) -> list[tuple]:
    """Return all n-grams of `length` words."""
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def base_counts(text: str | None) -> tuple:
    """Return the counts of words, word characters, symbols, duplicate lines and repeated words, and a failure flag."""
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = windows(words, 5)
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def named_licenses(text: str | None) -> tuple:
    """Return the word count, licence mention count, first and last mention positions, and licence labels."""
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    mentions = [
        (i, label)
        for label, phrase in phrases.items()
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [i for i, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def duplicate_groups(
    texts: dict[int, str | None], threshold_pct: int
) -> dict[int, tuple]:
    """Cluster by all-pairs Jaccard similarity. Map each id to (shingle count, cluster's lowest id, is lowest)."""
    words_by_id = {doc_id: split(ascii_lower(text)) for doc_id, text in texts.items()}
    shingles = {
        doc_id: set(windows(words, min(5, len(words)))) if words else set()
        for doc_id, words in words_by_id.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        n_shared = len(left & right)
        if (
            n_shared
            and 100 * n_shared >= threshold_pct * (len(left) + len(right) - n_shared)
            and right_id not in clusters[left_id]
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(cluster), min(cluster) == doc_id)
        for doc_id, cluster in clusters.items()
    }


def backoff_score(
    words: list[str], corpus: list[list[str]], order: int, backoff: float = 0.4
) -> float:
    """Return the total log10 Stupid Backoff score of `words` under an n-gram model of `corpus`."""
    counts = Counter(
        ngram
        for doc in corpus
        for length in range(1, order + 1)
        for ngram in windows(doc, length)
    )
    counts[()] = max(sum(map(len, corpus)), 1)

    def score_ngram(ngram: tuple) -> float:
        if counts[ngram]:
            return counts[ngram] / counts[ngram[:-1]]
        return backoff * (score_ngram(ngram[1:]) if len(ngram) > 1 else 1 / counts[()])

    return sum(
        math.log10(score_ngram(tuple(words[max(i + 1 - order, 0) : i + 1])))
        for i in range(len(words))
    )


def single_edit_variants(word: str, alphabet: set[str]) -> set[str]:
    """Return all strings that are one insertion, deletion or substitution away from `word`."""
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {
        prefix + char + suffix[n_deleted:]
        for prefix, suffix in splits
        for char in {*alphabet, ""}
        for n_deleted in (0, 1)
    } - {word}


def variant_groups(counts: dict[str, int], ratio: int = 10) -> list[tuple]:
    """Return (word, preferred form, root, count, neighbour count, preferred form's count) by enumerating all edits."""
    alphabet = set("".join(counts))
    neighbours = {
        word: single_edit_variants(word, alphabet) & counts.keys() for word in counts
    }
    top_neighbour = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbours.items()
        if candidates
    }
    preferred_forms = {
        word: candidate
        for word, candidate in top_neighbour.items()
        if counts[candidate] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word in sorted(counts)
    ]


@cache
def _load_tokenizers() -> tuple:
    a_tokenizer = Tokenizer.from_file(str(get_tokenizer_path(BYTE_LEVEL_FILE)))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(model_file=str(get_tokenizer_path(PIECE_FILE)))
    return (
        a_tokenizer,
        b_tokenizer,
        get_byte_level_vocab(a_tokenizer),
        get_piece_vocab(b_tokenizer),
    )


def alignment(text: str | None) -> tuple:
    """Align a whole text's A and B tokens by byte offset. Return each side's ids and ends, linked ids and groups."""
    a_tokenizer, b_tokenizer, a_vocab, b_vocab = _load_tokenizers()
    a_ids, b_ids = (
        (
            a_tokenizer.encode(f" {text}", add_special_tokens=False).ids,
            b_tokenizer.encode(text),
        )
        if text
        else ([], [])
    )
    tokenizations = [
        [a_vocab[token_id] for token_id in a_ids],
        [b_vocab[token_id] for token_id in b_ids],
    ]
    if any(b"".join(tokens) != f" {text}".encode() for tokens in tokenizations):
        return [], [], [], [], [], ""
    a_ends, b_ends = (list(accumulate(map(len, tokens))) for tokens in tokenizations)
    links, groups, i, j, start_i, start_j = [], [], 0, 0, 0, 0
    while i < len(a_ids):
        links.append((a_ids[i], b_ids[j]))
        end_diff = a_ends[i] - b_ends[j]
        i, j = i + (end_diff <= 0), j + (end_diff >= 0)
        if end_diff == 0:
            groups.append(
                "|".join(
                    ",".join(map(str, ids))
                    for ids in (a_ids[start_i:i], b_ids[start_j:j])
                )
            )
            start_i, start_j = i, j
    return a_ids, a_ends, b_ids, b_ends, links, ";".join(groups)


def alignment_summaries(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Return each text's A token, B token, group, link and best-link counts, total link frequency, and digest."""
    alignments = {doc_id: alignment(text) for doc_id, text in texts.items()}
    link_counts = Counter(
        link for *_, links, _ in alignments.values() for link in links
    )
    max_count_by_b_id = defaultdict(int)
    for (_, b_id), count in link_counts.items():
        max_count_by_b_id[b_id] = max(max_count_by_b_id[b_id], count)
    return {
        doc_id: (
            len(a_ids),
            len(b_ids),
            groups.count("|"),
            len(links),
            sum(link_counts[link] == max_count_by_b_id[link[1]] for link in links),
            sum(map(link_counts.get, links)),
            groups and sha256(groups.encode()).hexdigest(),
        )
        for doc_id, (a_ids, _, b_ids, _, links, groups) in alignments.items()
    }


def count_leaked_words(
    text: list[str], item: list[str], slot_types: dict[str, int]
) -> int:
    """Count item words matched at any offset, or 0 if too few for a leak. `slot_types` maps slot words to types."""
    window_size, matched = min(len(item), 8), set()
    for offset in range(-len(item), len(text)):
        verbatim, covered = set(), set()
        substitutions = []
        for start in range(
            max(-offset, 0), min(len(item), len(text) - offset) - window_size + 1
        ):
            pairs = list(zip(item[start : start + window_size], text[start + offset :]))
            if all(
                slot_types.get(item_word, item_word)
                == slot_types.get(text_word, text_word)
                for item_word, text_word in pairs
            ):
                covered.update(range(start, start + window_size))
                substitutions += [
                    (item_word, text_word)
                    for item_word, text_word in pairs
                    if item_word in slot_types
                ]
            if all(item_word == text_word for item_word, text_word in pairs):
                verbatim.update(range(start, start + window_size))
        is_consistent = len({item_word for item_word, _ in substitutions}) >= 0.8 * len(
            set(substitutions)
        )
        matched |= (
            covered
            if is_consistent and sum(item[i] not in slot_types for i in covered) >= 3
            else verbatim
        )
    return len(matched) if len(matched) >= 13 or len(matched) / len(item) >= 0.8 else 0


def remove_boilerplate(texts: list[str | None]) -> list[str | None]:
    """Remove recurring lines from the texts, mining line templates one leaf of the template tree at a time."""
    leaves = defaultdict(list)
    for text in set(filter(None, texts)):
        for line_number, line in enumerate(text.split("\n")):
            masked = [
                "<*>" if re.search("[0-9@]|://", token) else token
                for token in split(line)
            ]
            if masked:
                pattern = (
                    masked if 2 * masked.count("<*>") <= len(masked) else split(line)
                )
                leaves[len(masked), *masked[:2]].append((text, line_number, pattern))

    occurrences = defaultdict(set)
    texts_by_variant = defaultdict(lambda: defaultdict(set))
    for (length, *_), lines in leaves.items():
        if len({text for text, *_ in lines}) < (3 if length < 5 else 2):
            continue
        token_counts = Counter(
            indexed_token
            for *_, pattern in lines
            for indexed_token in enumerate(pattern)
        )
        for text, line_number, pattern in lines:
            supports = [
                token_counts[indexed_token] for indexed_token in enumerate(pattern)
            ]
            min_support = sorted(supports, reverse=True)[
                min(length, max(math.ceil(length * 0.7), 5)) - 1
            ]
            template = tuple(
                token if support >= min_support else "<*>"
                for token, support in zip(pattern, supports)
            )
            variable_tokens = [
                token
                for token, template_token in zip(pattern, template)
                if token != template_token
            ]
            occurrences[template].add((text, line_number))
            texts_by_variant[template][
                tuple(
                    token
                    for token in variable_tokens
                    if not regex.match(r"\P{L}*\p{Lu}", token)
                )
            ].add(text)

    def is_boilerplate(template: tuple) -> bool:
        text_sets = texts_by_variant[template].values()
        return len(set().union(*text_sets)) >= 3 or (
            len(template) >= 5 and max(map(len, text_sets)) >= 2
        )

    boilerplate_lines = set().union(
        *[occurrences[template] for template in filter(is_boilerplate, occurrences)]
    )
    return [
        text
        and "\n".join(
            line
            for line_number, line in enumerate(text.split("\n"))
            if (text, line_number) not in boilerplate_lines
        )
        for text in texts
    ]
