"""Detect licence notices using a positional inverted index of their rarest words.

The index depends only on the templates, so it is embedded in the query plan and scanning never shuffles documents.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    ifnull,
    least,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from waitlens.llm.documents import (
    prefix_input_columns,
    restore_input_columns,
    whole_text,
)
from waitlens.llm.license_templates import (
    LICENSE_NAME_PHRASES,
    TEMPLATES,
    LicenseTemplate,
)
from waitlens.operators.frames import compute_once

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSTINGS_SCHEMA = "map<string, array<struct<template: int, at: int>>>"
_PATTERNS_SCHEMA = (
    "array<struct<label: string, words: array<struct<word: string, share: double>>,"
    " required: array<string>, forbidden: array<string>>>"
)


def _tokenize_document() -> Column:
    lowercased = translate(whole_text(), string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _tokenize_phrase(phrase: str) -> list[str]:
    return re.findall(_WORD_PATTERN, phrase.encode().lower().decode())


def compute_word_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> dict[str, float]:
    """Compute the smoothed inverse document frequency (IDF) of each template word across `docs`."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_phrase(template.text)}
    )
    # Append an empty-string sentinel to every document to get the total document count in the same pass.
    doc_words = array_append(array_intersect(_tokenize_document(), lit(vocabulary)), "")
    doc_freqs = dict(
        docs.select(explode(doc_words).alias("word")).groupBy("word").count().collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _build_inverted_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float], min_score: float
) -> tuple[dict, list]:
    """Build postings for the templates' highest-IDF words, and a pattern with normalized word weights per template.

    A template's words are indexed in descending IDF order until the remaining weight is below `min_score`. A passage
    that contains none of the indexed words therefore cannot match, so the index has no false negatives.
    """
    postings, patterns = defaultdict(list), []
    for template_index, template in enumerate(templates):
        words = _tokenize_phrase(template.text)
        total_weight = unindexed_weight = sum(idf[word] for word in words)
        for position, word in sorted(
            enumerate(words), key=lambda entry: -idf[entry[1]]
        ):
            if unindexed_weight / total_weight < min_score - 1e-6:
                break
            postings[word].append({"template": template_index, "at": position})
            unindexed_weight -= idf[word]
        patterns.append(
            {
                "label": template.label,
                "words": [
                    {"word": word, "share": idf[word] / total_weight} for word in words
                ],
                "required": [
                    f" {' '.join(_tokenize_phrase(phrase))} "
                    for phrase in template.required
                ],
                "forbidden": [
                    f" {' '.join(_tokenize_phrase(phrase))} "
                    for phrase in template.forbidden
                ],
            }
        )
    return postings, patterns


def _slice_passage(start: Column, length: Column | int, slack: int) -> Column:
    """Return `length` words from `start`, plus `slack` words on each side, clipped to the document bounds."""
    slice_start = greatest(start - slack, lit(0))
    return F.slice(
        "words", slice_start + 1, greatest(start + length + slack - slice_start, lit(0))
    )


def _match_name_phrases(at: Column) -> Column:
    """Return the label and position of each licence name phrase that starts at word position `at`."""
    phrase_matches = [
        when(
            _slice_passage(at, len(phrase.split()), 0) == lit(phrase.split()),
            struct(lit(label).alias("label"), at.cast("long").alias("at")),
        )
        for phrase, label in LICENSE_NAME_PHRASES.items()
    ]
    return array_compact(array(*phrase_matches))


def _candidate_alignments(at: Column, postings: Column) -> Column:
    """Return the template and its implied start position in the document for each posting of the word at `at`."""
    word_postings = ifnull(try_element_at(postings, col("words")[at]), array())
    return transform(
        word_postings,
        lambda posting: struct(
            posting["template"].alias("template"), (at - posting["at"]).alias("start")
        ),
    )


def _score_alignment(pattern: Column, start: Column, slack: int) -> Column:
    """Score a template aligned at `start` by summing the weights of words found within `slack` of their positions."""

    def score_word(entry: Column, at: Column) -> Column:
        return when(
            array_contains(_slice_passage(start + at, 1, slack), entry["word"]),
            entry["share"],
        ).otherwise(0.0)

    length = size(pattern["words"])
    passage = concat(
        lit(" "), array_join(_slice_passage(start, length, slack), " "), lit(" ")
    )
    has_all_required = forall(
        pattern["required"], lambda phrase: passage.contains(phrase)
    )
    has_forbidden = exists(
        pattern["forbidden"], lambda phrase: passage.contains(phrase)
    )
    score = aggregate(
        transform(pattern["words"], score_word),
        lit(0.0),
        lambda acc, weight: acc + weight,
    )
    return struct(
        greatest(start, lit(0)).alias("first_word"),
        (least(start + length, size("words")) - 1).alias("last_word"),
        pattern["label"].alias("label"),
        when(has_all_required & ~has_forbidden, F.round(score, 6)).alias("score"),
    )


def _format_labels(labels: Column | str) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.75,
    slack: int = 2,
) -> DataFrame:
    """Label each document with the licences that it names or quotes.

    Text is tokenized on ASCII punctuation and whitespace, with A-Z lowercased and word positions starting at 0.
    High-IDF licence words are looked up in the index, and their postings give candidate start positions for each
    template. A candidate matches if words totalling at least `min_score` of the template's IDF weight occur within
    `slack` words of their expected positions, all required phrases are present and no forbidden phrase is.
    Adds the following columns:

    - `n_words`: the word count.
    - `n_base`, `first_word`, `last_word` and `base_labels`: the number of `LICENSE_NAME_PHRASES` matches, the start
      positions of the first and last match (null if there are none), and their labels.
    - `labels`: the base labels plus those of the matching templates. Fallback labels are included only if there are
      no others. Both label lists are sorted and comma-separated.
    - `score`: the best match score, or 0 if no template matches.
    - `matches`: the `first_word`, `last_word`, `label` and `score` of each match, including overlaps and ties.

    Empty or null text yields no words, empty lists and a score of 0. Every row is scanned in full and counts towards
    the IDF, including duplicates and rows with a null id. Input columns with the same names as the output columns
    are overwritten. Empty input returns an empty DataFrame.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    postings, patterns = _build_inverted_index(
        templates, compute_word_idf(docs, templates), min_score
    )
    anchor_words = sorted(
        {*postings, *[phrase.split()[0] for phrase in LICENSE_NAME_PHRASES]}
    )
    postings_col = from_json(lit(json.dumps(postings)), _POSTINGS_SCHEMA)
    patterns_col = from_json(lit(json.dumps(patterns)), _PATTERNS_SCHEMA)

    df = compute_once(
        prefix_input_columns(docs, text=col("text")), words=_tokenize_document()
    )
    anchor_positions = array_compact(
        transform("words", lambda word, at: when(word.isin(anchor_words), at))
    )
    df = compute_once(df, cues=anchor_positions)
    df = compute_once(
        df,
        votes=sort_array(
            flatten(
                transform("cues", lambda at: _candidate_alignments(at, postings_col))
            )
        ),
    )
    # Deduplicate by comparing adjacent sorted elements, because `array_distinct` is quadratic on structs.
    alignments = F.filter(
        "votes", lambda alignment, i: ~alignment.eqNullSafe(get("votes", i - 1))
    )
    scored = transform(
        alignments,
        lambda alignment: _score_alignment(
            patterns_col[alignment["template"]], alignment["start"], slack
        ),
    )
    df = compute_once(
        df,
        places=flatten(transform("cues", _match_name_phrases)),
        matches=sort_array(F.filter(scored, lambda match: match["score"] >= min_score)),
    )
    all_labels = concat("places.label", "matches.label")
    non_fallback_labels = array_except(
        all_labels,
        lit([template.label for template in templates if template.fallback]).cast(
            "array<string>"
        ),
    )
    output_columns = {
        "n_words": size("words").cast("long"),
        "n_base": size("places").cast("long"),
        "first_word": array_min("places.at"),
        "last_word": array_max("places.at"),
        "base_labels": _format_labels("places.label"),
        "labels": _format_labels(
            when(size(non_fallback_labels) > 0, non_fallback_labels).otherwise(
                all_labels
            )
        ),
        "score": ifnull(array_max("matches.score"), lit(0.0)),
    }
    return restore_input_columns(
        df.withColumns(output_columns), *output_columns, "matches"
    )
