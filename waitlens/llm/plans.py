"""Predefined corpus queries. Each takes a SparkSession and the input table folder, and runs over all documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from waitlens.llm.corpus_perplexity import score_against_corpus
from waitlens.llm.decontamination import find_leaks, flag_contaminated
from waitlens.llm.labels import in_fold
from waitlens.llm.language_id import identify_languages, train_language_models
from waitlens.llm.licenses import scan_licenses
from waitlens.llm.line_templates import drop_recurring_lines, find_recurring_lines
from waitlens.llm.mixing import MixConfig, cyclic_weights, plan_mix
from waitlens.llm.near_duplicates import SimilarityConfig, mark_near_duplicates
from waitlens.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_classifier,
)
from waitlens.llm.quality_rules import apply_quality_rules, build_reference_profiles
from waitlens.llm.sharding import assign_shards
from waitlens.llm.spelling_variants import group_variants, extract_word_occurrences
from waitlens.llm.token_alignment import align_tokens, score_links
from waitlens.llm.token_spans import ByteLevelSpans, PieceSpans
from waitlens.llm.toxicity import score_toxicity, train_toxicity
from waitlens.llm.vocabularies import BYTE_LEVEL_FILE, PIECE_FILE, get_tokenizer_path

# (held-out fold, number of folds) for each classifier.
_TOXICITY_HOLD_OUT = (0, 5)
_QUALITY_HOLD_OUT = (2, 4)
_LANGUAGE_HOLD_OUT = (0, 5)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text", *columns)


def default_mix_config() -> MixConfig:
    """Return the default mix: a 150% word budget, cyclic source weights of 5, 2 and 1, and at most two copies per text."""
    return MixConfig(cyclic_weights((5, 2, 1)), budget=1.5, max_rate=2)


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> QualityModel:
    """Train the quality classifier on the labelled rows of `docs`, excluding the held-out fold."""
    return train_quality_classifier(
        docs, read_table(spark, folder, "labels").filter(~in_fold(*_QUALITY_HOLD_OUT))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability. 20% are `held_out` from training for evaluation."""
    docs = _read_documents(spark, folder)
    is_held_out = in_fold(*_TOXICITY_HOLD_OUT)
    model = train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality. 25% are `held_out` from training for evaluation."""
    docs = _read_documents(spark, folder)
    scored_df = score_quality(docs, fit_quality_model(spark, docs, folder))
    return scored_df.select(
        "doc_id", in_fold(*_QUALITY_HOLD_OUT).alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word and repetition counts, distances from its language profile, and `kept` flag."""
    docs = _read_documents(spark, folder, "lang")
    return apply_quality_rules(docs, build_reference_profiles(docs)).drop(
        "text", "lang"
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences mentioned or quoted in each document."""
    scanned_df = scan_licenses(_read_documents(spark, folder))
    return scanned_df.withColumn("n_matches", size("matches").cast("long")).drop(
        "text", "matches"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates at 85% shingle similarity and flag the document to keep in each cluster."""
    return mark_near_duplicates(
        _read_documents(spark, folder), SimilarityConfig(percent=85)
    ).drop("text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs = _read_documents(spark, folder)
    return flag_contaminated(
        docs, find_leaks(docs, read_table(spark, folder, "benchmark"))
    ).drop("text")


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate from each document: lines whose template recurs in other documents."""
    docs = _read_documents(spark, folder)
    return drop_recurring_lines(docs, find_recurring_lines(docs))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's leave-one-out perplexity under a trigram model of the corpus."""
    return score_against_corpus(_read_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    plan_df = plan_mix(_read_documents(spark, folder, "source"), default_mix_config())
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, with the shard's size and byte limit."""
    return assign_shards(_read_documents(spark, folder)).drop("text")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each long word that occurs more than once to the much more frequent word it is a misspelling of."""
    return group_variants(extract_word_occurrences(_read_documents(spark, folder)))


def predicted_languages(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. 20% are `held_out` from training for evaluation."""
    docs = _read_documents(spark, folder, "lang")
    is_held_out = in_fold(*_LANGUAGE_HOLD_OUT)
    models = train_language_models(
        docs.filter(~is_held_out), get_tokenizer_path(PIECE_FILE, tokenizer_dir)
    )
    return identify_languages(docs, models).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_alignment_summary(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarise each document's byte-level BPE to SentencePiece alignment and score how typical its links are."""
    bpe_spans = ByteLevelSpans.from_file(
        get_tokenizer_path(BYTE_LEVEL_FILE, tokenizer_dir)
    )
    piece_spans = PieceSpans.from_file(get_tokenizer_path(PIECE_FILE, tokenizer_dir))
    summary_df = align_tokens(
        _read_documents(spark, folder), bpe_spans, piece_spans
    ).selectExpr(
        "doc_id",
        "bigint(size(a_ids)) AS n_a",
        "bigint(size(b_ids)) AS n_b",
        "n_groups",
        "links",
        "if(groups = '', '', sha2(groups, 256)) AS groups_sha256",
    )
    return score_links(summary_df).selectExpr(
        "* EXCEPT (groups_sha256)", "groups_sha256"
    )
