"""Ready-made corpus jobs. Each takes a session and a data folder that holds ``documents.parquet``.

Documents have ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. Vocabulary files are taken from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from skyledger.llm import (
    bpe,
    jaccard,
    language_id,
    language_model,
    licenses,
    line_dedup,
    packing,
    quality,
)
from skyledger.llm.license_rules import (
    APACHE_NOTICE,
    MIT_NOTICE,
    NON_COMMERCIAL_NAME,
    SIGNATURES,
)
from skyledger.llm.pretokens import get_vocabulary_path
from skyledger.sources.datasets import dataset_path


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, "documents"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    pieces = packing.pack_documents(
        _read_documents(spark, data_dir), get_vocabulary_path("byte_bpe_50k.json")
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics and filter results. ``base_failed`` flags too-short or mostly repetitive text."""
    base_rules = lit([quality.TOO_SHORT.name, quality.REPEATED_PHRASES.name])
    results = quality.with_quality(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")
    results = results.withColumn(
        "base_failed", arrays_overlap("failed_rules", base_rules)
    )
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *first_cols, *(name for name in results.columns if name not in first_cols)
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license labels detected in each document.

    Three baseline phrases are always reported, even when a higher-priority rule suppresses them. ``n_base``
    counts their matches, and ``first_word`` and ``last_word`` are the start positions of the first and last match.
    """
    base_rule_ids = [
        SIGNATURES.index(signature)
        for signature in (MIT_NOTICE, APACHE_NOTICE, NON_COMMERCIAL_NAME)
    ]
    scanned = licenses.with_licenses(_read_documents(spark, data_dir))
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )

    def format_labels(*labels: Column | str) -> Column:
        return array_join(sort_array(array_distinct(concat(*labels))), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["first_word"]).cast("bigint").alias("first_word"),
        array_max(base_detections["first_word"]).cast("bigint").alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(base_detections["label"], "labels").alias("labels"),
        "score",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity, with 10% of documents ``held_out`` from training.

    ``base_score`` is a unigram baseline, which a good model should outperform on the held-out documents.
    """
    return language_model.score_documents(
        _read_documents(spark, data_dir), train=~_in_fold(0, 10)
    ).selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token IDs and decoded bytes."""
    ranks = bpe.read_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken"))
    return bpe.with_decoded(
        bpe.encode(_read_documents(spark, data_dir), ranks), ranks
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard.find_similar_documents(_read_documents(spark, data_dir))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, and return each document's cleaned text and removed line count."""
    cleaned = line_dedup.without_boilerplate(_read_documents(spark, data_dir))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_removed")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% of documents ``held_out`` from training to measure accuracy."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = language_id.fit_language_classifier(docs.filter(~held_out))
    return language_id.with_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
