"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All stages but the last preserve
their input columns. ``run`` checkpoints each result as Parquet under ``spark.checkpoint.dir`` and reads it back,
so losing an executor recomputes at most part of one stage. Every stage accepts empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from skyledger.llm import jaccard, language_id, line_dedup, packing, quality
from skyledger.llm.columns import apply_to_columns
from skyledger.llm.pretokens import get_vocabulary_path
from skyledger.scratch import materialize
from skyledger.sources.datasets import dataset_path

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or scores below ``MIN_LANGUAGE_SCORE``.

    The classifier is trained on the documents that have a ``lang`` label and fills it in for the rest. If no
    document is labelled, there is no training data, so every document that contains a letter is kept.
    """
    model = language_id.fit_language_classifier(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))

    def classify_and_filter(df: DataFrame) -> DataFrame:
        confident_df = language_id.with_language(df, model).filter(
            col("score") >= MIN_LANGUAGE_SCORE
        )
        return confident_df.withColumn("lang", coalesce("lang", "lang_pred"))

    return apply_to_columns(docs, ["text", "lang"], classify_and_filter)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return apply_to_columns(
        docs, ["text"], lambda df: quality.with_quality(df).filter("kept")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, recompute ``n_chars``, and drop documents left blank.

    The first copy of an article syndicated across many sources is preserved.
    """
    remove_boilerplate = partial(line_dedup.without_boilerplate, spare_originals=True)
    stripped_df = apply_to_columns(
        docs, ["doc_id", "text", "source"], remove_boilerplate
    )
    return stripped_df.filter(col("text").rlike(r"\S")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return jaccard.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in a packed sequence of at most 2,048 tokens."""
    return packing.pack_documents(docs, get_vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents in the data directory."""
    df = spark.read.parquet(dataset_path(sf_dir, "documents"))
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
