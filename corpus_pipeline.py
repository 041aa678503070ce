"""Clean, deduplicate, balance and tokenize raw documents into a training corpus.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Reads TABLES/documents.parquet and writes the result to the new directory OUTPUT. Each stage is
materialized in the shared scratch directory before the next stage reads it.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, length

from daytally import build_session
from daytally.functions.columns import trim_to_null
from daytally.llm.frames import stored
from daytally.llm.jaccard import drop_near_duplicates
from daytally.llm.language_id import detect_document_languages
from daytally.llm.language_model import train_language_model
from daytally.llm.line_dedup import MIN_LINE_CHARS, dedup_lines
from daytally.llm.lines import split_lines
from daytally.llm.mixing import (
    sort_by_mix_position,
    mix_sources,
    build_tempered_mixture,
)
from daytally.llm.queries import encode_with_round_trip_check

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no confidently detected language, including null and empty texts.

    Overwrites `lang` with the detected language, even where it was null.
    """
    identified = detect_document_languages(docs, train_language_model(docs))
    return identified.filter("kept").withColumn("lang", col("language")).select(COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping each in its first document, and recompute `n_chars`.

    Documents left with only lines too short to compare, such as exact duplicates, are dropped.
    Texts with no lines removed pass through unchanged, including null texts.
    """
    has_comparable_line = exists(
        split_lines(col("text")),
        lambda line: length(trim_to_null(line)) >= MIN_LINE_CHARS,
    )
    cleaned = dedup_lines(docs).filter((col("n_dropped") == 0) | has_comparable_line)
    return cleaned.withColumn("n_chars", length("text").cast("long")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row for the first document per near-duplicate cluster; blank texts never match."""
    return drop_near_duplicates(docs, width=5, percent=80).select(COLUMNS)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources without replacement and sort the rows by mix position.

    Documents without a source are treated as a single source.
    """
    mixture = build_tempered_mixture(docs)
    return sort_by_mix_position(mix_sources(docs, mixture), mixture).select(COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids (null for null text) and flag whether it round-trips."""
    return encode_with_round_trip_check(docs)


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", balance_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input produces an empty result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
