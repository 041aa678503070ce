"""Queries that run each operator with production settings on full Parquet tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, xxhash64

from daytally.llm.embedding_dedup import cluster_embeddings
from daytally.llm.frames import ensure_min_partitions
from daytally.llm.jaccard import cluster_by_jaccard
from daytally.llm.language_id import detect_document_languages, detect_page_languages
from daytally.llm.language_model import train_language_model
from daytally.llm.line_dedup import dedup_lines
from daytally.llm.lines import array_size_or_zero
from daytally.llm.mixing import mix_sources, build_tempered_mixture
from daytally.llm.piece_codec import decode_pieces, encode_pieces
from daytally.llm.quality import STATISTICS, apply_quality_rules
from daytally.llm.sharding import assign_shards
from daytally.llm.token_counts import count_tokens

MAX_EPOCHS = 4
NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_with_round_trip_check(_read_repartitioned_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in a mix weighted by the square root of source size."""
    docs = _read_table(spark, folder, "documents")
    mixture = build_tempered_mixture(docs, max_epochs=MAX_EPOCHS)
    schedule_cols = [
        "weight",
        "epoch",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "in_mix",
    ]
    return mix_sources(docs, mixture, max_epochs=MAX_EPOCHS).select(
        "doc_id", "source", *schedule_cols
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a digest of its remaining text."""
    deduplicated = dedup_lines(_read_table(spark, folder, "documents"))
    digest = sha2(_text_bytes(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, and its quality flags after boilerplate removal."""
    flagged = apply_quality_rules(_read_repartitioned_documents(spark, folder))
    result_cols = [
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "kept_share",
        "depleted",
    ]
    return flagged.select("doc_id", *STATISTICS, *result_cols)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.85 over four-word shingles."""
    docs = _read_repartitioned_documents(spark, folder)
    clustered = cluster_by_jaccard(docs, width=4, percent=85, count_links=True)
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, with shards balanced by row count."""
    return assign_shards(_read_table(spark, folder, "documents"), NUM_SHARDS).select(
        "doc_id",
        (length(_text_bytes()).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and cluster at cosine 0.95, with search beam and recall."""
    clustered = cluster_embeddings(_read_table(spark, folder, "embeddings"))
    return clustered.select(
        "vec_id", "n_links", "component_id", "kept", "beam", "recall"
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the language and `kept` flag of each document (`doc_id`) and page (`page_id`).

    The text model is trained on the document labels.
    """
    docs = _read_table(spark, folder, "documents")
    model = train_language_model(docs)
    result_cols = ["language", "confidence", "text_language", "kept"]
    doc_languages = detect_document_languages(docs, model).select(
        "doc_id", *result_cols
    )
    page_languages = detect_page_languages(
        _read_table(spark, folder, "pages"), model
    ).select("page_id", *result_cols)
    combined = doc_languages.unionByName(page_languages, allowMissingColumns=True)
    return combined.select("doc_id", "page_id", *result_cols)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, flagging over 4096 tokens."""
    with_counts = count_tokens(_read_repartitioned_documents(spark, folder))
    return with_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def encode_with_round_trip_check(docs: DataFrame) -> DataFrame:
    """Encode and decode `docs`, checking the round trip by hash to avoid retaining the text."""
    hashed = docs.select(
        "doc_id", "source", "text", xxhash64("text").alias("text_hash")
    )
    return decode_pieces(encode_pieces(hashed)).select(
        "doc_id",
        "source",
        "ids",
        array_size_or_zero(col("ids")).alias("n_tokens"),
        (xxhash64("decoded") == col("text_hash")).alias("round_trip"),
    )


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_repartitioned_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_partitions(_read_table(spark, folder, "documents"))


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")
