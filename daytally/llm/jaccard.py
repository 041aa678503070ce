"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Follows Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017): posting lists
are skipped in blocks by position (`set_index`), and a set's matches are derived from those of a
very similar set (`set_families`). Identical sets are deduplicated first, and sets whose prefix
contains only shingles unique to them are pruned (`private_shingles`).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    size,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from daytally.llm.components import connected_components
from daytally.llm.frames import (
    join_results,
    broadcast_if_small,
    row_key,
    stored,
    materialize_with_ids,
)
from daytally.llm.private_shingles import (
    NO_OWNER,
    count_private_shingles,
    prefix_length,
)
from daytally.llm.set_families import (
    find_family_links,
    assign_families,
    compute_minhash_bands,
)
from daytally.llm.set_index import find_candidate_family_pairs
from daytally.llm.shingles import build_shingle_sets
from daytally.llm.workers import flatten_list_array, prepare_workers, iter_slices
from daytally.operators.keyed import lookup_join

_DIGEST_COLUMNS = ["high", "low"]


def cluster_by_jaccard(
    docs: DataFrame, width: int = 5, percent: int = 80, count_links: bool = False
) -> DataFrame:
    """Cluster documents whose `width`-word shingle sets have at least `percent`% Jaccard similarity.

    Adds `n_shingles`, `component_id` (the smallest `doc_id` in the connected component) and `kept`
    (true for the first document of each cluster). `count_links` also adds `n_links`, the number of
    directly linked documents. That requires a blockwise comparison of all pairs of near duplicates,
    whereas clustering alone needs only one comparison for each set close to its pivot. Shingles
    are compared by 64-bit hash.

    Null and blank texts have no shingles and match nothing. Rows with the same `doc_id` but
    different texts are separate documents; duplicate rows count as one and get the same result.
    Null ids sort last. Empty input returns an empty result.
    """
    return join_results(
        docs, row_key(), _compute_cluster_assignments(docs, width, percent, count_links)
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return exactly one row per `cluster_by_jaccard` cluster, keeping its first document."""
    assignments = _compute_cluster_assignments(docs, width, percent, count_links=False)
    return join_results(docs, row_key(), assignments, drop_repeats=True).filter("kept")


def _compute_cluster_assignments(
    docs: DataFrame, width: int, percent: int, count_links: bool
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    prepare_workers(docs.sparkSession)
    texts = docs.select(row_key().alias("key"), col("text").alias("content"))
    summaries = stored(_summarize_shingle_sets(texts, width).distinct(), "shingled")
    classes = materialize_with_ids(
        _build_equivalence_classes(texts, summaries, width, percent),
        "set_id",
        "classes",
    )
    sets = stored(
        _with_shingles_and_bands(texts, classes.filter("linkable"), width), "sets"
    )
    members = stored(assign_families(sets, percent), "members")
    candidate_sets = stored(
        _filter_cross_family_candidates(sets, members, percent), "open-sets"
    )
    candidate_pairs = stored(
        find_candidate_family_pairs(candidate_sets, percent), "candidates"
    )
    links = stored(
        find_family_links(sets, members, candidate_pairs, percent, count_links), "links"
    )

    class_results = _compute_class_results(classes, links)
    is_unmatched = col("first").isNull()
    return lookup_join(
        summaries, class_results, _DIGEST_COLUMNS, ["key"], "left"
    ).select(
        "key",
        col("size").alias("n_shingles"),
        when(is_unmatched, col("key.id"))
        .otherwise(col("first.id"))
        .alias("component_id"),
        (is_unmatched | (col("first") == col("key"))).alias("kept"),
        *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
    )


def _summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each row's key with the `size` and digest of its shingle set."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["content"])
        ):
            sets = build_shingle_sets(chunk["content"], width)
            columns = [
                chunk["key"],
                sets.value_lengths().cast(pa.int64()),
                *_hash_sets(sets),
            ]
            yield pa.record_batch(columns, ["key", "size", *_DIGEST_COLUMNS])

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        summarize_batches, f"key {key_type}, size long, high long, low long"
    )


def _build_equivalence_classes(
    texts: DataFrame, summaries: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return distinct sets that are `linkable` or have multiple `copies`, with their first row key."""

    def extract_shingles(chunk: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
        sets = build_shingle_sets(chunk["content"], width)
        return _hash_sets(sets)[0], sets

    total_shingles = summaries.agg(F.sum("size")).first()[0] or 0
    sample_fraction = min(1.0, 2 * max(100 - percent, 5) / 100)
    private_counts = count_private_shingles(
        texts.select("content"), extract_shingles, total_shingles, sample_fraction
    )
    passes_prefix_filter = coalesce("n_private", lit(0)) < prefix_length(
        col("size"), percent
    )
    # Owners are keyed by the high half of the digest. If two sets collide on it, prune neither.
    has_collision = count("*").over(Window.partitionBy("high")) > 1
    return (
        summaries.filter(col("size") > 0)
        .groupBy(*_DIGEST_COLUMNS, "size")
        .agg(_first_key().alias("key"), count("*").alias("copies"))
        .join(private_counts.withColumnRenamed("owner", "high"), "high", "left")
        .withColumn("linkable", passes_prefix_filter | has_collision)
        .filter(col("linkable") | (col("copies") > 1))
    )


def _with_shingles_and_bands(
    texts: DataFrame, classes: DataFrame, width: int
) -> DataFrame:
    """Compute the shingle `hashes` and MinHash `bands` of each equivalence class."""

    @arrow_udf("struct<hashes: array<long>, bands: array<long>>")
    def shingle_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in iter_slices(batch)
        ):
            sets = build_shingle_sets(chunk, width)
            yield pa.StructArray.from_arrays(
                [sets, compute_minhash_bands(sets)], ["hashes", "bands"]
            )

    class_lookup = broadcast_if_small(classes.select("key", "set_id", "size", "copies"))
    representatives = texts.join(class_lookup, "key").dropDuplicates(["key"])
    return representatives.withColumn("set", shingle_texts("content")).select(
        "set_id", "size", "copies", "set.*"
    )


def _filter_cross_family_candidates(
    sets: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Keep sets with too few family-private shingles to rule out a match in another family."""

    def extract_shingles(chunk: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
        return chunk["owner"].to_numpy(), chunk["content"]

    families = members.select(col("family").alias("set_id")).distinct()
    pivots = sets.join(families, "set_id").select("set_id", "hashes")
    shingles_by_owner = pivots.union(members.select(lit(NO_OWNER), "added")).toDF(
        "owner", "content"
    )
    total_shingles = sets.agg(F.sum("size")).first()[0] or 0
    private_counts = count_private_shingles(
        shingles_by_owner, extract_shingles, total_shingles, share=1.0
    ).withColumnRenamed("owner", "family")
    sizes = members.select(
        "set_id", "family", "size", size("removed").alias("n_removed")
    )
    private_lower_bound = coalesce("n_private", lit(0)) - col("n_removed")
    candidates = (
        lookup_join(sizes, private_counts, ["family"], ["set_id"], "left")
        .filter(private_lower_bound < prefix_length(col("size"), percent))
        .select("set_id", "family")
    )
    return sets.select("set_id", "size", "hashes").join(candidates, "set_id")


def _compute_class_results(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set's digest, the key of the `first` document in its component, and `n_links`."""
    roots = connected_components(links.filter(col("node") != col("root")))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    assignments = (
        classes.select(col("set_id").alias("node"), "key", "copies", *_DIGEST_COLUMNS)
        .join(roots, "node", "left")
        .join(degrees, "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .withColumn("n_links", coalesce("n_links", lit(0)) + col("copies") - 1)
    )
    assignments = stored(assignments, "placed")
    first_keys = assignments.groupBy("root").agg(_first_key().alias("first"))
    return lookup_join(assignments, first_keys, ["root"], ["node"]).select(
        *_DIGEST_COLUMNS, "first", "n_links"
    )


def _first_key() -> Column:
    return F.min(struct(col("key.id").isNull(), "key"))["key"]


def _hash_sets(sets: pa.ListArray) -> np.ndarray:
    """Return each set's 128-bit hash as two 64-bit halves."""
    hashes, offsets = flatten_list_array(sets)
    digests = b"".join(map(xxh3_128_digest, np.split(hashes, offsets[1:-1])))
    return np.frombuffer(digests, "<i8").reshape(-1, 2).T
