"""Per-language text likelihoods using naive Bayes over hashed letter trigrams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    col,
    collect_set,
    create_map,
    lit,
    lower,
    size,
    sort_array,
    trim,
    xxhash64,
)

from daytally.llm.workers import prepare_workers, iter_slices, get_text_buffers

UNDETERMINED = "und"
MAX_LANGUAGES = 256
OVERDRAW = 3
LEAST_DRAWN = 1_000
MIN_CROSS_CHECK_TEXTS = 10
BUCKET_BITS = 18
BACKGROUND_SHARE = 0.1
_SPACE = ord(" ")
_LETTER_LOOKUP_TABLE = np.uint8(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)]
)


@dataclass(frozen=True)
class LanguageModel:
    """A trigram model where `weights[i]` holds each trigram's log-likelihood ratio between
    `languages[i]` and random bytes. The weights take one megabyte per language.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language log-likelihoods and its trigram count.

        The last score column is 0 and represents an unknown language. Each byte is in three
        trigrams, so the sums are divided by three.
        """
        buckets, offsets = _hash_trigrams(texts)
        sums = [
            np.add.reduceat(weights.take(buckets), offsets, dtype=float)
            for weights in self.weights
        ]
        scores = np.column_stack([*sums, np.zeros(len(texts))]) / 3
        return scores, np.add.reduceat(buckets != 0, offsets, dtype=np.int64)


def train_language_model(
    docs: DataFrame, texts_per_language: int = 1_000
) -> LanguageModel:
    """Train on at most `texts_per_language` distinct, untruncated texts for each label in `lang`.

    The texts with the smallest hashes are sampled, so training is deterministic. For languages with
    enough texts, a trigram must occur in at least two, to avoid overfitting to a mislabelled text.
    Rows without a text or label are ignored; if no rows remain, the model has no languages.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            for label in chunk["label"].unique():
                buckets, offsets = _hash_trigrams(
                    chunk["text"].filter(pc.equal(chunk["label"], label))
                )
                distinct = np.concatenate(
                    [
                        np.unique(doc_buckets)
                        for doc_buckets in np.split(buckets, offsets[1:])
                    ]
                )
                bucket_ids, doc_freqs = np.unique(
                    distinct[distinct != 0], return_counts=True
                )
                columns = [
                    pa.repeat(label, len(bucket_ids)),
                    bucket_ids,
                    np.bincount(buckets)[bucket_ids],
                    doc_freqs,
                ]
                yield pa.record_batch(columns, ["label", "bucket", "n", "texts"])

    prepare_workers(docs.sparkSession)
    label = lower(trim("lang")).alias("label")
    labelled = docs.select(label, "text", xxhash64("text").alias("lot"))
    labelled = labelled.filter(
        ~col("label").isin("", UNDETERMINED) & (col("text") != "")
    )
    counts = (
        _filter_by_hash_threshold(
            labelled, _compute_sample_thresholds(labelled, texts_per_language)
        )
        .dropDuplicates(["label", "lot"])
        .mapInArrow(count_trigrams, "label string, bucket long, n long, texts long")
        .groupBy("label", "bucket")
        .agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
        .toArrow()
    )
    languages = sorted(counts["label"].unique().to_pylist())
    weights = [
        _compute_log_weights(counts.filter(pc.equal(counts["label"], lang)))
        for lang in languages
    ]
    return LanguageModel(tuple(languages), np.float32(weights))


def _compute_log_weights(counts: pa.Table) -> np.ndarray:
    buckets, term_freqs, doc_freqs = (
        counts[name].to_numpy() for name in ("bucket", "n", "texts")
    )
    keep_mask = (doc_freqs > 1) | (doc_freqs.max() < MIN_CROSS_CHECK_TEXTS)
    bucket_counts = np.bincount(buckets, term_freqs * keep_mask, 1 << BUCKET_BITS)
    return np.log(
        BACKGROUND_SHARE + (1 - BACKGROUND_SHARE) * bucket_counts / bucket_counts.mean()
    )


def _compute_sample_thresholds(
    labelled: DataFrame, texts_per_language: int
) -> dict[str, int]:
    """Return the maximum text hash in each label's sample.

    An approximate distinct count gives a hash bound for prefiltering, so only a small multiple of
    the sample size is sorted, regardless of corpus size. If too few texts pass, the bound is raised
    until the sample is full or covers all of the label's texts.
    """
    distinct_counts = labelled.groupBy("label").agg(approx_count_distinct("lot"))
    sizes = dict(distinct_counts.orderBy("label").take(MAX_LANGUAGES + 1))
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different labels")
    n_candidates = max(OVERDRAW * texts_per_language, LEAST_DRAWN)
    smallest_hashes = F.slice(sort_array(collect_set("lot")), 1, texts_per_language)
    thresholds = {}
    while sizes:
        bounds = {
            lang: 2**64 * n_candidates // max(n_candidates, n) - 2**63 - 1
            for lang, n in sizes.items()
        }
        sample_stats = (
            _filter_by_hash_threshold(labelled, bounds)
            .groupBy("label")
            .agg(size(smallest_hashes), array_max(smallest_hashes))
        )
        for label, sample_size, max_hash in sample_stats.collect():
            if sample_size == texts_per_language or n_candidates >= sizes[label]:
                thresholds[label] = max_hash
        sizes = {
            lang: n
            for lang, n in sizes.items()
            if lang not in thresholds and n_candidates < n
        }
        n_candidates *= 4
    return thresholds


def _filter_by_hash_threshold(
    labelled: DataFrame, thresholds: dict[str, int]
) -> DataFrame:
    threshold_map = create_map(
        *(lit(value) for pair in thresholds.items() for value in pair)
    )
    return labelled.filter(
        col("lot") <= threshold_map.cast("map<string, long>")[col("label")]
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of the trigram centred on each byte (0 for non-letters) and text offsets."""
    lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = get_text_buffers(pc.binary_join_element_wise("", lowered, "", " "))
    letters = _LETTER_LOOKUP_TABLE[data]
    codes = letters.astype(np.uint32)
    hashes = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(0x9E3779B1)
    buckets = np.zeros(len(data), np.intp)
    buckets[1:-1] = (hashes >> (32 - BUCKET_BITS)) * (letters[1:-1] != _SPACE)
    return buckets, offsets[:-1]
