"""Exact SentencePiece token counts, skipping BPE merges for pre-tokens that are single tokens."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length
from pyspark.sql.types import LongType

from daytally.llm.vocabulary import Vocabulary, normalise, broadcast_vocabulary
from daytally.llm.workers import lengths_to_offsets, iter_slices


def count_tokens(
    docs: DataFrame, model_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` for each full `text`, without a shuffle.

    Counts match the model's own encoder, excluding BOS and EOS tokens; special token names are
    treated as ordinary text. Null or empty text has zero bytes and zero tokens. Rows are counted
    independently, regardless of id. Empty input returns an empty result.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, model_path)

    @arrow_udf(LongType())
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        whole_tokens = pa.array(
            list(vocab_broadcast.value.whole_tokens), pa.large_string()
        )
        for texts in batches:
            for batch_slice in iter_slices(texts):
                yield pa.array(
                    _count_batch_tokens(
                        vocab_broadcast.value, whole_tokens, texts[batch_slice]
                    )
                )

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    with_counts = docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_tokens_udf("text")}
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)


def _count_batch_tokens(
    vocabulary: Vocabulary, whole_tokens: pa.Array, texts: pa.Array
) -> np.ndarray:
    pre_tokens, offsets = vocabulary.pre_tokens(normalise(texts))
    unique_pre_tokens = pre_tokens.dictionary
    needs_merges = pc.invert(pc.is_in(unique_pre_tokens, whole_tokens))
    merged_ids = vocabulary.merge(unique_pre_tokens.filter(needs_merges).to_pylist())
    token_counts = np.ones(len(unique_pre_tokens), np.int64)
    token_counts[needs_merges.to_numpy(zero_copy_only=False)] = list(
        map(len, merged_ids)
    )
    return np.diff(
        lengths_to_offsets(token_counts[pre_tokens.indices.to_numpy()])[offsets]
    )
