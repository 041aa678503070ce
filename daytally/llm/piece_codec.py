"""SentencePiece encoding and decoding. Large documents are encoded across multiple tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    flatten,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from daytally.llm.frames import join_results, row_key
from daytally.llm.max_plus import Lattice, ChunkBoundary, find_boundary_states
from daytally.llm.vocabulary import Vocabulary, normalise, broadcast_vocabulary
from daytally.llm.workers import lengths_to_offsets, iter_slices, get_text_buffers

CHUNK_CHARS = 16_384
_CHUNK_BOUNDARY_TYPE = pa.struct(
    {"text": pa.string(), "start": pa.int64(), "end": pa.int64(), "gap": pa.int64()}
)


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Encode `text` into an `ids` column that exactly matches the model's own encoder.

    Texts longer than `chunk_chars` characters are split into chunks and distributed across the
    cluster. Each chunk yields a max-plus transfer matrix, their product determines the piece at
    every boundary, and each chunk is then backtraced independently. Shorter texts form one chunk
    with known boundaries, so they are encoded directly without a shuffle. The result does not
    depend on the chunk size.

    Null text gives null ids, and empty text gives an empty array. Document ids may be null or
    duplicated; every row gets the encoding of its own text. Empty input gives an empty result.
    """
    vocab_bc = broadcast_vocabulary(docs.sparkSession, model_path)
    if chunk_chars < vocab_bc.value.longest:
        raise ValueError(
            f"a chunk must hold the longest piece, {vocab_bc.value.longest} characters"
        )

    @arrow_udf("array<int>")
    def encode_unchunked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                ids = vocab_bc.value.encode(normalise(texts[row_slice]))
                yield pa.ListArray.from_arrays(
                    ids.offsets, ids.values, mask=texts[row_slice].is_null()
                )

    is_large = coalesce(length("text") > chunk_chars, lit(False))
    large_docs = docs.where(is_large)
    chunks = _split_into_chunks(
        large_docs.select(row_key().alias("key"), "text"), vocab_bc, chunk_chars
    )
    encoded_large = join_results(
        large_docs,
        row_key(),
        _backtrace_chunks(chunks, _states(chunks, vocab_bc), vocab_bc),
    )
    return (
        docs.where(~is_large)
        .withColumn("ids", encode_unchunked("text"))
        .union(encoded_large)
    )


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode `ids` into a `decoded` column that matches the model's own decoder.

    Decoding inverts encoding, except that the model treats U+2581 as a space. Invalid UTF-8 bytes
    become U+FFFD. The result is null if `ids` is null or contains a null or out-of-vocabulary id.
    """
    vocab_bc = broadcast_vocabulary(df.sparkSession, model_path)

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in iter_slices(ids):
                yield pa.array(_decode(vocab_bc.value, ids[row_slice]), pa.string())

    return df.withColumn("decoded", decode_ids("ids"))


def _split_into_chunks(
    texts: DataFrame, vocab_bc: Broadcast, chunk_chars: int
) -> DataFrame:
    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(vocab_bc.value)
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            chunks = [
                (row_index, chunk_index, boundary, interior)
                for row_index, text in enumerate(
                    normalise(sub_batch["text"]).to_pylist()
                )
                for chunk_index, (boundary, interior) in enumerate(
                    lattice.chunks(text, chunk_chars)
                )
            ]
            row_indices, chunk_indices, boundaries, interiors = map(
                list, zip(*chunks, strict=True)
            )
            columns = [
                sub_batch["key"].take(row_indices),
                chunk_indices,
                pa.array(boundaries, _CHUNK_BOUNDARY_TYPE),
                interiors,
            ]
            yield pa.record_batch(columns, ["key", "number", "outline", "interior"])

    key_type = texts.schema["key"].dataType.simpleString()
    boundary_type = from_arrow_type(_CHUNK_BOUNDARY_TYPE).simpleString()
    return texts.mapInArrow(
        split_texts,
        f"key {key_type}, number long, outline {boundary_type}, interior string",
    )


def _states(chunks: DataFrame, vocab_bc: Broadcast) -> DataFrame:
    """Compute each chunk's `entry` and `exit` states.

    Only a document's small transfer matrices are collected into a single task.
    """

    @arrow_udf("array<array<double>>")
    def compute_matrices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = Lattice(vocab_bc.value)
        for boundaries in batches:
            yield pa.array(
                [
                    lattice.transfer_matrix(ChunkBoundary(**boundary))
                    for boundary in boundaries.tolist()
                ]
            )

    @arrow_udf("array<struct<entry: long, exit: long>>")
    def resolve_states(chains: pa.Array) -> pa.Array:
        def resolve_chain(chain: list) -> list[dict[str, int]]:
            states = find_boundary_states([np.array(matrix) for matrix in chain])
            return [
                {"entry": states[i], "exit": states[i + 1]} for i in range(len(chain))
            ]

        return pa.array([resolve_chain(chain.as_py()) for chain in chains])

    ordered_matrices = sort_array(collect_list(struct("number", "matrix")))["matrix"]
    return (
        chunks.select("key", "number", "outline")
        .distinct()
        .withColumn("matrix", compute_matrices("outline"))
        .groupBy("key")
        .agg(ordered_matrices.alias("matrices"))
        .select("key", posexplode(resolve_states("matrices")).alias("number", "states"))
    )


def _backtrace_chunks(
    chunks: DataFrame, states: DataFrame, vocab_bc: Broadcast
) -> DataFrame:
    @arrow_udf("array<int>")
    def backtrace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = Lattice(vocab_bc.value)
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch.field("interior"))
        ):
            interiors = vocab_bc.value.encode(sub_batch.field("interior"))
            boundaries = sub_batch.field("outline").tolist()
            state_pairs = sub_batch.field("states").tolist()
            encoded_chunks = []
            for boundary, state_pair, interior in zip(
                boundaries, state_pairs, interiors, strict=True
            ):
                head, tail = lattice.backtrace(ChunkBoundary(**boundary), **state_pair)
                encoded_chunks.append(
                    np.concatenate([np.int32(head), interior.values, np.int32(tail)])
                )
            yield pa.array(encoded_chunks, pa.list_(pa.int32()))

    ordered_ids = sort_array(collect_list(struct("number", "ids")))["ids"]
    return (
        chunks.dropDuplicates(["key", "number"])
        .join(states, ["key", "number"])
        .withColumn("ids", backtrace(struct("outline", "interior", "states")))
        .groupBy("key")
        .agg(flatten(ordered_ids).alias("ids"))
    )


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> Iterator[str | None]:
    """Decode each row by concatenating the bytes of its pieces.

    Rows with special ids or invalid UTF-8 fall back to the model's own decoder.
    """
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    row_offsets = lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    clipped_ids = np.clip(ids, 0, len(vocabulary.surfaces) - 1)
    is_invalid = clipped_ids != ids
    is_special = vocabulary.is_special[clipped_ids]
    data, byte_offsets = get_text_buffers(vocabulary.surfaces.take(clipped_ids))
    for not_null, start, end in zip(
        id_lists.is_valid().tolist(), row_offsets, row_offsets[1:], strict=False
    ):
        if not not_null or is_invalid[start:end].any():
            yield None
            continue
        text = (
            data[byte_offsets[start] : byte_offsets[end]]
            .tobytes()
            .decode(errors="replace")
        )
        if is_special[start:end].any() or "�" in text:
            yield vocabulary.processor.decode(ids[start:end].tolist())
        else:
            yield (
                text.removeprefix(" ")
                if text and not vocabulary.is_byte[ids[start]]
                else text
            )
