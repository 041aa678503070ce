"""SentencePiece BPE model wrapper that precomputes safe split points and single-token pieces.

BPE merges only produce pieces in the vocabulary. If no piece contains a pair of adjacent bytes,
text can be split between them and each side encoded independently; the resulting segments are its
pre-tokens. A piece that encodes to itself in isolation also does so wherever it is a pre-token.
"""

import os
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from daytally.llm.workers import to_list_array, prepare_workers, get_text_buffers

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20
SPACE_MARK = "▁"

# A protobuf field that, appended to a model, sets normalizer_spec.add_dummy_prefix to false.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
_UTF8_CONTINUATIONS = slice(0x80, 0xC0)


class Vocabulary:
    """A BPE model with byte fallback whose only normalisation is adding a leading space."""

    def __init__(self, model_proto: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=model_proto)
        self._bare = SentencePieceProcessor(model_proto=model_proto + _NO_LEADING_SPACE)
        _require_lossless_bpe(self.processor)

        ids = list(range(self.processor.vocab_size()))
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in self.processor.id_to_piece(ids)
        ]
        self.is_byte = np.array(self.processor.is_byte(ids))
        self.is_special = np.array(
            self.processor.is_control(ids)
        ) | self.processor.is_unknown(ids)
        self.surfaces = pa.array(
            [
                bytes.fromhex(pieces[i][3:5]) if self.is_byte[i] else pieces[i].encode()
                for i in ids
            ],
            pa.large_binary(),
        )
        piece_to_id = {
            pieces[i]: i for i in ids if not self.is_byte[i] and not self.is_special[i]
        }
        self.longest = max(map(len, piece_to_id))

        piece_encodings = zip(
            piece_to_id.items(), self.merge(list(piece_to_id)), strict=True
        )
        self.whole_tokens = {
            piece: piece_id
            for (piece, piece_id), encoded in piece_encodings
            if encoded == [piece_id]
        }

        self._joined = np.zeros((256, 256), bool)
        self._joined[:, _UTF8_CONTINUATIONS] = True
        for pair in {
            pair for piece in piece_to_id for pair in pairwise(piece.encode())
        }:
            self._joined[pair] = True
        vocab_chars = set("".join(piece_to_id))
        self.foreign_char = next(
            char for char in map(chr, count(1)) if char not in vocab_chars
        )

    def merge(self, segments: list[str]) -> list[list[int]]:
        """Apply BPE merges to each segment of normalised text independently."""
        return self._bare.encode(segments, num_threads=1) if segments else []

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points, with an entry before each byte and one at the end."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_boundary

    def pre_tokens(self, normalised: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the flattened pre-tokens of all texts, and each text's offsets into them."""
        data, offsets = get_text_buffers(normalised)
        is_boundary = self.safe_cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )
        return segments.dictionary_encode(), np.searchsorted(boundaries, offsets)

    def encode(self, normalised: pa.Array) -> pa.ListArray:
        """Encode texts to token ids, merging each distinct pre-token only once.

        Texts must start and end at safe split points.
        """
        segments, offsets = self.pre_tokens(normalised)
        merged_ids = pa.array(
            self.merge(segments.dictionary.to_pylist()), pa.list_(pa.int32())
        )
        ids = merged_ids.take(segments.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])


def normalise(texts: pa.Array) -> pa.Array:
    """Prepare texts for BPE: replace SPACE_MARK with a space and prepend a space if non-empty."""
    replaced = pc.replace_substring(
        texts.cast(pa.string()).fill_null(""), SPACE_MARK, " "
    )
    return pc.if_else(
        pc.equal(replaced, ""), replaced, pc.binary_join_element_wise("", replaced, " ")
    )


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the model at a local path, by default DEFAULT_MODEL in $TOKENIZER_DIR."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    if file.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{file} is too large to be a tokenizer model")
    prepare_workers(spark)
    return spark.sparkContext.broadcast(Vocabulary(file.read_bytes()))


def _require_lossless_bpe(processor: SentencePieceProcessor) -> None:
    sample_text = " ﬁＡ  b\n"
    if processor.normalize(sample_text) != f" {sample_text}".replace(" ", SPACE_MARK):
        raise ValueError(
            "the model must add a leading space and otherwise leave texts unchanged"
        )
    if not processor.is_byte(processor.piece_to_id("<0x00>")):
        raise ValueError("the model must fall back to bytes")
    try:
        processor.nbest_encode(sample_text, nbest_size=2)
    except RuntimeError:
        return
    raise ValueError(
        "the model must be of type BPE, but it ranks alternatives like a unigram one"
    )
