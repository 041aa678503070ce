"""Tests for token encoding, decoding and counting against SentencePiece. Texts are synthetic."""

import os
from functools import reduce
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from daytally.llm import queries
from daytally.llm.max_plus import Lattice, find_boundary_states, product
from daytally.llm.piece_codec import decode_pieces, encode_pieces
from daytally.llm.token_counts import count_tokens
from daytally.llm.vocabulary import DEFAULT_MODEL, Vocabulary
from tests.llm.support import (
    make_documents,
    passthrough_columns_preserved,
    with_conflicting_columns,
)
from tests.support import make_df, rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "two  spaces\r\n\ttab ",
    "<s> is no token here </s><unk>",
    "▁a mark ▁",
    "\0 ﬁ Ａ 🙂 梦 é ́ �",
    " " * 150,
    "a" * 150,
    "=-" * 70,
    "internationalisation" * 9,
    "The quick brown fox, 1234. " * 4_000,
]
FRAGMENTS = [
    " ",
    "  ",
    "a",
    "the",
    "tion",
    "er",
    "in",
    "=",
    "--",
    "\n",
    "é",
    "🙂",
    "梦",
    ".",
    "7",
]


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def lattice(model):
    return Lattice(Vocabulary(model))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=90), st.integers(16, 40)
)
def test_scan_matches_bpe_encoding_for_any_chunk_boundaries(
    lattice, library, fragments, chunk_size
):
    text = "".join(fragments) * 2
    chunks = list(lattice.chunks(f" {text}", chunk_size))
    states = find_boundary_states(
        [np.array(lattice.transfer_matrix(outline)) for outline, _ in chunks]
    )
    ids = []
    for i, (outline, interior) in enumerate(chunks):
        head, tail = lattice.backtrace(outline, *states[i : i + 2])
        ids += head + lattice.vocabulary.merge([interior])[0] + tail
    assert ids == library.encode(text)


def test_max_plus_product_is_associative_and_scan_finds_best_path():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 5, 8)
    matrices = [rng.integers(-9, 0, sizes[i : i + 2]).astype(float) for i in range(7)]
    full_product = reduce(product, matrices)
    assert (full_product == product(matrices[0], reduce(product, matrices[1:]))).all()
    states = find_boundary_states(matrices)
    assert (
        sum(matrix[states[i], states[i + 1]] for i, matrix in enumerate(matrices))
        == full_product.max()
    )


def test_only_pieces_that_encode_to_themselves_are_whole_tokens(lattice, library):
    whole_tokens = lattice.vocabulary.whole_tokens
    words = [piece for piece in whole_tokens if piece.startswith(" ") and piece != " "]
    assert len(words) > 10_000
    assert library.encode([word[1:] for word in words]) == [
        [whole_tokens[word]] for word in words
    ]
    assert not whole_tokens.keys() & {"<s>", "<unk>", "<0x00>"}


def test_rejects_unsupported_models(model):
    # Append protobuf fields that set the model type to unigram or enable extra whitespace removal.
    for proto_override, error_pattern in (
        (b"\x12\x02\x18\x01", "BPE"),
        (b"\x1a\x02\x20\x01", "unchanged"),
    ):
        with pytest.raises(ValueError, match=error_pattern):
            Vocabulary(model + proto_override)


@pytest.mark.parametrize("chunk_chars", [37, 16_384])
def test_edge_case_encoding_and_decoding_match_sentencepiece(
    spark, library, chunk_chars
):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, "b" * 99),
        (9, "a" * 150),
        (None, "no id " * 20),
    ]
    docs = with_conflicting_columns(make_documents(input_rows), "ids", "decoded")
    result = decode_pieces(encode_pieces(docs, chunk_chars=chunk_chars)).collect()

    assert sorted(map(str, input_rows)) == sorted(
        str((row.doc_id, row.text)) for row in result
    )
    assert passthrough_columns_preserved(result)
    for row in result:
        assert row.ids == (None if row.text is None else library.encode(row.text))
        assert row.decoded == (None if row.text is None else row.text.replace("▁", " "))


def test_decoding_matches_sentencepiece_and_returns_null_for_invalid_ids(
    spark, library
):
    rng = Random(2)
    id_pool = [0, 1, 2, 35, 198, 172, 243, 259, 28705, 272, 300]
    valid_sequences = [rng.choices(id_pool, k=rng.randrange(6)) for _ in range(400)]
    sequences = [*valid_sequences, None, [5, None], [-1], [32_000]]
    decoded_df = decode_pieces(
        make_df("number int, ids array<int>", enumerate(sequences))
    )
    expected = [
        *(library.decode(ids) if ids else "" for ids in valid_sequences),
        *[None] * 4,
    ]
    assert rows(decoded_df, "number", "decoded") == list(enumerate(expected))


def test_edge_case_token_counts_match_sentencepiece(spark, library):
    docs = make_documents([*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, "no id")])
    result = count_tokens(
        with_conflicting_columns(docs, "n_tokens"), limit=10
    ).collect()
    assert len(result) == len(EDGE_CASE_TEXTS) + 2 and passthrough_columns_preserved(
        result
    )
    for row in result:
        num_tokens = len(library.encode(row.text or ""))
        assert (row.n_tokens, row.over_limit) == (num_tokens, num_tokens > 10)
        assert row.n_bytes == len((row.text or "").encode())


def test_queries_match_sentencepiece_on_sample_documents(spark, library, medium_tables):
    texts = dict(
        rows(spark.read.parquet(f"{medium_tables}/documents.parquet"), "doc_id", "text")
    )
    expected = {doc_id: library.encode(text) for doc_id, text in texts.items()}
    encoded = queries.piece_ids(spark, medium_tables).collect()
    assert {row.doc_id: row.ids for row in encoded} == expected
    assert all(row.round_trip for row in encoded)
    token_counts = rows(
        queries.token_counts(spark, medium_tables), "doc_id", "n_tokens"
    )
    assert dict(token_counts) == {doc_id: len(ids) for doc_id, ids in expected.items()}


def test_handles_empty_input(spark):
    assert (
        decode_pieces(encode_pieces(count_tokens(make_documents([])))).collect() == []
    )
