"""Tests for each stage of the corpus pipeline. The injected documents are synthetic."""

from collections import Counter
from math import sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from daytally.llm.frames import stored
from tests.llm.support import make_documents, with_conflicting_columns
from tests.support import rows

FOREIGN, COPY, NEAR_COPY, QUOTING = range(9_000, 9_004)
BLOCK_SIZE = 8


@pytest.fixture(scope="module")
def planted(small_tables, tmp_path_factory):
    """Write the sample documents, skewed towards one source, with four injected test cases.

    Return the data directory and the original document the test cases are derived from.
    """
    docs = pq.read_table(f"{small_tables}/documents.parquet")
    originals = [
        {**doc, "source": f"src{max(doc['doc_id'] % 10, 7)}"}
        for doc in docs.to_pylist()
    ]
    base_doc = max(
        originals, key=lambda doc: (len(set(doc["text"].split())), -doc["doc_id"])
    )
    words = base_doc["text"].split()
    line = max(base_doc["text"].split("\n"), key=len)
    texts = {
        FOREIGN: "совсем другие буквы " * 30,
        COPY: base_doc["text"],
        NEAR_COPY: " ".join([*words, "end"]),
        QUOTING: " ".join(reversed(words)) + f"\n{line}",
    }
    injected = [
        {**base_doc, "doc_id": doc_id, "text": text} for doc_id, text in texts.items()
    ]
    data_dir = tmp_path_factory.mktemp("planted")
    table = pa.Table.from_pylist(originals + injected, docs.schema)
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir), base_doc


def test_each_stage_processes_previous_stage_output(spark, planted):
    data_dir, base_doc = planted
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    snapshots = [{row.doc_id: row for row in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_documents([]).dtypes
        docs = stored(stage(spark, docs, data_dir), name)
        snapshots.append({row.doc_id: row for row in docs.collect()})
        assert len(snapshots[-1]) == docs.count()
    raw, identified, cleaned, deduped, mixed, encoded = snapshots

    assert raw.keys() - identified.keys() == {FOREIGN}
    assert COPY not in cleaned and "\n" not in cleaned[QUOTING].text
    assert all(row.n_chars == len(row.text) for row in cleaned.values())
    assert NEAR_COPY in cleaned.keys() - deduped.keys()
    assert {base_doc["doc_id"], QUOTING} <= deduped.keys()
    sizes, sampled_sizes = (
        Counter(row.source for row in snapshot.values())
        for snapshot in (deduped, mixed)
    )
    scale = len(deduped) / sum(map(sqrt, sizes.values()))
    for source, size in sizes.items():
        assert (
            abs(sampled_sizes[source] - min(size, round(scale * sqrt(size))))
            < BLOCK_SIZE
        )
    assert mixed.keys() < deduped.keys() and sampled_sizes["src7"] < 0.8 * sizes["src7"]
    assert encoded.keys() == mixed.keys() and all(
        row.round_trip for row in encoded.values()
    )


@pytest.mark.parametrize(
    ("stage", "survivors"),
    [
        (corpus_pipeline.keep_identified, [1, 1, 4, None]),
        (corpus_pipeline.drop_shared_lines, [1, 1, 2, 3, 4, None]),
        (corpus_pipeline.drop_near_copies, [1, 2, 3, 4]),
        (corpus_pipeline.balance_sources, [1, 1, 2, 3, 4, None]),
        (corpus_pipeline.encode_texts, [1, 1, 2, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, stage, survivors):
    text = "some plain words"
    docs = [
        *[(1, text, "en")] * 2,
        (2, None),
        (3, ""),
        (4, f"{text} " * 30_000),
        (None, text),
    ]
    input_df = with_conflicting_columns(
        make_documents(docs), "kept", "position", "ids", "language"
    )
    assert rows(stage(spark, input_df, ""), "doc_id") == [
        (doc_id,) for doc_id in survivors
    ]


def test_handles_empty_input(spark, tmp_path):
    make_documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
