"""Tests for line deduplication and its cuckoo filters. All lines are synthetic."""

import shutil
from random import Random

import numpy as np
import pytest

from daytally.llm import line_dedup
from daytally.llm.cuckoo import CuckooFilter
from daytally.llm.line_dedup import LineIndex, dedup_lines, restore_lines
from tests.llm.support import (
    make_documents,
    passthrough_columns_preserved,
    select_sorted,
    with_conflicting_columns,
)
from tests.support import sort_nulls_last, rows

FOOTER = "All rights reserved"


def brute_force_line_dedup(texts):
    first_doc_by_line = {}
    for doc_id in sorted(texts):
        for line in texts[doc_id].split("\n"):
            first_doc_by_line.setdefault(line, doc_id)
    return sorted(
        (
            doc_id,
            "\n".join(
                line for line in text.split("\n") if first_doc_by_line[line] == doc_id
            ),
        )
        for doc_id, text in texts.items()
    )


def test_cuckoo_filter_has_no_false_negatives_after_inserts_and_deletes():
    rng = np.random.default_rng(3)
    keys = rng.integers(-(2**63), 2**63 - 1, 120_000)
    # Limit the distinct fingerprints to force collisions, where deletes are most likely to fail.
    keys[::2] &= (1 << 44) - 1
    cuckoo_filter = CuckooFilter()
    live_keys = np.empty(0, np.int64)
    for batch in np.split(keys[:100_000], [1, 50, 60, 3_000, 3_001, 40_000]):
        cuckoo_filter.add(batch)
        keys_to_remove, live_keys = np.split(
            rng.permutation(np.append(live_keys, batch)), [len(live_keys) // 2]
        )
        cuckoo_filter.remove(keys_to_remove)
        cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
        assert cuckoo_filter.contains(live_keys).all()
    assert cuckoo_filter.contains(keys[100_001::2]).mean() < 0.002
    cuckoo_filter.remove(live_keys)
    assert not cuckoo_filter.contains(keys).any()


def test_keeps_duplicate_line_only_in_first_document(spark):
    cases = [
        (1, f"{FOOTER}\nnine char\n{FOOTER}", f"{FOOTER}\nnine char\n{FOOTER}", 3, 0),
        (2, f"own\n \t{FOOTER.upper()}\r\nnine char\n", "own\nnine char\n", 4, 1),
        (3, FOOTER, "", 1, 1),
        (3, FOOTER, "", 1, 1),
        (3, f"other text, same id\n{FOOTER}", "other text, same id", 2, 1),
        (4, "éééééééééé\n🙂🙂🙂🙂🙂", "éééééééééé\n🙂🙂🙂🙂🙂", 2, 0),
        (5, "ÉÉÉÉÉÉÉÉÉÉ\néééééééééé\n🙂🙂🙂🙂🙂", "ÉÉÉÉÉÉÉÉÉÉ\n🙂🙂🙂🙂🙂", 3, 1),
        (6, None, None, 1, 0),
        (7, "", "", 1, 0),
        (8, f"{FOOTER}\nx\n" * 50_000, "x\n" * 50_000, 100_001, 50_000),
        (None, FOOTER, FOOTER, 1, 0),
    ]
    docs = with_conflicting_columns(
        make_documents(case[:2] for case in cases), "n_lines"
    )
    deduped_df = dedup_lines(docs)
    result = deduped_df.collect()
    assert select_sorted(
        result, "doc_id", "text", "n_lines", "n_dropped"
    ) == sort_nulls_last((case[0], *case[2:]) for case in cases)
    assert passthrough_columns_preserved(result)
    assert rows(restore_lines(deduped_df), "doc_id", "text") == rows(
        docs, "doc_id", "text"
    )


def test_index_matches_brute_force_after_inserts_and_deletes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_dedup, "LINES_PER_TASK", 20)
    rng = Random(5)
    texts = {
        doc_id: "\n".join(
            [FOOTER, *(f"line number {rng.randrange(90)}" for _ in range(4))]
        )
        for doc_id in range(40)
    }
    LineIndex.create(spark, str(tmp_path / "index"), shards=3)
    live_ids = set()
    steps = [
        ("insert", range(20, 40)),
        ("insert", range(25)),
        ("delete", range(0, 40, 2)),
    ]
    for action, ids in [*steps, ("delete", range(10)), ("insert", range(0, 40, 4))]:
        index = LineIndex.open(spark, str(tmp_path / "index"))
        getattr(index, action)(
            make_documents((doc_id, texts[doc_id]) for doc_id in ids)
        )
        live_ids = live_ids | set(ids) if action == "insert" else live_ids - set(ids)
        live_texts = {doc_id: texts[doc_id] for doc_id in live_ids}
        deduped_df = index.clean(make_documents(live_texts.items()))
        assert rows(deduped_df, "doc_id", "text") == brute_force_line_dedup(live_texts)


def test_compacted_index_does_not_depend_on_earlier_versions(spark, tmp_path):
    texts = {doc_id: f"{FOOTER}\nline number {doc_id // 2}" for doc_id in range(8)}

    def make_batch(*ids):
        return make_documents((doc_id, texts[doc_id]) for doc_id in ids)

    index = LineIndex.create(spark, str(tmp_path / "index"), shards=2)
    index.insert(make_batch(*texts))
    index.delete(make_batch(0, 1, 4))
    index.compact()
    ignore_old_versions = shutil.ignore_patterns("00000000-*", "00000001-*")
    copy_path = shutil.copytree(
        tmp_path / "index", tmp_path / "copy", ignore=ignore_old_versions
    )
    (references_path,) = copy_path.glob("versions/*/references")
    assert spark.read.parquet(str(references_path)).count() == 10

    index = LineIndex.open(spark, str(copy_path))
    index.delete(make_batch(2))
    index.insert(make_batch(4))
    live_texts = {doc_id: texts[doc_id] for doc_id in range(3, 8)}
    assert rows(
        index.clean(make_batch(*live_texts)), "doc_id", "text"
    ) == brute_force_line_dedup(live_texts)


def test_failed_insert_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    index = LineIndex.create(spark, str(tmp_path / "index"), shards=1)
    committed_df = make_documents([(2, FOOTER), (3, FOOTER)])
    index.insert(committed_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LineIndex, "_filters_after", lambda *_: 1 / 0)
        index.insert(make_documents([(1, FOOTER)]))
    assert rows(index.clean(committed_df), "doc_id", "text") == [(2, FOOTER), (3, "")]


def test_handles_empty_input_and_empty_index(spark, tmp_path):
    assert dedup_lines(make_documents([])).collect() == []
    empty_index = LineIndex.create(spark, str(tmp_path / "index"), shards=2)
    assert rows(empty_index.clean(make_documents([(1, FOOTER)])), "text") == [(FOOTER,)]
