"""Tests for the Jaccard similarity join, checked against brute force. All texts are synthetic."""

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from daytally.llm import set_families, set_index
from daytally.llm.jaccard import cluster_by_jaccard
from daytally.llm.set_index import Posting, skip_join
from daytally.llm.shingles import build_shingle_sets
from tests.llm.support import (
    components,
    make_documents,
    make_numbered_documents,
    passthrough_columns_preserved,
    select_sorted,
    random_words,
    with_conflicting_columns,
)
from tests.support import sort_nulls_last, rows


def brute_force_jaccard_clusters(texts, width, percent):
    sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        for words in map(str.split, texts)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    roots = components(range(len(sets)), edges)
    degrees = Counter(sum(map(list, edges), []))
    return [
        (doc_id, len(shingles), roots[doc_id], degrees[doc_id])
        for doc_id, shingles in enumerate(sets)
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_words(
            rng, rng.randrange(2), vocabulary=3
        )
    return words


def make_near_duplicate_corpus():
    """Generate near-duplicates above and below any similarity threshold.

    Also includes a chain of overlapping texts, excerpts of one passage, and texts drawn
    from a two-word vocabulary.
    """
    rng = Random(7)
    texts = [random_words(rng, rng.randrange(1, 80)) for _ in range(40)]
    for num_copies, length in ((90, 120), (25, 60), (4, 400), (2, 30)):
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(5))
            for _ in range(num_copies)
        ]
    chain_words = random_words(rng, 400)
    passage = random_words(rng, 60)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 5)]
    for _ in range(60):
        texts.append(
            passage[: rng.randrange(20, 61)] + random_words(rng, rng.randrange(9))
        )
    texts += [random_words(rng, rng.randrange(1, 40), vocabulary=2) for _ in range(80)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_shingles_normalize_only_ascii_case_and_whitespace():
    texts = [
        "a b c",
        " A\x0bB\r\n\tc ",
        "a b c d",
        "b a c",
        "ab c",
        "a\xa0b c",
        "é",
        "É",
    ]
    sets = build_shingle_sets(
        pa.array([*texts, None, " ", "a b a b a b a"]), 4
    ).to_pylist()
    assert list(map(len, sets)) == [1] * 8 + [0, 0, 2]
    assert sets[0] == sets[1] and len({shingles[0] for shingles in sets[:8]}) == 7


def test_skip_join_ends_block_at_first_posting_past_position_bound():
    postings = [Posting(100, 0, 1), Posting(100, 11, 2), Posting(100, 12, 3)]
    postings += [Posting(79, 0, 4), Posting(80, 0, 5)]
    assert set(skip_join(postings, [Posting(100, 11, 9)], 80)) == {
        (1, 9),
        (2, 9),
        (5, 9),
    }
    assert set(skip_join(postings, [Posting(100, 12, 9)], 80)) == {(5, 9)}


@pytest.mark.parametrize(
    ("width", "percent", "count_links"), [(4, 85, True), (5, 80, False), (2, 45, True)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, count_links
):
    monkeypatch.setattr(set_families, "TILE_MEMBERS", 16)
    monkeypatch.setattr(set_index, "ENTRIES_PER_PART", 8)
    texts = make_near_duplicate_corpus()
    clustered_df = cluster_by_jaccard(
        make_numbered_documents(texts), width, percent, count_links
    )
    columns = ["doc_id", "n_shingles", "component_id", "n_links"][: 3 + count_links]
    expected = [
        row[: len(columns)]
        for row in brute_force_jaccard_clusters(texts, width, percent)
    ]
    assert rows(clustered_df, *columns) == expected


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    words = random_words(Random(1), 14)
    long_text = " ".join(random_words(Random(2), 150_000))
    cases = [
        (1, None, 0, 1, 0, True),
        (2, None, 0, 2, 0, True),
        (3, " \n", 0, 3, 0, True),
        (4, "short text", 1, 4, 2, True),
        (4, "short text", 1, 4, 2, True),
        (4, "same id", 1, 4, 0, True),
        (5, "SHORT  text", 1, 4, 2, False),
        (None, "short text", 1, 4, 2, False),
        (None, "no id", 1, None, 0, True),
        (6, " ".join(words), 10, 6, 1, True),
        (7, " ".join(words[:12]), 8, 6, 1, False),
        (8, long_text, 149_996, 8, 1, True),
        (9, f"{long_text} more", 149_997, 8, 1, False),
    ]
    docs = with_conflicting_columns(
        make_documents(case[:2] for case in cases), "kept", "component_id"
    )
    result = cluster_by_jaccard(docs, count_links=True).collect()
    columns = ["doc_id", "text", "n_shingles", "component_id", "n_links", "kept"]
    assert select_sorted(result, *columns) == sort_nulls_last(cases)
    assert passthrough_columns_preserved(result)


def test_handles_empty_input(spark):
    assert cluster_by_jaccard(make_documents([])).collect() == []
