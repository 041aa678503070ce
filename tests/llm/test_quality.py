"""Tests for the document quality rules. All texts are synthetic."""

import re
from collections import Counter
from random import Random

import duckdb
from pyspark.sql.functions import col, lit, translate, when

from daytally.llm.equivalent_sql import get_equivalent_sql
from daytally.llm.quality import QualityThresholds, apply_quality_rules, text_statistics
from tests.llm.support import (
    make_documents,
    make_numbered_documents,
    passthrough_columns_preserved,
    select_sorted,
    with_conflicting_columns,
)
from tests.support import rows


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def random_text(rng, num_words=60):
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(num_words))


def test_text_statistics_match_brute_force(spark):
    rng = Random(1)
    tokens = [
        "a",
        "a",
        "b",
        "A",
        "#",
        "<é>",
        "🙂",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\x0b",
        "\r",
        "\xa0",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(90))) for _ in range(400)]
    texts += [
        "a a a",
        "a a a a",
        "a bc d ab c d",
        "word " * 100_000,
        random_text(rng, 100_000),
    ]
    stats_df = make_numbered_documents(texts).select(
        "doc_id", text_statistics(col("text"))
    )
    assert [tuple(values) for _, values in rows(stats_df)] == list(
        map(brute_force, texts)
    )


def test_detects_boilerplate_per_host_and_rejects_depleted_documents(spark):
    rng = Random(2)
    bodies = [random_text(rng) for _ in range(8)]
    notice = random_text(rng, 70)
    docs = [
        (0, f"Page 1 of 9\n{bodies[0]}\n\nrare", None, "a"),
        (1, f"{bodies[1]}\n page  22\tOF 3 \r\n\nrare", None, "a"),
        (2, f"{bodies[2]}\npage 3 of 4\n\n{notice}", None, "a"),
        (3, f"{bodies[3]} {bodies[4]}\n{notice}", None, "a"),
        (4, notice, None, "a"),
        (5, f"{bodies[5]}\npage 1 of 9\npage 2 of 9\npage 3 of 9", None, "b"),
    ]
    verdicts_df = apply_quality_rules(
        make_documents(docs), limits=QualityThresholds(line_docs=2)
    )
    assert rows(
        verdicts_df, "doc_id", "text", "n_boilerplate_lines", "depleted", "kept"
    ) == [
        (0, f"{bodies[0]}\n\nrare", 1, False, True),
        (1, f"{bodies[1]}\n\nrare", 1, False, True),
        (2, f"{bodies[2]}\n", 2, True, False),
        (3, f"{bodies[3]} {bodies[4]}", 1, False, True),
        (4, "", 1, True, False),
        (5, docs[5][1], 0, False, True),
    ]
    lenient_df = apply_quality_rules(
        make_documents(docs), limits=QualityThresholds(2, line_share=0.6)
    )
    assert set(rows(lenient_df, "n_boilerplate_lines")) == {(0,)}


def test_high_frequency_line_is_boilerplate_regardless_of_host_size(spark):
    id_col = col("id")
    unique_text = translate(id_col.cast("string"), "0123456789", "abcdefghij")
    text = (
        when(id_col < 101, "a footer")
        .when(id_col < 201, "a saying")
        .otherwise(unique_text)
    )
    docs_df = (
        spark.range(30_000)
        .select(id_col, text, lit("hot"))
        .toDF("doc_id", "text", "source")
    )
    expected = [(doc_id, 1, True) for doc_id in range(101)]
    verdicts_df = apply_quality_rules(docs_df).filter("n_boilerplate_lines > 0")
    assert rows(verdicts_df, "doc_id", "n_boilerplate_lines", "depleted") == expected

    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        sql_result = connection.sql(get_equivalent_sql("quality_verdicts")).filter(
            "n_boilerplate_lines > 0"
        )
        assert (
            sorted(
                sql_result.select("doc_id, n_boilerplate_lines, depleted").fetchall()
            )
            == expected
        )


def test_handles_duplicate_null_and_blank_documents(spark):
    valid_text = random_text(Random(3))
    docs = [*[(1, valid_text)] * 5, (2, None), (3, " \n")]
    docs += [(None, f"menu\n{n * 'x'}y") for n in range(4)]
    actual = apply_quality_rules(
        with_conflicting_columns(make_documents(docs), "kept", "n_words")
    ).collect()
    assert select_sorted(actual, "doc_id", "text", "n_words", "depleted", "kept") == [
        *[(1, valid_text, 60, False, True)] * 5,
        (2, None, 0, True, False),
        (3, " \n", 0, True, False),
        (None, "xxxy", 2, False, False),
        (None, "xxy", 2, True, False),
        (None, "xy", 2, True, False),
        (None, "y", 2, True, False),
    ]
    assert passthrough_columns_preserved(actual)


def test_handles_empty_input(spark):
    assert apply_quality_rules(make_documents([])).collect() == []
