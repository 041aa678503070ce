"""Tests for language identification. The toy languages, pages and URLs are synthetic."""

import pytest
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    xxhash64,
)

from daytally.llm import language_model
from daytally.llm.language_id import detect_document_languages, detect_page_languages
from daytally.llm.language_model import train_language_model
from tests.llm.support import (
    make_documents,
    passthrough_columns_preserved,
    select_sorted,
    with_conflicting_columns,
)
from tests.support import make_df, sort_nulls_last, rows

PAGES_SCHEMA = "page_id long, url string, html string"
# SHARED_WORD is equally likely in both languages.
SHARED_WORD = "taxi"
GERMAN = f"schon durch wurde {SHARED_WORD}"
FRENCH = f"aussi comme leurs {SHARED_WORD}"


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(3, "ignored words", None), (4, None, "it"), (5, "123", "pl")]
    return train_language_model(
        make_documents([(1, GERMAN, "de"), (2, FRENCH, " FR"), *invalid_rows])
    )


def make_html_page(text, declared_lang=None):
    attribute = f' lang="{declared_lang}"' if declared_lang else ""
    boilerplate = f'<script>var a = "</p>{FRENCH}";</script><nav>{FRENCH}</nav>'
    return f"<html{attribute}>{boilerplate}<p>{text}</p>"


def test_accuracy_on_held_out_documents_and_pages(spark, medium_tables):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet")
    is_held_out = xxhash64("text") % 2 == 0
    trained_model = train_language_model(
        docs.filter(~is_held_out), texts_per_language=30
    )
    predictions_df = detect_document_languages(docs.filter(is_held_out), trained_model)
    is_correct = col("kept") & (col("language") == col("lang"))
    assert predictions_df.agg(avg(is_correct.cast("int"))).first()[0] > 0.98

    pages = spark.read.parquet(f"{medium_tables}/pages.parquet")
    labeled_df = pages.withColumn("lang", regexp_extract("html", 'lang="(..)"', 1))
    undeclared_df = labeled_df.withColumn(
        "html", regexp_replace("html", ' lang=".."', "")
    )
    assert (
        detect_page_languages(undeclared_df, trained_model)
        .agg(avg(is_correct.cast("int")))
        .first()[0]
        > 0.95
    )


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(model):
    cases = [
        ("https://a.test/", make_html_page(SHARED_WORD, "de-AT"), "de"),
        ("https://b.test/", make_html_page(SHARED_WORD, "FR"), "fr"),
        (
            "https://c.test/",
            f'<meta http-equiv="Content-Language" content="fr">{SHARED_WORD}',
            "fr",
        ),
        ("https://user@example.AT:8080/x.fr", make_html_page(SHARED_WORD), "de"),
        ("example.fr", make_html_page(SHARED_WORD), "fr"),
        ("https://de.site.test/new", make_html_page(SHARED_WORD), "de"),
        ("https://fr.site.test/new", make_html_page(SHARED_WORD), "fr"),
        ("https://new.berlin.test/", make_html_page(SHARED_WORD), "de"),
        ("https://new.paris.test/", make_html_page(SHARED_WORD), "fr"),
        (
            "https://fr.site.test/wrong",
            make_html_page("sch&#111;n durch wurde", "fr"),
            "de",
        ),
    ]
    host_texts = {
        "de.site": GERMAN,
        "fr.site": FRENCH,
        "www.berlin": GERMAN,
        "www.paris": FRENCH,
    }
    host_pages = [
        (f"https://{host}.test/{n}", make_html_page(host_texts[host]))
        for host in host_texts
        for n in range(40)
    ]
    pages = make_df(
        PAGES_SCHEMA,
        ((page_id, *case[:2]) for page_id, case in enumerate([*cases, *host_pages])),
    )
    result = rows(detect_page_languages(pages, model), "page_id", "language", "kept")
    assert result[: len(cases)] == [
        (page_id, case[2], True) for page_id, case in enumerate(cases)
    ]


def test_handles_edge_case_documents(model):
    assert model.languages == ("de", "fr")
    cases = [
        (1, None, "und", False),
        (2, "", "und", False),
        (3, "12 + 34 !?", "und", False),
        (4, "совсем другие буквы", "und", False),
        (5, GERMAN.upper(), "de", True),
        (5, GERMAN.upper(), "de", True),
        (None, f"{FRENCH} " * 60_000, "fr", True),
        (6, SHARED_WORD, "de", False),
    ]
    docs = with_conflicting_columns(
        make_documents(case[:2] for case in cases), "language", "kept"
    )
    result = detect_document_languages(docs, model).collect()
    assert select_sorted(
        result, "doc_id", "text", "language", "kept"
    ) == sort_nulls_last(cases)
    assert passthrough_columns_preserved(result)


def test_handles_edge_case_pages(model):
    # The HTML is intentionally malformed.
    pages = [(1, None, None), (2, "://", "<" * 100_000), (3, "", f"<p {GERMAN}")]
    pages.append((None, "?", FRENCH))
    result = rows(
        detect_page_languages(make_df(PAGES_SCHEMA, pages), model),
        "page_id",
        "language",
    )
    assert result == [(1, "und"), (2, "und"), (3, "de"), (None, "fr")]


def make_labeled_texts(spark, num_distinct, num_duplicates=0):
    """Generate `num_distinct` texts with one label, plus `num_duplicates` copies of the first."""
    text_id = greatest(col("id") - num_duplicates, lit(0)).cast("string")
    text = translate(text_id, "0123456789", "abcdefghij")
    return spark.range(num_distinct + num_duplicates).select(
        text.alias("text"), lit("xx").alias("lang")
    )


def test_duplicates_do_not_shrink_training_sample(spark):
    baseline = train_language_model(
        make_labeled_texts(spark, 40), texts_per_language=30
    )
    with_duplicates = train_language_model(
        make_labeled_texts(spark, 40, 500_000), texts_per_language=30
    )
    assert with_duplicates.languages == ("xx",)
    assert (with_duplicates.weights == baseline.weights).all()


def test_undersized_sample_is_expanded_to_target_size(spark, monkeypatch):
    docs = make_labeled_texts(spark, 500)
    expected = train_language_model(docs.orderBy(xxhash64("text")).limit(30))
    monkeypatch.setattr(language_model, "OVERDRAW", 0)
    monkeypatch.setattr(language_model, "LEAST_DRAWN", 1)
    result = train_language_model(docs, texts_per_language=30)
    assert result.languages == ("xx",)
    assert (result.weights == expected.weights).all()


def test_handles_empty_input_and_untrained_model(spark):
    untrained = train_language_model(make_documents([]))
    assert detect_document_languages(make_documents([]), untrained).collect() == []
    assert rows(
        detect_document_languages(make_documents([(1, GERMAN)]), untrained), "language"
    ) == [("und",)]
