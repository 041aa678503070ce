"""Language identification combining text likelihoods, the declared language and a host prior.

    P(language | page) ~ P(text | language) P(declared | language) P(language | host)

The last two factors are estimated from the corpus itself: each row contributes its normalised text
likelihoods as a soft vote, and votes are summed by declared language, top-level domain (TLD),
domain and host. The host prior is smoothed hierarchically: host towards domain, domain towards TLD,
and TLD towards the corpus prior, boosted for the main language of the TLD's country. Group totals
exclude the row's own vote (leave-one-out).
"""

import html
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    create_map,
    element_at,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    transform,
    try_divide,
    when,
    zip_with,
)

from daytally.functions.columns import with_costly_column
from daytally.llm.frames import join_results, evaluate_once, lookup, row_key, stored
from daytally.llm.language_model import UNDETERMINED, LanguageModel
from daytally.llm.workers import to_list_array, prepare_workers, iter_slices

MIN_CONFIDENCE = 0.7
SMOOTHING_VOTES = 20.0
COUNTRY_ODDS = 10.0
DECLARED_ODDS = 10.0

# Country-code TLDs, keyed by the main language of the country.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
_HOST_LEVELS = ("suffix", "domain", "host")
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
)
_DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})\b""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?content\s*=\s*["']?([a-z]{2,3})\b""",
)
_NON_CONTENT_PATTERN = "|".join(
    rf"<{tag}\b.*?</{tag}\s*>" for tag in ("script", "style", "nav", "footer")
)
_MARKUP_PATTERN = rf"(?is)<!--.*?-->|{_NON_CONTENT_PATTERN}|<[a-z/!?][^>]*>"


def detect_document_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add `language`, `confidence`, `text_language` (the text-only prediction) and `kept`.

    A document's `source` is used as its host. A text is `und` if it matches no known language, and
    `und` with confidence 0 if it is null or has no letters. `kept` is true if a language is detected
    with at least `min_confidence`. Ties are broken alphabetically. A null source adds no evidence.
    Ids may be null or duplicated; duplicate rows are counted once and get the same result. Empty
    input returns an empty result.
    """
    key = row_key("doc_id", "text", "source")
    inputs = docs.select(
        key.alias("key"),
        col("text").alias("content"),
        col("source").cast("string").alias("host"),
        lit(None).cast("string").alias("declared"),
    )
    return join_results(
        docs,
        key,
        _combine_scores_with_priors(
            _score_texts(inputs, model, False), model, min_confidence
        ),
    )


def detect_page_languages(
    pages: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add the columns of `detect_document_languages` to web pages (`page_id`, `url`, `html`).

    Scripts, styles, navigation and footers are ignored. A missing or malformed URL, or a missing
    language declaration, adds no evidence.
    """
    key = row_key("page_id", "html", "url", col("url").isNull())
    declared = coalesce(
        *(
            _regexp_extract_or_null(col("html"), pattern)
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        )
    )
    inputs = pages.select(
        key.alias("key"),
        col("html").alias("content"),
        _regexp_extract_or_null(lower("url"), _HOST_PATTERN).alias("host"),
        lower(declared).alias("declared"),
    )
    return join_results(
        pages,
        key,
        _combine_scores_with_priors(
            _score_texts(inputs, model, True), model, min_confidence
        ),
    )


def _score_texts(pages: DataFrame, model: LanguageModel, is_markup: bool) -> DataFrame:
    """Replace each text with `vote`: its likelihoods normalised to sum to 1, or zeros if no trigrams."""
    prepare_workers(pages.sparkSession)
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<double>")
    def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in iter_slices(batch)
        ):
            scores, trigram_counts = broadcast_model.value.log_likelihoods(
                _extract_visible_text(chunk) if is_markup else chunk
            )
            odds = np.exp(scores - scores.max(axis=1, keepdims=True))
            probs = (
                odds / odds.sum(axis=1, keepdims=True) * (trigram_counts > 0)[:, None]
            )
            yield to_list_array(
                probs.ravel(), np.arange(len(chunk) + 1) * probs.shape[1]
            )

    host = lower("host")
    scored = pages.select(
        "key",
        "declared",
        _regexp_extract_or_null(host, r"\.([a-z]+)$").alias("suffix"),
        _regexp_extract_or_null(host, _DOMAIN_PATTERN).alias("domain"),
        "host",
        predict_probabilities("content").alias("vote"),
    )
    return stored(scored.dropDuplicates(["key"]), "language-votes")


def _combine_scores_with_priors(
    scored: DataFrame, model: LanguageModel, min_confidence: float
) -> DataFrame:
    languages = [*model.languages, UNDETERMINED]
    vote_sums = array(*(F.sum(col("vote")[index]) for index in range(len(languages))))
    corpus_counts = (
        np.array([total or 0.0 for total in scored.agg(vote_sums).first()[0]]) + 1
    )
    corpus_prior = lit((corpus_counts / corpus_counts.sum()).tolist())

    enriched = scored
    for level in (*_HOST_LEVELS, "declared"):
        level_totals = (
            scored.dropna(subset=[level])
            .groupBy(level)
            .agg(vote_sums.alias(f"{level}_votes"))
        )
        enriched = lookup(enriched, level_totals, [level], ["key"], "left")

    # By Bayes' rule, P(declared | language) ~ P(language | declared) / P(language).
    declared_prior = _boost_prior(
        corpus_prior, languages, col("declared"), DECLARED_ODDS
    )
    declared_posterior = _smooth_prior(declared_prior, ["declared_votes", "vote"])
    declared_likelihood = zip_with(declared_posterior, corpus_prior, lambda a, b: a / b)
    factors = (col("vote"), declared_likelihood, _host_prior(corpus_prior, languages))
    joint = reduce(
        lambda left, right: zip_with(left, right, lambda a, b: a * b), factors
    )

    confidence = coalesce(
        try_divide(array_max("joint"), _sum_weights(col("joint"))), lit(0.0)
    )
    language = _most_likely_language("joint", languages)
    return with_costly_column(enriched, "joint", joint).select(
        "key",
        language.alias("language"),
        F.round(confidence, 6).alias("confidence"),
        _most_likely_language("vote", languages).alias("text_language"),
        ((language != UNDETERMINED) & (confidence >= min_confidence)).alias("kept"),
    )


def _host_prior(corpus_prior: Column, languages: Sequence[str]) -> Column:
    pairs = [
        (suffix, language)
        for language, suffixes in COUNTRY_SUFFIXES.items()
        for suffix in suffixes
    ]
    tld_language = create_map(*(lit(value) for pair in pairs for value in pair))[
        col("suffix")
    ]
    prior = _boost_prior(corpus_prior, languages, tld_language, COUNTRY_ODDS)
    vote_columns = [*(f"{level}_votes" for level in _HOST_LEVELS), "vote"]
    for depth in range(len(_HOST_LEVELS)):
        prior = _smooth_prior(prior, vote_columns[depth:])
    return prior


def _smooth_prior(prior: Column, vote_columns: Sequence[str]) -> Column:
    """Update `prior` with the first group's votes, excluding those of the next narrower group."""
    other_votes = zip_with(
        coalesce(*vote_columns),
        coalesce(*vote_columns[1:]),
        lambda a, b: greatest(a - b, lit(0.0)),
    )
    return _normalise_weights(
        zip_with(other_votes, prior, lambda n, prob: n + SMOOTHING_VOTES * prob)
    )


def _boost_prior(
    prior: Column, languages: Sequence[str], target_language: Column, odds: float
) -> Column:
    def boost(prob: Column, language: Column) -> Column:
        return when(language == target_language, prob * odds).otherwise(prob)

    return _normalise_weights(zip_with(prior, lit(list(languages)), boost))


def _normalise_weights(weights: Column) -> Column:
    def normalise(values: Column) -> Column:
        return evaluate_once(
            _sum_weights(values),
            lambda total: transform(values, lambda weight: weight / total),
        )

    return evaluate_once(weights, normalise)


def _sum_weights(weights: Column) -> Column:
    return aggregate(weights, lit(0.0), lambda total, weight: total + weight)


def _most_likely_language(weights_col: str, languages: Sequence[str]) -> Column:
    best_position = array_position(weights_col, array_max(weights_col)).cast("int")
    best_language = element_at(lit(list(languages)), best_position)
    return when(array_max(weights_col) > 0, best_language).otherwise(UNDETERMINED)


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def _extract_visible_text(markup: pa.Array) -> pa.Array:
    texts = pc.replace_substring_regex(markup.fill_null(""), _MARKUP_PATTERN, " ")
    return pa.array(map(html.unescape, texts.to_pylist()), pa.string())
