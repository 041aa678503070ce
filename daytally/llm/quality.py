"""Quality rules: statistics of each text, and the lines that a host repeats across its documents.

Menus, footers and notices are the same on many pages of one site. They are found by counting, for
each host, the documents that hold each line. Everything here uses built-in functions only.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from daytally.functions.columns import ASCII_WHITESPACE, with_costly_column
from daytally.llm.frames import (
    join_results,
    evaluate_once,
    lookup,
    row_key,
    stored,
    unique_column_name,
)
from daytally.llm.lines import array_size_or_zero, split_lines, remove_lines

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """A line is boilerplate if it is in more than `line_docs` documents of a host and also in more
    than `line_share` of them, or in more than `most_line_docs` whatever their share. A document is
    depleted if less than `least_kept_share` of its line characters is left without these.
    """

    line_docs: int = 3
    line_share: float = 0.005
    least_kept_share: float = 0.5
    least_words: int = 50
    most_repeat_percent: int = 50
    most_line_docs: int = 100


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove each host's boilerplate from `text`, and judge what is left.

    Adds the STATISTICS of the original text, `base_failed` (too short or too repetitive),
    `n_boilerplate_lines`, `kept_share`, `depleted` and `kept`. No row is dropped.

    Lines are compared by 64-bit hash, without case, with runs of white space as one space and runs
    of digits as one 0. Blank lines always stay. A null text stays null, and like an empty one has
    no words and is depleted. Rows without a host form one host. Rows with the same `doc_id`, null
    included, host and text count as one document and get the same result. An empty table gives an
    empty result.
    """
    key = row_key("doc_id", "text", host)
    measured = unique_column_name(docs, "measured")
    words = col(measured)["n_words"]
    repeats = col(measured)["n_repeat_words"]
    failed = (words < limits.least_words) | (
        100 * repeats > limits.most_repeat_percent * words
    )

    def verdict(found: Column) -> dict[str, Column]:
        share = when(words == 0, 0.0).otherwise(coalesce(found["kept_share"], lit(1.0)))
        depleted = (share == 0) | (share < limits.least_kept_share)
        return {
            "text": remove_lines(col("text"), found["numbers"]),
            **{name: col(measured)[name] for name in STATISTICS},
            "base_failed": failed,
            "n_boilerplate_lines": array_size_or_zero(found["numbers"]),
            "kept_share": share,
            "depleted": depleted,
            "kept": ~failed & ~depleted,
        }

    boilerplate = _find_boilerplate(
        stored(_explode_and_hash_lines(docs, key, host), "host-lines"), limits
    )
    with_statistics = with_costly_column(docs, measured, text_statistics(col("text")))
    return join_results(with_statistics, key, boilerplate, verdict).drop(measured)


def text_statistics(text: Column) -> Column:
    """A struct of the STATISTICS of a text, whose words are the runs between ASCII white space.

    `n_dup_lines` counts the lines with a word that equal an earlier line, and `n_repeat_words` the
    words in three-word windows that occur more than once.
    """
    text = coalesce(text, lit(""))
    worded_lines = F.filter(
        split_lines(text), lambda line: btrim(line, lit(ASCII_WHITESPACE)) != ""
    )
    repeated_lines = evaluate_once(
        worded_lines,
        lambda own: array_size_or_zero(own) - array_size_or_zero(array_distinct(own)),
    )

    def measure(words: Column) -> Column:
        return struct(
            array_size_or_zero(words).alias("n_words"),
            length(concat_ws("", words)).cast("long").alias("word_chars"),
            regexp_count(text, lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            repeated_lines.alias("n_dup_lines"),
            array_size_or_zero(
                when(size(words) > 3, _repeated_word_positions(words))
            ).alias("n_repeat_words"),
        )

    return evaluate_once(
        array_remove(split(_replace_with_spaces(text, ASCII_WHITESPACE), " "), ""),
        measure,
    )


def _repeated_word_positions(words: Column) -> Column:
    """The positions of the words in repeated windows; sorting makes equal windows neighbours.

    Plain numbers sort several times faster than structs. So the windows are first sorted as a hash
    with the start in its low half, and only those that share a hash are compared by their words.
    """

    def packed(start: Column) -> Column:
        return (
            shiftleft(xxhash64(words[start], words[start + 1], words[start + 2]), 32)
            + start
        )

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(0x7FFFFFFF).cast("int")
        content = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(content.alias("content"), start.alias("start"))

    windows = transform(sequence(lit(0), size(words) - 3), packed)
    suspects = transform(
        _find_duplicates_by_key(windows, lambda number: shiftright(number, 32)), spelled
    )
    starts = _find_duplicates_by_key(suspects, lambda window: window["content"])[
        "start"
    ]
    covered = transform(starts, lambda start: array(start, start + 1, start + 2))
    return array_distinct(flatten(covered))


def _find_duplicates_by_key(items: Column, head: Callable[[Column], Column]) -> Column:
    """The items that share their `head`, the part by which they sort first, with another."""

    def in_runs(ordered: Column) -> Column:
        def has_twin(own: Column, index: Column) -> Column:
            before = get(ordered, index - 1)
            after = get(ordered, index + 1)
            return head(own).isin(head(before), head(after))

        return F.filter(ordered, has_twin)

    return evaluate_once(sort_array(items), in_runs)


def _replace_with_spaces(text: Column, chars: str) -> Column:
    for char in chars.replace(" ", ""):
        text = replace(text, lit(char), lit(" "))
    return text


def _explode_and_hash_lines(docs: DataFrame, key: Column, host: str) -> DataFrame:
    """One narrow row per line that is not blank, with its length and that of all the text's."""
    plain = regexp_replace(lower("text"), r"[0-9]+", "0")
    spaced = regexp_replace(
        _replace_with_spaces(plain, ASCII_WHITESPACE.replace("\n", "")), "  +", " "
    )
    keyed = docs.select(key.alias("key"), xxhash64(host).alias("host"), "text")
    cut = with_costly_column(
        keyed, "lines", transform(split_lines(spaced), lambda x: trim(x))
    )
    return (
        with_costly_column(cut, "all_chars", length(concat_ws("", "lines")))
        .select("key", "host", "all_chars", posexplode("lines").alias("number", "line"))
        .filter(col("line") != "")
        .withColumns({"line": xxhash64("line"), "chars": length("line")})
    )


def _find_boilerplate(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """For each document with boilerplate, the `numbers` of these lines and its `kept_share`."""
    documents = count_distinct("key")
    hosts = lines.groupBy("host").agg(documents.alias("host_docs"))
    counts = lines.groupBy("host", "line").agg(documents.alias("line_docs"))
    repeated = counts.filter(
        col("line_docs") > min(limits.line_docs, limits.most_line_docs)
    )
    allowed = least(limits.line_share * col("host_docs"), lit(limits.most_line_docs))
    frequent = (
        lookup(repeated, hosts, ["host"], ["line"])
        .filter(col("line_docs") > allowed)
        .select("host", "line")
    )
    removed = (
        lookup(lines, frequent, ["host", "line"], ["key"])
        .groupBy("key", "all_chars")
        .agg(collect_set(struct("number", "chars")).alias("lines"))
    )
    left = aggregate(
        "lines", col("all_chars"), lambda chars, line: chars - line["chars"]
    )
    share = left / col("all_chars")
    return removed.select(
        "key", col("lines.number").alias("numbers"), share.alias("kept_share")
    )
