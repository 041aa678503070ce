"""Message field extraction and JSON schema profiling for raw payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    inline,
    lit,
    map_entries,
    regexp_count,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
)

from daytally.functions.dates import local_date, month_key, epoch_to_utc_timestamp
from daytally.functions.json_objects import json_type, with_json_value
from daytally.operators.entries import read_messages


def extract_message_fields(raw: DataFrame) -> DataFrame:
    """Parse the raw log's message rows into typed columns, adding the local date and month."""
    sent_date = local_date(col("sent"))
    messages = read_messages(raw).filter("is_message")
    return messages.select(
        "raw_event_id",
        "chat_id",
        "update_id",
        epoch_to_utc_timestamp(col("sent")).alias("sent_at"),
        sent_date.alias("local_date"),
        month_key(sent_date).alias("month_date"),
        "text",
    )


def profile_payload_fields(raw: DataFrame) -> DataFrame:
    """Count payloads by arrival month, JSON path and type.

    Payloads with the same schema have the same paths, so they are grouped by schema first and
    only one sample per group is flattened.
    """
    schema_counts = (
        with_json_value(raw, "payload", "document")
        .groupBy(
            month_key(col("received_at")).alias("month_date"),
            schema_of_variant("document").alias("layout"),
        )
        .agg(
            count("*").alias("payloads"),
            F.min("received_at").alias("first_received_at"),
            any_value("payload").alias("example"),
        )
    )
    object_count = regexp_count("layout", lit("OBJECT<"))
    fields = _flatten_json_fields(try_parse_json("example"), object_count)
    return (
        schema_counts.select(
            "month_date", "payloads", "first_received_at", inline(fields)
        )
        .groupBy("month_date", "path", "json_type")
        .agg(
            F.sum("payloads").alias("payloads"),
            F.min("first_received_at").alias("first_received_at"),
        )
    )


def _flatten_json_fields(document: Column, max_depth: Column) -> Column:
    """Return a document's distinct paths and types, expanding objects up to `max_depth` levels."""

    def expand_level(nodes: Column, _level: Column) -> Column:
        return flatten(transform(nodes, _expand_json_node))

    root = array(_make_json_node(lit(None).cast("string"), document))
    nodes = aggregate(array_repeat(lit(0), max_depth), root, expand_level)
    descendants = F.filter(nodes, lambda node: node["path"].isNotNull())
    return array_distinct(
        transform(descendants, lambda node: node.dropFields("unopened"))
    )


def _make_json_node(path: Column, value: Column) -> Column:
    return struct(
        path.alias("path"), json_type(value).alias("json_type"), value.alias("unopened")
    )


def _expand_json_node(node: Column) -> Column:
    members = map_entries(
        try_variant_get(node["unopened"], "$", "map<string, variant>")
    )
    children = transform(
        members,
        lambda item: _make_json_node(
            concat_ws(".", node["path"], item["key"]), item["value"]
        ),
    )
    visited_node = node.withField("unopened", lit(None).cast("variant"))
    return concat(array(visited_node), coalesce(children, array()))
