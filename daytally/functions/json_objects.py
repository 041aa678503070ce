"""Strict parsing of JSON objects.

By default, `from_json` ignores trailing content, returns partial results for malformed input and
coerces any value to a string. Here, input that is not exactly one JSON object yields no fields,
and a field whose JSON type does not match the schema is null. Duplicate keys resolve to the last
value; parsing JSON also configures the session's variant parser to behave this way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    schema_of_variant,
    size,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from daytally.functions.columns import with_costly_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}
# Characters that can start a JSON number, object or array.
_NON_STRING_START_CHARS = "-0123456789{["


def with_json_object(
    df: DataFrame, source: str, output_col: str, schema: StructType
) -> DataFrame:
    """Parse column `source` with `schema` into the struct `output_col`; null if not an object.

    Non-string values in string fields are returned as JSON text; see `get_string_field`.
    """
    _allow_duplicate_json_keys(df)
    text = col(source)
    envelope_schema = (
        StructType()
        .add("items", ArrayType(schema))
        .add("bytes", LongType())
        .add("mismatch", StringType())
    )
    parsed_df = with_costly_column(
        df,
        output_col,
        from_json(_wrap_in_envelope(text), envelope_schema, _STRICT_JSON_OPTIONS),
    )
    envelope = col(output_col)
    # `mismatch` indicates either a type mismatch or a syntax error; only those rows are reparsed.
    is_valid = (
        (envelope["bytes"] == octet_length(text))
        & (size(envelope["items"]) == 1)
        & (
            envelope["mismatch"].isNull()
            | try_parse_json(_wrap_in_envelope(text)).isNotNull()
        )
    )
    return parsed_df.withColumn(output_col, when(is_valid, get(envelope["items"], 0)))


def get_string_field(source: str, struct_col: str, path: str) -> Column:
    """Return the field at dotted `path` in `struct_col` if it is a JSON string in column `source`.

    The JSON is reparsed only when the value looks like another type, and the value is set to null
    only if reparsing confirms that it is not a string.
    """
    value = col(f"{struct_col}.{path}")
    is_ambiguous = lit(_NON_STRING_START_CHARS).contains(
        value.substr(1, 1)
    ) | value.isin("true", "false")
    variant = try_variant_get(try_parse_json(source), f"$.{path}", "variant")
    is_string = when(is_ambiguous, schema_of_variant(variant) == "STRING")
    return when(coalesce(is_string, lit(True)), value)


def with_json_value(df: DataFrame, source: str, output_col: str) -> DataFrame:
    """Parse column `source` into the variant `output_col`; null unless exactly one JSON value."""
    _allow_duplicate_json_keys(df)
    text, envelope = col(source), col(output_col)
    is_fully_parsed = try_variant_get(envelope, "$.bytes", "bigint") == octet_length(
        text
    )
    first, second = (
        try_variant_get(envelope, f"$.items[{index}]", "variant") for index in (0, 1)
    )
    parsed_df = with_costly_column(
        df, output_col, try_parse_json(_wrap_in_envelope(text))
    )
    return parsed_df.withColumn(
        output_col, when(is_fully_parsed & second.isNull(), first)
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, boolean, null or number."""
    type_name = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(type_name == "OBJECT", "object")
        .when(type_name == "ARRAY", "array")
        .when(type_name == "STRING", "string")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name == "VOID", "null")
        .otherwise("number")
    )


def _allow_duplicate_json_keys(df: DataFrame) -> None:
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _wrap_in_envelope(text: Column) -> Column:
    """Wrap the text in an envelope so the parser must consume all of it to reach the last field.

    That field holds the byte length, which will not match if the text closes the envelope early.
    """
    byte_length = octet_length(text).cast("string")
    return concat(lit('{"items":['), text, lit('],"bytes":'), byte_length, lit("}"))
