"""Column expressions for titles, labels, bar heights and HTML fragments."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    left,
    lit,
    lower,
    regexp_replace,
    replace,
    substr,
    upper,
)

# The ampersand comes first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}
FULL_BAR_PIXELS = 100


def sentence_case(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(left(text, lit(1))), lower(substr(text, lit(2))))


def percent_label(ratio: Column) -> Column:
    """Format a ratio with two decimal places as a label such as `85.7%`, `100.0%` or `-3.25%`."""
    return concat(regexp_replace(ratio.cast("string"), "0$", ""), lit("%"))


def bar_height(ratio: Column) -> Column:
    """Convert a ratio to pixels, truncated from a double, with a minimum of 1 and no maximum."""
    return greatest((ratio.cast("double") / 100 * FULL_BAR_PIXELS).cast("int"), lit(1))


def escape_html(text: Column) -> Column:
    """Escape text for use in HTML content and attribute values."""
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def fill_template(template: str, **values: Column) -> Column:
    """Render a template, replacing `{name}` placeholders with column values."""
    parts = []
    for literal, field_name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if field_name:
            parts.append(values[field_name].cast("string"))
    return concat(*parts)
