"""Render each chat's report page from the year-to-date comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from daytally.functions import markup
from daytally.functions.goals import RATIO_TYPE

# User-facing text and colours.
HEADING = "Tu Reporte Mensual de Hábitos"
YEAR_LEGEND, YEAR_COLOUR = "Promedio Anual", "#ff8c00"
MONTH_LEGEND, MONTH_COLOUR = "Mes Actual", "#4C72B0"

# Styles are inline because email clients strip stylesheets.
_BAR_TEMPLATE = (
    '<span style="display:inline-block;vertical-align:bottom;width:56px">'
    "<small>{label}</small>"
    '<span style="display:block;margin:0 8px;height:{height}px;background-color:{colour}">'
    "</span></span>"
)
_HABIT_TEMPLATE = (
    '<figure style="display:inline-block;margin:1em">{year_bar}{month_bar}'
    "<figcaption><strong>{title}</strong></figcaption></figure>"
)
_PAGE_TEMPLATE = (
    '<!DOCTYPE html>\n<html lang="es">\n'
    '<head><meta charset="utf-8"><title>{heading}</title></head>\n'
    '<body style="font:14px sans-serif;text-align:center">\n<h1>{heading}</h1>\n{habits}\n'
    '<footer><span style="color:{year_colour}">■</span> {year_legend} · '
    '<span style="color:{month_colour}">■</span> {month_legend}</footer>\n</body>\n</html>'
)
_SUMMARY_LINE_TEMPLATE = "{title}: {year} / {month}"


def with_layout_columns(comparison: DataFrame) -> DataFrame:
    """Add each habit's `title`, and a label and bar height per ratio. Null ratios render as 0."""
    ytd_ratio, current_ratio = (
        coalesce(name, lit(0).cast(RATIO_TYPE))
        for name in ("ytd_ratio", "current_ratio")
    )
    return comparison.withColumns(
        {
            "title": markup.sentence_case(col("name")),
            "ytd_label": markup.percent_label(ytd_ratio),
            "current_label": markup.percent_label(current_ratio),
            "ytd_height": markup.bar_height(ytd_ratio),
            "current_height": markup.bar_height(current_ratio),
        }
    )


def render_documents(comparison: DataFrame, month: str) -> DataFrame:
    """Render an HTML page and text summary per chat, with its named habits in code point order.

    Markup is added after the aggregation, so only the display fields are shuffled.
    """
    display_fields = struct(
        "name", "title", "ytd_label", "current_label", "ytd_height", "current_height"
    )
    chats = (
        with_layout_columns(comparison.filter(col("name").isNotNull()))
        .groupBy("chat_id")
        .agg(sort_array(collect_list(display_fields)).alias("habits"))
    )
    page = markup.fill_template(
        _PAGE_TEMPLATE,
        heading=lit(HEADING),
        habits=array_join(transform("habits", _render_habit_block), "\n"),
        year_colour=lit(YEAR_COLOUR),
        year_legend=lit(YEAR_LEGEND),
        month_colour=lit(MONTH_COLOUR),
        month_legend=lit(MONTH_LEGEND),
    )
    return chats.select(
        lit(month).alias("month_date"),
        "chat_id",
        size("habits").alias("habit_count"),
        array_join(transform("habits", _render_summary_line), "\n").alias("summary"),
        page.alias("html"),
    )


def _render_habit_block(habit: Column) -> Column:
    def render_bar(prefix: str, colour: str) -> Column:
        label = habit[f"{prefix}_label"]
        height = habit[f"{prefix}_height"]
        return markup.fill_template(
            _BAR_TEMPLATE, label=label, height=height, colour=lit(colour)
        )

    return markup.fill_template(
        _HABIT_TEMPLATE,
        title=markup.escape_html(habit["title"]),
        year_bar=render_bar("ytd", YEAR_COLOUR),
        month_bar=render_bar("current", MONTH_COLOUR),
    )


def _render_summary_line(habit: Column) -> Column:
    return markup.fill_template(
        _SUMMARY_LINE_TEMPLATE,
        title=habit["title"],
        year=habit["ytd_label"],
        month=habit["current_label"],
    )
