"""Text file exports for external consumers. Exports never overwrite an existing directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from daytally.operators.mails import build_mime_messages
from daytally.sources.schema import Table
from daytally.sources.tables import HABITS, HABITS_LOGS, OUTBOX, REPORT_DOCUMENTS
from daytally.sources.warehouse import Snapshot

STATEMENT_ORDER = ("chat_id", "habit_id", "date")
STATEMENT_INDEX = "chat_id bigint, file string, row_count bigint"
STATEMENT = Table(
    "statement",
    {
        "habit_id": "bigint",
        "date": "date",
        "value": "decimal(5,2)",
        "chat_id": "bigint",
        "name": "string",
        "unit": "string",
        "monthly_target": "int",
    },
    key=("habit_id", "date"),
)


def export_statement(source: Snapshot, month: str, folder: str) -> None:
    """Write a month's facts with their habit settings as UTF-8 JSON Lines, sorted by chat.

    Unlike CSV, JSON Lines distinguishes a null from an empty name and stays splittable whatever a
    name contains. The files in `rows` are roughly equal in size and, in file name order, globally
    sorted by chat, habit and date. Each chat's rows are therefore contiguous, within one file or
    across adjacent files, and `index` lists the files for each chat.
    """
    facts = source.read(HABITS_LOGS, [month]).join(source.read(HABITS), "habit_id")
    _export_by_chat(STATEMENT.conform(facts), STATEMENT_ORDER, folder)


def read_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported statement, failing on any malformed record."""
    return spark.read.json(f"{folder}/rows", schema=STATEMENT.ddl, mode="FAILFAST")


def read_statement_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported statement's index of row counts per chat and file."""
    return spark.read.json(f"{folder}/index", schema=STATEMENT_INDEX, mode="FAILFAST")


def export_pages(source: Snapshot, month: str, folder: str) -> None:
    """Write a month's reports as JSON Lines (`chat_id`, `html`) in the statement file layout."""
    pages = source.read(REPORT_DOCUMENTS, [month]).select("chat_id", "html")
    _export_by_chat(pages, ["chat_id"], folder)


def export_page(source: Snapshot, month: str, chat_id: int, folder: str) -> None:
    """Write one chat's report as a single UTF-8 HTML file, which is empty if there is no report."""
    page = source.read(REPORT_DOCUMENTS, [month]).filter(col("chat_id") == chat_id)
    page.select("html").repartition(1).write.text(folder)


def export_mails(
    source: Snapshot, month: str, folder: str, sender: str, now: datetime
) -> None:
    """Write a month's outbox as JSON Lines, with a recipient and full MIME message per record."""
    build_mime_messages(source.read(OUTBOX, [month]), sender, now).write.json(folder)


def _export_by_chat(df: DataFrame, sort_columns: Sequence[str], folder: str) -> None:
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    sorted_df.write.json(f"{folder}/rows", encoding="UTF-8", ignoreNullFields=False)

    exported_df = df.sparkSession.read.json(
        f"{folder}/rows", schema=df.schema, mode="FAILFAST"
    )
    by_chat_and_file = exported_df.groupBy(
        "chat_id", col("_metadata.file_name").alias("file")
    )
    by_chat_and_file.agg(count("*").alias("row_count")).write.json(f"{folder}/index")
