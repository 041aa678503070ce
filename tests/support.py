"""Test helpers for building small tables, collecting results and injecting job failures."""

import json
import threading
import traceback
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daytally import Warehouse
from daytally.sources import tables as t
from daytally.sources.schema import Table

ALL_TABLES = {
    *(value for value in vars(t).values() if isinstance(value, Table)),
    *t.IMPORT_QUARANTINES.values(),
}


def make_df(schema: Table | str, data: Iterable) -> DataFrame:
    """Create a DataFrame from dicts or tuples, filling omitted columns with null."""
    return SparkSession.active().createDataFrame(
        _to_arrow_table(schema, data), _to_spark_schema(schema)
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sort_nulls_last(tuple(row) for row in selected_df.collect())


def sort_nulls_last(records: Iterable[tuple]) -> list[tuple]:
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def append_rows(warehouse: Warehouse, table: Table, data: Iterable) -> None:
    warehouse.append(table, make_df(table, data).coalesce(1))


def snapshot_warehouse(
    warehouse: Warehouse, *excluded_columns: str
) -> dict[str, list[tuple]]:
    """Return the rows of every existing table by table name, excluding the given columns."""
    existing_tables = [table for table in ALL_TABLES if warehouse.exists(table)]
    return {
        table.name: rows(warehouse.read(table).drop(*excluded_columns))
        for table in existing_tables
    }


def write_tables(folder: Path, tables: Mapping[Table, Iterable]) -> str:
    """Write one Parquet file per table and return the folder path."""
    folder.mkdir(exist_ok=True)
    for table, data in tables.items():
        arrow_table = _to_arrow_table(table, data)
        if table in (t.RAW_EVENTS, t.HABITS_LOGS):
            arrow_table = arrow_table.drop_columns("update_id")
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def epoch(iso_timestamp: str) -> int:
    return int(datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC).timestamp())


def update(update_id, chat_id, message_id, text, sent_at="2026-03-10 15:00") -> dict:
    """Build a feed update. All chats and messages in the tests are synthetic."""
    message = {
        "message_id": message_id,
        "chat": {"id": chat_id},
        "date": epoch(sent_at),
        "text": text,
    }
    return {"update_id": update_id, "message": message}


def make_bot_updates_df(*updates: dict) -> DataFrame:
    """Create a `bot_updates` DataFrame from feed updates."""
    return make_df(
        t.BOT_UPDATES,
        [{**bot_update, "chat_id": _get_chat_id(bot_update)} for bot_update in updates],
    )


def make_responses_df(*bodies: list | str | None, run_id: str = "run") -> DataFrame:
    """Create a DataFrame of poll responses, wrapping each list of updates in a successful body."""
    serialized_bodies = [
        json.dumps({"ok": True, "result": body}) if isinstance(body, list) else body
        for body in bodies
    ]
    records = [
        (response_id, run_id, datetime(2026, 3, 11), body)
        for response_id, body in enumerate(serialized_bodies)
    ]
    return make_df(t.POLL_RESPONSES, records)


def raw_row(one: dict, run_id: str = "run", received: str = "2026-03-11 02:00") -> dict:
    """Convert a feed update to a `raw_events` row."""
    return {
        "raw_event_id": f"event-{one['update_id']}",
        "received_at": datetime.fromisoformat(received),
        "data_source": "import",
        "chat_id": _get_chat_id(one),
        "message_id": str(one["message"]["message_id"]),
        "run_id": run_id,
        "payload": json.dumps(one),
    }


class JobInterrupted(Exception):
    """Simulates any failure that aborts a job."""


def run_with_interruptions(
    warehouse: Warehouse, job: Callable[[Warehouse], object]
) -> int:
    """Fail a job once before each write, retry until it succeeds, and return the failure count."""
    interrupted_writes = set()
    lock = threading.Lock()

    class FlakyWarehouse(Warehouse):
        stopped = False

        def _write(self, table, df, *args):
            write_key = (
                table,
                *[
                    (frame.filename, frame.lineno)
                    for frame in traceback.extract_stack()
                ],
            )
            with lock:
                if write_key not in interrupted_writes:
                    if not self.stopped:
                        interrupted_writes.add(write_key)
                    self.stopped = True
                    raise JobInterrupted(table.name)
            super()._write(table, df, *args)

    while True:
        try:
            job(FlakyWarehouse(warehouse.spark, warehouse.root))
        except JobInterrupted:
            continue
        return len(interrupted_writes)


def _get_chat_id(one: dict) -> int | None:
    return one["message"]["chat"]["id"] if "message" in one else None


def _to_spark_schema(schema: Table | str) -> StructType:
    return StructType.fromDDL(schema if isinstance(schema, str) else schema.ddl)


def _to_arrow_table(schema: Table | str, data: Iterable) -> pa.Table:
    spark_schema = _to_spark_schema(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=False))
        )
        for row in data
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
