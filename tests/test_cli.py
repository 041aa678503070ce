"""Tests for the CLI. The chat, messages and email address are synthetic."""

import json
from datetime import date, datetime

import pytest

from daytally import Warehouse, cli
from daytally.sources import tables as t
from tests.support import rows, update, write_tables


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    """Return a CLI runner that expands `~` to the test's temporary directory."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_end_to_end_from_import_to_purge(spark, run, tmp_path, capsys):
    inputs = {
        **dict.fromkeys(t.LAYER_TABLES, ()),
        t.HABIT_EDITS: [(1, datetime(2026, 3, 1), 7, "gym", None, 4)],
        t.STAGED_LOGS: [],
        t.CHATS: [(7, "ana@example.test", None, None, datetime(2026, 5, 1))],
        t.JOB_RUNS: [("daily__2026-03-11T02:00", "daily", None, "failed")],
    }
    write_tables(tmp_path / "in", inputs)
    (tmp_path / "polls").mkdir()
    body = {
        "ok": True,
        "result": [update(4, 7, 1, "gym ❌"), update(5, 7, 2, "gym ✅")],
    }
    (tmp_path / "polls/0.json").write_text(json.dumps(body, indent=2))
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/0.jsonl").write_text(
        json.dumps(update(6, 7, 3, "gym ✅", "2026-03-13"))
    )

    run("create --warehouse ~/w --source ~/in --offset 5")
    run(
        "daily --warehouse ~/w --inputs ~/in --response-files ~/polls --as-of 2026-03-11T02:00"
    )
    run("next-offset --warehouse ~/w")
    assert capsys.readouterr().out == "6\n"
    run("load-habits --warehouse ~/w --inputs ~/in")
    run("load-staged --warehouse ~/w --inputs ~/in")
    run("stream --warehouse ~/w --job daily-load --folder ~/lines --json-lines")
    run("compact --warehouse ~/w --table raw_events")
    run("rebuild --warehouse ~/w --publish")
    run("rerun --warehouse ~/w --inputs ~/in")
    run("backfill --warehouse ~/w --as-of 2026-03-20")
    run("monthly --warehouse ~/w --inputs ~/in --as-of 2026-04-01T05:00")
    run("export-statement --warehouse ~/w --month 202603 --to ~/statement")
    run("export-pages --warehouse ~/w --month 202603 --to ~/pages")
    run("export-pages --warehouse ~/w --month 202603 --to ~/page --chat-id 7")
    run(
        "export-mails --warehouse ~/w --month 202603 --to ~/mails --sender bot@example.test"
    )

    warehouse = Warehouse(spark, tmp_path / "w")
    daily_values = rows(warehouse.read(t.HABITS_LOGS), "date", "value")
    assert daily_values == [(date(2026, 3, 10), 1), (date(2026, 3, 12), 1)]
    assert "unchanged" in capsys.readouterr().out
    (page,) = (tmp_path / "page").glob("part-*")
    assert "50.0%" in (html := page.read_text("utf-8").removesuffix("\n"))
    assert rows(spark.read.json(f"{tmp_path}/pages/rows")) == [(7, html)]
    assert rows(spark.read.json(f"{tmp_path}/pages/index"), "chat_id", "row_count") == [
        (7, 1)
    ]
    assert rows(spark.read.json(f"{tmp_path}/mails"), "recipient") == [
        ("ana@example.test",)
    ]
    assert spark.read.json(f"{tmp_path}/statement/rows").count() == 2

    run("rerun --warehouse ~/w --inputs ~/in --run-id stream__0")
    run("load-run --warehouse ~/w --run-id stream__0 --as-of 2026-03-20")
    run("load-run --warehouse ~/w --run-id unknown --as-of 2026-03-20")
    stdout = capsys.readouterr().out
    assert all(
        fragment in stdout
        for fragment in ("unchanged", "0: 1 loaded", "unknown: no raw rows")
    )

    run("purge --warehouse ~/w --inputs ~/in --before 2026-06-01")
    assert "raw_events: 2 rows taken out" in capsys.readouterr().out


def test_accepts_query_specific_options(spark, run, small_tables, tmp_path, capsys):
    run(f"query unrecognised_texts --folder {small_tables} --top 2 --output ~/top")
    assert set(rows(spark.read.parquet(f"{tmp_path}/top"), "rank")) == {(1,), (2,)}
    run(f"query goal_pace --folder {small_tables} --as-of 2026-04-10")
    assert "projected" in capsys.readouterr().out


def test_reports_missing_required_option(run, capsys):
    with pytest.raises(SystemExit):
        run("daily --warehouse ~/w --inputs ~/in")
    assert "--as-of" in capsys.readouterr().err
