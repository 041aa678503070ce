"""Tests for user-facing pages, emails, statements and keyboards. All addresses are synthetic."""

import email
import email.policy
import html
import json
import re
from datetime import date, datetime
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.errors import AnalysisException

from daytally.operators.entries import parse_texts
from daytally.operators.keyboards import SLEEP_HINT, build_keyboard_requests
from daytally.operators.mails import SUBJECT, build_mime_messages
from daytally.operators.reports import with_layout_columns, render_documents
from daytally.plans import reports
from daytally.sources import exports
from daytally.sources import tables as t
from tests.support import make_df, rows, append_rows

COMPARISON_SCHEMA = (
    "chat_id bigint, name string, ytd_ratio decimal(5,2), current_ratio decimal(5,2)"
)


def parse_mail(message):
    return email.message_from_string(message, policy=email.policy.strict)


def test_labels_and_bar_heights_match_python_floats_for_all_ratios(spark):
    ratios_df = spark.range(-99_999, 100_000).selectExpr(
        "'' AS name",
        "CAST(id * 0.01 AS decimal(5,2)) AS ytd_ratio",
        "ytd_ratio AS current_ratio",
    )
    for row in with_layout_columns(ratios_df).toArrow().to_pylist():
        ratio = float(row["ytd_ratio"])
        assert row["ytd_label"] == row["current_label"] == f"{ratio}%"
        assert (
            row["ytd_height"] == row["current_height"] == max(1, int(ratio / 100 * 100))
        )


def test_page_renders_named_habits_escaped_and_in_code_point_order(spark):
    habits = [
        (1, "ñu de NOCHE", 29, 150),
        (1, '<b a="1">&\'', None, Decimal("-3.25")),
        (1, "Zumba {title}", Decimal("85.70"), 100),
        (1, None, 1, 1),
        (2, None, 1, 1),
    ]
    (document,) = render_documents(
        make_df(COMPARISON_SCHEMA, habits), "202603"
    ).collect()

    titles = re.findall("<strong>([^<>]*)</strong>", document.html)
    assert list(map(html.unescape, titles)) == [
        '<b a="1">&\'',
        "Zumba {title}",
        "Ñu de noche",
    ]
    assert re.findall(
        r"<small>(.*?)</small>.*?height:(\d+)px;.*?:(#\w+)", document.html
    ) == [
        ("0.0%", "1", "#ff8c00"),
        ("-3.25%", "1", "#4C72B0"),
        ("85.7%", "85", "#ff8c00"),
        ("100.0%", "100", "#4C72B0"),
        ("29.0%", "28", "#ff8c00"),
        ("150.0%", "150", "#4C72B0"),
    ]
    assert "<h1>Tu Reporte Mensual de Hábitos</h1>" in document.html
    assert document.habit_count == 3


def test_ready_emails_round_trip_report_content(spark, medium_tables):
    documents = reports.report_documents(spark, medium_tables).collect()
    documents_by_chat = {document.chat_id: document for document in documents}
    outbox_df = reports.report_outbox(spark, medium_tables).filter("status = 'ready'")
    messages_df = reports.report_mail_messages(spark, medium_tables)
    assert rows(messages_df, "chat_id", "recipient") == rows(
        outbox_df, "chat_id", "recipient"
    )

    message_ids = set()
    for chat_id, recipient, message in rows(
        messages_df, "chat_id", "recipient", "message"
    ):
        mail = parse_mail(message)
        message_ids.add(mail["Message-ID"])
        assert (mail["To"], mail["Subject"]) == (recipient, SUBJECT)
        assert mail.get_body("html").get_content() == documents_by_chat[chat_id].html
        assert (
            mail.get_body("plain").get_content() == documents_by_chat[chat_id].summary
        )
        assert max(map(len, message.split("\r\n"))) <= 78
    assert len(message_ids) == outbox_df.count() > 0


def test_prevents_header_injection_and_rejects_invalid_sender(spark):
    outbox_df = make_df(
        t.OUTBOX, [("202603", 1, "a@example.test\r\nBcc: b@example.test", "", "x", "y")]
    )
    (mail,) = build_mime_messages(
        outbox_df, "Hábitos <bot@example.test>", datetime(2026, 4, 1)
    ).collect()
    assert "Bcc" not in email.message_from_string(mail.message)
    with pytest.raises(ValueError, match="sender"):
        build_mime_messages(outbox_df, "nobody", datetime(2026, 4, 1))


def test_statement_export_preserves_values_and_sorts_by_chat(
    spark, warehouse, tmp_path
):
    names = [None, "", ' a,\n"b"\\ ', "🎸"]
    append_rows(warehouse, t.HABITS, [(n, n % 3, names[n % 4]) for n in range(12)])
    days = [date(2026, 2, 28), date(2026, 3, 1), date(2026, 3, 31), date(2026, 4, 1)]
    append_rows(
        warehouse, t.HABITS_LOGS, [(day, n, None) for day in days for n in range(13)]
    )
    output_dir = tmp_path / "statement"
    exports.export_statement(warehouse, "202603", str(output_dir))

    assert rows(
        exports.read_statement(spark, str(output_dir)), "habit_id", "date", "name"
    ) == [(n, day, names[n % 4]) for n in range(12) for day in days[1:3]]
    text = "".join(
        file.read_text("utf-8") for file in sorted(output_dir.glob("rows/*.json"))
    )
    chat_ids = [json.loads(line)["chat_id"] for line in text.splitlines()]
    assert [chat_id for chat_id, _ in groupby(chat_ids)] == [0, 1, 2]
    with pytest.raises(AnalysisException, match="already exists"):
        exports.export_statement(warehouse, "202603", str(output_dir))


def test_keyboards_contain_only_parseable_buttons(spark):
    habits = [
        (1, 1, "ingles"),
        (2, 1, "gym"),
        (3, 1, "leer", None, 1, False),
        (4, 1, "Leer"),
    ]
    other_chat_habits = [(5, 2, "dormir"), (6, 3, "yoga"), (7, 4, "gym"), (8, 5, "gym")]
    chats = [(4, None, None, 1), (5, None, None, None, datetime(2026, 1, 1))]
    actual = rows(
        build_keyboard_requests(
            make_df(t.HABITS, habits + other_chat_habits), make_df(t.CHATS, chats)
        )
    )
    assert [(chat_id, button_count) for chat_id, button_count, _ in actual] == [
        (1, 4),
        (2, 0),
    ]

    keyboard_request, sleep_only_request = (
        json.loads(request) for _, _, request in actual
    )
    assert sleep_only_request == {"chat_id": 2, "text": SLEEP_HINT}
    buttons = [
        button
        for pair in keyboard_request["reply_markup"]["keyboard"]
        for button in pair
    ]
    assert rows(parse_texts(make_df("text string", buttons)), "keyword", "value") == [
        ("gym", 0),
        ("gym", 1),
        ("ingles", 0),
        ("ingles", 1),
    ]
