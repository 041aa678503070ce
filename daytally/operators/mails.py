"""Add recipients to reports and build MIME messages. This module does not send email."""

from datetime import UTC, datetime
from email.header import Header
from email.utils import format_datetime, formataddr, parseaddr

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import base64, col, encode, lit, regexp_replace

from daytally.functions.columns import first_matching_label, trim_to_null
from daytally.functions.dates import as_utc, utc_literal
from daytally.functions.markup import fill_template

# User-facing subject line.
SUBJECT = "🚀 Tu Reporte Mensual de Hábitos"

# Base64 text has no hyphen, so the boundary cannot occur within a part.
_MIME_TEMPLATE = """\
From: {sender}
To: {recipient}
Subject: {subject}
Date: {date}
Message-ID: <report.{month}.{chat}@{domain}>
MIME-Version: 1.0
Content-Type: multipart/alternative; boundary="report-part"

--report-part
Content-Type: text/plain; charset="utf-8"
Content-Transfer-Encoding: base64

{summary}
--report-part
Content-Type: text/html; charset="utf-8"
Content-Transfer-Encoding: base64

{html}
--report-part--
""".replace("\n", "\r\n")


def add_recipients(
    documents: DataFrame, chats: DataFrame, as_of: datetime
) -> DataFrame:
    """Add `recipient`, `subject` and a `status` of `closed`, `no_address` or `ready`."""
    addresses = chats.select(
        "chat_id", "left_at", trim_to_null(col("email")).alias("recipient")
    )
    status = first_matching_label(
        {
            "closed": col("left_at") < utc_literal(as_of),
            "no_address": col("recipient").isNull(),
            "ready": lit(True),
        }
    )
    return (
        documents.join(addresses, "chat_id", "left")
        .withColumns({"subject": lit(SUBJECT), "status": status})
        .drop("left_at")
    )


def build_mime_messages(outbox: DataFrame, sender: str, now: datetime) -> DataFrame:
    """Build a MIME `message` with plain-text and HTML parts for each outbox row.

    The Message-ID depends only on chat and month, so a relay can detect duplicate exports.
    Addresses are user input, so control characters are replaced to prevent header injection.
    """
    name, address = parseaddr(sender)
    if "@" not in address:
        raise ValueError(f"the sender {sender!r} is not a mail address")
    message = fill_template(
        _MIME_TEMPLATE,
        sender=lit(formataddr((name, address))),
        recipient=regexp_replace("recipient", r"\p{Cntrl}+", " "),
        subject=lit(Header(SUBJECT, "utf-8").encode(linesep="\r\n")),
        date=lit(format_datetime(as_utc(now).replace(tzinfo=UTC))),
        month=col("month_date"),
        chat=col("chat_id"),
        domain=lit(address.rpartition("@")[2]),
        summary=_base64_lines("summary"),
        html=_base64_lines("html"),
    )
    return outbox.select("chat_id", "month_date", "recipient", message.alias("message"))


def _base64_lines(column: str) -> Column:
    return base64(encode(column, "UTF-8"))
