"""Definitions of all tables that the library reads or writes."""

from daytally.sources.schema import LOAD_TIME, Limit, Table

# Range and length constraints of the stored columns.
VALUE_LIMIT = Limit("value", "range", -999, 999)
MONTH_LIMIT = Limit("month_date", "length", 0, 6)
HABIT_LIMITS = (
    Limit("name", "length", 0, 50),
    Limit("unit", "length", 0, 50),
    Limit("monthly_target", "range", -(2**31), 2**31 - 1),
)
RAW_LIMITS = (
    Limit("data_source", "length", 0, 50),
    Limit("message_id", "length", 0, 100),
    Limit("run_id", "length", 0, 255),
)

# Input tables, maintained by upstream systems.

POLL_RESPONSES = Table(
    "poll_responses",
    {
        "response_id": "bigint",
        "run_id": "string",
        "polled_at": "timestamp_ntz",
        "body": "string",
    },
    key=("response_id",),
)
BOT_UPDATES = Table(
    "bot_updates",
    {
        "update_id": "bigint",
        "chat_id": "bigint",
        "message": "struct<message_id: bigint, date: bigint, text: string, caption: string>",
        "edited_message": (
            "struct<message_id: bigint, date: bigint, edit_date: bigint, text: string>"
        ),
    },
    key=("update_id",),
)
STAGED_LOGS = Table(
    "staged_logs",
    {"record_id": "bigint", "date": "date", "value": "bigint", "habit_id": "bigint"},
    key=("record_id",),
    limits=(VALUE_LIMIT,),
)
HABIT_EDITS = Table(
    "habit_edits",
    {
        "edit_id": "bigint",
        "edited_at": "timestamp_ntz",
        "chat_id": "bigint",
        "name": "string",
        "unit": "string",
        "monthly_target": "bigint",
        "is_active": "boolean",
    },
    key=("edit_id",),
    limits=HABIT_LIMITS,
)
CHATS = Table(
    "chats",
    {
        "chat_id": "bigint",
        "email": "string",
        "time_zone": "string",
        "moved_to": "bigint",
        "left_at": "timestamp_ntz",
    },
    key=("chat_id",),
)
MESSAGE_LABELS = Table(
    "message_labels",
    {"label_id": "bigint", "raw_event_id": "string", "label": "string"},
    key=("label_id",),
)
JOB_RUNS = Table(
    "job_runs",
    {
        "run_id": "string",
        "job_name": "string",
        "started_at": "timestamp_ntz",
        "state": "string",
    },
    key=("run_id",),
)

# The raw, core and mart layers. `update_id` is null on rows that were imported, not loaded.

RAW_EVENTS = Table(
    "raw_events",
    {
        "raw_event_id": "string",
        "received_at": "timestamp_ntz",
        "data_source": "string",
        "chat_id": "bigint",
        "message_id": "string",
        "run_id": "string",
        "payload": "string",
        "update_id": "bigint",
    },
    key=("raw_event_id",),
    dated_by="received_at",
    once_per_chat="message_id",
    limits=RAW_LIMITS,
    defaults={"raw_event_id": "uuid()", "received_at": LOAD_TIME},
)
HABITS = Table(
    "habits",
    {
        "habit_id": "bigint",
        "chat_id": "bigint",
        "name": "string",
        "unit": "string",
        "monthly_target": "int",
        "is_active": "boolean",
    },
    key=("habit_id",),
    once_per_chat="name",
    limits=HABIT_LIMITS,
    defaults={"is_active": "true"},
)
HABITS_LOGS = Table(
    "habits_logs",
    {
        "date": "date",
        "habit_id": "bigint",
        "value": "decimal(5,2)",
        "update_id": "bigint",
    },
    key=("date", "habit_id"),
    dated_by="date",
)
MONTHLY_PROGRESS = Table(
    "monthly_progress",
    {
        "month_date": "string",
        "habit_id": "bigint",
        "mtd_value": "decimal(12,2)",
        "last_updated_at": "timestamp_ntz",
    },
    key=("month_date", "habit_id"),
    dated_by="month_date",
    limits=(MONTH_LIMIT,),
)
MONTHLY_REPORT = Table(
    "monthly_report",
    {
        "month_date": "string",
        "habit_id": "bigint",
        "final_value": "decimal(12,2)",
        "target_value": "decimal(12,2)",
        "compliance_ratio": "decimal(5,2)",
        "created_at": "timestamp_ntz",
    },
    key=("month_date", "habit_id"),
    dated_by="month_date",
    limits=(MONTH_LIMIT,),
    defaults={"created_at": LOAD_TIME},
)
HABIT_CHILD_TABLES = (HABITS_LOGS, MONTHLY_PROGRESS, MONTHLY_REPORT)
LAYER_TABLES = (RAW_EVENTS, HABITS, *HABIT_CHILD_TABLES)

# Auxiliary tables maintained by the jobs.

OFFSETS = Table(
    "offsets",
    {"stage": "string", "next_offset": "bigint"},
    key=("stage", "next_offset"),
)
STORED_IDS = Table(
    "stored_ids",
    {"month_date": "string", "chat_id": "bigint", "block": "bigint", "bits": "bigint"},
    key=("month_date", "chat_id", "block"),
    dated_by="month_date",
)
CLEAN_RECORDS = Table(
    "clean_records",
    {
        "raw_event_id": "string",
        "run_id": "string",
        "update_id": "bigint",
        "habit_id": "bigint",
        "date": "date",
        "value": "int",
    },
    key=("raw_event_id",),
)
REBUILT_LOGS = Table(
    "rebuilt_logs",
    {
        "habit_id": "bigint",
        "date": "date",
        "chat_id": "bigint",
        "value": "decimal(5,2)",
        "update_id": "bigint",
        "raw_event_id": "string",
    },
    key=("habit_id", "date"),
    dated_by="date",
)
REPORT_DOCUMENTS = Table(
    "report_documents",
    {
        "month_date": "string",
        "chat_id": "bigint",
        "habit_count": "int",
        "summary": "string",
        "html": "string",
    },
    key=("month_date", "chat_id"),
    dated_by="month_date",
)
OUTBOX = Table(
    "outbox",
    {
        "month_date": "string",
        "chat_id": "bigint",
        "recipient": "string",
        "subject": "string",
        "summary": "string",
        "html": "string",
    },
    key=("month_date", "chat_id"),
    dated_by="month_date",
)
HELD_MAILS = Table(
    "held_mails",
    {
        "month_date": "string",
        "chat_id": "bigint",
        "recipient": "string",
        "subject": "string",
        "status": "string",
    },
    key=("month_date", "chat_id"),
    dated_by="month_date",
)

# Quarantine tables.

REJECTED_RESPONSES = Table(
    "rejected_responses",
    {**POLL_RESPONSES.columns, "reason": "string", "error_code": "bigint"},
    key=POLL_RESPONSES.key,
)
REJECTED_UPDATES = Table(
    "rejected_updates",
    {
        "update_id": "bigint",
        "chat_id": "bigint",
        "run_id": "string",
        "payload": "string",
        "reason": "string",
    },
    key=("update_id", "payload"),
)
REJECTED_MESSAGES = Table(
    "rejected_messages",
    {
        "raw_event_id": "string",
        "received_at": "timestamp_ntz",
        "chat_id": "bigint",
        "run_id": "string",
        "reason": "string",
        "keyword": "string",
        "payload": "string",
    },
    key=("raw_event_id",),
    dated_by="received_at",
)
REJECTED_RECORDS = STAGED_LOGS.quarantine()
REJECTED_EDITS = HABIT_EDITS.quarantine()
IMPORT_QUARANTINES = {table: table.quarantine("unimported") for table in LAYER_TABLES}
IMPORT_CONFLICTS = Table(
    "import_conflicts",
    {
        "table_name": "string",
        "chat_id": "bigint",
        "key_text": "string",
        "row_count": "bigint",
    },
    key=("table_name", "chat_id", "key_text"),
)
CLOSE_FAILURES = Table(
    "close_failures",
    {
        "month_date": "string",
        "habit_id": "bigint",
        "chat_id": "bigint",
        "monthly_target": "int",
        "final_value": "decimal(12,2)",
        "ratio": "decimal(12,2)",
        "reason": "string",
    },
    key=("month_date", "habit_id", "reason"),
    dated_by="month_date",
)

# Streaming output and state tables.

OUTCOME_COUNTS = Table(
    "outcome_counts",
    {"day": "date", "outcome": "string", "row_count": "bigint", "batch_id": "bigint"},
    key=("day", "outcome"),
)
GOAL_MARKS = Table(
    "goal_marks",
    {
        "update_id": "bigint",
        "habit_id": "bigint",
        "chat_id": "bigint",
        "date": "date",
        "value": "int",
        "monthly_target": "int",
    },
    key=("update_id",),
    dated_by="date",
)
GOAL_DAYS = Table(
    "goal_days", GOAL_MARKS.columns, key=("habit_id", "date"), dated_by="date"
)
GOAL_ALERTS = Table(
    "goal_alerts",
    {
        "habit_id": "bigint",
        "month_date": "string",
        "chat_id": "bigint",
        "update_id": "bigint",
        "date": "date",
    },
    key=("habit_id", "month_date"),
    dated_by="month_date",
)
SESSIONS = Table(
    "sessions",
    {
        "chat_id": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "messages": "bigint",
        "done_marks": "bigint",
    },
    key=("chat_id", "started_at"),
    dated_by="ended_at",
)
SESSION_CHANGES = Table(
    "session_changes",
    {**SESSIONS.columns, "absorbed": "boolean", "batch_id": "bigint"},
    key=(*SESSIONS.key, "absorbed"),
)
SESSION_UPDATES = Table(
    "session_updates",
    {"update_id": "bigint", "month_date": "string"},
    key=("update_id",),
    dated_by="month_date",
)
SESSION_REJECTS = Table(
    "session_rejects",
    {"update_id": "bigint", "chat_id": "bigint", "sent": "bigint", "reason": "string"},
    key=("update_id",),
)
# Spells and alerts are partitioned by the month the chat returned, and are `undated` until then.
ACTIVE_SPELLS = Table(
    "active_spells",
    {
        "chat_id": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "returned_at": "timestamp_ntz",
    },
    key=("chat_id", "started_at"),
    dated_by="returned_at",
)
LAPSE_ALERTS = Table(
    "lapse_alerts",
    {
        "chat_id": "bigint",
        "last_seen_at": "timestamp_ntz",
        "alert_at": "timestamp_ntz",
        "returned_at": "timestamp_ntz",
    },
    key=("chat_id", "last_seen_at"),
    dated_by="returned_at",
)

# Output tables that hold per-chat data, identified by `chat_id` or else by `habit_id`.
CHAT_DATA_TABLES = (
    *LAYER_TABLES,
    STORED_IDS,
    CLEAN_RECORDS,
    REBUILT_LOGS,
    REPORT_DOCUMENTS,
    OUTBOX,
    HELD_MAILS,
    REJECTED_UPDATES,
    REJECTED_MESSAGES,
    REJECTED_RECORDS,
    REJECTED_EDITS,
    *IMPORT_QUARANTINES.values(),
    IMPORT_CONFLICTS,
    CLOSE_FAILURES,
    GOAL_MARKS,
    GOAL_DAYS,
    GOAL_ALERTS,
    SESSIONS,
    SESSION_CHANGES,
    SESSION_REJECTS,
    ACTIVE_SPELLS,
    LAPSE_ALERTS,
)
# Columns that store the raw input of rows that could not be attributed to a single chat.
UNATTRIBUTED_TEXT_COLUMNS = {REJECTED_RESPONSES: "body", REJECTED_UPDATES: "payload"}
OUTPUT_TABLES = {
    table.name: table
    for table in (
        *CHAT_DATA_TABLES,
        REJECTED_RESPONSES,
        OFFSETS,
        OUTCOME_COUNTS,
        SESSION_UPDATES,
    )
}
