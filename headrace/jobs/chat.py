"""Chat jobs: message ingestion and reports on the five chat tables."""

from pyspark.sql import DataFrame, SparkSession

from headrace.connectors import chat
from headrace.functions.sql import (
    aggregate,
    with_columns,
    is_in,
    literal,
    project,
    union_by_name,
)
from headrace.jobs.common import MICRO_BATCHES, load
from headrace.operators.changes import build_scd2_history
from headrace.operators.joins import lookup_join
from headrace.operators.ranking import top_k
from headrace.sources.landing import CHAT_MESSAGES, DIRECTORY_SNAPSHOTS
from headrace.sources.reader import Reader


def chat_messages_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert messages and replies from all channels, applying tombstones as hard deletes."""
    tables = load(
        spark,
        landing_dir,
        warehouse_dir,
        chat.TABLES,
        *chat.MESSAGE_TABLES,
        micro_batches=MICRO_BATCHES,
    )
    return union_by_name(tables).selectExpr(
        "message_id",
        f"{chat.MESSAGE_TABLE_EXPR} AS table_name",
        "team_id",
        "channel_id",
        "parent_message_id",
        "created_at",
        "modified_at",
        "importance",
        "subject",
        "sender.user_id AS sender_id",
        "body.content",
        "coalesce(json_array_length(reactions), 0) AS reaction_count",
        "reactions AS reactions_json",
    )


def chat_message_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each message's subject and content. Reactions do not create new versions."""
    reader = Reader(spark, landing_dir)
    messages = reader.new(CHAT_MESSAGES).filter("removed IS NOT TRUE")
    upserts = messages.select(
        "message_id", "delivery_no", "modified_at", "subject", "body.content"
    )
    deletes = chat.removals(reader).select("message_id", "modified_at")
    versions = build_scd2_history(
        upserts,
        ["message_id"],
        "modified_at",
        deletes=deletes,
        tie_break=["delivery_no"],
    )
    return versions.drop("modified_at")


def chat_channel_activity(
    spark: SparkSession, landing_dir: str, *, top: int = 20
) -> DataFrame:
    """Return the top channels by active message count. Channels with the same team and channel name are combined."""
    messages = chat.get_active_messages(
        CHAT_MESSAGES.read(spark, landing_dir), "team_id", "channel_id", "created_at"
    )
    channels = aggregate(
        messages.filter("parent_message_id IS NULL"),
        ["team_id", "channel_id"],
        messages="count(*)",
        latest="max(modified_at)",
        oldest="min(created_at)",
    )
    directory = chat.get_current_directory(
        DIRECTORY_SNAPSHOTS.read(spark, landing_dir), "display_name"
    )
    for entity in ("team", "channel"):
        aliases = {f"{entity}_id": "entity_id", f"{entity}_name": "display_name"}
        channels = lookup_join(
            channels,
            project(directory.filter(f"entity = '{entity}s'"), **aliases),
            [f"{entity}_id"],
        )
    activity = aggregate(
        channels,
        ["team_name", "channel_name"],
        message_count="sum(messages)",
        latest_message="max(latest)",
        oldest_message="min(oldest)",
    )
    return top_k(
        activity, [], "message_count DESC, team_name, channel_name", top
    ).select("place", *activity.columns)


def chat_thread_activity(
    spark: SparkSession, landing_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the top active messages by active reply count, each with a short preview."""
    messages = with_columns(
        CHAT_MESSAGES.read(spark, landing_dir), preview="left(body.content, 80)"
    )
    output_cols = ("subject", "preview", "created_at")
    # Group each message with its replies to avoid a self-join.
    is_reply = "parent_message_id IS NOT NULL"
    threads = aggregate(
        with_columns(
            chat.get_active_messages(messages, *output_cols),
            message_id="coalesce(parent_message_id, message_id)",
        ),
        ["message_id"],
        opener=f"max(struct({', '.join(output_cols)})) FILTER (WHERE NOT {is_reply})",
        reply_count=f"count_if({is_reply})",
        latest_reply=f"max(modified_at) FILTER (WHERE {is_reply})",
    ).filter("opener IS NOT NULL AND reply_count > 0")
    top_threads = top_k(
        threads, [], "reply_count DESC, latest_reply DESC, message_id", top
    )
    return top_threads.select(
        "place", "message_id", "opener.*", "reply_count", "latest_reply"
    )


def chat_most_recent(
    spark: SparkSession, landing_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the latest rows from each of the five chat tables as a data freshness check."""
    latest_rows = top_k(
        _read_all_rows(spark, landing_dir),
        ["table_name"],
        "sort_time DESC, record_id",
        top,
    )
    return latest_rows.select(
        "table_name", "place", "record_id", "sort_time", "preview"
    )


def chat_table_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count the rows in each of the five chat tables, including empty tables."""
    directory = chat.get_current_directory(DIRECTORY_SNAPSHOTS.read(spark, landing_dir))
    messages = chat.get_active_messages(CHAT_MESSAGES.read(spark, landing_dir))
    return union_by_name(
        [
            _count_rows_by_table(directory, "entity", chat.DIRECTORY_TABLES),
            _count_rows_by_table(
                messages, chat.MESSAGE_TABLE_EXPR, chat.MESSAGE_TABLES
            ),
        ]
    )


def _count_rows_by_table(
    rows: DataFrame, table: str, table_names: tuple[str, ...]
) -> DataFrame:
    counts = aggregate(
        rows,
        [],
        **{name: f"count_if({table} = {literal(name)})" for name in table_names},
    )
    return counts.unpivot([], list(table_names), "table_name", "row_count")


def _read_all_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    snapshots = with_columns(
        DIRECTORY_SNAPSHOTS.read(spark, landing_dir), preview="left(display_name, 100)"
    )
    raw_messages = with_columns(
        CHAT_MESSAGES.read(spark, landing_dir), preview="left(body.content, 100)"
    )
    directory = chat.get_current_directory(snapshots, "created_at", "preview").filter(
        is_in("entity", chat.DIRECTORY_TABLES)
    )
    messages = chat.get_active_messages(raw_messages, "preview")
    directory_rows = project(
        directory,
        "preview",
        table_name="entity",
        record_id="entity_id",
        sort_time="created_at",
    )
    message_rows = project(
        messages,
        "preview",
        table_name=chat.MESSAGE_TABLE_EXPR,
        record_id="message_id",
        sort_time="modified_at",
    )
    return union_by_name([directory_rows, message_rows])
