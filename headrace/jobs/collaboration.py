"""Ingestion jobs for the code hosting, mail and drive sources."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from headrace.connectors import code, drive, mail
from headrace.connectors.mail_search import get_header, build_message_filter
from headrace.functions.sql import with_columns, literal, project, union_by_name
from headrace.jobs.common import field_names, join_array, load
from headrace.plans.spec import TableConfig
from headrace.sources.landing import API_EXCHANGES
from headrace.sources.reader import Options, Reader


def code_issues_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the current issues, pull requests and comments of all repositories, each into its own table."""
    tables = load(spark, landing_dir, warehouse_dir, code.TABLES, *code.FEEDS)
    return union_by_name(
        with_columns(table, feed=literal(feed))
        for table, feed in zip(tables, code.FEEDS.values())
    ).selectExpr(
        "feed",
        "id",
        *code.REPOSITORY,
        "number",
        "title",
        "state",
        "user.login AS user_login",
        f"{join_array('labels.name')} AS labels",
        "body",
        "created_at",
        "updated_at",
    )


def code_pull_requests_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    repository: str | None = None,
) -> DataFrame:
    """Load full pull request records into two tables: all pull requests, and the latest closed version of each."""
    states = ("all", "closed")
    options = {"landed_in": API_EXCHANGES.name, "repository": repository}
    configs = [
        TableConfig(
            "pull_requests", f"pulls_{state}", options={**options, "state": state}
        )
        for state in states
    ]
    tables = load(spark, landing_dir, warehouse_dir, code.TABLES, *configs)
    return union_by_name(
        with_columns(table, destination=literal(state))
        for table, state in zip(tables, states)
    ).selectExpr(
        "destination",
        "id",
        *code.REPOSITORY,
        "number",
        "state",
        "title",
        "draft",
        "user.login AS user_login",
        "base.ref AS base_ref",
        "head.ref AS head_ref",
        "head.sha AS head_sha",
        "merge_commit_sha",
        *(f"{event}_at" for event in ("created", "updated", "closed", "merged")),
        f"{field_names('raw_json')} AS field_names",
    )


def code_commits_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append flattened commits with their repository columns. Redelivered commits are not deduplicated."""
    [commits] = load(spark, landing_dir, warehouse_dir, code.TABLES, "commits")
    return commits.drop("raw_json")


def code_reviews_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the reviews of every listed pull request, with the repository and pull request number."""
    [reviews] = load(spark, landing_dir, warehouse_dir, code.TABLES, "reviews")
    source_columns = ("page_no", "position", *code.REPOSITORY, "pull_number")
    return reviews.selectExpr(
        *source_columns,
        "id AS review_id",
        "user.login AS user_login",
        "state",
        "body",
        "submitted_at",
    )


def mail_messages_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sync each mailbox's non-deleted messages from its initial load and history log."""
    [messages] = load(spark, landing_dir, warehouse_dir, mail.TABLES, "messages")
    return messages.selectExpr(
        "mailbox",
        "id",
        "thread_id",
        "history_id",
        "internal_date",
        f"{join_array('label_ids')} AS label_ids",
        "snippet",
        "size_estimate",
        "array_size(payload.headers) AS header_count",
    )


def mail_search_messages(
    spark: SparkSession,
    landing_dir: str,
    *,
    searches: Mapping[str, Options],
    run_time: datetime,
) -> DataFrame:
    """Return the messages in each mailbox's initial load that match each named search, in a single pass."""
    match_exprs = (
        f"IF({build_message_filter({'run_time': str(run_time), **options})}, {literal(name)}, NULL)"
        for name, options in searches.items()
    )
    return mail.read_initial_load(Reader(spark, landing_dir)).selectExpr(
        f"explode(array_compact(array({', '.join(match_exprs)}))) AS search_name",
        "mailbox",
        "id",
        "thread_id",
        "internal_date",
        f"{get_header('From')} AS sender",
        f"{get_header('Subject')} AS subject",
    )


def mail_threads_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sync mail threads. A thread is deleted only when all of its messages are deleted."""
    [threads] = load(spark, landing_dir, warehouse_dir, mail.TABLES, "threads")
    return threads


def mail_labels_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each mailbox's labels, with their message counts where the details could be fetched."""
    [labels] = load(spark, landing_dir, warehouse_dir, mail.TABLES, "labels")
    return labels.withColumnRenamed("type", "label_type")


def sheet_values_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest snapshot of each sheet and return one row per cell, with its normalized column name."""
    [rows] = load(spark, landing_dir, warehouse_dir, drive.TABLES, "sheet_values")
    cells = rows.selectExpr(
        "*", "posexplode(column_names) AS (column_index, column_name)"
    )
    return project(
        cells,
        "sheet",
        "row_index",
        "column_index",
        "column_name",
        cell="cells[column_index]",
    )


def drive_documents_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load non-trashed drive documents with their exported text."""
    config = TableConfig("documents", options={"include_content": True})
    [documents] = load(spark, landing_dir, warehouse_dir, drive.TABLES, config)
    return documents.drop("mime_type")
