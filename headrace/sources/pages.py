"""Batch reads of landed API pages by table name."""

from collections.abc import Sequence
from datetime import datetime
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from headrace.columns import REJECTION_REASON
from headrace.functions.sql import case_when, is_in, literal, project
from headrace.functions.variant import VERBATIM_RECORD, Json
from headrace.sources.landing import API_PAGES
from headrace.sources.records import envelope, extract_page_records

# Maps each table to the path of the record array in its responses. A trailing '*' matches by prefix.
ENVELOPES = {
    "code_*": envelope(""),
    "helpdesk_tickets": envelope("tickets"),
    "helpdesk_events": envelope("ticket_events"),
    "hr_*": envelope("d.results", "d"),
    "sales_*": envelope("data"),
    "survey_contacts": envelope("result.elements"),
    "web_report": envelope("rows"),
}


def read_records(
    spark: SparkSession,
    landing_dir: str,
    *tables: str,
    scope_ids: Sequence[str] | None = None,
    fetched_after: datetime | None = None,
    counts: Observation | str = "pages",
) -> DataFrame:
    """Read the pages of the given tables into one row per record, with the record as a JSON string.

    All tables share a single parallel scan, and the options are pushed down to it as filters.
    The action that consumes the result also counts ``failed`` and ``unreadable`` pages. These are reported to
    ``counts`` if it is an Observation, or to the query's observed metrics if it is a name.
    """
    if unknown_tables := [
        name
        for name in tables
        if not any(fnmatchcase(name, pattern) for pattern in ENVELOPES)
    ]:
        raise ValueError(
            f"Unknown tables: {', '.join(unknown_tables)}. Known: {', '.join(ENVELOPES)}"
        )
    pages_df = API_PAGES.read(spark, landing_dir).filter(
        " OR ".join(map(_table_feed_condition, tables)) or "FALSE"
    )
    if scope_ids is not None:
        pages_df = pages_df.filter(is_in("scope_id", scope_ids))
    if fetched_after:
        pages_df = pages_df.filter(f"fetched_at > {literal(fetched_after)}")

    def get_records(body: Json) -> str:
        return case_when(
            {
                _table_feed_condition(name): extract(body)
                for name, extract in ENVELOPES.items()
            }
        )

    records_df = extract_page_records(pages_df, get_records, VERBATIM_RECORD).observe(
        counts,
        F.expr(f"count_if({REJECTION_REASON} = 'failed_request') AS failed"),
        F.expr(f"count_if({REJECTION_REASON} = 'unreadable_body') AS unreadable"),
    )
    return project(
        records_df.filter(f"{REJECTION_REASON} IS NULL"),
        "page_no",
        "position",
        "feed",
        "scope_id",
        record_id=VERBATIM_RECORD["id"].text,
        field_count=VERBATIM_RECORD.member_count,
        record_json=VERBATIM_RECORD.json,
    )


def _table_feed_condition(name: str) -> str:
    return (
        f"startswith(feed, {literal(name[:-1])})"
        if name.endswith("*")
        else f"feed = {literal(name)}"
    )
