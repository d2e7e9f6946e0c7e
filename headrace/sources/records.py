"""Parse landed responses into one row per JSON record.

Each record is a VARIANT in the ``record`` column. Unreadable input is not dropped: it produces one row
with a null record and a rejection reason, which the load quarantines and counts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from headrace.columns import ARRIVAL_ORDER, REJECTION_REASON
from headrace.functions.sql import with_columns, coalesce, literal, evaluate_once
from headrace.functions.variant import RECORD, Json
from headrace.operators.reshape import explode_children

Envelope = Callable[[Json], str]
"""Builds the SQL expression that extracts the record array from a response body."""

NO_RECORD = "array(CAST(NULL AS VARIANT))"
PAGE_PROBLEM = "IF(http_status = 200, 'unreadable_body', 'failed_request')"


def envelope(*paths: str) -> Envelope:
    """Build an extractor for the first dotted path that contains an array. An empty path selects the whole body."""
    return lambda body: coalesce(*(body.at(path).entries for path in paths))


def extract_page_records(
    pages_df: DataFrame, get_records: Envelope, record: Json = RECORD
) -> DataFrame:
    """Explode each successful page's record array into rows with a ``position``, skipping non-object entries."""
    records_expr = record.parse(
        "body", lambda body: f"coalesce({get_records(body)}, array())"
    )
    entries_expr = f"coalesce(IF(http_status = 200, {records_expr}, NULL), {NO_RECORD})"
    exploded_df = pages_df.selectExpr(
        "* EXCEPT (body)", f"posexplode({entries_expr}) AS (position, record)"
    )
    return with_tracking_columns(
        exploded_df.filter(f"record IS NULL OR {record.is_object}"),
        ["page_no", "position"],
        PAGE_PROBLEM,
    )


def parse_page_bodies(pages_df: DataFrame, record: Json = RECORD) -> DataFrame:
    """Parse each page's entire body as a single record."""
    parsed_body = evaluate_once(f"IF(http_status = 200, {record.parse('body')}, NULL)")
    return with_tracking_columns(
        with_columns(pages_df, record=parsed_body).drop("body"),
        ["page_no"],
        PAGE_PROBLEM,
    )


def explode_child_records(
    records_df: DataFrame, children: Json, index_column: str
) -> DataFrame:
    """Replace each record with one row per object in its ``children`` array, numbered in ``index_column``."""
    exploded_df = explode_children(
        records_df,
        f"IF(record IS NULL, {NO_RECORD}, {children.entries})",
        "record",
        index_column,
    )
    return exploded_df.filter(f"record IS NULL OR {RECORD.is_object}")


def parse_payloads(df: DataFrame, record: Json = RECORD) -> DataFrame:
    """Parse each landed payload into a record, which is null unless the payload is a JSON object."""
    return with_tracking_columns(
        with_json_object(df, "payload", record), ["record_no"], "'malformed'"
    )


def with_json_object(df: DataFrame, json_column: str, target: Json) -> DataFrame:
    """Parse a string column into the root column of ``target``. Anything other than a JSON object becomes null."""
    parsed = target.parse(
        json_column, lambda value: f"IF({value.is_object}, {value.value}, NULL)"
    )
    return with_columns(df, **{target.root: evaluate_once(parsed)})


def with_tracking_columns(
    df: DataFrame, order_columns: Sequence[str], reason_expr: str
) -> DataFrame:
    """Add each row's arrival order, and a rejection reason for rows with a null record."""
    arrival_order = ", ".join(f"bigint({column})" for column in order_columns)
    return with_columns(
        df,
        **{
            ARRIVAL_ORDER: f"array({arrival_order})",
            REJECTION_REASON: f"IF(record IS NULL, {reason_expr}, NULL)",
        },
    )


def reject_unless(df: DataFrame, condition: str, reason: str) -> DataFrame:
    """Set the rejection reason on rows that fail ``condition``, preserving any existing reason."""
    return with_columns(
        df,
        **{
            REJECTION_REASON: f"coalesce({REJECTION_REASON}, IF({condition}, NULL, {literal(reason)}))"
        },
    )


def filter_parsed_records(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null record and drop the rejection reason column."""
    return df.filter("record IS NOT NULL").drop(REJECTION_REASON)
