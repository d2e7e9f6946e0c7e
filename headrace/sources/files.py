"""Parse downloaded export files into rows.

``files_df`` has a ``file_no`` and binary ``content``, like ``export_files``. Spark's built-in CSV and JSON readers
take paths rather than binary columns and do not expose a row's position in its file, which is the deduplication
tiebreaker. Lines are repartitioned before parsing to avoid skew, since a few exports may contain most of them.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headrace.columns import ARRIVAL_ORDER, REJECTION_REASON
from headrace.functions.casts import map_of
from headrace.functions.scalars import decode_utf8
from headrace.functions.sql import with_columns, is_in, literal, evaluate_once
from headrace.functions.variant import RECORD, Json
from headrace.sources import archives
from headrace.sources.landing import repartition_for_parsing
from headrace.sources.records import (
    NO_RECORD,
    Envelope,
    with_tracking_columns,
    with_json_object,
)

_BYTE_ORDER_MARK = "\ufeff"
_CSV_CELL = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_CSV_LINE = rf"(?=[^\r\n]){_CSV_CELL}(?:,{_CSV_CELL})*+"


def parse_csv_files(
    files_df: DataFrame, columns: Collection[str], others: str | None = None
) -> DataFrame:
    """Parse CSV files into one row per data line, resolving the string ``columns`` against each file's header.

    Headers are lowercased and their spaces replaced with underscores. Quoted cells may contain commas, doubled
    quotes and line breaks. Empty cells and missing columns are null. If ``others`` is set, a map column of that
    name collects the non-empty cells of all remaining columns.
    """
    lines_df = with_columns(
        files_df,
        _lines=f"regexp_extract_all({_decode_text('content')}, {literal(_CSV_LINE)}, 0)",
    )
    header = f"transform({_split_csv_line('get(_lines, 0)')}, name -> replace(lower(name), ' ', '_'))"
    data_lines = "coalesce(slice(_lines, 2, array_size(_lines)), array(NULL))"
    df = with_columns(lines_df, _header=header).selectExpr(
        "* EXCEPT (content, _lines)", f"posexplode({data_lines}) AS (line_no, _line)"
    )
    column_exprs = {
        name: f"nullif(get(_cells, int(array_position(_header, {literal(name)})) - 1), '')"
        for name in columns
    }
    if others:
        map_entries = "zip_with(_header, _cells, (name, cell) -> struct(name AS key, cell AS value))"
        column_exprs[others] = map_of(
            f"filter({map_entries}, pair -> pair.value != '' AND NOT {is_in('pair.key', columns)})"
        )
    tracking_columns = {
        ARRIVAL_ORDER: "array(file_no, line_no)",
        REJECTION_REASON: "IF(_line IS NULL, 'failed_download', NULL)",
    }
    df = with_columns(
        with_columns(
            repartition_for_parsing(df, "file_no", "line_no"),
            _cells=evaluate_once(_split_csv_line("_line")),
        ),
        **column_exprs,
        **tracking_columns,
    )
    return df.drop("_header", "_line", "_cells")


def _split_csv_line(line: str) -> str:
    raw_cells = (
        f"regexp_extract_all(concat(',', {line}), {literal(f',({_CSV_CELL})')}, 1)"
    )
    unquoted = """replace(substring(cell, 2, length(cell) - 2), '""', '"')"""
    return f"""transform({raw_cells}, cell -> IF(cell LIKE '"%"', {unquoted}, cell))"""


def parse_json_lines(files_df: DataFrame, record: Json = RECORD) -> DataFrame:
    """Parse JSON Lines files into one row per non-blank line. The record is null unless the line is a JSON object."""
    lines_expr = f"coalesce(split({_decode_text('content')}, '\\n'), array(NULL))"
    lines_df = files_df.selectExpr(
        "* EXCEPT (content)", f"posexplode({lines_expr}) AS (line_no, line)"
    )
    non_blank_df = lines_df.filter(r"line IS NULL OR line RLIKE r'\S'")
    reason_expr = "IF(line IS NULL, 'failed_download', 'malformed')"
    return with_tracking_columns(
        with_json_object(
            repartition_for_parsing(non_blank_df, "file_no", "line_no"), "line", record
        ),
        ["file_no", "line_no"],
        reason_expr,
    )


def extract_zip_records(
    files_df: DataFrame, get_records: Envelope, record: Json = RECORD
) -> DataFrame:
    """Return one row per object in the record array of each archive's first ``.json`` member, with its ``position``."""
    unzip = F.arrow_udf(archives.first_json_members, "binary")
    members_df = files_df.withColumn("content", unzip("content"))
    records_expr = record.parse(
        _decode_text("content"),
        lambda member: f"coalesce({get_records(member)}, array())",
    )
    exploded_df = members_df.selectExpr(
        "* EXCEPT (content)",
        f"posexplode(coalesce({records_expr}, {NO_RECORD})) AS (position, record)",
    )
    records_df = exploded_df.filter(f"record IS NULL OR {record.is_object}")
    return with_tracking_columns(
        repartition_for_parsing(records_df, "file_no", "position"),
        ["file_no", "position"],
        "'unreadable_archive'",
    )


def _decode_text(content: str) -> str:
    return f"trim(LEADING '{_BYTE_ORDER_MARK}' FROM {decode_utf8(content)})"
