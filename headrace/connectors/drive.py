"""Drive connector for documents and spreadsheets."""

from pyspark.sql import DataFrame

from headrace.columns import ARRIVAL_ORDER
from headrace.connectors.decoders import build_payload_decoder
from headrace.functions.casts import Dialect
from headrace.functions.names import camel_case, deduplicate_names, header_name_sql
from headrace.functions.scalars import decode_utf8
from headrace.functions.sql import with_columns, literal, project
from headrace.functions.variant import VERBATIM_RECORD
from headrace.operators.changes import get_latest_records
from headrace.operators.joins import lookup_join
from headrace.operators.reshape import shape
from headrace.plans.spec import BatchContext, Mode, SourceTable
from headrace.sources.landing import API_PAGES, EXPORT_FILES
from headrace.sources.reader import Reader
from headrace.sources.records import parse_page_bodies

FILE = (
    "id string, name string, mime_type string, modified_time timestamp, trashed boolean"
)

_decode_files = build_payload_decoder("drive_files", FILE, Dialect(key=camel_case))


def _filter_files_by_type(listed: DataFrame, file_type: str) -> DataFrame:
    files = get_latest_records(listed, ["id"], [ARRIVAL_ORDER]).filter(
        f"endswith(mime_type, '.{file_type}') AND trashed IS NOT TRUE"
    )
    return files.drop("trashed")


def _prepare_documents(listed: DataFrame, batch: BatchContext) -> DataFrame:
    """Return documents, optionally with content. Those with a missing or failed export are kept with null content."""
    documents = _filter_files_by_type(listed, "document")
    if not batch.reader.flag("include_content"):
        return with_columns(documents, content="string(NULL)")
    exports = project(
        batch.reader.new(EXPORT_FILES, "document_texts"),
        "file_no",
        "content",
        id="scope_id",
    )
    contents = project(
        get_latest_records(exports, ["id"], ["file_no"]),
        "id",
        content=f"nullif({decode_utf8('content')}, '')",
    )
    return lookup_join(documents, contents, ["id"])


def _read_sheet_grids(reader: Reader) -> DataFrame:
    grid = VERBATIM_RECORD["values"].map_entries(
        lambda row: row.map_entries(lambda cell: cell.text)
    )
    return shape(
        parse_page_bodies(reader.new(API_PAGES, "sheet_values"), VERBATIM_RECORD),
        sheet="scope_id",
        grid=grid,
    )


def _prepare_sheet_rows(grids: DataFrame, batch: BatchContext) -> DataFrame:
    """Explode each sheet's latest grid into rows, keeping row numbers and padding or truncating to the column count."""
    if batch.reader.flag("use_first_row_as_header"):
        first_row, header = 2, "get(grid, 0)"
    else:
        first_row = 1
        header = "array_repeat('', array_max(transform(grid, row -> array_size(row))))"
    sheets = with_columns(
        get_latest_records(grids, ["sheet"], [ARRIVAL_ORDER]),
        column_names=f"transform({header}, (cell, index) -> {header_name_sql('cell', 'index')})",
    )
    rows = sheets.selectExpr(
        "sheet",
        "column_names",
        f"posexplode(slice(grid, {first_row}, array_size(grid)))",
    )
    cells = "transform(column_names, (name, index) -> coalesce(get(col, index), ''))"
    return project(
        rows,
        "sheet",
        row_index=f"pos + {first_row}",
        column_names="column_names",
        cells=cells,
    )


def sheet_as_table(sheet_values: DataFrame, sheet: str) -> DataFrame:
    """Return one sheet from ``sheet_values`` as a DataFrame with one column per header cell."""
    rows = sheet_values.filter(f"sheet = {literal(sheet)}")
    header = rows.select("column_names").first()
    _, *names = deduplicate_names(
        ["row_index", *((header and header.column_names) or [])]
    )
    return project(
        rows,
        "row_index",
        **{name: f"cells[{index}]" for index, name in enumerate(names)},
    )


TABLES = {
    "spreadsheets": SourceTable(
        _decode_files,
        ("id",),
        mode=Mode.SNAPSHOT,
        prepare=lambda listed, _: _filter_files_by_type(listed, "spreadsheet"),
    ),
    "documents": SourceTable(
        _decode_files,
        ("id",),
        mode=Mode.SNAPSHOT,
        prepare=_prepare_documents,
        options={"include_content": "false"},
    ),
    "sheet_values": SourceTable(
        _read_sheet_grids,
        keys=("sheet", "row_index"),
        mode=Mode.SNAPSHOT,
        required=("sheet",),
        prepare=_prepare_sheet_rows,
        options={"use_first_row_as_header": "true"},
    ),
}
