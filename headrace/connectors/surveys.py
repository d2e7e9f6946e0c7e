"""Survey tool connector. Responses are editable, and the API sends ``{}`` for missing values."""

from pyspark.sql import DataFrame

from headrace.columns import ARRIVAL_ORDER
from headrace.connectors.decoders import (
    build_incremental_table,
    build_payload_decoder,
    build_listing_table,
)
from headrace.functions.casts import Dialect
from headrace.operators.changes import get_latest_records
from headrace.plans.spec import BatchContext, Mode, Prepare, SourceTable
from headrace.sources.reader import Reader
from headrace.sources.records import envelope
from headrace.sources.walks import page_number_pagination

PAGED = page_number_pagination(envelope("data"), "links.next")
DIALECT = Dialect(is_placeholder=lambda value: f"{value.member_count} = 0")

_QUESTION = """struct<
    id: string, position: bigint, family: string, subtype: string, headings: array<struct<heading: string>>,
    required: struct<type: string, text: string, amount: string>,
    answers: struct<choices: array<struct<id: string, text: string>>>>"""
DEFINITION = f"""
    id string, title string,
    pages array<struct<id: string, position: bigint, title: string, questions: array<{_QUESTION}>>>"""
RESPONSE = """
    id string, date_modified timestamp, response_status string, collector_id string,
    pages array<struct<id: string, questions: array<struct<
        id: string, answers: array<struct<choice_id: string, row_id: string, text: string>>>>>>"""
COLLECTOR = "id string, name string, type string, status string, response_count bigint"

_ID_NAME_FIELDS = "id string, name string"
_LISTINGS = {
    "contact_lists": _ID_NAME_FIELDS,
    "contacts": "id string, email string, first_name string, last_name string, custom_fields map<string,string>",
    "users": "id string, username string, email string, account_type string",
    "groups": f"{_ID_NAME_FIELDS}, member_count bigint",
    "group_members": "id string, username string, email string, type string, status string",
    "workgroups": f"{_ID_NAME_FIELDS}, description string, members_count bigint",
    "survey_folders": "id string, title string, num_surveys bigint",
    "survey_categories": _ID_NAME_FIELDS,
    "survey_templates": f"{_ID_NAME_FIELDS}, title string, category string, num_questions bigint",
    "survey_languages": f"{_ID_NAME_FIELDS}, native_name string",
    "survey_rollups": "id string, family string, subtype string, summary array<string>",
    "webhooks": f"{_ID_NAME_FIELDS}, event_type string, object_ids array<string>, subscription_url string",
    "benchmark_bundles": "id string, title string, description string",
}

_decode_definitions = build_payload_decoder("survey_details", DEFINITION, DIALECT)
_decode_responses = build_payload_decoder(
    "survey_responses", RESPONSE, DIALECT, stamps={"survey_id": "scope_id"}
)
_REQUIRED_RESPONSE_FIELDS = ("id", "date_modified", "survey_id")


def read_current_answers(reader: Reader) -> DataFrame:
    """Return one row per answer in the latest version of each response, read directly from the landing zone."""
    valid_df = (
        _decode_responses(reader)
        .select(*_REQUIRED_RESPONSE_FIELDS, "pages", ARRIVAL_ORDER)
        .dropna(subset=_REQUIRED_RESPONSE_FIELDS)
    )
    questions_df = get_latest_records(
        valid_df, ["id"], ["date_modified", ARRIVAL_ORDER]
    ).selectExpr(
        "survey_id",
        "id AS response_id",
        "inline(flatten(array_compact(pages.questions)))",
    )
    valid_questions_df = questions_df.filter("id IS NOT NULL")
    return valid_questions_df.selectExpr(
        "survey_id",
        "response_id",
        "id AS question_id",
        "inline(array_compact(answers))",
    )


def _explode_pages(definitions: DataFrame) -> DataFrame:
    surveys_df = get_latest_records(definitions, ["id"], [ARRIVAL_ORDER])
    return surveys_df.selectExpr(
        "id AS survey_id", "posexplode(pages) AS (page_index, page)"
    )


def _extract_pages(definitions: DataFrame, _: BatchContext) -> DataFrame:
    pages_df = _explode_pages(definitions).filter("page IS NOT NULL")
    return pages_df.selectExpr("survey_id", "page_index", "page.* EXCEPT (questions)")


def _extract_questions(definitions: DataFrame, _: BatchContext) -> DataFrame:
    questions_df = _explode_pages(definitions).selectExpr(
        "survey_id",
        "page_index",
        "page.id AS page_id",
        "posexplode(page.questions) AS (question_index, question)",
    )
    return questions_df.filter("question.id IS NOT NULL").selectExpr(
        "* EXCEPT (question)", "question.*"
    )


def _build_definition_table(keys: tuple[str, ...], prepare: Prepare) -> SourceTable:
    return SourceTable(
        _decode_definitions, keys, mode=Mode.SNAPSHOT, required=("id",), prepare=prepare
    )


def _build_listing_table(name: str, schema: str) -> SourceTable:
    return build_listing_table(
        f"survey_{name.removeprefix('survey_')}", PAGED, schema, DIALECT
    )


def _build_incremental_table(
    name: str, schema: str, **extra_columns: str
) -> SourceTable:
    full_schema = f"{schema}, date_created timestamp, date_modified timestamp"
    return build_incremental_table(
        f"survey_{name}",
        PAGED.records_in,
        full_schema,
        "date_modified",
        DIALECT,
        stamps=extra_columns,
    )


TABLES = {
    "surveys": _build_incremental_table(
        "surveys", "id string, title string, response_count bigint"
    ),
    "collectors": _build_incremental_table(
        "collectors", COLLECTOR, survey_id="scope_id"
    ),
    "survey_pages": _build_definition_table(
        ("survey_id", "page_index"), _extract_pages
    ),
    "survey_questions": _build_definition_table(
        ("survey_id", "page_index", "question_index"), _extract_questions
    ),
    "survey_responses": SourceTable(
        _decode_responses,
        ("id",),
        "date_modified",
        required=_REQUIRED_RESPONSE_FIELDS,
        cursor_scope=("survey_id",),
    ),
    **{name: _build_listing_table(name, schema) for name, schema in _LISTINGS.items()},
}
