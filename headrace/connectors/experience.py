"""Experience platform connector for zipped survey response exports and contacts with inconsistent key casing."""

from dataclasses import replace

from pyspark.sql import DataFrame

from headrace.connectors.decoders import (
    build_incremental_table,
    build_raw_json_decoder,
    build_listing_table,
)
from headrace.functions.names import snake_case
from headrace.functions.scalars import to_double, to_truncated
from headrace.functions.sql import case_when, coalesce, is_in, struct_of
from headrace.functions.times import iso_instant
from headrace.functions.variant import VERBATIM_RECORD, Json
from headrace.operators.reshape import shape, snake_case_columns
from headrace.plans.spec import Mode, SourceTable
from headrace.sources.files import extract_zip_records
from headrace.sources.landing import EXPORT_FILES
from headrace.sources.reader import Reader
from headrace.sources.records import Envelope, envelope
from headrace.sources.walks import token_pagination

ENVELOPE = envelope("result.elements")
PAGED = token_pagination(ENVELOPE, "result.nextPage")
FREE_MAP_KEY = "embeddedData"

CONTACT = f"""
    contactId string, firstName string, LastName string, email string, creationDate bigint,
    listUnsubscribed boolean, SurveyID string, lastHTTPStatus int, address2Line string, already_snake string,
    mailStats struct<sentCount: bigint, lastBounce: struct<SMTPCode: int, isHard: boolean>>,
    inviteHistory array<struct<distributionID: string, Opened_At: date>>, {FREE_MAP_KEY} map<string,string>"""
SURVEY = "id string, name string, ownerId string, isActive boolean, creationDate timestamp, lastModified timestamp"
DEFINITION = "SurveyID string, SurveyName string, LastModified timestamp, Questions map<string,string>, Blocks string"
DISTRIBUTION = """
    id string, requestType string, requestStatus string, sendDate timestamp, createdDate timestamp,
    modifiedDate timestamp, headers struct<fromEmail: string, fromName: string, subject: string>,
    recipients struct<mailingListId: string, contactId: string>,
    stats struct<sent: bigint, failed: bigint, bounced: bigint, opened: bigint, started: bigint, finished: bigint>"""


def _parse_finished_flag(text: str) -> str:
    return case_when(
        {
            is_in(f"lower({text})", ("true", "1")): "TRUE",
            is_in(f"lower({text})", ("false", "0")): "FALSE",
        }
    )


# Maps response metadata fields (as opposed to question answers) to their parsers.
RESPONSE_METADATA = {
    "responseId": str,
    "recordedDate": iso_instant,
    "startDate": iso_instant,
    "endDate": iso_instant,
    "status": to_truncated,
    "ipAddress": str,
    "progress": to_truncated,
    "duration": to_truncated,
    "finished": _parse_finished_flag,
    "distributionChannel": str,
    "userLanguage": str,
    "locationLatitude": to_double,
    "locationLongitude": to_double,
}
_NON_ANSWER_FIELDS = (*RESPONSE_METADATA, "_recordId", "surveyId")


def responses(reader: Reader) -> DataFrame:
    """Read survey responses and normalize their metadata, which may be at the top level or under ``values``."""
    files = reader.new(EXPORT_FILES, "survey_exports")
    if survey_ids := reader.values("survey_ids"):
        files = files.filter(is_in("scope_id", survey_ids))
    values = VERBATIM_RECORD["values"]
    metadata = {
        snake_case(key): parse(
            coalesce(VERBATIM_RECORD[key].text, _extract_text_entry(values[key]))
        )
        for key, parse in RESPONSE_METADATA.items()
    }
    metadata["response_id"] = coalesce(
        f"nullif({metadata['response_id']}, '')",
        _extract_text_entry(values["_recordId"]),
    )
    return shape(
        extract_zip_records(files, envelope("responses"), VERBATIM_RECORD),
        "file_no",
        "position",
        survey_id="scope_id",
        **metadata,
        answers=values.map_members(
            _parse_answer, keep_key=lambda key: f"NOT {is_in(key, _NON_ANSWER_FIELDS)}"
        ),
    )


def _extract_text_entry(value: Json) -> str:
    return f"IF({value.is_object}, {value['textEntry'].text}, {value.text})"


def _parse_answer(value: Json) -> str:
    choice = {
        "choice_id": value["choiceId"].text,
        "choice_text": value["choiceText"].text,
    }
    return struct_of({**choice, "text_entry": _extract_text_entry(value)})


def _with_snake_case_columns(table: SourceTable) -> SourceTable:
    """Return a copy of the table definition with its source column names and keys converted to snake case."""
    keys = [snake_case(key) for key in table.keys]
    return replace(
        table, decode=lambda reader: snake_case_columns(table.decode(reader)), keys=keys
    )


def _build_incremental_table(
    name: str,
    schema: str,
    cursor: str,
    record_envelope: Envelope = ENVELOPE,
    **stamps: str,
) -> SourceTable:
    return _with_snake_case_columns(
        build_incremental_table(
            f"experience_{name}", record_envelope, schema, cursor, stamps=stamps
        )
    )


def _build_listing_table(name: str, schema: str) -> SourceTable:
    return _with_snake_case_columns(
        build_listing_table(f"experience_{name}", PAGED, schema)
    )


# These pages land without an extraction number, so they are treated as a single listing.
_decode_list_contacts = build_raw_json_decoder(
    "survey_contacts", ENVELOPE, CONTACT, stamps={"parent_id": "scope_id"}
)

TABLES = {
    "survey_responses": SourceTable(
        responses,
        keys=("response_id",),
        cursor="recorded_date",
        mode=Mode.APPEND,
        cursor_scope=("survey_id",),
        options={"survey_ids": None},
        scope_options=("survey_ids",),
    ),
    "surveys": _build_incremental_table("surveys", SURVEY, "last_modified"),
    "survey_definitions": _build_incremental_table(
        "definitions",
        DEFINITION,
        "last_modified",
        lambda body: f"array({body['result'].value})",
    ),
    "distributions": _build_incremental_table(
        "distributions", DISTRIBUTION, "modified_date", survey_id="scope_id"
    ),
    "mailing_lists": _build_listing_table(
        "mailing_lists", "mailingListId string, name string, contactCount bigint"
    ),
    "mailing_list_contacts": _with_snake_case_columns(
        SourceTable(_decode_list_contacts, ("contactId",), mode=Mode.SNAPSHOT)
    ),
    "directories": _build_listing_table(
        "directories", "directoryId string, name string, isDefault boolean"
    ),
    "directory_contacts": _build_listing_table("directory_contacts", CONTACT),
    "users": _build_listing_table(
        "users", "id string, username string, email string, accountStatus string"
    ),
}
