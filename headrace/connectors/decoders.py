"""Generic decoders that parse a feed's JSON records and cast them to a declared schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from headrace.columns import DELETED
from headrace.functions.casts import ISO, Dialect, Schema, typed_fields
from headrace.functions.variant import RECORD, VERBATIM_RECORD, Json
from headrace.operators.reshape import conform_to_schema, shape
from headrace.plans import listings
from headrace.plans.spec import Decode, Mode, SourceTable
from headrace.sources.landing import API_EXCHANGES, API_RECORDS, LandedTable
from headrace.sources.reader import Reader
from headrace.sources.records import (
    Envelope,
    extract_page_records,
    parse_payloads,
    reject_unless,
)
from headrace.sources.walks import PagedList


def build_page_decoder(
    feed: str,
    record_envelope: Envelope,
    schema: Schema,
    dialect: Dialect = ISO,
    *,
    record: Json = RECORD,
    paths: Mapping[str, str] | None = None,
    stamps: Mapping[str, str] | None = None,
) -> Decode:
    """Build a response page decoder. See :func:`headrace.operators.reshape.conform_to_schema` for the arguments."""
    return lambda reader: conform_to_schema(
        extract_page_records(reader.new_pages(feed), record_envelope, record),
        schema,
        dialect,
        record=record,
        paths=paths,
        stamps=stamps,
    )


def build_payload_decoder(
    feed: str,
    schema: Schema,
    dialect: Dialect = ISO,
    *,
    record: Json = RECORD,
    paths: Mapping[str, str] | None = None,
    stamps: Mapping[str, str] | None = None,
) -> Decode:
    """Build a decoder for a feed in ``api_records``."""
    return lambda reader: conform_to_schema(
        parse_payloads(reader.new(API_RECORDS, feed), record),
        schema,
        dialect,
        record=record,
        paths=paths,
        stamps=stamps,
    )


def build_raw_json_decoder(
    feed: str,
    record_envelope: Envelope,
    schema: str,
    dialect: Dialect = ISO,
    *,
    stamps: Mapping[str, str] | None = None,
) -> Decode:
    """Like ``build_page_decoder``, but also store the full record in ``raw_json`` to preserve undeclared fields."""
    return lambda reader: _project_with_raw_json(
        extract_page_records(reader.new_pages(feed), record_envelope, VERBATIM_RECORD),
        schema,
        dialect,
        stamps or {},
    )


def build_incremental_table(
    feed: str,
    record_envelope: Envelope,
    schema: str,
    cursor: str,
    dialect: Dialect = ISO,
    *,
    stamps: Mapping[str, str] | None = None,
    landed_in: LandedTable = API_EXCHANGES,
) -> SourceTable:
    """Build an incremental table for entities that are redelivered on change, keyed by the first schema field.

    The ``stamps`` columns identify the parent entity. The cursor is tracked separately for each parent.
    """
    return SourceTable(
        build_raw_json_decoder(feed, record_envelope, schema, dialect, stamps=stamps),
        keys=schema.split()[:1],
        cursor=cursor,
        untracked=("raw_json",),
        cursor_scope=tuple(stamps or ()),
        options={"landed_in": landed_in.name},
    )


def build_listing_table(
    feed: str,
    pagination: PagedList,
    schema: str,
    dialect: Dialect = ISO,
    *,
    stamps: Mapping[str, str] | None = None,
) -> SourceTable:
    """Build a snapshot table from full per-scope listings in ``api_exchanges``. See :mod:`headrace.plans.listings`.

    Within a scope, each entity is keyed by ``record_key``, the verbatim text of the first schema field.
    """
    record_key = f"nullif({VERBATIM_RECORD[dialect.key(schema.split()[0])].text}, '')"
    leading_columns = {
        **{name: name for name in listings.PAGE_COLUMNS},
        "record_key": record_key,
        **(stamps or {}),
    }

    def decode(reader: Reader) -> DataFrame:
        exchanges = reader.new(API_EXCHANGES, feed).withColumnRenamed(
            "exchange_no", "page_no"
        )
        rows = _project_with_raw_json(
            listings.extract_listing_records(exchanges, pagination),
            schema,
            dialect,
            leading_columns,
        )
        return reject_unless(
            rows, f"record_key IS NOT NULL OR {DELETED}", "missing_record_key"
        )

    return SourceTable(
        decode,
        keys=(*listings.SCOPE, "record_key"),
        mode=Mode.SNAPSHOT,
        required=listings.PAGE_CHAIN_KEYS,
        tie_break=listings.TIE_BREAK,
        untracked=("sync_no", "page_no"),
        prepare=listings.listing_changes,
        restated_by=listings.SCOPE,
    )


def _project_with_raw_json(
    records: DataFrame,
    schema: str,
    dialect: Dialect,
    leading_columns: Mapping[str, str],
) -> DataFrame:
    return shape(
        records,
        **leading_columns,
        **typed_fields(VERBATIM_RECORD, schema, dialect),
        raw_json=VERBATIM_RECORD.json,
    )
