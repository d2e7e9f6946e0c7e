"""Type casting and validation of loosely typed records, applied to shop orders."""

from pyspark.sql import DataFrame, SparkSession

from headrace.connectors import descriptors, shop
from headrace.functions.casts import LENIENT, Schema, typed_fields
from headrace.functions.scalars import detect_byte_encoding, to_strict_boolean, to_bytes
from headrace.functions.sql import with_columns, literal, project, union_by_name
from headrace.functions.times import parse_any_timestamp
from headrace.functions.variant import RECORD, VERBATIM_RECORD, Json
from headrace.jobs.common import join_array, load
from headrace.operators import quality
from headrace.operators.reshape import conform_to_schema
from headrace.sinks.tables import select_visible
from headrace.sinks.warehouse import Warehouse
from headrace.sources.landing import API_RECORDS, FIELD_DESCRIPTORS
from headrace.sources.reader import Reader
from headrace.sources.records import parse_payloads, filter_parsed_records
from headrace.storage.scratch import cached


def shop_orders_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge upsert and tombstone feeds with mixed timestamp formats, and return the non-deleted orders."""
    [orders] = load(spark, landing_dir, warehouse_dir, shop.TABLES, "orders")
    return _flatten_orders(orders)


def conform_records(
    spark: SparkSession, landing_dir: str, *, schema: Schema | None = None
) -> DataFrame:
    """Cast all landed orders, including duplicates, to a schema of scalars, structs, arrays and maps.

    Returns ``record_no`` and the schema's fields. Without ``schema``, uses the shop's schema and flattens the result.
    """
    orders = _read_orders(spark, landing_dir, VERBATIM_RECORD)
    metadata_cols = {"record_no": "record_no"}
    typed = select_visible(
        conform_to_schema(
            orders,
            schema or shop.ORDER,
            LENIENT,
            record=VERBATIM_RECORD,
            stamps=metadata_cols,
        )
    )
    return typed if schema else _flatten_orders(typed, "record_no")


def validate_records(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Cast and store valid orders and tombstones, and quarantine the rest with their payloads and errors.

    Returns each record's validation result. With ``strict``, any invalid record fails the job and nothing is written.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    valid_table = warehouse.table("valid_orders")
    quarantine_table = warehouse.table("quarantined_orders")
    records = parse_payloads(
        Reader(spark, landing_dir).new(API_RECORDS, "shop_orders", "shop_order_deletes")
    )
    results = quality.validate(records, shop.ORDER_CHECKS, strict=strict)
    with cached(
        results.select("record_no", "feed", "payload", "record", "problems")
    ) as cached_results:
        quarantine_table.replace(
            cached_results.filter("array_size(problems) > 0").drop("record")
        )
        fields = typed_fields(RECORD, shop.ORDER, LENIENT)
        valid_table.replace(
            project(
                cached_results.filter("array_size(problems) = 0"),
                "record_no",
                "feed",
                **fields,
            )
        )
    return union_by_name(
        [
            project(
                valid_table.read(), "record_no", "feed", is_valid="TRUE", problems="''"
            ),
            project(
                quarantine_table.read(),
                "record_no",
                "feed",
                is_valid="FALSE",
                problems=join_array("problems", ","),
            ),
        ]
    )


def normalize_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parse each order's ``seen_at`` from any supported format into a UTC timestamp."""
    orders = project(
        _read_orders(spark, landing_dir, VERBATIM_RECORD),
        "record_no",
        raw_time=VERBATIM_RECORD["seen_at"].text,
    )
    return with_columns(orders, seen_at=parse_any_timestamp("raw_time"))


def normalize_scalars(
    spark: SparkSession, landing_dir: str, *, paid_default: bool = False
) -> DataFrame:
    """Decode each order's receipt to bytes and parse ``paid`` as a boolean, falling back to ``paid_default``."""
    receipt = RECORD["receipt"]
    return project(
        with_columns(
            _read_orders(spark, landing_dir),
            receipt_encoding=detect_byte_encoding(receipt),
            flag=to_strict_boolean(RECORD["paid"]),
        ),
        "record_no",
        "receipt_encoding",
        receipt_hex=f"lower(hex({to_bytes(receipt, 'receipt_encoding')}))",
        paid=f"coalesce(flag, {literal(paid_default)})",
        paid_defaulted="flag IS NULL",
    )


def schema_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compare all orders against the shop's declared schema to detect undeclared and unused fields."""
    fields = descriptors.get_latest_fields(
        FIELD_DESCRIPTORS.read(spark, landing_dir), "shop"
    )
    declared = project(
        fields.filter("table_name = 'shop_orders'"),
        field_path="field_name",
        declared_type="field_type",
    )
    return quality.detect_schema_drift(
        Reader(spark, landing_dir).new(API_RECORDS, "shop_orders"), "payload", declared
    )


def _read_orders(
    spark: SparkSession, landing_dir: str, record: Json = RECORD
) -> DataFrame:
    return filter_parsed_records(
        parse_payloads(
            Reader(spark, landing_dir).new(API_RECORDS, "shop_orders"), record
        )
    )


def _flatten_orders(orders: DataFrame, *leading_cols: str) -> DataFrame:
    scalar_cols = (
        "order_id",
        "user_id",
        "quantity",
        "amount",
        "weight",
        "paid",
        "order_date",
        "updated_at",
    )
    nested_cols = {
        "shipping_city": "shipping.city",
        "shipping_floor": "shipping.floor",
        "handling_fee": "fees['handling']",
    }
    return project(
        orders, *leading_cols, *scalar_cols, tags=join_array("tags"), **nested_cols
    )
