"""Web shop connector. Orders use inconsistent encodings for numbers, booleans, binary data and timestamps."""

from headrace.connectors.decoders import build_payload_decoder
from headrace.functions.casts import LENIENT
from headrace.functions.variant import VERBATIM_RECORD
from headrace.plans.spec import Mode, SourceTable

ORDER = """
    order_id string, user_id string, quantity bigint, amount decimal(12,2), weight double, paid boolean,
    order_date date, updated_at timestamp, receipt binary, tags array<string>,
    shipping struct<city: string, floor: bigint>, fees map<string,double>,
    lines array<struct<sku: string, units: bigint>>"""

ORDER_CHECKS = """
    order_id string NOT NULL, updated_at timestamp NOT NULL, quantity bigint, amount decimal(12,2),
    weight double, shipping struct<city: string, floor: bigint>"""
"""Validation schema for orders and tombstones."""

TABLES = {
    "orders": SourceTable(
        build_payload_decoder("shop_orders", ORDER, LENIENT, record=VERBATIM_RECORD),
        keys=("order_id",),
        cursor="updated_at",
        mode=Mode.CDC_WITH_DELETES,
        deletes=build_payload_decoder(
            "shop_order_deletes", "order_id string, updated_at timestamp", LENIENT
        ),
    ),
}
