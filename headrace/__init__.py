"""Headrace uses PySpark to load raw API responses and exports into typed, keyed tables with change history."""

from headrace.plans.ingest import ingest
from headrace.plans.spec import Mode, ScdType, SourceTable, TableConfig
from headrace.session import session_builder
from headrace.sinks.warehouse import Warehouse

__all__ = [
    "Mode",
    "ScdType",
    "SourceTable",
    "TableConfig",
    "Warehouse",
    "ingest",
    "session_builder",
]
