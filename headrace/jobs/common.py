"""Shared helpers for jobs."""

from pyspark.sql import DataFrame, SparkSession

from headrace.functions.sql import literal
from headrace.plans.ingest import ingest
from headrace.plans.spec import Source, TableConfig
from headrace.sinks.warehouse import Warehouse

MICRO_BATCHES = 3
"""Number of micro-batches a streaming job splits its backlog into."""


def load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None,
    source: Source,
    *tables: TableConfig | str,
    micro_batches: int | None = None,
) -> list[DataFrame]:
    """Ingest the given source tables and return their destination tables in the same order."""
    warehouse = Warehouse(spark, warehouse_dir)
    destinations = ingest(
        source,
        tables,
        landing_dir,
        warehouse,
        micro_batches=micro_batches,
        publish=False,
    )
    return [warehouse.read(name) for name in destinations]


def field_names(json_expr: str) -> str:
    """Build a SQL expression that joins a JSON object's sorted keys into a pipe-delimited string."""
    return join_array(f"array_sort(json_object_keys({json_expr}))")


def join_array(array_expr: str, separator: str = "|") -> str:
    """Build a SQL expression that joins an array into a delimited string, skipping nulls."""
    return f"array_join({array_expr}, {literal(separator)})"
