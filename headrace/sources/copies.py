"""Detect late-arriving duplicates: copies of a row that land after its sequence number has been read.

Incremental reads skip them. This does not affect a merge, but an append must keep every duplicate.
"""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from headrace.functions.sql import aggregate, with_columns, project, union_by_name
from headrace.operators.changes import get_latest_records
from headrace.operators.joins import lookup_join


def build_inventory(
    landed_df: DataFrame, sequence_column: str, is_single_file: bool
) -> DataFrame:
    """Build a landed table's inventory: file names for a folder, or sequence numbers for a single file that may grow."""
    if is_single_file:
        return landed_df.select(sequence_column)
    return landed_df.sparkSession.createDataFrame(
        pa.table({"file": pa.array(list(_get_file_paths(landed_df)), pa.string())})
    )


def find_late_arrivals(
    landed_df: DataFrame,
    sequence_column: str,
    read_position: int,
    inventory_df: DataFrame,
) -> DataFrame:
    """Return the rows at or before ``read_position`` that arrived after ``inventory_df`` was recorded."""
    position_filter = f"{sequence_column} <= {read_position}"
    if sequence_column not in inventory_df.columns:
        known_files = set(inventory_df.toArrow()["file"].to_pylist())
        new_paths = [
            path
            for name, path in _get_file_paths(landed_df).items()
            if name not in known_files
        ]
        return (
            landed_df.sparkSession.read.schema(landed_df.schema)
            .parquet(*new_paths)
            .filter(position_filter)
            if new_paths
            else landed_df.limit(0)
        )
    count_deltas_df = union_by_name(
        [
            project(landed_df, sequence_column, _copies="1"),
            project(inventory_df, sequence_column, _copies="-1"),
        ]
    ).filter(position_filter)
    late_counts_df = aggregate(
        count_deltas_df, [sequence_column], _copies="sum(_copies)"
    ).filter("_copies > 0")
    deduplicated_df = get_latest_records(
        lookup_join(
            landed_df.filter(position_filter),
            late_counts_df,
            [sequence_column],
            "inner",
        ),
        [sequence_column],
        ["0"],
    )
    return with_columns(deduplicated_df, _copies="explode(sequence(1, _copies))").drop(
        "_copies"
    )


def _get_file_paths(df: DataFrame) -> dict[str, str]:
    """Map each input file name to its path."""
    return {path.rpartition("/")[2]: path for path in map(unquote, df.inputFiles())}
