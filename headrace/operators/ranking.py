"""Ranking and order statistics that never sort a whole group in one task. ``order_by`` is an ORDER BY list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from headrace.functions.sql import (
    CUMULATIVE_FRAME,
    aggregate,
    with_columns,
    ident,
    over,
    project,
)
from headrace.operators.joins import lookup_join
from headrace.storage.scratch import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    k: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows per key (overall if there are no keys), ranked from 1. Requires a total ordering.

    Each task keeps at most ``k`` rows per key before the final ranking. Spark does this automatically for small
    ``k``; at or above its window group limit threshold, the per-partition limit is applied explicitly.
    """
    if not keys:
        df = _sorted(df, order_by).limit(k)
    elif k >= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        partitioned_df = with_columns(df, _part="spark_partition_id()")
        df = _filter_by_row_number(
            partitioned_df, [*keys, "_part"], order_by, k, rank_column
        ).drop("_part", rank_column)
    return _filter_by_row_number(df, keys, order_by, k, rank_column)


def _sorted(df: DataFrame, order_by: str) -> DataFrame:
    return df.sparkSession.sql("SELECT * FROM {rows} ORDER BY " + order_by, rows=df)


def _filter_by_row_number(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int, rank_column: str
) -> DataFrame:
    return with_columns(
        df, **{rank_column: f"row_number() {over(keys, order_by)}"}
    ).filter(f"{ident(rank_column)} <= {k}")


def add_global_row_number(
    df: DataFrame, order_by: str, rank_column: str = "place"
) -> DataFrame:
    """Add a 1-based global row number using a range-partitioned sort and per-partition offsets.

    The sorted rows are materialized first because partition boundaries are sampled and would otherwise differ
    between the counting and numbering passes. Only one row per partition is collected to the driver.
    """
    sorted_df = materialize(
        with_columns(
            _sorted(df, order_by),
            _part="spark_partition_id()",
            _id="monotonically_increasing_id()",
        )
    )
    offsets, next_rank = [], 1
    for partition_id, row_count, first_id in sorted(
        aggregate(sorted_df, ["_part"], size="count(*)", first_id="min(_id)").collect()
    ):
        offsets += [0] * (partition_id - len(offsets)) + [next_rank - first_id]
        next_rank += row_count
    offset_expr = f"CAST(array({', '.join(map(str, offsets))}) AS ARRAY<BIGINT>)[_part]"
    return project(sorted_df, *df.columns, **{rank_column: f"_id + {offset_expr}"})


def compute_summary_stats(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the ``count``, ``minimum``, ``maximum``, ``mean`` and exact ``median`` of a column per key.

    Approximate percentiles give lower and upper bounds on the median, with a margin ten times their rank error.
    Clamping values to those bounds preserves the median and leaves only about one value in 5,000
    to be sorted.
    """
    values_df = project(df, *keys, _value=ident(column)).filter("_value IS NOT NULL")
    stat_exprs = {
        "count": "count(*)",
        "minimum": "min(_value)",
        "maximum": "max(_value)",
        "mean": "avg(_value)",
    }
    median_bounds = "percentile_approx(_value, array(0.4999, 0.5001), 100000)"
    joined_df = lookup_join(
        values_df,
        aggregate(values_df, keys, **stat_exprs, _bracket=median_bounds),
        keys,
        "inner",
    )
    clamped_df = with_columns(
        joined_df, _value="least(greatest(_value, _bracket[0]), _bracket[1])"
    )
    passthrough_exprs = {name: f"max({name})" for name in stat_exprs}
    counts_df = aggregate(
        clamped_df, [*keys, "_value"], **passthrough_exprs, _copies="count(*)"
    )
    ranked_df = with_columns(
        counts_df, _rank=f"sum(_copies) {over(keys, '_value', CUMULATIVE_FRAME)}"
    )
    median_low, median_high = (
        f"min(IF(_rank >= (count + {offset}) DIV 2, _value, NULL))" for offset in (1, 2)
    )
    return aggregate(
        ranked_df,
        keys,
        **passthrough_exprs,
        median=f"({median_low} + {median_high}) / 2",
    )
