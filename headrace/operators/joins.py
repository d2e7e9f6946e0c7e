"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headrace.functions.sql import (
    aggregate,
    all_of,
    with_columns,
    coalesce,
    ident,
    idents,
    project,
    union_by_name,
)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table on shared key columns, allowing skew join optimization. Null keys never match.

    Adaptive query execution broadcasts the table if it is small at runtime. Otherwise it splits skewed
    partitions, but only when both sides read directly from a shuffle, which a table just grouped by the
    join keys would not. Null-safe equality hashes differently, forcing a separate shuffle of the table.
    """
    aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    lookup_df = table.filter(
        all_of(f"{ident(key)} IS NOT NULL" for key in keys)
    ).withColumnsRenamed(aliases)
    condition = all_of(f"{ident(key)} <=> {alias}" for key, alias in aliases.items())
    return df.join(lookup_df, F.expr(condition), how).drop(*aliases.values())


def semi_join(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``table``, which may contain duplicate keys."""
    return lookup_join(df, project(table, *keys).distinct(), keys, "left_semi")


def flag_matches(
    df: DataFrame, table: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``table``, which may contain duplicate keys."""
    keys_df = with_columns(project(table, *keys).distinct(), **{flag_column: "TRUE"})
    return with_columns(
        lookup_join(df, keys_df, keys),
        **{flag_column: f"{ident(flag_column)} IS NOT NULL"},
    )


def skew_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], block_rows: int = 1000
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys into blocks of about ``block_rows`` rows per side.

    Spark only splits skewed join inputs, whereas here the skew is in the output. The salt is derived from
    a hash of the row, so rows should be distinct.
    """
    keys_df = union_by_name(
        [
            project(left_df, *keys, _is_left="TRUE"),
            project(right_df, *keys, _is_left="FALSE"),
        ]
    )
    block_counts_df = aggregate(
        keys_df,
        keys,
        _left_blocks=f"ceil(count_if(_is_left) / {block_rows})",
        _right_blocks=f"ceil(count_if(NOT _is_left) / {block_rows})",
    ).filter("_left_blocks * _right_blocks > 1")
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        salted_df = with_columns(
            lookup_join(df, block_counts_df, keys),
            **{
                own_salt: f"pmod(xxhash64({idents(df.columns)}), coalesce({own_salt}s, 1))"
            },
            **{other_salt: f"explode(sequence(0, coalesce({other_salt}s, 1) - 1))"},
        )
        return salted_df.drop(f"{own_salt}s", f"{other_salt}s").repartition(
            num_partitions, *keys, "_left_block", "_right_block"
        )

    salt_columns = ["_left_block", "_right_block"]
    return (
        add_salt(left_df, *salt_columns)
        .join(add_salt(right_df, *salt_columns[::-1]), [*keys, *salt_columns])
        .drop(*salt_columns)
    )


def enrich(
    base_df: DataFrame,
    extra_df: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    extra_wins: Sequence[str] = (),
) -> DataFrame:
    """Left join ``extra_df`` onto ``base_df`` and coalesce shared columns; ``flag_column`` marks matched rows.

    Nulls are filled from the other side. Otherwise the base value takes precedence, except in ``extra_wins`` columns.
    Also used to fill missing values in child rows from their parent.
    """
    joined_df, extra_columns = _join_as_struct(base_df, extra_df, keys)
    columns = {name: ident(name) for name in base_df.columns}
    for name in extra_columns:
        candidates = [f"_other.{ident(name)}"]
        if name in columns:
            candidates.insert(1 if name in extra_wins else 0, columns[name])
        columns[name] = coalesce(*candidates)
    return project(joined_df, **columns, **{flag_column: "_other IS NOT NULL"})


def hydrate(
    summary_df: DataFrame, details_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Replace each summary row with its matching detail row, if any. Both sides must have the same columns."""
    joined_df, detail_columns = _join_as_struct(summary_df, details_df, keys)
    value_exprs = {
        name: f"IF(_other IS NULL, {ident(name)}, _other.{ident(name)})"
        for name in detail_columns
    }
    return project(
        joined_df, *keys, **{flag_column: "_other IS NOT NULL"}, **value_exprs
    )


def _join_as_struct(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    value_columns = [name for name in other_df.columns if name not in keys]
    return (
        lookup_join(
            df,
            project(other_df, *keys, _other=f"struct({idents(value_columns)})"),
            keys,
        ),
        value_columns,
    )
