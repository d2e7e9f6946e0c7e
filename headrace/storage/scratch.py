"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from headrace.functions.sql import ident
from headrace.storage.folders import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_INPUT_BYTES_PER_CACHED_PARTITION = 8 << 20
_CACHED_PARTITIONS_PER_CORE = 2
_MAX_PARTITIONS = 2**31 - 1
_UNKNOWN_BYTES = 2**63 - 1


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="headrace-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, which snapshots its rows and truncates its lineage.

    The scratch directory is deleted when the application exits.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_folder(spark, "step")
    df.write.parquet(scratch_dir.path, compression=compression)
    scratch_dir.remove_at_exit()
    return spark.read.schema(df.schema).parquet(scratch_dir.path)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame in a new scratch directory for the duration of a ``with`` block.

    Unlike a cache, staged data uses no executor storage and survives executor loss. A query that needs the same
    shuffle of it twice also reuses the exchange.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_folder(spark, "batch")
    try:
        df.write.parquet(scratch_dir.path)
        yield spark.read.schema(df.schema).parquet(scratch_dir.path)
    finally:
        scratch_dir.remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lineage is preserved, so lost partitions are recomputed.

    Spark does not coalesce the small shuffle partitions of a cached plan, so their number is capped by input size.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        cores * _CACHED_PARTITIONS_PER_CORE,
        estimate_input_bytes(df) // _INPUT_BYTES_PER_CACHED_PARTITION,
    )
    cached_df = df.coalesce(min(num_partitions, _MAX_PARTITIONS)).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's input size in bytes from plan statistics, which Spark derives from file listings."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], bytes_per_partition: int
) -> DataFrame:
    """Repartition by ``keys`` into one partition per ``bytes_per_partition`` of input, or the session default if higher.

    Spark may coalesce the partitions only if the input would fill fewer than two. Non-file sources are not counted,
    as their size estimates are unreliable.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    sizes = (
        int(source.stats().sizeInBytes())
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    required_partitions = (
        sum(size for size in sizes if size < _UNKNOWN_BYTES) // bytes_per_partition
    )
    if required_partitions < 2:
        return df.repartition(*map(ident, keys))
    default_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(required_partitions, default_partitions), *map(ident, keys)
    )


def observe_metrics(
    df: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach an Observation so the next action also computes ``aggregates``, without an extra pass over the data."""
    observation = Observation()
    metrics = [
        F.expr(f"{expression} AS {ident(name)}")
        for name, expression in aggregates.items()
    ]
    return df.observe(observation, *metrics), observation
