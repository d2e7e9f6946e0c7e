"""Helpers for reading, identifying and sampling documents, and for processing them in Arrow UDFs."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from headrace.functions.sql import aggregate, with_columns, ident, project
from headrace.sources.landing import repartition_for_parsing
from headrace.storage.folders import Location

DOCUMENT_KEY = (
    "CAST(struct(doc_id, xxhash64(text)) AS STRUCT<doc_id: BIGINT, text_hash: BIGINT>)"
)
"""The join key that links results back to their documents. It is never null, and keeps its type when stored."""

TEXT_BYTES = "CAST(coalesce(text, '') AS BINARY)"

_SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet((Location(spark, str(folder)) / f"{name}.parquet").path)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table. A single small file is repartitioned across all cores, as it cannot be split."""
    docs = read_table(spark, folder, "documents")
    return (
        repartition_for_parsing(docs, "doc_id")
        if (Location(spark, str(folder)) / "documents.parquet").is_file()
        else docs
    )


def nest_rows(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols``, the ``document`` key and the full row, nested in a ``row`` struct to avoid name clashes."""
    return project(docs, *keep_cols, document=DOCUMENT_KEY, row="struct(*)")


def add_python_columns(
    df: DataFrame,
    schema: str,
    batch_fn: Callable[..., Iterable[tuple]],
    *input_exprs: str,
) -> DataFrame:
    """Add the columns of ``schema``, computed in an Arrow UDF from ``input_exprs`` (by default the text as bytes).

    ``batch_fn`` receives one Arrow array per input, about a megabyte at a time, and returns one tuple per row.
    The other columns stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    @F.arrow_udf(output_schema)
    def compute_columns(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            {str(index): column for index, column in enumerate(columns)}
        )
        return pa.concat_arrays(
            [
                pa.array(list(batch_fn(*chunk.columns)), arrow_type)
                for chunk in slice_batches([batch])
            ]
        )

    output_names = {name.lower() for name in output_schema.names}
    passthrough_cols = [
        ident(name) for name in df.columns if name.lower() not in output_names
    ]
    # Wrap the UDF in a generator so it runs once. As a plain column, Spark would re-evaluate it in each filter on it.
    return configure_arrow_batch_size(df).select(
        *passthrough_cols,
        F.inline(F.array(compute_columns(*map(F.expr, input_exprs or [TEXT_BYTES])))),
    )


def configure_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set a small Arrow batch size on the session, unless one is already configured.

    This limits memory use, as several copies of each batch are held outside the JVM heap.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, _BATCH_BYTES))
    return df


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into evenly sized slices of about ``target_bytes`` of text."""
    for batch in filter(len, batches):
        row_bytes = np.full(len(batch), 64)
        for column in batch.columns:
            if column.type in (
                pa.binary(),
                pa.large_binary(),
                pa.string(),
                pa.large_string(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        num_slices = max(round(row_bytes.sum() / target_bytes), 1)
        boundaries = (
            np.flatnonzero(
                np.diff((np.cumsum(row_bytes) - 1) * num_slices // row_bytes.sum())
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each item in a concatenated buffer, followed by the total length."""
    return np.concatenate([[0], np.cumsum(np.fromiter(lengths, np.int64))])


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array of the byte strings between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sample_texts(docs: DataFrame, sample_size: int, label: str = "''") -> DataFrame:
    """Return a stratified sample of at most ``sample_size`` distinct rows of ``label`` and ``text``.

    Labels are roughly balanced. Sampling is hash-based, so it does not depend on partitioning and duplicates count
    once. Only the sampled texts are shuffled.
    """
    hashed = project(
        docs, "text", label=label, draw="xxhash64(text) / pow(2, 64)"
    ).where("label IS NOT NULL")
    label_stats = aggregate(
        hashed, ["label"], texts="approx_count_distinct(draw)", lowest="min(draw)"
    )
    strata = label_stats.orderBy(F.desc("texts"), "label").limit(sample_size).toArrow()
    with_stats = hashed.join(
        F.broadcast(docs.sparkSession.createDataFrame(strata)), "label"
    )
    sampled = with_columns(with_stats, place="(draw - lowest) * texts").where(
        f"place * {len(strata)} < {sample_size}"
    )
    return (
        sampled.select("label", "text", "place")
        .distinct()
        .orderBy("place", "label")
        .limit(sample_size)
        .drop("place")
    )
