"""Deduplicate lines across a corpus by sorting their hashes and building a keep bitmap for each document."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headrace.functions.sql import aggregate, with_columns, let, over, project
from headrace.llm.documents import DOCUMENT_KEY, add_python_columns, nest_rows
from headrace.operators.joins import lookup_join
from headrace.storage.scratch import materialize

_HASH_COLUMNS = ("high", "low")
_HASHED_LINES_SCHEMA = (
    "n_lines bigint, lines array<struct<position: int, high: bigint, low: bigint>>"
)


def build_keep_bitmaps(
    docs: DataFrame,
    *,
    min_documents: int = 1,
    keep_first: bool = True,
    min_length: int = 1,
) -> DataFrame:
    """Return one row per document: ``doc_id``, its ``document`` key, ``n_lines``, ``n_dropped`` and ``keep_runs``.

    The deduplication key is the line with ASCII whitespace trimmed and ASCII letters lowercased. If a key has at least
    ``min_length`` code points and occurs in at least ``min_documents`` documents, all its occurrences are dropped.
    ``keep_first`` retains the first one, ordered by id (nulls first) and position. ``keep_runs`` is the bitmap of
    retained lines, run-length encoded as ``(start, length)``.

    Lines are range-partitioned by 128-bit hash and document to avoid skew, so a line shared by a third of the corpus
    is spread over a third of the tasks. No text is shuffled.

    A null or empty text counts as one empty line. Duplicate rows count as one document and produce one output row.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    keyed = project(docs, "text", document=DOCUMENT_KEY)
    hashed = materialize(
        add_python_columns(
            keyed, _HASHED_LINES_SCHEMA, partial(_hash_lines, min_length)
        ).drop("text")
    )
    dropped_lines = _find_lines_to_drop(
        hashed.select("document", F.inline("lines")), min_documents, keep_first
    )
    dropped_positions = aggregate(
        dropped_lines, ["document"], gaps="sort_array(collect_set(position))"
    )
    documents = (
        hashed.select("document", "n_lines")
        .dropDuplicates(["document"])
        .join(dropped_positions, "document", "left")
    )
    runs_expr = """zip_with(array_prepend(gaps, -1), array_append(gaps, int(n_lines)),
        (gap, next_gap) -> named_struct('start', gap + 1, 'length', next_gap - gap - 1))"""
    return project(
        with_columns(
            documents, doc_id="document.doc_id", gaps="coalesce(gaps, array())"
        ),
        "doc_id",
        "document",
        "n_lines",
        n_dropped="bigint(size(gaps))",
        keep_runs=f"filter({runs_expr}, run -> run.length > 0)",
    )


def get_deduplicated_texts(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for each row of ``docs``."""
    return project(
        _apply_bitmaps(docs, bitmaps), "doc_id", "n_lines", "n_dropped", "text"
    )


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of ``text`` by ``bitmaps``. A text with no retained lines becomes empty; nulls are preserved."""
    deduped = _apply_bitmaps(docs, bitmaps)
    return deduped.select(
        deduped["row"].withField("text", deduped["text"]).alias("row")
    ).select("row.*")


def _apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    kept_lines_expr = (
        "flatten(transform(keep_runs, run -> slice(lines, run.start + 1, run.length)))"
    )
    text_expr = let(
        "lines", r"split(row.text, '\n')", rf"array_join({kept_lines_expr}, '\n')"
    )
    return with_columns(
        lookup_join(nest_rows(docs), bitmaps, ["document"]),
        text=f"IF(n_dropped > 0, {text_expr}, row.text)",
    )


def _hash_lines(min_length: int, texts: pa.Array) -> Iterator[tuple]:
    for text in texts.to_pylist():
        keys = [line.strip() for line in text.lower().split(b"\n")]
        eligible_keys = (
            (position, key)
            for position, key in enumerate(keys)
            if len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        )
        yield len(keys), [
            (position, *memoryview(xxhash.xxh128_digest(key)).cast("q"))
            for position, key in eligible_keys
        ]


def _find_lines_to_drop(
    lines: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the ``document`` and ``position`` of every line to drop."""
    sorted_lines = lines.repartitionByRange(
        *_HASH_COLUMNS, "document"
    ).sortWithinPartitions(*_HASH_COLUMNS, "document", "position")
    sorted_lines = with_columns(
        sorted_lines, owner="xxhash64(document)", settled="FALSE"
    )
    candidates = materialize(
        sorted_lines.mapInArrow(
            partial(_scan_partition_for_duplicates, min_documents, keep_first),
            sorted_lines.schema,
        )
    )
    # Unresolved rows come from at most min_documents documents at each end of a partition.
    boundary_lines = with_columns(
        candidates.filter("NOT settled"),
        documents=f"size(collect_set(owner) {over(_HASH_COLUMNS)})",
        place=f"rank() {over(_HASH_COLUMNS, 'document, position')}",
    )
    boundary_duplicates = boundary_lines.filter(
        f"documents >= {min_documents} AND place > {int(keep_first)}"
    )
    return (
        candidates.filter("settled")
        .select("document", "position")
        .union(boundary_duplicates.select("document", "position"))
    )


def _scan_partition_for_duplicates(
    min_documents: int, keep_first: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan one sorted partition and yield the lines to drop with ``settled`` set to true.

    Only lines from a key's first ``min_documents`` documents can be unresolved, so only those are buffered. The first
    and last keys may span partitions; their unresolved lines are yielded with ``settled`` set to false.
    """
    buffered, in_first_key = [], True
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        high, low, doc_hash, position = (
            rows[name].to_numpy() for name in (*_HASH_COLUMNS, "owner", "position")
        )
        is_key_start = _mark_run_starts(high) | _mark_run_starts(low)
        key_starts = np.flatnonzero(is_key_start)
        key_index = np.cumsum(is_key_start) - 1
        running_doc_count = np.cumsum(is_key_start | _mark_run_starts(doc_hash))
        document_rank = running_doc_count - running_doc_count[key_starts][key_index] + 1

        is_duplicate = (
            np.maximum.reduceat(document_rank, key_starts)[key_index] >= min_documents
        )
        is_kept_first = (
            keep_first
            & (document_rank == 1)
            & (position == position[key_starts][key_index])
        )
        is_buffered = (document_rank <= min_documents) & (key_index == key_index[-1])
        is_unresolved = (
            (document_rank <= min_documents) & (key_index == 0) & in_first_key
        )

        flagged = rows.set_column(
            rows.num_columns - 1, rows.field("settled"), pa.array(~is_unresolved)
        )
        yield flagged.filter(
            (is_duplicate & ~is_kept_first | is_unresolved) & ~is_buffered
        )
        buffered = [rows.filter(is_buffered)]
        in_first_key = in_first_key and key_index[-1] == 0
    yield from buffered


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])
