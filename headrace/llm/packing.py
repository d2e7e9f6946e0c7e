"""Pack tokenized documents into as few fixed-length training sequences as possible, splitting only oversized ones."""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from headrace.functions.sql import (
    PRECEDING_FRAME,
    aggregate,
    with_columns,
    over,
    project,
)
from headrace.llm.documents import TEXT_BYTES, configure_arrow_batch_size, slice_batches
from headrace.llm.patterns import Pattern, plan_patterns
from headrace.llm.tokenizing import TOKEN_DTYPE, Encoder, read_vocabulary
from headrace.storage.scratch import materialize

SEQUENCE_LENGTH = 2048

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
    }
)
_SLOT_RUNS_SCHEMA = pa.schema(
    dict.fromkeys(
        [
            "length",
            "first_rank",
            "end_rank",
            "first_sequence",
            "per_sequence",
            "first_offset",
        ],
        pa.int64(),
    )
)
_BYTES_PER_ENCODING = 4 << 20
_SMALLEST_SHARD, _MOST_SHARDS = 128, 1 << 16


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    capacity: int = SEQUENCE_LENGTH,
    end_token: int = 0,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, its ``start`` and ``length`` in tokens, and its ``token_ids``.

    Each document is tokenized and terminated with ``end_token``. Only documents longer than ``capacity`` tokens are
    split; the first piece may be shorter and the rest are full length. Token ids are stored as little-endian 32-bit
    integers. The tokenizer file is read on the calling machine.

    A null or empty text yields only the end token. Every row produces pieces, including duplicates and null ids.
    """
    texts = project(docs, doc_id="bigint(doc_id)", text=TEXT_BYTES)
    split_fn = partial(
        _tokenize_and_split_batches,
        read_vocabulary(tokenizer_path),
        capacity,
        end_token,
    )
    return configure_arrow_batch_size(texts).mapInArrow(
        split_fn, from_arrow_schema(_PIECES_SCHEMA)
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``. Each sequence is filled contiguously from 0.

    Only the length histogram, at most ``capacity`` rows, is collected. The packing patterns planned from it define a
    list of slots per length, and the n-th piece of a length is assigned the n-th slot. Pieces are ranked in shards to
    avoid skew on very common lengths. Slot assignment among pieces of equal length is arbitrary.

    Duplicate rows each get a slot. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    numbered = project(
        pieces,
        length="bigint(length)",
        number="monotonically_increasing_id()",
        row="struct(*)",
    )
    materialized = materialize(numbered, compression="zstd")
    lengths = project(
        materialized, length=f"IF(length BETWEEN 1 AND {capacity}, length, NULL)"
    )
    histogram = dict(lengths.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    # Small enough to broadcast: about 30 runs per distinct length, regardless of the number of pieces.
    runs = F.broadcast(
        pieces.sparkSession.createDataFrame(
            _build_slot_runs(plan_patterns(histogram, capacity))
        )
    )
    assigned = (
        _rank_within_length(materialized, histogram)
        .join(runs, "length")
        .where("rank >= first_rank AND rank < end_rank")
    )
    row = assigned["row"].withField(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    )
    row = row.withField(
        "offset", F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``length``, ``token_ids`` and the pieces' ``doc_ids`` and ``offsets`` for each ``sequence_id``."""
    parts_expr = "sort_array(collect_list(struct(offset, doc_id, token_ids)))"
    return project(
        aggregate(packed, ["sequence_id"], length="sum(length)", parts=parts_expr),
        "sequence_id",
        "length",
        token_ids="reduce(parts.token_ids, X'', (joined, ids) -> concat(joined, ids))",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )


def _tokenize_and_split_batches(
    vocabulary: str, capacity: int, end_token: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    eos_ids = np.array([end_token], TOKEN_DTYPE)
    for batch in slice_batches(batches, _BYTES_PER_ENCODING):
        rows = []
        for doc_id, text_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())
        ):
            ids = np.concatenate([text_ids, eos_ids])
            spans = pairwise(
                [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
            )
            rows += [
                (doc_id, n, start, end - start, ids[start:end].tobytes())
                for n, (start, end) in enumerate(spans)
            ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_PIECES_SCHEMA))
        )
        pa.default_memory_pool().release_unused()


def _build_slot_runs(plan: Counter[Pattern]) -> pa.Table:
    """Build one row per pattern and length, mapping a range of piece ranks to its starting sequence and offset."""
    runs, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_sequences in plan.items():
        offset = 0
        for length, count in Counter(pattern).items():
            runs.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * num_sequences,
                    sequence_id,
                    count,
                    offset,
                )
            )
            next_rank[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences
    return pa.table(
        pa.RecordBatch.from_struct_array(pa.array(runs, pa.struct(_SLOT_RUNS_SCHEMA)))
    )


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add ``rank``, a zero-based row number among pieces of the same length."""
    shard_size = max(_SMALLEST_SHARD, sum(histogram.values()) // _MOST_SHARDS)
    lengths = range(max(histogram, default=0) + 1)
    shard_counts = ", ".join(
        str(histogram.get(length, 0) // shard_size + 1) for length in lengths
    )
    sharded = with_columns(
        pieces, shard=f"pmod(xxhash64(number), array({shard_counts})[int(length)])"
    )
    sizes = aggregate(sharded, ["length", "shard"], size="count(*)")
    shard_offsets = with_columns(
        sizes,
        before=f"coalesce(sum(size) {over(['length'], 'shard', PRECEDING_FRAME)}, 0)",
    ).drop("size")
    row_number_expr = f"row_number() {over(['length', 'shard'], 'number')}"
    return with_columns(
        sharded.join(shard_offsets, ["length", "shard"]),
        rank=f"before + {row_number_expr} - 1",
    )
