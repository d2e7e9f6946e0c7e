"""Score documents by pseudo-log-likelihood under a masked language model trained on the whole corpus.

Each token is masked in turn and predicted from its left and right context, and the log-probabilities are summed, as in
Salazar et al., "Masked language model scoring" (2020). Shuffled words and unknown strings score worse than fluent text,
while repetitive junk scores far better, so filters should check both tails of the distribution.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headrace.functions.sql import aggregate, with_columns, project, union_by_name
from headrace.llm.documents import (
    DOCUMENT_KEY,
    TEXT_BYTES,
    nest_rows,
    build_binary_array,
    configure_arrow_batch_size,
    slice_batches,
    lengths_to_offsets,
)
from headrace.llm.window_network import (
    CELLS,
    WindowNetwork,
    init_weights,
    build_padded_stream,
)
from headrace.storage.scratch import materialize

_DEDICATED_CELLS = CELLS * 3 // 4
_OOV_CELL = CELLS - 1
_BYTES_PER_COUNT = _BYTES_PER_LOOKUP = 8 << 20
_WEIGHT_BLOCKS = 256
_WEIGHT_SUMS_SCHEMA = "block bigint, steps bigint, total binary"
_PARTIAL_SCORES_SCHEMA = (
    "document struct<doc_id: bigint, text_hash: bigint>, n_tokens bigint, nats double, "
    "unlisted array<struct<token: binary, times: bigint>>"
)
_BLANK, _WORD, _SYMBOL = range(3)
_BYTE_CLASSES = bytes(
    _BLANK if byte <= 0x20 else _WORD if byte > 0x7F or chr(byte).isalnum() else _SYMBOL
    for byte in range(256)
)


@dataclass(frozen=True)
class MaskedLanguageModel:
    """Predicts a token's class (cell). Frequent tokens have dedicated cells; rarer ones share cells by frequency."""

    tokens: pa.Array
    """The vocabulary, most frequent first. The next two arrays add an entry for an out-of-vocabulary (OOV) token seen once."""
    cells: np.ndarray
    log_shares: np.ndarray
    cell_counts: np.ndarray
    weights: np.ndarray
    counts: DataFrame | None
    """Every ``token`` in the corpus with its count ``n``. The table stays in Spark until the application ends."""

    def ranks(self, tokens: pa.ChunkedArray) -> np.ndarray:
        """Return each token's vocabulary index, or the vocabulary size for OOV tokens."""
        return pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()

    def for_tasks(self) -> "MaskedLanguageModel":
        """Return a copy without the ``counts`` DataFrame, which cannot be serialized to executors."""
        return replace(self, counts=None)


def train_language_model(
    docs: DataFrame, *, vocabulary_size: int = 1 << 16, rounds: int = 3, epochs: int = 1
) -> MaskedLanguageModel:
    """Count tokens across the corpus, then train on every token of every document ``epochs`` times.

    Each epoch splits the documents into ``rounds`` shards. In each round, every task trains a network replica on its
    partition, and Spark averages the replicas. Only the ``vocabulary_size`` most frequent tokens and one set of
    weights are collected to the driver. OOV tokens share one network cell, and their individual counts stay in Spark.
    The weights depend slightly on how the corpus is partitioned.

    Null and empty texts are ignored, and duplicate rows are all counted. Frequency ties are broken by token bytes.
    """
    texts = configure_arrow_batch_size(project(docs, text=TEXT_BYTES))
    model = _fit_unigram_model(texts, vocabulary_size)
    for round_index in range(rounds * epochs):
        shard = texts.filter(f"pmod(xxhash64(text), {rounds}) = {round_index % rounds}")
        replicas = shard.mapInArrow(
            partial(_train_replica, model.for_tasks()), _WEIGHT_SUMS_SCHEMA
        )
        blocks = sorted(
            replicas.repartition("block")
            .mapInArrow(_sum_replica_weights, _WEIGHT_SUMS_SCHEMA)
            .collect()
        )
        if blocks:
            means = [
                np.frombuffer(total, np.float32) / steps for _, steps, total in blocks
            ]
            model = replace(model, weights=np.concatenate(means))
    return model


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Add ``n_tokens``, the total ``pseudo_log_likelihood`` in nats, and the per-token ``pseudo_perplexity``.

    A token's probability is its cell's probability times its relative frequency within the cell, even for rare tokens.
    Unseen tokens get a count of 1. A null or blank text has no tokens, a log-likelihood of 0 and a null perplexity.
    """
    texts = configure_arrow_batch_size(
        project(docs, document=DOCUMENT_KEY, text=TEXT_BYTES)
    )
    partial_scores = materialize(
        texts.mapInArrow(
            partial(_compute_partial_scores, model.for_tasks()), _PARTIAL_SCORES_SCHEMA
        )
    )
    # OOV tokens were scored with a count of 1, so only those with higher counts need a correction.
    oov_counts = partial_scores.selectExpr("document", "inline(unlisted)").join(
        model.counts.filter("n > 1"), "token"
    )
    terms = union_by_name(
        [
            partial_scores.drop("unlisted"),
            project(oov_counts, "document", nats="times * ln(n)"),
        ]
    )
    # Each duplicate row contributes all its terms and one non-null n_tokens, so divide by count(n_tokens).
    agg_exprs = {
        "n_tokens": "max(n_tokens)",
        "pseudo_log_likelihood": "sum(nats) / count(n_tokens)",
    }
    # Materialize the scores so Spark knows their size and, if they fit, broadcasts them instead of shuffling text.
    scores = materialize(aggregate(terms, ["document"], **agg_exprs))
    scored = (
        nest_rows(docs.drop(*agg_exprs))
        .join(scores, "document", "left")
        .select("row.*", *agg_exprs)
    )
    return with_columns(
        scored, pseudo_perplexity="exp(try_divide(-pseudo_log_likelihood, n_tokens))"
    )


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into ASCII-lowercased runs of word characters or symbols. Return the tokens and per-text offsets."""
    parts = texts.to_pylist()
    data = b" ".join([b"", *parts]).lower()
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    boundaries = np.append(
        np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1, len(data)
    )
    is_token = byte_classes[boundaries[:-1]] != _BLANK
    offsets = np.append(0, np.cumsum(np.diff(boundaries)[is_token]))
    tokens = build_binary_array(
        np.frombuffer(data.translate(None, bytes(range(0x21))), np.uint8), offsets
    )
    return tokens, np.searchsorted(
        boundaries[:-1][is_token], lengths_to_offsets(len(part) + 1 for part in parts)
    )


def _fit_unigram_model(texts: DataFrame, vocabulary_size: int) -> MaskedLanguageModel:
    counts = materialize(
        aggregate(
            texts.mapInArrow(_count_tokens, "token binary, n bigint"),
            ["token"],
            n="sum(n)",
        )
    )
    total = project(counts, total="coalesce(sum(n), 0)").first().total
    vocabulary = counts.orderBy(F.desc("n"), "token").limit(vocabulary_size).toArrow()
    ranks = np.arange(len(vocabulary))
    shared_cells = _DEDICATED_CELLS + (ranks - _DEDICATED_CELLS) % (
        _OOV_CELL - _DEDICATED_CELLS
    )
    cells = np.append(
        np.where(ranks < _DEDICATED_CELLS, ranks, shared_cells), _OOV_CELL
    )
    # Add a pseudocount for unseen tokens to avoid zero probabilities.
    frequencies = np.append(
        vocabulary["n"].to_numpy(), total - vocabulary["n"].to_numpy().sum() + 1
    )
    cell_counts = np.bincount(cells, frequencies, CELLS)
    log_shares = np.log(frequencies / cell_counts[cells])
    log_shares[-1] = -np.log(cell_counts[_OOV_CELL])
    tokens = pa.array(vocabulary["token"].to_pylist(), pa.large_binary())
    return MaskedLanguageModel(
        tokens, cells.astype(np.int16), log_shares, cell_counts, init_weights(), counts
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _BYTES_PER_COUNT):
        tokens = pa.chunked_array(
            [tokenize(batch_slice["text"])[0] for batch_slice in slice_batches([batch])]
        )
        yield pa.RecordBatch.from_struct_array(tokens.value_counts()).rename_columns(
            ["token", "n"]
        )


def _iter_ranked_slices(
    model: MaskedLanguageModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield each batch slice with its tokens, their vocabulary ranks and the per-text token offsets."""
    # Arrow rehashes the whole vocabulary on every lookup, so combine several slices into one lookup.
    for batch in slice_batches(batches, _BYTES_PER_LOOKUP):
        slices = list(slice_batches([batch]))
        tokens, offsets = zip(
            *(tokenize(batch_slice["text"]) for batch_slice in slices)
        )
        ranks = np.split(
            model.ranks(pa.chunked_array(tokens)),
            lengths_to_offsets(map(len, tokens))[1:-1],
        )
        yield from zip(slices, tokens, ranks, offsets)


def _train_replica(
    model: MaskedLanguageModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train a replica on one partition and yield its weights in blocks, scaled by the number of training steps."""
    network = WindowNetwork(model.weights, model.cell_counts)
    encoded = _iter_ranked_slices(model, batches)
    if steps := network.train(
        build_padded_stream(model.cells[ranks], offsets)[0]
        for *_, ranks, offsets in encoded
    ):
        totals = [
            block.tobytes()
            for block in np.array_split(network.weights * steps, _WEIGHT_BLOCKS)
        ]
        yield pa.record_batch(
            {
                "block": range(_WEIGHT_BLOCKS),
                "steps": [steps] * _WEIGHT_BLOCKS,
                "total": totals,
            }
        )


def _sum_replica_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = defaultdict(int)
    totals = defaultdict(float)
    for batch in slice_batches(batches):
        for row in batch.to_pylist():
            steps[row["block"]] += row["steps"]
            totals[row["block"]] += np.frombuffer(row["total"], np.float32).astype(
                np.float64
            )
    for block, total in totals.items():
        serialized = total.astype(np.float32).tobytes()
        yield pa.record_batch(
            {"block": [block], "steps": [steps[block]], "total": [serialized]}
        )


def _compute_partial_scores(
    model: MaskedLanguageModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row's score and OOV tokens, assuming a corpus count of 1 for every OOV token."""
    network = WindowNetwork(model.weights, model.cell_counts)
    for batch, tokens, ranks, offsets in _iter_ranked_slices(model, batches):
        stream, positions = build_padded_stream(model.cells[ranks], offsets)
        log_probs = (
            network.log_probabilities(stream)[positions] + model.log_shares[ranks]
        )
        row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        is_oov = ranks == len(model.tokens)
        yield pa.record_batch(
            {
                "document": batch["document"],
                "n_tokens": np.diff(offsets),
                "nats": np.bincount(row_indices, log_probs, len(batch)).astype(
                    np.float64
                ),
                "unlisted": _count_tokens_per_row(
                    tokens.filter(is_oov), row_indices[is_oov], len(batch)
                ),
            }
        )


def _count_tokens_per_row(
    tokens: pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Return each row's distinct tokens with their occurrence counts."""
    encoded = tokens.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary())
    pairs, counts = np.unique(
        row_indices * len(distinct) + encoded.indices.to_numpy(), return_counts=True
    )
    pair_rows, token_indices = np.divmod(pairs, len(distinct))
    entries = pa.StructArray.from_arrays(
        [distinct.take(token_indices), pa.array(counts)], ["token", "times"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(pair_rows, np.arange(num_rows + 1)), entries
    )
