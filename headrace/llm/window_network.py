"""A small neural network that predicts a masked token from its left and right context.

The context embeddings pass through one hidden layer. The output is a hierarchical softmax with three levels of 16
branches, which covers 4,096 cells (output classes) with only 48 logits. The logits adjust priors derived from the
cells' corpus frequencies, so an untrained network is a unigram model.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

BRANCHES, LEVELS = 16, 3
CELLS = BRANCHES**LEVELS
PADDING_CELL = CELLS
"""Pads windows at document boundaries and is never a prediction target."""
CONTEXT_RADIUS = 2
"""The number of context tokens on each side of the target."""

_EMBEDDING, _HIDDEN = 16, 32
_CONTEXT_POSITIONS = [
    position for position in range(2 * CONTEXT_RADIUS + 1) if position != CONTEXT_RADIUS
]
_LAYER_SHAPES = (
    (CELLS + 1, _EMBEDDING),
    (len(_CONTEXT_POSITIONS) * _EMBEDDING, _HIDDEN),
    (_HIDDEN, LEVELS * BRANCHES),
)
_LAYER_SIZES = [rows * columns for rows, columns in _LAYER_SHAPES]
_WINDOWS_PER_STEP = 4096
_LEARNING_RATE = 0.01
_MOMENTUM = 0.8
_SCALE_DECAY = 0.99
_MAX_LOGIT = 30

_PATHS = np.arange(CELLS + 1)[:, None] // BRANCHES ** np.arange(
    LEVELS
) % BRANCHES + BRANCHES * np.arange(LEVELS)
_LEVEL_OF_LOGIT = np.repeat(np.eye(LEVELS, dtype=np.float32), BRANCHES, axis=0)


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    chosen: np.ndarray
    """Flat indices into ``odds`` of the branches on the path to each target token."""


def init_weights() -> np.ndarray:
    """Initialise all parameters as a single flat vector."""
    rng = np.random.default_rng(0)
    layers = [
        rng.normal(0, std, size) for std, size in zip((0.1, 0.15, 0), _LAYER_SIZES)
    ]
    return np.concatenate(layers).astype(np.float32)


def build_padded_stream(
    cells: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad around each document delimited by ``bounds``, and return the stream and each token's position in it."""
    num_documents = len(bounds) - 1
    positions = np.arange(len(cells)) + CONTEXT_RADIUS * np.repeat(
        np.arange(1, num_documents + 1), np.diff(bounds)
    )
    stream = np.full(len(cells) + CONTEXT_RADIUS * (num_documents + 1), PADDING_CELL)
    stream[positions] = cells
    return stream, positions


class WindowNetwork:
    def __init__(self, weights: np.ndarray, cell_counts: np.ndarray):
        self.weights = weights.astype(np.float32)
        self._embeddings, self._to_hidden, self._to_logits = _unpack_layers(
            self.weights
        )
        self._priors = _compute_branch_priors(cell_counts)

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Return the log-probability of the cell at each stream position, given only its context."""
        outputs = map(self._forward, _iter_minibatches(stream))
        log_probs = [
            np.log(output.odds.take(output.chosen) / output.totals) @ np.ones(LEVELS)
            for output in outputs
        ]
        return np.concatenate(
            [np.zeros(CONTEXT_RADIUS), *log_probs, np.zeros(CONTEXT_RADIUS)]
        )

    def train(self, streams: Iterable[np.ndarray]) -> int:
        """Train with Adam for one epoch over the streams and return the number of steps."""
        first_moment = np.zeros_like(self.weights)
        second_moment = np.zeros_like(self.weights)
        steps = 0
        for steps, batch in enumerate(
            (batch for stream in streams for batch in _iter_minibatches(stream)), 1
        ):
            # The epsilon keeps the moving averages of unused weights from decaying into slow subnormal floats.
            gradient = self.gradient(batch) + np.float32(1e-12)
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += max(1 - _SCALE_DECAY, 1 / steps) * (
                gradient * gradient - second_moment
            )
            self.weights -= _LEARNING_RATE * first_moment / (np.sqrt(second_moment) + 1)
        return steps

    def gradient(self, batch: np.ndarray) -> np.ndarray:
        """Compute the gradient of the summed negative log-likelihood. The outermost tokens serve only as context."""
        inputs, hidden, odds, totals, target_indices = self._forward(batch)
        grad_logits = np.multiply(odds, (1 / totals) @ _LEVEL_OF_LOGIT.T, out=odds)
        grad_logits.ravel()[target_indices] -= 1
        grad_logits[batch[CONTEXT_RADIUS:-CONTEXT_RADIUS] == PADDING_CELL] = 0
        grad_hidden = grad_logits @ self._to_logits.T * (1 - hidden * hidden)
        grad_tokens = np.zeros((_EMBEDDING, len(batch)), np.float32)
        for position, grad_context in zip(
            _CONTEXT_POSITIONS,
            np.split(self._to_hidden @ grad_hidden.T, len(_CONTEXT_POSITIONS)),
        ):
            grad_tokens[:, position : position + len(hidden)] += grad_context

        gradient = np.empty_like(self.weights)
        grad_embeddings, grad_hidden_weights, grad_output_weights = _unpack_layers(
            gradient
        )
        grad_embeddings.T[:] = [
            np.bincount(batch, grad_dimension, CELLS + 1)
            for grad_dimension in grad_tokens
        ]
        grad_hidden_weights[:], grad_output_weights[:] = (
            inputs.T @ grad_hidden,
            hidden.T @ grad_logits,
        )
        return gradient

    def _forward(self, batch: np.ndarray) -> _ForwardPass:
        targets = batch[CONTEXT_RADIUS:-CONTEXT_RADIUS]
        context = np.column_stack(
            [
                batch[position : position + len(targets)]
                for position in _CONTEXT_POSITIONS
            ]
        )
        inputs = self._embeddings.take(context, axis=0).reshape(len(targets), -1)
        hidden = np.tanh(inputs @ self._to_hidden)
        odds = hidden @ self._to_logits
        np.exp(odds.clip(-_MAX_LOGIT, _MAX_LOGIT, out=odds), out=odds)
        odds *= self._priors.take(targets % len(self._priors), axis=0)
        target_indices = (
            _PATHS.take(targets, axis=0)
            + np.arange(0, odds.size, odds.shape[1])[:, None]
        )
        totals = odds.reshape(-1, BRANCHES) @ np.ones(BRANCHES, np.float32)
        return _ForwardPass(
            inputs, hidden, odds, totals.reshape(-1, LEVELS), target_indices
        )


def _unpack_layers(weights: np.ndarray) -> list[np.ndarray]:
    return [
        layer.reshape(shape)
        for layer, shape in zip(
            np.split(weights, np.cumsum(_LAYER_SIZES[:-1])), _LAYER_SHAPES
        )
    ]


def _iter_minibatches(stream: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(stream) - 2 * CONTEXT_RADIUS, _WINDOWS_PER_STEP):
        yield stream[start : start + _WINDOWS_PER_STEP + 2 * CONTEXT_RADIUS]


def _compute_branch_priors(cell_counts: np.ndarray) -> np.ndarray:
    """Compute branch priors from corpus frequencies for every node on each path to the last softmax level."""
    paths = np.arange(CELLS // BRANCHES)
    level_priors = []
    for level in range(LEVELS):
        counts = cell_counts.reshape(-1, BRANCHES, BRANCHES**level).sum(axis=0).T + 1e-9
        level_priors.append(
            (counts / counts.sum(axis=1, keepdims=True))[paths % BRANCHES**level]
        )
    return np.hstack(level_priors).astype(np.float32)
