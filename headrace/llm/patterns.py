"""Plan sequence packing patterns using only the histogram of chunk lengths.

The cost depends on the sequence length, not on the size of the corpus. Fitting pattern counts by non-negative
least squares follows Krell et al., "Efficient sequence packing without cross-contamination" (2021).
"""

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]
"""The lengths of the chunks packed into one sequence, in descending order."""

_MAX_ENUMERATED_PATTERNS = 400_000
_FITTED_PATTERNS_PER_LENGTH = 8
_FIRST_FIT_STEPS, _SECOND_FIT_STEPS = 60, 300


def plan_patterns(histogram: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Return a repeat count per pattern such that every chunk in the histogram is packed exactly once.

    Chunks longer than half the capacity each need a separate sequence. They are therefore packed first, including
    any left over by the fit, and patterns are then refitted to the remaining chunks.
    """
    remaining = {
        length: count
        for length, count in sorted(histogram.items(), reverse=True)
        if count
    }
    plan: Counter[Pattern] = Counter()
    for min_first_length in (capacity // 2 + 1, 1):
        for pattern, repeats in fit_patterns(remaining, capacity):
            if pattern[0] >= min_first_length:
                plan[pattern] += _allocate_pattern(pattern, remaining, repeats)
        while (longest := next(iter(remaining), 0)) >= min_first_length:
            pattern = _find_best_fit_pattern(remaining, capacity)
            plan[pattern] += _allocate_pattern(pattern, remaining, remaining[longest])
    return +plan


def fit_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Return padding-free patterns, longest chunk first, with rounded repeat counts that approximate the histogram.

    The first fit spreads its weight over too many patterns to round accurately, so it is downsampled to a few
    patterns per length, which are then refitted.
    """
    counts = np.zeros(capacity + 1)
    counts[list(histogram)] = list(histogram.values())
    patterns = enumerate_patterns(np.flatnonzero(counts), capacity)
    if not len(patterns):
        return []
    uniform_shares = counts / np.maximum(
        np.bincount(patterns.ravel(), minlength=capacity + 1), 1
    )
    uniform_shares[0] = np.inf
    repeats = fit_non_negative_least_squares(
        patterns, counts, uniform_shares[patterns].min(axis=1), _FIRST_FIT_STEPS
    )

    unit = repeats.sum() / (_FITTED_PATTERNS_PER_LENGTH * len(histogram))
    sparse_repeats = _round_preserving_sums(repeats / unit) * unit
    patterns = patterns[sparse_repeats > 0]
    rounded = _round_preserving_sums(
        fit_non_negative_least_squares(
            patterns, counts, sparse_repeats[sparse_repeats > 0], _SECOND_FIT_STEPS
        )
    )
    return [
        (tuple(filter(None, row)), count)
        for row, count in zip(patterns.tolist(), rounded.tolist())
        if count
    ]


def enumerate_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Enumerate combinations of two or three ``lengths`` that sum to ``capacity``, as descending, zero-padded rows.

    ``lengths`` must be ascending. The result is exhaustive up to a capacity of 2,190 and a strided sample beyond that.
    """
    is_present = np.zeros(capacity + 1, bool)
    is_present[lengths] = is_present[0] = True
    stride = len(lengths) ** 2 // (12 * _MAX_ENUMERATED_PATTERNS) + 1
    rows = [np.empty((0, 3), np.int64)]
    for first_length in lengths[::-1].tolist():
        free_space = capacity - first_length
        start, stop = np.searchsorted(
            lengths, [(free_space + 1) // 2, min(first_length, free_space) + 1]
        )
        second_lengths = lengths[start:stop][::-stride]
        second_lengths = second_lengths[is_present[free_space - second_lengths]]
        rows.append(
            np.column_stack(
                [
                    np.full_like(second_lengths, first_length),
                    second_lengths,
                    free_space - second_lengths,
                ]
            )
        )
    return np.concatenate(rows)


def fit_non_negative_least_squares(
    patterns: np.ndarray, counts: np.ndarray, initial_repeats: np.ndarray, steps: int
) -> np.ndarray:
    """Fit non-negative repeat counts that minimise the weighted squared error between chunk usage and ``counts``.

    Long and rare lengths get the highest weights, since they are the hardest to pack afterwards. The solver is
    accelerated projected gradient descent from ``initial_repeats``, which must be positive, with per-pattern step
    sizes that cannot overshoot.
    """
    slots = np.ascontiguousarray(patterns.T)
    weights = np.arange(len(counts)) / np.maximum(counts, 1)

    def count_chunks(repeats: np.ndarray) -> np.ndarray:
        return sum(np.bincount(slot, repeats, len(counts)) for slot in slots)

    def weighted_sum_by_pattern(per_length: np.ndarray) -> np.ndarray:
        return sum((weights * per_length)[slot] for slot in slots)

    step_sizes = initial_repeats / weighted_sum_by_pattern(
        count_chunks(initial_repeats)
    )
    repeats = lookahead = initial_repeats
    for step in range(steps):
        previous, repeats = repeats, np.maximum(
            lookahead
            + step_sizes * weighted_sum_by_pattern(counts - count_chunks(lookahead)),
            0,
        )
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def _round_preserving_sums(values: np.ndarray) -> np.ndarray:
    """Round to integers, keeping the cumulative sum within 0.5 of the original."""
    return np.diff(np.floor(np.cumsum(values) + 0.5), prepend=0).astype(np.int64)


def _allocate_pattern(
    pattern: Pattern, remaining: dict[int, int], max_repeats: int
) -> int:
    """Deduct up to ``max_repeats`` copies of a pattern from ``remaining`` and return the number allocated."""
    required_counts = Counter(pattern)
    repeats = min(
        max_repeats,
        *(
            remaining.get(length, 0) // copies
            for length, copies in required_counts.items()
        ),
    )
    if repeats:
        for length, copies in required_counts.items():
            remaining[length] -= repeats * copies
            if not remaining[length]:
                del remaining[length]
    return repeats


def _find_best_fit_pattern(remaining: dict[int, int], capacity: int) -> Pattern:
    """Combine the longest remaining chunk with the chunks that minimise padding, preferring longer ones.

    Solves subset sum with a bitset: bit ``n`` of ``reachable`` is set if a subset of the chunks tried sums to ``n``.
    """
    longest = next(iter(remaining))
    free_space = capacity - longest
    mask = (2 << free_space) - 1
    reachable = 1
    history = []
    for length, count in remaining.items():
        if reachable >> free_space:
            break
        for _ in range(min(count - (length == longest), free_space // length)):
            history.append((length, reachable))
            reachable = (reachable | reachable << length) & mask
    selected_lengths = []
    total = reachable.bit_length() - 1
    for length, previous_reachable in reversed(history):
        if not previous_reachable >> total & 1:
            selected_lengths.append(length)
            total -= length
    return (longest, *reversed(selected_lengths))
