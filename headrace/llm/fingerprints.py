"""Document fingerprints and span comparisons based on polynomial prefix hashes.

Once every prefix of a text is hashed, the hash of any span takes a subtraction and a multiplication. Spans with equal
hashes are treated as equal, and the longest common extension of two texts is found by binary search. Positions are
zero-based, and positions and lengths are in code points. The hashes resist accidental collisions, not adversarial ones.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from headrace.functions.sql import ident
from headrace.llm.documents import add_python_columns, lengths_to_offsets

# (base, prime) of the two 32-bit hashes that make up a span's 64-bit hash.
POLYNOMIALS = ((2_654_435_761, 4_294_967_291), (2_246_822_519, 4_294_967_279))

AFFIX_LENGTHS = np.array(
    sorted(
        {leading_bits << shift for leading_bits in range(1, 8) for shift in range(30)}
    )
)
"""The lengths of the prefixes and suffixes in a fingerprint: 1 to 8, 10, 12, 14, 16, 20, 24 and so on."""

_AFFIX_HASH_DIGITS = 8
_BLOCK_SIZE = 1024
_MATCH_SCHEMA = "struct<fingerprint: string, likeness: double, common_prefix: bigint, common_suffix: bigint>"


def fingerprint_documents(docs: DataFrame, against: Sequence[str] = ()) -> DataFrame:
    """Add ``fingerprint``: the text's length and hash, and its prefix and suffix hashes at ``AFFIX_LENGTHS``.

    Equal texts have equal fingerprints, and fingerprint size is logarithmic in text length. For each text column named
    in ``against``, a struct ``<name>_match`` holds its ``fingerprint``, the similarity of the two fingerprints
    (``likeness``), and the exact lengths of the ``common_prefix`` and ``common_suffix``.

    Rows are processed independently, without a shuffle. Null text is treated as empty.
    """
    schema = ", ".join(
        [
            "fingerprint string",
            *(f"{ident(f'{name}_match')} {_MATCH_SCHEMA}" for name in against),
        ]
    )
    return add_python_columns(
        docs,
        schema,
        _compute_fingerprint_rows,
        *map(_text_bytes_sql, ["text", *against]),
    )


def compare_fingerprints(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Add ``likeness``, the similarity of two stored fingerprint columns; null if either is null."""
    return add_python_columns(
        pairs, "likeness double", _compute_similarity_rows, ident(left), ident(right)
    )


def compare_spans(span_pairs: DataFrame) -> DataFrame:
    """Compare the spans given by ``left_text``, ``left_start``, ``right_text``, ``right_start`` and ``length``.

    Adds ``is_equal``, whether the two spans match, and ``extension``, the length of the longest common prefix from
    the two start positions. Null text is treated as empty. A null or out-of-bounds span never matches, and a null or
    out-of-bounds start gives an ``extension`` of 0.
    """
    numeric_exprs = (
        f"coalesce(bigint({name}), -1L)"
        for name in ("left_start", "right_start", "length")
    )
    text_exprs = map(_text_bytes_sql, ["left_text", "right_text"])
    return add_python_columns(
        span_pairs,
        "is_equal boolean, extension bigint",
        _compare_span_rows,
        *text_exprs,
        *numeric_exprs,
    )


def likeness(left: str, right: str) -> float:
    """Estimate from two fingerprints the fraction of the longer text covered by a common prefix or suffix.

    The result is a lower bound, at most 20% below the true fraction, and is 1 only for equal texts.
    """
    if left == right:
        return 1.0
    (left_length, _, *left_affix_hashes), (right_length, _, *right_affix_hashes) = (
        left.split(":"),
        right.split(":"),
    )
    min_length, max_length = sorted([int(left_length), int(right_length)])
    return (
        min(
            sum(map(_get_common_affix_length, left_affix_hashes, right_affix_hashes)),
            min_length,
        )
        / max_length
    )


class PrefixHashes:
    """Prefix hashes over concatenated texts, supporting vectorized span queries."""

    def __init__(self, texts: Sequence[str]):
        offsets = lengths_to_offsets(map(len, texts))
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        # Symbols are code points plus one. A leading zero represents the empty prefix.
        symbols = np.zeros((offsets[-1] // _BLOCK_SIZE + 1) * _BLOCK_SIZE, np.uint32)
        symbols[1 : offsets[-1] + 1] = (
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4") + 1
        )
        self._arrays = [
            _PrefixArray(symbols.reshape(-1, _BLOCK_SIZE), base, prime)
            for base, prime in POLYNOMIALS
        ]

    def span(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the position-independent 64-bit hash of each span."""
        high, low = (array.span(starts, lengths) for array in self._arrays)
        return high << 32 | low

    def extension(
        self,
        left: np.ndarray,
        right: np.ndarray,
        max_lengths: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Return the length of the longest common extension of each pair of positions, capped at ``max_lengths``.

        The compared spans start at these positions, or end at them if ``backwards`` is set.
        """
        low = np.zeros_like(max_lengths)
        high = max_lengths
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle if backwards else 0
            is_equal = self.span(left - shift, middle) == self.span(
                right - shift, middle
            )
            low = np.where(is_equal, middle, low)
            high = np.where(is_equal, high, middle - 1)
        return low

    def fingerprints(self) -> list[str]:
        affix_counts = np.searchsorted(AFFIX_LENGTHS, self.lengths, side="right")
        offsets = lengths_to_offsets(affix_counts)
        text_indices = np.repeat(np.arange(len(affix_counts)), affix_counts)
        affix_lengths = AFFIX_LENGTHS[np.arange(offsets[-1]) - offsets[text_indices]]
        prefix_hashes, suffix_hashes = (
            self._arrays[0].span(starts, affix_lengths).astype(">u4").tobytes().hex()
            for starts in (
                self.starts[text_indices],
                (self.starts + self.lengths)[text_indices] - affix_lengths,
            )
        )
        hex_offsets = (offsets * _AFFIX_HASH_DIGITS).tolist()
        text_hashes = self.span(self.starts, self.lengths).tolist()
        return [
            f"{length}:{text_hash:016x}:{prefix_hashes[start:end]}:{suffix_hashes[start:end]}"
            for length, text_hash, start, end in zip(
                self.lengths.tolist(), text_hashes, hex_offsets, hex_offsets[1:]
            )
        ]


class _PrefixArray:
    """Prefix sums of ``symbol[i] * base ** i`` modulo a prime. Per-block sums fit 64 bits and are reduced on read."""

    def __init__(self, blocks: np.ndarray, base: int, prime: int):
        self._prime = prime
        self._block_powers = _compute_modular_powers(
            pow(base, _BLOCK_SIZE, prime), len(blocks), prime
        )
        self._block_inverses = _compute_modular_powers(
            pow(base, -_BLOCK_SIZE, prime), len(blocks), prime
        )
        self._inverses = _compute_modular_powers(
            pow(base, -1, prime), _BLOCK_SIZE, prime
        )
        terms = blocks * _compute_modular_powers(base, _BLOCK_SIZE, prime)
        self._within_block = np.cumsum(terms, axis=1, out=terms)
        block_totals = self._within_block[:, -1] % prime * self._block_powers % prime
        self._before_block = (np.cumsum(block_totals) - block_totals) % prime

    def span(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(starts, _BLOCK_SIZE)
        shifted = (
            self._prefix(starts + lengths) + self._prime - self._prefix(starts)
        ) % self._prime
        return (
            shifted
            * self._block_inverses[block]
            % self._prime
            * self._inverses[offset]
            % self._prime
        )

    def _prefix(self, ends: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(ends, _BLOCK_SIZE)
        partial_sums = (
            self._within_block[block, offset] % self._prime * self._block_powers[block]
        )
        return (self._before_block[block] + partial_sums) % self._prime


def _compute_modular_powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers[:count]


def _get_common_affix_length(left: str, right: str) -> int:
    offsets = range(0, min(len(left), len(right)), _AFFIX_HASH_DIGITS)
    num_matching = bisect_left(
        offsets,
        True,
        key=lambda i: left[i : i + _AFFIX_HASH_DIGITS]
        != right[i : i + _AFFIX_HASH_DIGITS],
    )
    return int(AFFIX_LENGTHS[num_matching - 1]) if num_matching else 0


def _text_bytes_sql(column: str) -> str:
    return f"CAST(coalesce({ident(column)}, '') AS BINARY)"


def _hash_columns(
    columns: Sequence[pa.Array],
) -> tuple[PrefixHashes, np.ndarray, np.ndarray]:
    """Return the prefix hashes of all texts, plus their starts and lengths as arrays with one row per input column."""
    hashes = PrefixHashes(
        [
            text.decode(errors="replace")
            for column in columns
            for text in column.to_pylist()
        ]
    )
    return (
        hashes,
        hashes.starts.reshape(len(columns), -1),
        hashes.lengths.reshape(len(columns), -1),
    )


def _compute_fingerprint_rows(*columns: pa.Array) -> Iterator[tuple]:
    hashes, starts, lengths = _hash_columns(columns)
    ends = starts + lengths
    fingerprints = np.array(hashes.fingerprints(), object).reshape(len(columns), -1)
    matches = []
    for col_index in range(1, len(columns)):
        shorter_lengths = np.minimum(lengths[0], lengths[col_index])
        prefix_lengths = hashes.extension(
            starts[0], starts[col_index], shorter_lengths
        ).tolist()
        suffix_lengths = hashes.extension(
            ends[0], ends[col_index], shorter_lengths, backwards=True
        ).tolist()
        matches.append(
            zip(
                fingerprints[col_index],
                map(likeness, fingerprints[0], fingerprints[col_index]),
                prefix_lengths,
                suffix_lengths,
            )
        )
    return zip(fingerprints[0], *matches)


def _compute_similarity_rows(lefts: pa.Array, rights: pa.Array) -> Iterator[tuple]:
    for left, right in zip(lefts.to_pylist(), rights.to_pylist()):
        yield (likeness(left, right) if left and right else None,)


def _compare_span_rows(
    left_texts: pa.Array, right_texts: pa.Array, *numbers: pa.Array
) -> Iterator[tuple]:
    hashes, text_starts, text_lengths = _hash_columns([left_texts, right_texts])
    *starts, length = (column.to_numpy() for column in numbers)
    clipped_starts = np.clip(starts, 0, text_lengths)
    in_bounds = (clipped_starts == starts).all(axis=0)
    (left, right), max_lengths = (
        text_starts + clipped_starts,
        (text_lengths - clipped_starts).min(axis=0) * in_bounds,
    )
    clipped_length = np.clip(length, 0, max_lengths)
    is_equal = (
        in_bounds
        & (clipped_length == length)
        & (hashes.span(left, clipped_length) == hashes.span(right, clipped_length))
    )
    return zip(is_equal.tolist(), hashes.extension(left, right, max_lengths).tolist())
