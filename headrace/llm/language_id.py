"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. One binary classifier over character n-grams predicts each bit, and the language
with the nearest codeword is selected, which tolerates a few bit errors. Decoding is loss-weighted as in Escalera, Pujol
and Radeva, "On the decoding process in ternary error-correcting output codes" (2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from headrace.functions.sql import literal
from headrace.llm.documents import (
    add_python_columns,
    nest_rows,
    lengths_to_offsets,
    sample_texts,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 14
_NGRAM_BYTES = (2, 4)
_SNIPPET_WORDS = (3, 8)
_EPOCHS = 3
_LEARNING_RATE = 4.0
_FEWEST_STEPS = 2000
_HAS_LETTER = "regexp_like(text, " + literal(r"\p{L}") + ")"
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()

Features = tuple[np.ndarray, np.ndarray]
"""Sparse feature vector: a text's n-gram hash buckets and the square roots of their relative frequencies."""


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codewords: np.ndarray
    """Code matrix of shape (languages, bits), with entries 1 or -1."""
    classifiers: np.ndarray
    """Classifier weights of shape (hash buckets, bits)."""
    reliability: np.ndarray
    """Training accuracy per language and bit, normalized to a mean of 1 for each language."""

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each text's classifier margins against each language's codeword."""
        pos_weights = self.reliability * (self.codewords > 0)
        neg_weights = self.reliability * (self.codewords < 0)
        return (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )


def fit_languages(
    labelled_docs: DataFrame, max_training_documents: int = 2000
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, using a sample of at most ``max_training_documents`` full texts.

    The sample is deduplicated and balanced across languages. Rows with no language or no letters are excluded.
    """
    sample = sample_texts(
        labelled_docs.filter(_HAS_LETTER), max_training_documents, label="string(lang)"
    )
    featurised = add_python_columns(
        sample,
        "examples array<struct<buckets: binary, shares: binary>>",
        _generate_training_examples,
    )
    rows = sorted(featurised.select("label", "examples").collect())
    languages = tuple(sorted({label for label, _ in rows}))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"Found {len(languages)} languages; at most {MAX_LANGUAGES} can be learned"
        )
    labels = np.array(
        [languages.index(label) for label, examples in rows for _ in examples], np.int64
    )
    features = [
        (np.frombuffer(buckets, np.uint16), np.frombuffer(values, np.float32))
        for _, examples in rows
        for buckets, values in examples
    ]
    code_matrix = codewords(len(languages))
    classifiers = _fit_classifiers(features, code_matrix[labels])
    correct_counts = np.ones(code_matrix.shape)
    np.add.at(
        correct_counts,
        labels,
        _compute_margins(features, classifiers) * code_matrix[labels] > 0,
    )
    reliability = (
        correct_counts
        * code_matrix.shape[1]
        / correct_counts.sum(axis=1, keepdims=True)
    )
    return LanguageModel(languages, code_matrix, classifiers, reliability)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, ``ambiguous`` and ``rejected``, based only on ``text``.

    A text is ambiguous if its top two scores differ by less than ``min_lead``; ties are broken by language name.
    Null texts and texts without letters get ``und`` with score 0. These and ambiguous texts are rejected. A model with
    no languages always predicts ``und`` and rejects only texts without letters. Rows are classified independently.
    """
    schema = "lang_pred string, score double, ambiguous boolean, rejected boolean"
    return add_python_columns(
        docs, schema, partial(_predict_languages, model, min_lead)
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.1
) -> DataFrame:
    """Return the rows of ``docs`` that ``identify_languages`` does not reject."""
    return (
        identify_languages(nest_rows(docs, "text"), model, min_lead)
        .filter("NOT rejected")
        .select("row.*")
    )


def codewords(num_languages: int) -> np.ndarray:
    """Return rows of a Hadamard matrix without its constant column. Any two differ in more than half of their bits."""
    # With up to five languages, these rows form an exhaustive code: one bit per binary split of the languages.
    rows = (
        (1 << np.arange(num_languages)) >> 1
        if num_languages <= 5
        else np.arange(num_languages)
    )
    columns = np.arange(1, 1 << int(rows.max(initial=0)).bit_length())
    return np.where(np.bitwise_count(rows[:, None] & columns) % 2, -1, 1).astype(
        np.float32
    )


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _featurise(texts: list[list[bytes]]) -> list[Features]:
    """Compute hashed byte n-gram features for each text, with a single space around every word."""
    padded_texts = [b" ".join([b"", *words, b"  "]) for words in texts]
    data = b"".join(padded_texts) + bytes(3)
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=1)
    mixed = np.column_stack(
        [(windows << 32 - 8 * size) + size for size in _NGRAM_BYTES]
    ) * np.uint32(2_654_435_761)
    hashes = (mixed ^ mixed >> 15) * np.uint32(2_246_822_519) >> 32 - _BUCKET_BITS
    features = []
    for start, end in pairwise(lengths_to_offsets(map(len, padded_texts)).tolist()):
        text_hashes = hashes[start : end - 3].ravel()
        counts = np.bincount(text_hashes)
        buckets = np.flatnonzero(counts > 0)
        features.append(
            (buckets, np.sqrt(counts[buckets] / len(text_hashes), dtype=np.float32))
        )
    return features


def _generate_training_examples(texts: pa.Array) -> Iterator[tuple]:
    """Yield features for each full text, plus snippets from its middle so the model also handles short texts."""
    for words in map(_split_words, texts.to_pylist()):
        snippets = [words[len(words) // 2 :][:size] for size in _SNIPPET_WORDS]
        examples = _featurise([words, *snippets])
        yield (
            [
                (buckets.astype(np.uint16).tobytes(), values.tobytes())
                for buckets, values in examples
            ],
        )


def _fit_classifiers(features: list[Features], targets: np.ndarray) -> np.ndarray:
    """Fit one logistic regression per bit, sharing the stochastic gradient descent passes."""
    classifiers = np.zeros((1 << _BUCKET_BITS, targets.shape[1]), np.float32)
    steps = max(_EPOCHS * len(features), _FEWEST_STEPS) if targets.size else 0
    for step, index in enumerate(np.random.default_rng(0).permutation(steps).tolist()):
        (buckets, values), target = (
            features[index % len(features)],
            targets[index % len(features)],
        )
        weights = classifiers.take(buckets, axis=0)
        error = (target - np.tanh(values @ weights / 2)) / 2
        classifiers[buckets] = weights + np.outer(
            values, error * _LEARNING_RATE * (1 - step / steps)
        )
    return classifiers


def _compute_margins(features: list[Features], classifiers: np.ndarray) -> np.ndarray:
    margins = [
        values @ classifiers.take(buckets, axis=0) for buckets, values in features
    ]
    return np.array(margins, np.float64).reshape(len(features), classifiers.shape[1])


def _predict_languages(
    model: LanguageModel, min_lead: float, column: pa.Array
) -> Iterator[tuple]:
    texts = column.to_pylist()
    all_distances = model.distances(
        _compute_margins(
            _featurise([_split_words(text) for text in texts]), model.classifiers
        )
    )
    hamming_distance = (model.codewords.shape[1] + 1) / 2
    for text, distances in zip(texts, all_distances):
        has_letter = any(map(str.isalpha, text.decode(errors="replace")))
        if not (has_letter and model.languages):
            yield UNDETERMINED, 0.0, False, not has_letter
            continue
        odds = np.exp((distances.min() - distances) / hamming_distance)
        *_, second_score, best_score = 0.0, *np.sort(odds / odds.sum()).tolist()
        is_ambiguous = best_score - second_score < min_lead
        yield model.languages[
            distances.argmin()
        ], best_score, is_ambiguous, is_ambiguous
