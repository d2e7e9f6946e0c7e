"""Detect credentials in text by regex matching and randomness scoring, using only Spark SQL functions.

Two first-order character-level Markov chains are fitted to labelled samples, one for random strings and one for
ordinary identifiers. A string is flagged as a secret if it is far more likely under the random chain.
"""

import math
from collections import Counter
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame

from headrace.functions.sql import (
    aggregate,
    with_columns,
    let,
    literal,
    project,
    struct_of,
)
from headrace.llm.documents import sample_texts


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule. ``group`` captures the secret, which must end the match and be at least ``min_length`` long."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 24),
)
RANDOM_KIND = "random"

# Common words in identifiers, so that source code is not flagged as random even if the sampled corpus contains none.
IDENTIFIER_WORDS = """get set create update delete load save parse read write find build handle check convert user
    account name value index count type file path data list item request response message error config default client
    server service manager factory controller context session buffer stream string number object array table column
    query result event listener window input output format version length size offset max min first last next with from
    to by of for is has on abstract internal public application connection exception implementation international
    configuration authentication environment directory library package module source image background weight
    thread queue json xml http url utf8 base64 sha256 x86 v2 2024 01""".split()

_CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/", "-_")
_CLASS_BY_CHARACTER = {
    character: char_class
    for char_class in _CHARACTER_CLASSES
    for character in char_class
}
_CANDIDATE_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_START_SYMBOL = "*"
_CHARACTERS = [chr(code) for code in range(ord(_START_SYMBOL), ord("z") + 1)]
_CLASS_PRIOR_WEIGHT = 0.05
_SUM_BLOCK_SIZE = 256


@dataclass(frozen=True)
class RandomnessModel:
    log_ratios: tuple[float, ...]
    """log P(bigram | random) - log P(bigram | ordinary) for each bigram over ``*`` (the start symbol) to ``z``."""


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    patterns: tuple[SecretPattern, ...] = KNOWN_SECRET_PATTERNS,
    min_length: int = 16,
    min_log_ratio: float = 16.0,
) -> DataFrame:
    """Add ``secrets``: the ``start``, ``end`` and ``kind`` of each match, sorted by start and then by pattern order.

    Offsets are zero-based code point positions, and ends are exclusive. A match such as ``token=...`` includes the key
    name, and ``value_start`` is the offset of the secret itself. Each pattern is matched independently, left to right
    and without overlaps. Any other sequence of at least ``min_length`` letters, digits and ``+/_-`` is reported as
    ``random`` if its log-likelihood ratio is at least ``min_log_ratio`` nats.

    Rows are scanned independently, without a shuffle. Null or empty text yields no secrets.
    """
    known_spans = [
        _spans_sql(pattern, index, f"length(found) >= {pattern.min_length}")
        for index, pattern in enumerate(patterns)
    ]
    candidate_pattern = SecretPattern(
        RANDOM_KIND, f"{_CANDIDATE_CHAR_PATTERN}{{{min_length},}}", min_length
    )
    random_spans = _spans_sql(
        candidate_pattern,
        len(patterns),
        f"{_log_ratio_sql('found', 'ratios')} >= {min_log_ratio}",
    )
    is_distinct = f"""span.kind != '{RANDOM_KIND}' OR place = 0
        OR span.value_start != spans[place - 1].value_start OR span.end > spans[place - 1].end"""
    ratios = f"CAST(split('{','.join(f'{ratio:.2f}' for ratio in model.log_ratios)}', ',') AS ARRAY<DOUBLE>)"
    spans = f"sort_array(concat({', '.join([*known_spans, let('ratios', ratios, random_spans)])}))"
    distinct_spans = let(
        "spans", spans, f"filter(spans, (span, place) -> {is_distinct})"
    )
    output_struct = "struct(span.start, span.end, span.kind, span.value_start) AS shown"
    sorted_spans = f"sort_array(transform({distinct_spans}, span -> struct(span.start, span.order, {output_struct})))"
    return with_columns(docs, secrets=f"{sorted_spans}.shown")


def fit_randomness(samples: DataFrame) -> RandomnessModel:
    """Fit a character bigram model to ``sample`` and ``is_random``. Only the counts (under 9,000 rows) are collected.

    Rows with a null in either column are skipped. If either class has no samples, every string scores 0.
    """
    strings = project(
        samples,
        "is_random",
        string=f"explode(regexp_extract_all(sample, '{_CANDIDATE_CHAR_PATTERN}+', 0))",
    )
    bigrams_sql = (
        f"regexp_extract_all(concat('{_START_SYMBOL}', string), '(?=(..))', 1)"
    )
    bigrams = project(
        strings.filter("is_random IS NOT NULL"),
        "is_random",
        pair=f"explode({bigrams_sql})",
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in aggregate(
        bigrams, ["is_random", "pair"], count="count(*)"
    ).collect():
        counts[is_random][bigram] = count
    if not all(counts.values()):
        return RandomnessModel((0.0,) * len(_CHARACTERS) ** 2)
    random_probs = _fit_markov_chain(counts[True])
    ordinary_probs = _fit_markov_chain(counts[False])
    all_bigrams = (first + second for first in _CHARACTERS for second in _CHARACTERS)
    return RandomnessModel(
        tuple(
            math.log(random_probs.get(bigram, 1) / ordinary_probs.get(bigram, 1))
            for bigram in all_bigrams
        )
    )


def build_labelled_samples(
    docs: DataFrame, max_training_documents: int = 1000, num_synthetic: int = 4000
) -> DataFrame:
    """Build training samples for ``fit_randomness`` when no hand-labelled data is available.

    Negative samples are the distinct words of at most ``max_training_documents`` documents, plus ``num_synthetic``
    identifiers in each common naming style. Positive samples are ``num_synthetic`` digests in each common key encoding.
    """
    word_pattern = literal(r"(?<![\w+/=-])(?![a-f]{8})[A-Za-z][a-z]{1,39}(?![\w+/=])")
    corpus_words = project(
        sample_texts(docs, max_training_documents),
        sample=f"explode(regexp_extract_all(text, {word_pattern}, 0))",
    )

    vocabulary = f"array({', '.join(map(literal, IDENTIFIER_WORDS))})"
    seeds = project(
        docs.sparkSession.range(num_synthetic),
        parts=f"transform(sequence(0, 1 + id % 3), n -> {vocabulary}[pmod(hash(id, n), {len(IDENTIFIER_WORDS)})])",
        digest="sha2(string(id), 256)",
        number="string(pmod(xxhash64(id), 1000000000000))",
    )
    seeds = with_columns(
        seeds,
        title="replace(initcap(array_join(parts, ' ')), ' ')",
        encoded="base64(unhex(digest))",
    )
    styles = """title, concat(parts[0], title), array_join(parts, '_'), upper(array_join(parts, '_')),
        array_join(parts, '-'), array_join(parts, '/'), number, concat_ws('-', left(number, 4), right(number, 2))"""
    encodings = """digest, upper(left(digest, 16)), encoded, translate(encoded, '+/', '-_'),
        upper(translate(encoded, '+/', '')), lower(translate(encoded, '+/', ''))"""
    negatives = corpus_words.distinct().union(
        project(seeds, sample=f"explode(array({styles}))")
    )
    positives = project(seeds, sample=f"explode(array({encodings}))")
    return with_columns(negatives, is_random="FALSE").union(
        with_columns(positives, is_random="TRUE")
    )


def _fit_markov_chain(counts: Counter[str]) -> dict[str, float]:
    """Estimate P(second | first) for each bigram, smoothing with a character-class prior to cover unseen bigrams."""
    char_totals = Counter()
    class_totals = Counter()
    class_bigram_counts = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_totals[_CLASS_BY_CHARACTER.get(first)] += count
        class_bigram_counts[
            _CLASS_BY_CHARACTER.get(first), _CLASS_BY_CHARACTER[second]
        ] += count
    transition_probs = {}
    for first in (_START_SYMBOL, *_CLASS_BY_CHARACTER):
        weight = 1 + _CLASS_PRIOR_WEIGHT * char_totals[first]
        first_class = _CLASS_BY_CHARACTER.get(first)
        for second, second_class in _CLASS_BY_CHARACTER.items():
            class_prob = (class_bigram_counts[first_class, second_class] + 1) / (
                class_totals[first_class] + len(_CHARACTER_CLASSES)
            )
            smoothed = counts[first + second] + weight * class_prob / len(second_class)
            transition_probs[first + second] = smoothed / (char_totals[first] + weight)
    return transition_probs


def _log_ratio_sql(string: str, ratios: str) -> str:
    """Build SQL for the log-likelihood ratio, in nats, of a string of letters, digits and ``+/_-``."""
    codes = f"transform(split(concat('{_START_SYMBOL}', {string}), ''), symbol -> ascii(symbol) - {ord(_START_SYMBOL)})"
    bigram_score = f"{ratios}[codes[place - 1] * {len(_CHARACTERS)} + codes[place]]"
    return let(
        "codes",
        codes,
        f"aggregate(sequence(1, size(codes) - 1), 0D, (total, place) -> total + {bigram_score})",
    )


def _spans_sql(secret_pattern: SecretPattern, order: int, condition: str) -> str:
    """Build SQL for the spans of matches that satisfy ``condition``, which refers to the captured value as ``found``.

    Spark's regex extraction does not return offsets, so they are derived from running sums of the gap and match
    lengths. They are only computed for text that contains a secret.
    """
    text = "coalesce(text, '')"
    regex = literal(secret_pattern.pattern)
    segment_lengths = f"zip_with(split({text}, {regex}), matches, (gap, matched) -> length(gap) + coalesce(length(matched), 0))"
    span = struct_of(
        {
            "value_start": "ends[at] - length(found)",
            "order": str(order),
            "start": "ends[at] - length(matches[at])",
            "end": "ends[at]",
            "kind": literal(secret_pattern.kind),
        }
    )
    spans = let(
        "ends",
        _running_sums_sql(segment_lengths),
        f"transform(strings, (found, at) -> IF({condition}, {span}, NULL))",
    )
    spans = let("matches", f"regexp_extract_all({text}, {regex}, 0)", spans)
    candidates = f"regexp_extract_all({text}, {regex}, {secret_pattern.group})"
    return let(
        "strings",
        candidates,
        f"IF(exists(strings, found -> {condition}), array_compact({spans}), array())",
    )


def _running_sums_sql(numbers: str) -> str:
    """Build SQL for the running sums of a non-empty array, in small blocks because each append copies the array."""
    block = f"""aggregate(slice(numbers, first + 1, {_SUM_BLOCK_SIZE - 1}),
        array(coalesce(try_element_at(try_element_at(blocks, -1), -1), 0) + numbers[first - 1]),
        (sums, number) -> array_append(sums, element_at(sums, -1) + number))"""
    blocks = f"""aggregate(sequence(1, size(numbers), {_SUM_BLOCK_SIZE}), CAST(array() AS ARRAY<ARRAY<INT>>),
        (blocks, first) -> array_append(blocks, {block}))"""
    return let("numbers", numbers, f"flatten({blocks})")
