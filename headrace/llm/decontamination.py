"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only Spark SQL functions.

Each sliding window of a benchmark item is a set of shingles. A document span that meets the containment threshold
must contain one of the window's rarest shingles, so only those are joined. Each candidate span is then verified
against the window word by word.
"""

from decimal import Decimal
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headrace.functions.sql import aggregate, with_columns, literal, over, project
from headrace.llm.documents import DOCUMENT_KEY, nest_rows
from headrace.operators.joins import lookup_join
from headrace.storage.scratch import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS = f"regexp_extract_all({_LOWERCASE_TEXT}, {literal(_WORD_PATTERN)}, 0)"

# Bloom filter over the benchmark shingles, stored as a table of at most 2^20 bitmasks with three bits per shingle.
_BLOOM_SLOT = "shingle & 1048575"
_BLOOM_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))" for shift in (20, 26, 32)
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    shingle_words: int = 5,
    min_containment: float = 1.0,
    min_hit_share: float = 0.05,
) -> DataFrame:
    """Match documents against a benchmark and return one contamination result per row of ``docs``.

    The output columns are ``doc_id``, ``document``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and
    ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Text is tokenized into runs of digits, letters and
    non-ASCII characters, with only A to Z lowercased. A window is ``window_words`` consecutive words of an item, or
    the entire item if it is shorter. A window matches where a document contains at least ``min_containment`` of its
    shingles at the same relative offsets; 1.0 requires an exact word-for-word match. ``spans`` lists the matches as
    ``(start, end)`` word offsets, and ``n_hit`` counts the words they cover. A document is contaminated if it has
    matches and they cover at least ``min_hit_share`` of its words.

    The corpus is scanned once. Only the context around shingles that pass a fixed-size Bloom filter is kept for the
    join, so the benchmark can be any size and the full document text is never shuffled.

    Null and empty texts have no words and never match. Duplicate documents produce identical rows, and duplicate
    items count once. An item with a null ID still produces matches but is omitted from ``item_ids``.
    """
    if not (1 <= shingle_words <= window_words and 0 < min_containment <= 1):
        raise ValueError(
            "Need 1 <= shingle_words <= window_words and 0 < min_containment <= 1"
        )
    windows = materialize(_build_windows(benchmark, window_words))
    window_shingles = materialize(_hash_window_shingles(windows, shingle_words))
    prefiltered = materialize(
        _prefilter_corpus(docs, window_shingles, window_words, shingle_words)
    )
    candidates = prefiltered.filter("shingle IS NOT NULL").drop("opens_document")
    matches = _verify_candidates(
        candidates, _select_prefix_tokens(window_shingles, candidates, min_containment)
    )
    all_docs = prefiltered.filter("opens_document").select("document", "n_words")
    return project(
        lookup_join(all_docs, _aggregate_document_hits(matches, windows), ["document"]),
        doc_id="document.doc_id",
        document="document",
        n_words="bigint(n_words)",
        n_hit="coalesce(n_hit, 0L)",
        spans="coalesce(spans, array())",
        item_ids="coalesce(item_ids, array())",
        contaminated=f"coalesce(n_hit >= {_decimal_literal(min_hit_share)} * n_words, FALSE)",
    )


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` did not flag."""
    contaminated_keys = materialize(
        findings.filter("contaminated").select("document").distinct()
    )
    return lookup_join(
        nest_rows(docs), contaminated_keys, ["document"], "left_anti"
    ).select("row.*")


def _decimal_literal(value: float) -> str:
    """Format a value as a SQL decimal literal, so floating-point rounding cannot exclude a count at a threshold."""
    return f"{Decimal(str(value)):f}BD"


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = project(benchmark, "item_id", words=_WORDS).filter("size(words) > 0")
    window_starts = with_columns(
        items,
        start=f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1)))",
    )
    return project(
        window_starts,
        "item_id",
        window=f"array_join(slice(words, start, {window_words}), ' ')",
    ).distinct()


def _hash_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return the ``shingle`` hashes of each distinct window, with their ``offset`` and ``width`` in words."""
    distinct_windows = with_columns(
        windows.select("window").distinct(), words="split(window, ' ')"
    )
    with_widths = with_columns(
        distinct_windows,
        length="size(words)",
        width=f"least(size(words), {shingle_words})",
    )
    with_offsets = with_columns(
        with_widths, offset="explode(sequence(0, length - width))"
    )
    return with_columns(
        with_offsets, shingle="xxhash64(slice(words, offset + 1, width))"
    ).drop("words")


def _prefilter_corpus(
    docs: DataFrame, window_shingles: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return one row per corpus ``shingle`` that passes the benchmark Bloom filter, with its ``context``.

    The first row of each document is always kept and is flagged with ``opens_document``.
    """
    widths = sorted(
        width for (width,) in window_shingles.select("width").distinct().collect()
    ) or [shingle_words]
    bloom_filter = aggregate(
        with_columns(window_shingles, slot=_BLOOM_SLOT),
        ["slot"],
        mask=f"bit_or({_BLOOM_MASK})",
    )

    tokenized = project(docs, document=DOCUMENT_KEY, words=_WORDS)
    with_positions = with_columns(
        tokenized, position="explode(sequence(0, greatest(size(words) - 1, 0)))"
    )
    with_widths = with_columns(
        with_positions, width=f"explode(array({', '.join(map(str, widths))}))"
    )
    doc_shingles = with_columns(
        with_widths, shingle="xxhash64(slice(words, position + 1, width))"
    )
    probed = with_columns(
        with_columns(doc_shingles, slot=_BLOOM_SLOT).join(
            F.broadcast(bloom_filter), "slot", "left"
        ),
        opens_document=f"position = 0 AND width = {widths[0]}",
        passes=f"mask IS NOT NULL AND ({_BLOOM_MASK}) & ~mask = 0 AND position + width <= size(words)",
        reach=f"IF(width = {shingle_words}, {window_words - shingle_words}, 0)",
    )
    context_expr = (
        "slice(words, context_start + 1, position - context_start + width + reach)"
    )
    return project(
        with_columns(
            probed.filter("opens_document OR passes"),
            context_start="greatest(position - reach, 0)",
        ),
        "document",
        "opens_document",
        "position",
        "context_start",
        n_words="size(words)",
        shingle="IF(passes, shingle, NULL)",
        context=f"IF(passes, array_join({context_expr}, ' '), NULL)",
    )


def _select_prefix_tokens(
    window_shingles: DataFrame, candidates: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's k + 1 rarest shingles in the corpus, where k is the number of mismatches allowed."""
    frequencies = aggregate(candidates, ["shingle"], frequency="count(*)")
    ranked = with_columns(
        window_shingles.join(frequencies, "shingle", "left"),
        rarity=f"row_number() {over(['window'], 'frequency NULLS FIRST, shingle, offset')}",
        may_lack=f"int(floor((1 - {_decimal_literal(min_containment)}) * (length - width + 1)))",
    )
    return ranked.filter("rarity <= may_lack + 1 AND frequency IS NOT NULL").drop(
        "rarity", "frequency"
    )


def _verify_candidates(candidates: DataFrame, prefix: DataFrame) -> DataFrame:
    aligned = with_columns(
        candidates.join(prefix, "shingle"), start="position - offset"
    )
    in_bounds = aligned.filter(
        "length <= n_words AND start BETWEEN 0 AND n_words - length"
    )
    span_words_expr = (
        "slice(split(context, ' '), greatest(start - context_start, 0) + 1, length)"
    )
    mismatch_count_expr = """size(filter(sequence(1, length - width + 1),
        place -> slice(stretch, place, width) != slice(words, place, width)))"""
    candidate_pairs = with_columns(
        in_bounds, stretch=span_words_expr, words="split(window, ' ')"
    )
    matches = candidate_pairs.filter(
        f"IF(may_lack = 0, stretch = words, {mismatch_count_expr} <= may_lack)"
    )
    return project(
        matches,
        "document",
        "window",
        span="named_struct('start', start, 'end', start + length)",
    )


def _aggregate_document_hits(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate the matched spans, covered word count and item IDs for each document.

    Matched windows are deduplicated before the join to limit fan-out, since a window can belong to many items.
    """
    doc_matches = materialize(
        aggregate(
            matches,
            ["document"],
            spans="sort_array(collect_set(span))",
            windows="collect_set(window)",
        )
    )
    window_items = project(doc_matches, "document", window="explode(windows)").join(
        windows, "window"
    )
    doc_items = aggregate(
        window_items, ["document"], item_ids="sort_array(collect_set(item_id))"
    )
    covered_words_expr = """aggregate(spans, named_struct('words', 0L, 'end', 0), (so_far, span) -> named_struct(
        'words', so_far.words + greatest(span.end - greatest(span.start, so_far.end), 0),
        'end', greatest(span.end, so_far.end))).words"""
    return project(doc_matches, "document", "spans", n_hit=covered_words_expr).join(
        doc_items, "document"
    )
