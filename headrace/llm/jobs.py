"""Ready-made corpus jobs. Each applies one operator to a folder's ``documents`` table and returns a flat report."""

from pyspark.sql import DataFrame, SparkSession

from headrace.functions.sql import is_in, project
from headrace.llm.decontamination import find_contamination
from headrace.llm.documents import read_documents, read_table
from headrace.llm.language_id import fit_languages, identify_languages
from headrace.llm.license_scan import scan_licenses
from headrace.llm.license_texts import COMMON_NAMES
from headrace.llm.line_dedup import build_keep_bitmaps, get_deduplicated_texts
from headrace.llm.lm_scoring import score_documents, train_language_model
from headrace.llm.packing import split_into_pieces, pack_pieces
from headrace.llm.secret_scan import (
    KNOWN_SECRET_PATTERNS,
    RANDOM_KIND,
    find_secrets,
    fit_randomness,
    build_labelled_samples,
)
from headrace.llm.simhash import find_near_duplicate_groups

BOILERPLATE_OPTIONS = {"min_documents": 10, "keep_first": False}
"""Line deduplication options that remove every occurrence of a line found in ten or more documents."""


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove boilerplate lines, and report each document's dropped line count and the SHA-256 of its remaining text."""
    docs = read_documents(spark, corpus_dir).select("doc_id", "text")
    deduplicated = get_deduplicated_texts(
        docs, build_keep_bitmaps(docs, **BOILERPLATE_OPTIONS)
    )
    return project(
        deduplicated,
        "doc_id",
        "n_lines",
        "n_dropped",
        kept_sha256="sha2(coalesce(text, ''), 256)",
    )


def benchmark_decontamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report per document how many words overlap 13-word passages of ``benchmark``, and which items match."""
    docs = read_documents(spark, corpus_dir)
    benchmark = read_table(spark, corpus_dir, "benchmark")
    return project(
        find_contamination(docs, benchmark),
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256)",
        contaminated="contaminated",
    )


def sequence_packing(
    spark: SparkSession, corpus_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and report the placement of each piece."""
    pieces = split_into_pieces(read_documents(spark, corpus_dir), tokenizer_path)
    return pack_pieces(
        project(
            pieces, "doc_id", "piece", "start", "length", ids_crc32="crc32(token_ids)"
        )
    )


def language_identification(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are ``held_out`` from training to measure accuracy."""
    docs = read_documents(spark, corpus_dir)
    docs = project(
        docs, "doc_id", "text", "lang", held_out="crc32(string(doc_id)) % 4 <=> 2"
    )
    predictions = identify_languages(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's license labels, and where it mentions one of the three most common licenses."""
    scanned = scan_licenses(read_documents(spark, corpus_dir))
    common_mentions_expr = (
        f"filter(mentions, mention -> {is_in('mention.name', COMMON_NAMES)})"
    )
    return project(
        project(
            scanned, "doc_id", "n_words", "labels", "score", base=common_mentions_expr
        ),
        "doc_id",
        "n_words",
        n_base="bigint(size(base))",
        first_word="array_min(base.start)",
        last_word="array_max(base.start)",
        base_labels="array_join(sort_array(array_distinct(base.label)), ',')",
        labels="array_join(labels, ',')",
        score="score",
    )


def secret_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the spans of secrets in each document, with counts and a digest of those matching a known pattern."""
    docs = read_documents(spark, corpus_dir).select("doc_id", "text")
    findings = find_secrets(docs, fit_randomness(build_labelled_samples(docs)))
    format_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    filter_by_kind = "filter(secrets, span -> span.kind {} '{}')".format
    return project(
        findings,
        "doc_id",
        **{
            f"n_{pattern.kind}": f"bigint(size({filter_by_kind('=', pattern.kind)}))"
            for pattern in KNOWN_SECRET_PATTERNS
        },
        base_sha256=f"sha2({format_spans(filter_by_kind('!=', RANDOM_KIND))}, 256)",
        spans=format_spans("secrets"),
    )


def simhash_near_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id among its near duplicates."""
    groups = find_near_duplicate_groups(read_documents(spark, corpus_dir))
    return project(
        groups,
        "doc_id",
        fingerprint="lpad(lower(hex(fingerprint)), 16, '0')",
        component_id="component_id",
    )


def language_model_scoring(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train a masked language model on all documents, and report how well it predicts each of them."""
    docs = read_documents(spark, corpus_dir).select("doc_id", "text")
    return score_documents(docs, train_language_model(docs)).drop("text")
