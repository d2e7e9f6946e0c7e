"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory. All stages except the
last preserve the input columns. See each stage's operator for how it handles nulls, duplicate rows and empty
tables.
"""

from pyspark.sql import DataFrame, SparkSession

from headrace.functions.sql import with_columns
from headrace.llm.decontamination import drop_contaminated, find_contamination
from headrace.llm.documents import read_documents, read_table
from headrace.llm.jobs import BOILERPLATE_OPTIONS
from headrace.llm.language_id import drop_unidentified, fit_languages
from headrace.llm.line_dedup import drop_lines, build_keep_bitmaps
from headrace.llm.packing import split_into_pieces, pack_pieces
from headrace.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from headrace.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the ``lang`` labels, then drop texts that are null, ambiguous or have no letters.

    Documents are classified by their text, even when ``lang`` is null or incorrect.
    """
    return drop_unidentified(docs, fit_languages(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``. Rows left empty are retained."""
    cleaned_df = drop_lines(docs, build_keep_bitmaps(docs, **BOILERPLATE_OPTIONS))
    return (
        with_columns(cleaned_df, n_chars="bigint(length(text))")
        if "n_chars" in docs.columns
        else cleaned_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID. Null and blank texts form a single group."""
    return drop_near_duplicates(docs, find_near_duplicate_groups(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text matches ``benchmark`` passages. Texts with no words are retained."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks, each with its token IDs, their checksum and its position in a 2,048-token sequence.

    Null text produces only the end-of-sequence token.
    """
    return with_columns(
        pack_pieces(split_into_pieces(docs)), ids_crc32="crc32(token_ids)"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
