"""Group near-duplicate documents by their SimHash fingerprints and keep one document per group."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from headrace.functions.sql import aggregate, with_columns, over, project
from headrace.llm.components import connected_components
from headrace.llm.documents import DOCUMENT_KEY, add_python_columns, nest_rows
from headrace.llm.gray_index import PAGE_SIZE, find_spanning_edges
from headrace.operators.joins import lookup_join
from headrace.storage.scratch import materialize

HASH_SEED = 42

_SHINGLES_PER_BATCH = 60_000


def with_simhash(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Shingles are weighted by frequency.
    Text with fewer than ``shingle_words`` words is a single shingle, and null or blank text has fingerprint 0.
    """
    return add_python_columns(
        docs, "fingerprint bigint", partial(_compute_fingerprints, shingle_words)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    key_blocks: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``document``, ``fingerprint``, ``component_id`` and ``is_representative`` for each input row.

    Groups are connected components, with an edge between fingerprints whose Hamming distance is at most
    ``max_distance``. A group's representative has the smallest id, which is also the ``component_id``. The search is
    exact, runs on distinct fingerprints and shuffles no text. ``key_blocks`` and ``page_size`` tune the index without
    affecting the result.

    Null and blank texts share a group. Null ids sort last, and ties between different texts with the same id are
    broken by hash. Duplicate input rows produce identical output rows.
    """
    fingerprints = materialize(
        with_simhash(project(docs, "text", document=DOCUMENT_KEY), shingle_words).drop(
            "text"
        )
    )
    distinct_fingerprints = fingerprints.select("fingerprint").distinct()
    edges = find_spanning_edges(
        distinct_fingerprints, max_distance, key_blocks=key_blocks, page_size=page_size
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = with_columns(
        lookup_join(fingerprints, roots, ["fingerprint"]),
        root="coalesce(root, fingerprint)",
    )
    min_document_sql = "min(struct(document.doc_id IS NULL, document)).document"
    representatives = aggregate(
        members, ["root"], first=min_document_sql, rows="count(*)"
    )
    grouped = with_columns(
        lookup_join(members, representatives.filter("rows > 1"), ["root"]),
        first="coalesce(first, document)",
    )
    return project(
        grouped,
        doc_id="document.doc_id",
        document="document",
        fingerprint="fingerprint",
        component_id="first.doc_id",
        is_representative="document = first",
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, even if the representative has duplicate rows."""
    ranked = with_columns(
        nest_rows(docs),
        copy=f"row_number() {over(['document'], 'xxhash64(string(row))')}",
    )
    representatives = groups.filter("is_representative").select("document").distinct()
    return ranked.filter("copy = 1").join(representatives, "document").select("row.*")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Iterator[tuple]:
    for text in texts.to_pylist():
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        yield (
            int.from_bytes(
                np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
            ),
        )
