import random
from collections import defaultdict

import pytest

from headrace.llm import jobs, jobs_sql
from headrace.llm.line_dedup import (
    drop_lines,
    build_keep_bitmaps,
    get_deduplicated_texts,
)
from tests.compare import assert_same_rows
from tests.llm.plain import lower


def brute_force(rows, min_documents, keep_first, min_length):
    occurrences_by_line = defaultdict(list)
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        for position, line in enumerate((text or "").split("\n")):
            occurrences_by_line[lower(line.strip(" \t\n\v\f\r"))].append(
                (doc_id, position)
            )
    duplicates = {
        occurrence
        for key, occurrences in occurrences_by_line.items()
        if len(key) >= min_length
        and len({doc_id for doc_id, _ in occurrences}) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        deduped_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, position) not in duplicates
        ]
        yield doc_id, len(lines), len(lines) - len(deduped_lines), text and "\n".join(
            deduped_lines
        )


@pytest.mark.parametrize(
    "min_documents, keep_first, min_length", [(1, True, 1), (4, False, 1), (6, True, 2)]
)
def test_matches_brute_force_when_keys_span_batches_and_partitions(
    documents, setting, min_documents, keep_first, min_length
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "13")
    rng = random.Random(1)
    lines = [
        *(f"line {n}" for n in range(60)),
        *["Hot", " hot\t", "HOT\r"] * 12,
        "",
        " ",
        "é",
        "É",
        " hot",
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(1, 12)))) for n in range(80)
    ]
    rows += [
        (80, None),
        (81, ""),
        (None, "hot\nline 1\n"),
        rows[0],
        rows[0],
        (82, "\n".join(["again"] * 50)),
    ]
    docs_df = documents(rows)
    bitmaps_df = build_keep_bitmaps(
        docs_df,
        min_documents=min_documents,
        keep_first=keep_first,
        min_length=min_length,
    )
    assert_same_rows(
        get_deduplicated_texts(docs_df, bitmaps_df),
        brute_force(rows, min_documents, keep_first, min_length),
    )


def test_bitmaps_are_run_length_encoded_and_other_columns_are_preserved(documents):
    long_text = "\n".join(f"line {n}" for n in range(100_000))
    docs_df = documents([(1, "line 7\nline 8"), (2, long_text), (3, "a"), (3, "b")])
    bitmaps_df = build_keep_bitmaps(docs_df)
    assert bitmaps_df.filter("doc_id = 2").first().keep_runs == [(0, 7), (9, 99_991)]
    deduped_df = drop_lines(docs_df, bitmaps_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (1, "line 7\nline 8"),
        (2, long_text.replace("line 7\nline 8\n", "")),
        (3, "a"),
        (3, "b"),
    ]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "row"),
        [(*row, "extra") for row in expected],
    )


def test_empty_input_returns_no_rows(documents):
    assert not drop_lines(documents([]), build_keep_bitmaps(documents([]))).collect()


def test_job_matches_reference_sql(spark, corpus_dir, run_sql):
    assert_same_rows(
        jobs.line_dedup(spark, corpus_dir), run_sql(jobs_sql.TEXTS_WITHOUT_BOILERPLATE)
    )
