"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import hashlib
import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest

from headrace.llm import jobs
from headrace.llm.documents import read_table
from headrace.llm.secret_scan import (
    find_secrets,
    fit_randomness,
    build_labelled_samples,
)
from tests.llm.plain import get_physical_plan

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
IDENTIFIERS = """getElementsByClassName ArrayIndexOutOfBoundsException MAX_RETRY_ATTEMPTS_ALLOWED internationalization
    usr/local/share/documents content-security-policy calculate_monthly_payment 4111111111111111
    2025-03-01-weekly-report ReadOnlyCollectionBuilder convertUtf16ToLatin1
    Donaudampfschifffahrtsgesellschaft""".split()


def reference_secret_spans(text):
    spans = [
        (match.start(), pattern_index, match.end(), kind, match.start(group))
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, *rest) for start, _, *rest in sorted(spans)]


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return fit_randomness(
        build_labelled_samples(read_table(spark, corpus_dir, "documents"))
    )


def test_known_secret_patterns_match_reference_regexes(documents, model):
    rng = random.Random(9)
    fragments = ["token", "API_KEY", "Paſſwd", "=", ": ", '"', " ", "😀", "é", "abc"]
    fragments += ["0123456789ab", "AKIA", "ABCDEFGH", "\n"]
    texts = [
        "".join(
            rng.choices(fragments, [3, 2, 1, 4, 2, 1, 1, 1, 1, 2, 6, 2, 6, 1], k=60)
        )
        for _ in range(300)
    ]
    texts += [
        None,
        "",
        "token=token: abcdefgh",
        texts[0],
        "é " * 300_000 + ("0f" * 12 + " ") * 3000,
    ]
    scanned_df = find_secrets(
        documents([(None, text) for text in texts]).coalesce(1), model
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(scanned_df))
    rows = scanned_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [
            tuple(span) for span in row.secrets if span.kind != "random"
        ] == reference_secret_spans(row.text)


def test_flags_unseen_random_strings_but_not_identifiers(documents, model):
    rng = random.Random(10)
    alphabets = [ascii_letters + "+/", ascii_letters, ascii_uppercase, ascii_lowercase]
    keys = [
        "".join(rng.choices(alphabet + digits, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    rows = find_secrets(
        documents([(n, f"é: {text}.") for n, text in enumerate(keys + IDENTIFIERS)]),
        model,
    ).collect()
    assert sum(
        row.secrets == [(3, 35, "random", 3)] for row in rows[: len(keys)]
    ) >= 0.95 * len(keys)
    assert [row.text for row in rows[len(keys) :] if row.secrets] == []


def test_model_predictions_reflect_training_labels(spark, documents):
    def get_flagged_ids(samples):
        fitted_model = fit_randomness(
            spark.createDataFrame(samples, "sample string, is_random boolean")
        )
        docs_df = documents([(1, "xy" * 20), (2, "xz" * 20)])
        return [
            row.doc_id
            for row in find_secrets(docs_df, fitted_model).collect()
            if row.secrets
        ]

    assert get_flagged_ids(
        [("xy" * 50, True), ("xz" * 50, False), (None, True), ("xz" * 99, None)]
    ) == [1]
    assert get_flagged_ids([("xy" * 50, False), ("xz" * 50, True)]) == [2]
    assert get_flagged_ids([]) == []


def test_empty_input_returns_no_rows(documents):
    assert not find_secrets(
        documents([]), fit_randomness(build_labelled_samples(documents([])))
    ).collect()


def test_secret_scan_job_reports_known_patterns_without_flagging_prose(
    spark, corpus_dir, corpus
):
    rows_by_id = {
        row.doc_id: row for row in jobs.secret_scan(spark, corpus_dir).collect()
    }
    for document in corpus:
        spans = reference_secret_spans(document["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind, _ in spans
        )
        counts = (
            sum(span[2] == kind for span in spans) for kind, *_ in SECRET_PATTERNS
        )
        assert rows_by_id[document["doc_id"]][1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
