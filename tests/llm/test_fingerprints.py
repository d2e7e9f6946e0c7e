import random
from os.path import commonprefix

from headrace.llm.fingerprints import (
    compare_fingerprints,
    compare_spans,
    fingerprint_documents,
)
from tests.llm.plain import get_physical_plan


def common_prefix_length(left, right):
    return len(commonprefix([left, right]))


def test_fingerprints_and_common_prefix_suffix_match_string_comparison(documents):
    rng = random.Random(3)
    long_text = "".join(rng.choices("abé😀", k=1_500_000))
    pairs = [(None, ""), ("", "a"), ("\0", "\0\0"), ("same", "same"), ("same", "same")]
    pairs.append((long_text, long_text[:-1] + "x"))
    for _ in range(200):
        prefix, left, right, suffix = (
            "".join(rng.choices("abé😀", k=rng.randrange(1500))) for _ in range(4)
        )
        pairs.append((prefix + left + suffix, prefix + right + suffix))
    docs_df = documents(
        [(None, left) for left, _ in pairs], other=[right for _, right in pairs]
    )
    compared_df = fingerprint_documents(docs_df, against=["other"]).selectExpr(
        "*", "other_match.fingerprint AS stored"
    )
    assert "Exchange" not in get_physical_plan(compared_df)
    rows = compare_fingerprints(compared_df, "fingerprint", "stored").collect()
    assert len(rows) == len(pairs)
    for row in rows:
        left, right, match = row.text or "", row.other, row.other_match
        assert (
            (row.fingerprint == match.fingerprint)
            == (left == right)
            == (match.likeness == 1)
        )
        assert (match.common_prefix, match.common_suffix) == (
            common_prefix_length(left, right),
            common_prefix_length(left[::-1], right[::-1]),
        )
        assert row.likeness == match.likeness
        if left != right:
            overlap_ratio = min(
                match.common_prefix + match.common_suffix, len(left), len(right)
            ) / max(len(left), len(right))
            assert 0.8 * overlap_ratio <= match.likeness <= overlap_ratio
        assert len(row.fingerprint) < 1400


def test_compare_spans_matches_substring_comparison(spark):
    rng = random.Random(4)

    def generate_text_and_start():
        return "".join(rng.choices("aé", [9, 1], k=rng.randrange(40))), rng.randrange(
            -2, 30
        )

    cases = [
        (*generate_text_and_start(), *generate_text_and_start(), rng.randrange(-1, 9))
        for _ in range(600)
    ]
    cases += [(None, 0, "", 0, 0), ("a", None, "a", 0, 1), ("a", 0, "a", 0, None)]
    schema = "left_text string, left_start int, right_text string, right_start int, length int"
    results = compare_spans(spark.createDataFrame(cases, schema)).collect()
    for left, left_start, right, right_start, length, is_equal, extension in results:
        left = left or ""
        in_bounds = left_start in range(len(left) + 1) and right_start in range(
            len(right) + 1
        )
        assert extension == (
            common_prefix_length(left[left_start:], right[right_start:])
            if in_bounds
            else 0
        )
        assert is_equal == (in_bounds and length in range(extension + 1))


def test_empty_input_returns_no_rows(documents):
    assert not fingerprint_documents(documents([])).collect()
