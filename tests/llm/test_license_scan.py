from hypothesis import given, settings
from hypothesis import strategies as st

from headrace.llm import jobs
from headrace.llm.license_scan import scan_licenses
from headrace.llm.license_texts import COMMON_NAMES, NOTICES
from headrace.llm.suffix_automaton import SuffixAutomaton
from tests.llm.plain import get_physical_plan, split_words

NOTICE_BY_LABEL = {label: notice_text for notice_text, label in NOTICES.items()}


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=10), max_size=4),
    st.text("abcd", max_size=25),
)
def test_automaton_finds_all_longest_matches_and_occurrences(templates, text):
    automaton = SuffixAutomaton(templates)
    matches = {
        end: automaton.occurrences(state, length)
        for end, length, state in automaton.matching_statistics(text)
    }
    for end in range(1, len(text) + 1):
        expected = {
            (template_index, stop): length
            for template_index, template in enumerate(templates)
            for stop in range(1, len(template) + 1)
            for length in range(1, stop + 1)
            if text[:end].endswith(template[stop - length : stop])
        }
        assert matches.get(end, {}) == expected


def test_classifies_verbatim_edited_and_commented_notices(documents):
    edited = (
        NOTICE_BY_LABEL["mit"]
        .replace("this software and", "the Example toolkit and")
        .replace("merge, ", "")
    )
    texts = [
        *NOTICE_BY_LABEL.values(),
        "# " + edited.upper().replace("\n", "\n# "),
        f"{NOTICE_BY_LABEL['isc']} and {NOTICE_BY_LABEL['bsd']}",
    ]
    texts += [
        NOTICE_BY_LABEL["mit"][:90],
        " ".join(reversed(NOTICE_BY_LABEL["bsd"].split())),
    ]
    scanned_df = scan_licenses(
        documents(list(enumerate(f"Two words. {text}" for text in texts)))
    )
    assert "Exchange" not in get_physical_plan(scanned_df)
    *verbatim_rows, edited_row, dual_license_row, fragment_row, reversed_row = sorted(
        scanned_df.collect()
    )
    for (label, notice_text), row in zip(
        NOTICE_BY_LABEL.items(), verbatim_rows, strict=True
    ):
        n_words = len(split_words(notice_text))
        assert (row.notices, row.score) == (
            [(2, 2 + n_words, label, 1.0, 0, n_words)],
            1.0,
        )
    assert edited_row.labels == ["mit"] and 0.9 < edited_row.score < 1
    assert [notice.label for notice in dual_license_row.notices] == ["isc", "bsd"]
    assert fragment_row.labels == reversed_row.labels == []


def test_handles_edge_case_rows(documents):
    rows = [
        (1, None),
        (2, ""),
        *[(None, "mit MIT_license")] * 2,
        (3, "submit license, mit licenseé"),
    ]
    rows += [
        (
            4,
            "the " * 500_000
            + NOTICE_BY_LABEL["isc"] * 300
            + " GNU Lesser General\nPublic License",
        )
    ]
    scanned_df = scan_licenses(documents(rows)).selectExpr(
        "n_words", "mentions.start", "size(notices)", "labels", "score"
    )
    start = 500_000 + 300 * len(split_words(NOTICE_BY_LABEL["isc"])) + 1
    assert scanned_df.collect() == [
        *[(0, [], 0, [], 0)] * 2,
        *[(3, [1], 0, ["mit"], 0.5)] * 2,
        (4, [], 0, [], 0),
        (start + 4, [start, start + 1], 300, ["gpl", "isc", "lgpl"], 1),
    ]
    assert not scan_licenses(documents([])).collect()


def test_job_matches_brute_force_search(spark, corpus_dir, corpus):
    rows = {row.doc_id: row for row in jobs.license_scan(spark, corpus_dir).collect()}
    phrases = [(split_words(name), label) for name, label in COMMON_NAMES.items()]
    for document in corpus:
        words, row = split_words(document["text"]), rows[document["doc_id"]]
        hits = {
            n: label
            for name, label in phrases
            for n in range(len(words))
            if words[n : n + len(name)] == name
        }
        labels = sorted(set(hits.values()))
        assert row[1:6] == (
            len(words),
            len(hits),
            min(hits, default=None),
            max(hits, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
    assert any(row.labels != row.base_labels for row in rows.values())
