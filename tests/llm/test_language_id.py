import random
import zlib
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from headrace.llm import jobs
from headrace.llm.documents import sample_texts
from headrace.llm.language_id import (
    codewords,
    drop_unidentified,
    fit_languages,
    identify_languages,
)

# Synthetic test languages, each with its own set of syllables for generating words.
SYLLABLES = {
    "aa": "ka ki ku na ni",
    "bb": "lo le lu mo me",
    "cc": "str sch ung eit ach",
    "dd": "ção ões inh dad eir",
    "ee": "при сто вод ник ель",
    "ff": "語 文 字 山 水",
    "gg": "ka lo pe ti ra",
}


def generate_text(language, rng, n_words=30):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(documents):
    rng = random.Random(6)
    labels = [*SYLLABLES] * 20 + ["aa"] * 300
    rows = [(None, generate_text(label, rng)) for label in labels]
    return fit_languages(
        documents(
            [*rows, (1, None), (2, "123"), (3, "x")], lang=[*labels, "yy", "zz", None]
        )
    )


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6, 17, 100])
def test_codewords_have_hamming_distance_over_half_length_and_no_constant_bits(count):
    codebook = codewords(count)
    assert (
        min((a != b).sum() for a, b in combinations(codebook, 2))
        > codebook.shape[1] / 2
    )
    assert (codebook.min(axis=0) < codebook.max(axis=0)).all()


@pytest.mark.parametrize("broken_bits", [0, 1])
def test_identifies_unseen_texts_with_up_to_one_inverted_classifier(
    documents, model, broken_bits
):
    assert model.languages == tuple(SYLLABLES)
    signs = np.where(np.arange(model.codewords.shape[1]) < broken_bits, -1, 1).astype(
        np.float32
    )
    rng, labels = random.Random(7), [*SYLLABLES] * 10
    docs_df = documents(
        [(n, generate_text(label, rng, 12)) for n, label in enumerate(labels)],
        lang=labels,
    )
    rows = identify_languages(
        docs_df, replace(model, classifiers=model.classifiers * signs)
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0 < row.score <= 1 and not row.rejected
        for row in rows
    )


def test_handles_edge_case_rows(documents, model):
    rng = random.Random(8)
    unambiguous_text = generate_text("cc", rng)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ½ 😀"),
        (4, "qzx"),
        (5, "ka " + generate_text("bb", rng) * 10_000),
        (None, unambiguous_text),
    ]
    docs_df = documents([*rows, (None, unambiguous_text)])
    predictions = {
        row.doc_id: row
        for row in identify_languages(docs_df, model).drop("text").collect()
    }
    assert [(predictions[n].lang_pred, predictions[n].score) for n in (1, 2, 3)] == [
        ("und", 0)
    ] * 3
    assert predictions[4].ambiguous and predictions[5].lang_pred == "bb"
    identified_df = drop_unidentified(docs_df, model)
    assert identified_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in identified_df.collect()) == [
        "5",
        "None",
        "None",
    ]


@pytest.mark.parametrize(
    "labels, expected", [([], ("und", 0, False)), (["aa"], ("aa", 1, False))]
)
def test_predictions_are_unambiguous_with_fewer_than_two_languages(
    documents, labels, expected
):
    trivial_model = fit_languages(documents([(1, "text")] * len(labels), lang=labels))
    predictions_df = identify_languages(documents([(1, "word")]), trivial_model)
    assert predictions_df.select("lang_pred", "score", "rejected").first() == expected
    assert not identify_languages(documents([]), trivial_model).collect()


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = spark.range(20_000).selectExpr(
        "IF(id < 8000, 'copy', string(id)) AS text",
        "IF(id < 8000, 'a', IF(id < 8300, 'b', 'c')) AS lang",
    )
    sample = sorted(sample_texts(docs_df, 300, "lang").collect())
    assert sample == sorted(sample_texts(docs_df.repartition(3), 300, "lang").collect())
    labels = [row.label for row in sample]
    assert (
        labels.count("a") == 1
        and 70 < labels.count("b") < 130
        and 70 < labels.count("c") < 130
    )


def test_job_is_accurate_on_held_out_documents(spark, corpus_dir, corpus):
    rows = {
        row.doc_id: row
        for row in jobs.language_identification(spark, corpus_dir).collect()
    }
    held_out = [
        document
        for document in corpus
        if zlib.crc32(str(document["doc_id"]).encode()) % 4 == 2
    ]
    assert {document["doc_id"] for document in held_out} == {
        doc_id for doc_id, row in rows.items() if row.held_out
    }
    assert (
        np.mean(
            [
                rows[document["doc_id"]].lang_pred == document["lang"]
                for document in held_out
            ]
        )
        > 0.98
    )
    assert np.mean([row.ambiguous for row in rows.values()]) < 0.01
