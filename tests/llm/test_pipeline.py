import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from headrace.functions.sql import with_columns
from headrace.llm.tokenizing import read_vocabulary
from headrace.storage.scratch import materialize


def run_stages(spark, docs_df, corpus_dir):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs_df.columns
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert (
            docs_df.columns == input_columns or stage is corpus_pipeline.pack_sequences
        )
        results[name] = docs_df.collect()
    return results


def test_each_stage_removes_only_targeted_content(spark, documents, corpus_dir, corpus):
    def get_words(language):
        return " ".join(
            document["text"] for document in corpus if document["lang"] == language
        ).split()

    def make_clean_text(n):
        return " ".join(word_pools[n % 2][n::97][:300])

    word_pools = [get_words("en"), get_words("de")]
    benchmark_texts = pq.read_table(f"{corpus_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    leaked_text = max(benchmark_texts, key=lambda text: text.count(" the "))
    rows = [(n, make_clean_text(n) + "\nShared footer" * (n < 10)) for n in range(40)]
    rows += [
        (None, make_clean_text(40)),
        (50, None),
        (51, ""),
        (52, "12 34"),
        (53, make_clean_text(20).replace(" ", "  ")),
        rows[21],
    ]
    rows += [
        (54, f"{make_clean_text(42)[:600]} {leaked_text}"),
        (55, " ".join(word_pools[0][::2])),
    ]
    docs_df = documents(rows, lang=["en", "de"] * 20 + [None] * 8)
    results = run_stages(
        spark, with_columns(docs_df, n_chars="bigint(NULL)"), corpus_dir
    )

    ids = {
        name: {row.doc_id for row in stage_rows} for name, stage_rows in results.items()
    }
    assert ids["language_id"] == ids["line_dedup"] == {*range(40), None, 53, 54, 55}
    assert all(
        "footer" not in row.text and row.n_chars == len(row.text)
        for row in results["line_dedup"]
    )
    assert (
        ids["simhash_near_dedup"] == {*range(40), None, 54, 55}
        and len(results["simhash_near_dedup"]) == 43
    )
    assert (
        ids["benchmark_decontamination"]
        == ids["best_fit_packing"]
        == {*range(40), None, 55}
    )

    tokenizer = Tokenizer.from_str(read_vocabulary())
    pieces = sorted(results["best_fit_packing"], key=lambda piece: piece.start)
    for row in results["benchmark_decontamination"]:
        token_bytes = b"".join(
            piece.token_ids for piece in pieces if piece.doc_id == row.doc_id
        )
        assert (
            tokenizer.decode(np.frombuffer(token_bytes, "<u4")[:-1].tolist())
            == row.text
        )


def test_all_stages_handle_empty_input(spark, documents, corpus_dir):
    assert not any(run_stages(spark, documents([], lang=[]), corpus_dir).values())


def test_end_to_end_run_packs_most_of_sample_corpus(spark, corpus_dir, corpus):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }
    texts = [
        document["text"] for document in corpus if document["doc_id"] in packed_ids
    ]
    assert 0.8 * len(corpus) < len(texts) == len(set(texts))
