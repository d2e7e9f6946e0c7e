import random
import re

import pytest

from headrace.llm import decontamination, jobs, jobs_sql
from headrace.llm.decontamination import drop_contaminated, find_contamination
from headrace.storage.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.plain import get_physical_plan, split_words

ITEM_SCHEMA = "item_id bigint, text string"
REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def brute_force(rows, items, min_containment):
    for doc_id, text in rows:
        words, hit_positions, item_ids = split_words(text), set(), set()
        for item_id, item_text in items:
            item_words = split_words(item_text)
            for window in (
                item_words[start : start + 13]
                for start in range(max(len(item_words) - 12, 1))
                if item_words
            ):
                ngram_size = min(len(window), 5)
                offsets = range(len(window) - ngram_size + 1)
                for start in range(len(words) - len(window) + 1):
                    n_matches = sum(
                        words[start + n : start + n + ngram_size]
                        == window[n : n + ngram_size]
                        for n in offsets
                    )
                    if n_matches >= min_containment * len(offsets):
                        hit_positions.update(range(start, start + len(window)))
                        item_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(item_ids - {None}), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("min_containment", [1.0, 0.6])
def test_matches_brute_force(spark, documents, min_containment):
    rng = random.Random(2)

    def generate_words(length):
        return rng.choices(["a", "B", "c", "é", "É", "7", "😀"], k=length)

    passages = [generate_words(length) for length in (3, 4, 5, 6, 12, 13, 14, 25, 30)]
    items = [(n, " ".join(words)) for n, words in enumerate(passages)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "Solo"),
        (None, "no name"),
        items[7],
        (23, items[8][1]),
        (24, "a " * 20),
    ]
    rows = []
    for n in range(60):
        passage = rng.choice(passages)[rng.randrange(3) :]
        passage[rng.randrange(len(passage))] = rng.choice(["a", "other"])
        words = (
            generate_words(rng.randrange(9))
            + passage
            + generate_words(rng.randrange(9))
        )
        rows.append((n, rng.choice([" ", ",\n", "_"]).join(words)))
    rows += [
        (60, None),
        (61, ""),
        (None, items[6][1]),
        rows[1],
        (62, "no-NAME"),
        (63, "a " * 40),
        (64, "a " * 12),
    ]
    rows += [(65, "solo" + " x" * 19), (66, "solo" + " x" * 20), (67, items[8][1])]
    report_df = find_contamination(
        documents(rows),
        spark.createDataFrame(items, ITEM_SCHEMA),
        min_containment=min_containment,
    )
    assert_same_rows(
        report_df.select(*REPORT_COLUMNS), brute_force(rows, items, min_containment)
    )


def test_finds_match_at_end_of_long_text_and_drops_only_contaminated_rows(
    spark, documents
):
    passage = " ".join(f"w{n}" for n in range(15))
    docs_df = documents(
        [(1, "filler " * 500_000 + passage), (2, passage), (2, "clean"), (3, None)]
    )
    report_df = find_contamination(
        docs_df, spark.createDataFrame([(9, passage)], ITEM_SCHEMA)
    )
    assert report_df.filter("doc_id = 1").select(*REPORT_COLUMNS).first() == (
        1,
        500_015,
        15,
        [9],
        False,
    )
    clean_df = drop_contaminated(docs_df, report_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.selectExpr("doc_id", "left(text, 5)"),
        [(1, "fille"), (2, "clean"), (3, None)],
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_corpus_or_benchmark(spark, documents, rows, items):
    report_df = find_contamination(
        documents(rows), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert_same_rows(report_df.select(*REPORT_COLUMNS), brute_force(rows, items, 1))


def test_scans_corpus_once_without_python_udfs_or_shuffle(
    spark, corpus_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    docs_df, benchmark_df = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plans.append(get_physical_plan(find_contamination(docs_df, benchmark_df)))
    [scan_plan] = [
        plan for plan in plans if "struct<doc_id:bigint,text:string>" in plan
    ]
    assert "Exchange hashpartitioning" not in scan_plan.split("BroadcastExchange")[0]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_job_matches_reference_sql(spark, corpus_dir, run_sql):
    assert_same_rows(
        jobs.benchmark_decontamination(spark, corpus_dir),
        run_sql(jobs_sql.BENCHMARK_OVERLAPS),
    )
