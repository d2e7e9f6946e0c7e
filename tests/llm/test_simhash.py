import random
import re

import numpy as np
import pytest
import xxhash

from headrace.llm import gray_index, jobs
from headrace.llm.components import connected_components
from headrace.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.compare import assert_same_rows
from tests.llm.plain import lower


def reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    bits = np.array([fingerprint % 2**64 for fingerprint in fingerprints], np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    ).tolist()


def find_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


@pytest.mark.parametrize("distance, key_blocks, page_size", [(4, 2, 1024), (3, 1, 40)])
def test_gray_index_matches_brute_force_components_with_fewer_edges(
    spark, distance, key_blocks, page_size
):
    rng = random.Random(11)

    def flip_random_bits(value, count, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    fingerprints = [0, 1 << 63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    for _ in range(1200):
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints), rng.randrange(2, 7))
        )
    fingerprints += [
        flip_random_bits(fingerprints[5], rng.randrange(1, 8), range(0, 28, 2))
        for _ in range(2000)
    ]
    fingerprints = (
        np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()
    )

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = gray_index.find_spanning_edges(
        fingerprints_df, distance, key_blocks=key_blocks, page_size=page_size
    ).collect()
    pairs = [
        (fingerprints[a], fingerprints[b])
        for a, b in find_pairs_within_distance(fingerprints, distance)
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs) / 4


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    ordered = [
        row.id
        for row in gray_index.with_gray_ranks(spark.range(256), rank="id")
        .orderBy("rank")
        .collect()
    ]
    assert all((a ^ b).bit_count() == 1 for a, b in zip(ordered, ordered[1:]))


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    shuffled = random.Random(12).sample(range(-100, 0), 100)
    edges = [
        *zip(range(100), range(1, 101)),
        *zip(shuffled, shuffled[1:]),
        *((999, n) for n in range(500, 900)),
    ]
    edges += [(2000, 2000), (3000, 3001), (3001, 3000), (3000, 3001)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_deduplication_keeps_one_row_per_group(documents):
    long_text = " ".join(f"w{n}" for n in range(200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "Two\vWords"),
        (4, "Two\vWords"),
        (None, "two words"),
        (None, "alone"),
    ]
    rows += [
        (7, long_text),
        (6, long_text + " more"),
        (8, "É a b c d"),
        (8, "same id, other text"),
    ]
    docs_df = documents(rows)
    groups_df = find_near_duplicate_groups(docs_df)
    signed_fingerprints = [
        int(np.uint64(reference_simhash(text)).view(np.int64)) for _, text in rows
    ]
    expected = zip(
        [doc_id for doc_id, _ in rows],
        signed_fingerprints,
        [1, 1, 1, 4, 4, 4, None, 6, 6, 8, 8],
    )
    assert_same_rows(
        groups_df.select("doc_id", "fingerprint", "component_id"), expected
    )
    deduplicated_df = drop_near_duplicates(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(1,), (4,), (None,), (6,), (8,), (8,)]
    )


def test_empty_input_returns_no_rows(documents):
    assert not find_near_duplicate_groups(documents([])).collect()


def test_simhash_job_matches_brute_force_reference(spark, corpus_dir, corpus):
    ids = [document["doc_id"] for document in corpus]
    fingerprints = [reference_simhash(document["text"]) for document in corpus]
    roots = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in find_pairs_within_distance(fingerprints, 4)]
    )
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in zip(ids, fingerprints)
    ]
    assert_same_rows(jobs.simhash_near_dedup(spark, corpus_dir), expected)
