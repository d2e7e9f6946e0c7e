import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from headrace.llm import jobs
from headrace.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from headrace.llm.patterns import enumerate_patterns, fit_patterns, plan_patterns
from headrace.llm.tokenizing import Encoder, read_vocabulary

FRAGMENTS = [
    *" \n\t\r\v\x1c\x85  '.,$_5٣²éЖß×中😀́",
    "  ",
    "'s",
    "'ll",
    "the",
    " The",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    loaded = Tokenizer.from_str(read_vocabulary())
    loaded.encode_special_tokens = True
    return loaded


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_vocabulary())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous_packing(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoder, tokenizer, texts):
    encoded = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    vocabulary = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    text = "It's  A test."
    assert Encoder(vocabulary).encode([text.encode()])[0].tolist() == encode_token_ids(
        Tokenizer.from_str(vocabulary), text
    )


def test_enumerate_patterns_returns_all_exact_fits_of_two_or_three_pieces():
    lengths = [1, 2, 3, 5, 8, 9, 10, 11, 17, 20]
    expected = {
        (a, b, c)
        for a in lengths
        for b in lengths
        for c in [0, *lengths]
        if a >= b >= c and a + b + c == 20
    }
    assert sorted(
        map(tuple, enumerate_patterns(np.array(lengths), 20).tolist())
    ) == sorted(expected)


def test_fit_patterns_finds_optimal_packing_missed_by_greedy():
    optimal_plan = {(51, 26, 23): 6000, (46, 27, 27): 3000, (38, 31, 31): 1000}
    histogram = Counter()
    for pattern, repeats in optimal_plan.items():
        for length in pattern:
            histogram[length] += repeats
    assert (
        dict(fit_patterns(histogram, 100))
        == plan_patterns(histogram, 100)
        == optimal_plan
    )


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_assigns_every_piece_exactly_once(histogram):
    planned_counts = Counter()
    for pattern, repeats in plan_patterns(histogram, 40).items():
        assert sum(pattern) <= 40
        for length in pattern:
            planned_counts[length] += repeats
    assert planned_counts == Counter(histogram)


def test_packed_sequences_preserve_all_tokens(documents, tokenizer):
    rng = random.Random(5)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(150)))) for n in range(200)
    ]
    rows += [
        (200, None),
        (201, ""),
        (None, "no id"),
        (202, " a" * 63),
        (203, " a" * 64),
        (204, " long" * 200_000),
    ]
    rows += [(205, "a very common length")] * 700
    packed_df = pack_pieces(split_into_pieces(documents(rows), capacity=64), 64)
    pieces = packed_df.collect()
    assert (
        assert_contiguous_packing(pieces, 64)
        <= sum(piece.length for piece in pieces) / 64 * 1.005
    )
    assert all(piece.length == 64 for piece in pieces if piece.piece)

    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (piece.doc_id, piece.start + position, token)
        for piece in pieces
        for position, token in enumerate(
            sequences[piece.sequence_id][piece.offset :][: piece.length].tolist()
        )
    )
    expected = (
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*encode_token_ids(tokenizer, text), 0])
    )
    assert actual == Counter(expected)


def test_pack_pieces_accepts_any_rows_with_valid_length(spark, documents):
    assert not pack_pieces(split_into_pieces(documents([]))).collect()
    pieces_df = spark.createDataFrame(
        [(3, "x", "y"), (5, "x", "y")], "length int, rank string, offset string"
    )
    assert sorted(pack_pieces(pieces_df, 8).collect()) == [
        (3, "x", 5, 0),
        (5, "x", 0, 0),
    ]
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces_df, 4)


def test_sequence_packing_job_is_near_optimal(spark, corpus_dir, corpus, tokenizer):
    pieces = jobs.sequence_packing(spark, corpus_dir).collect()
    expected = []
    for document in corpus:
        ids = np.array([*encode_token_ids(tokenizer, document["text"]), 0], "<u4")
        for piece_index, end in enumerate(range(len(ids), 0, -2048)[::-1]):
            start = max(end - 2048, 0)
            expected.append(
                (
                    document["doc_id"],
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end]),
                )
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert (
        assert_contiguous_packing(pieces, 2048)
        <= sum(piece.length for piece in pieces) / 2048 + 2
    )
