"""Tests for tokenisation against the reference tokenizer, and packing against brute force."""

import random
import zlib
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourline.llm import packing, tokens
from hourline.llm.queries import TOKENIZER_FILENAME
from hourline.operators.frames import create_local_dataframe
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    with_conflicting_columns,
)

VOCABULARY_PATH = tokens.resolve_tokenizer_path(TOKENIZER_FILENAME)
TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)
ENCODER = tokens.CachingEncoder(Path(VOCABULARY_PATH).read_text(encoding="utf-8"))
FRAGMENTS = [
    *" " * 5,
    *"\n\t\r\x1c\x85\xa0᠎ é😀7.'",
    "the",
    "s",
    "'ll",
    "<|endoftext|>",
]


def encode_text(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_per_word_encoding_matches_full_text_encoding(text):
    assert np.frombuffer(ENCODER.encode(text), "<u4").tolist() == encode_text(text)


def test_latin_character_encoding_matches_tokenizer():
    rng = random.Random(0)
    alphabet = [*map(chr, range(0x21, 0x250)), *"etaoinshr'\n\t\r " * 50]
    text = " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(20_000)
    )
    assert np.frombuffer(ENCODER.encode(text), "<u4").tolist() == encode_text(text)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_finds_largest_total_within_capacity(counts, capacity):
    subset = packing.solve_subset_sum(counts, capacity)
    candidates = product(*(range(count + 1) for count in counts.values()))
    sums = (
        sum(length * n for length, n in zip(counts, candidate))
        for candidate in candidates
    )
    assert subset <= Counter(counts)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)


def test_minimises_slack_where_greedy_packing_needs_an_extra_sequence():
    patterns = list(packing.plan_packing_patterns({4: 2, 3: 4}, capacity=10))
    assert patterns == [(Counter({4: 1, 3: 2}), 2)]


def test_packing_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(0)
    counts = {length: rng.randrange(1, 10**12 // length) for length in range(1, 513)}
    plan = list(packing.plan_packing_patterns(counts, 512))
    min_sequences = sum(length * count for length, count in counts.items()) / 512
    assert (
        len(plan) < 3 * 512
        and sum(repeats for _, repeats in plan) < 1.001 * min_sequences
    )


def test_packed_sequences_round_trip_every_document(spark):
    edge_cases = [
        (None, "no id"),
        (-1, None),
        (-2, ""),
        (-3, " a" * 63),
        *[(-4, generate_text(0, 3000))] * 2,
    ]
    rows = [*edge_cases, *((n, generate_text(n, n % 45)) for n in range(200))]
    pieces_df = with_conflicting_columns(
        tokens.tokenize_into_pieces(
            documents(spark, rows), VOCABULARY_PATH, capacity=64
        )
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=64)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text in rows:
        ids = [*encode_text(text), 0]
        ends = range(len(ids), 0, -64)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(np.array(ids[start:end], "<u4"))
            expected[doc_id, piece, start, checksum, *ids[start:end]] += 1
    actual = Counter()
    for row in packed_df.collect():
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        actual[row.doc_id, row.piece, row.start, row.ids_crc32, *ids] += 1
        assert row[6:-2] == CONFLICTING_COLUMNS
    assert actual == expected

    lengths = [len(sequences[sequence_id]) for sequence_id in range(len(sequences))]
    assert sum(lengths) == sum(len(encode_text(text)) + 1 for _, text in rows)
    assert max(lengths) == 64 and sum(lengths) > 0.98 * 64 * len(lengths)


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_pieces(
        tokens.tokenize_into_pieces(documents(spark, []), VOCABULARY_PATH)
    ).isEmpty()


def test_raises_when_piece_exceeds_capacity(spark):
    oversized_df = create_local_dataframe(
        spark, [(1, 0, 9)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack_pieces(oversized_df, capacity=8)
