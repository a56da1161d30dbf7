"""Test source mixing against a sequential reference implementation of Sainte-Lague allocation."""

from collections import Counter

import pytest

from hourline.llm import mixing
from hourline.llm.mixing import MixConfig, round_robin_weights, weights_by_name
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    uses_python_workers,
)

# Source -> (document sizes, target word count), in code-point order, for weights 5, 2, 1, 5, 2.
# "B" is capped at 3 × 20 and then "é" at 3 × 200, leaving 1,340 - 660 words for weights 2 and 1.
SOURCES = {
    "B": ([5, 15, 0], 60),
    "a": ([7] * 100, 680 * 2 / 3),
    "b": ([20, 400], 680 / 3),
    "é": ([10] * 20, 600),
    None: ([0], 0),
}
SOURCE_DOC_SIZES = [
    (source, size) for source, (sizes, _) in SOURCES.items() for size in sizes
]
ROWS = [
    (n, generate_text(n, size) or None, source)
    for n, (source, size) in enumerate(SOURCE_DOC_SIZES)
]
RECIPE = MixConfig(block_words=8, blocks_per_source=1, shard_blocks=16)


@pytest.fixture(scope="module")
def mix(spark):
    return mixing.plan_mix(documents(spark, ROWS), round_robin_weights(5, 2, 1), RECIPE)


@pytest.fixture(scope="module")
def usage(mix):
    return {row.document.doc_id: row for row in mix.usage().collect()}


def test_each_source_is_within_one_block_of_target(mix, usage):
    assert [
        (usage[doc_id].source, usage[doc_id].size) for doc_id in range(len(usage))
    ] == SOURCE_DOC_SIZES
    assert not uses_python_workers(mix.usage())
    for source, (sizes, target) in SOURCES.items():
        source_rows = [row for row in usage.values() if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sum(sizes),
            pytest.approx(target),
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=mix.block_words
        )
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert max(epochs) <= min(3, min(epochs) + 1)


def test_blocks_are_allocated_by_highest_quotient(mix, usage):
    targets = {row.source: row.target for _, row in sorted(usage.items())}
    block_counts, expected_order = Counter(), []
    for _ in range(round(sum(targets.values()) / 8)):
        expected_order.append(
            max(
                targets,
                key=lambda source: targets[source] / (2 * block_counts[source] + 1),
            )
        )
        block_counts[expected_order[-1]] += 1
    assert sorted((row.seat, row.source) for row in mix.seats.collect()) == list(
        enumerate(expected_order)
    )
    quotas = {(row.shard, row.source): row.blocks for row in mix.quotas().collect()}
    assert quotas == Counter(
        (block_idx // 16, source) for block_idx, source in enumerate(expected_order)
    )


def test_blocks_have_equal_size_and_no_overlap_within_epoch(mix):
    block_sizes, word_usage = Counter(), Counter()
    for row in mix.excerpts.collect():
        block_sizes[row.seat] += row.length
        word_usage.update(
            (row.document, row.epoch, row.start + offset)
            for offset in range(row.length)
        )
    assert set(word_usage.values()) == {1}
    assert sorted(block_sizes.values())[1:] == [8] * (len(block_sizes) - 1)


def test_mixed_documents_match_plan_regardless_of_input_order(spark, usage):
    docs_df = documents(spark, [*reversed(ROWS), ROWS[0]]).repartition(2)
    mixed_df = mixing.mix_documents(
        docs_df, weights_by_name({"B": 5, "a": 2, "b": 1, "é": 5}), RECIPE
    )
    assert mixed_df.columns == docs_df.columns
    copies_by_id = {
        doc_id: int(row.taken / row.size + 0.5)
        for doc_id, row in usage.items()
        if row.size
    }
    expected = Counter(
        {
            (*ROWS[doc_id], *CONFLICTING_COLUMNS): count
            for doc_id, count in copies_by_id.items()
        }
    )
    assert Counter(map(tuple, mixed_df.collect())) == expected


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_empty_corpus_has_zero_usage(spark, rows):
    usage = (
        mixing.plan_mix(documents(spark, rows), round_robin_weights(1))
        .usage()
        .collect()
    )
    assert [(row.target, row.taken) for row in usage] == [(0, 0)] * len(rows)
