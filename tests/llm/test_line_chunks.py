"""Test content-defined line chunk deduplication against a sequential reference implementation."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import size
from xxhash import xxh64_intdigest

from hourline.llm import line_chunks
from hourline.llm.line_chunks import ChunkingConfig, remove_repeated_chunks
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    uses_python_workers,
    words,
)


def chunks(lines, chunking):
    line_hashes = [xxh64_intdigest(line.encode(), 42) for line in lines]
    radius = chunking.reach
    rolling_hashes = []
    for i in range(len(lines)):
        window_hash = 0
        for lag, line_hash in enumerate(line_hashes[i::-1][: chunking.window]):
            window_hash ^= (line_hash << lag | line_hash >> 64 - lag) % 2**64
        rolling_hashes.append(window_hash ^ 2**63)
    boundaries = [
        i + 1
        for i in range(radius, len(lines) - radius - 1)
        if min(rolling_hashes[i - radius : i])
        > rolling_hashes[i]
        <= min(rolling_hashes[i + 1 : i + 1 + radius])
    ]
    spans = [
        range(*bounds) for bounds in zip([0, *boundaries], [*boundaries, len(lines)])
    ]
    yield from (span for span in spans if sum(bool(words(lines[i])) for i in span) > 1)
    if chunking.passage_words:
        yield from candidate_passages(lines, chunking.passage_words)


def candidate_passages(lines, word_threshold):
    """Yield line ranges with more than `word_threshold` words.

    Each range ends on a non-blank line and starts on or immediately after one.
    """
    word_counts = [len(words(line)) for line in lines]
    for start, end in combinations(range(len(lines) + 1), 2):
        if any(word_counts[max(start - 1, 0) : start + 1]) and word_counts[end - 1]:
            if sum(word_counts[start:end]) > word_threshold:
                yield range(start, end)


def deduplicate_sequentially(texts, chunking):
    seen = set()
    for text in texts:
        lines, removed = text.split("\n"), set()
        for chunk in sorted(set(chunks(lines, chunking)), key=min):
            content = tuple(lines[i] for i in chunk)
            removed.update(chunk if content in seen else ())
            seen.add(content)
        yield "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), sorted(removed)


def patchwork(seed):
    rng = random.Random(seed)
    line_pool = [generate_text(n, 1 + n * 7 % 60) if n % 9 else "" for n in range(40)]
    starts = (rng.randrange(len(line_pool)) for _ in range(rng.randrange(1, 4)))
    return "\n".join(
        line
        for start in starts
        for line in line_pool[start : start + rng.randrange(15)]
    )


@pytest.mark.parametrize(
    ("chunking", "colliding"),
    [
        (ChunkingConfig(), False),
        (ChunkingConfig(), True),
        (ChunkingConfig(3, 2, None), True),
    ],
)
def test_matches_sequential_reference(spark, monkeypatch, chunking, colliding):
    if colliding:
        monkeypatch.setattr(
            line_chunks, "digest", lambda lines: size(lines).cast("long")
        )
    texts = [*map(patchwork, range(60)), "same\n" * 500]
    deduped_df = remove_repeated_chunks(documents(spark, enumerate(texts)), chunking)
    actual = [(row.text, row.removed_lines) for row in sorted(deduped_df.collect())]
    assert actual == list(deduplicate_sequentially(texts, chunking))
    assert sum(bool(removed) for _, removed in actual) > 10
    assert not uses_python_workers(deduped_df)


def test_removes_shifted_passages_and_handles_edge_cases(spark):
    passage = [generate_text(100 + n, 6) for n in range(3000)]
    duplicate_text = "\n".join(generate_text(n, 5) for n in range(9))
    rows = [
        (1, "\n".join(["lead", *passage])),
        (2, "\n".join(["one", "two", "three", *passage, "tail"])),
        *[(3, duplicate_text)] * 2,
        (4, duplicate_text),
        (None, duplicate_text),
        (5, None),
        (6, ""),
        (7, f"{passage[0]}\nown words"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = remove_repeated_chunks(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "removed_lines"]
    actual = deduped_df.collect()
    assert len(actual) == len(rows) and {row[3:-1] for row in actual} == {
        CONFLICTING_COLUMNS
    }
    texts_by_id = {row.doc_id: row.text for row in actual}
    remaining_lines = texts_by_id.pop(2).split("\n")
    assert (
        remaining_lines[:3] + remaining_lines[-1:] == ["one", "two", "three", "tail"]
        and len(remaining_lines) < 20
    )
    assert texts_by_id == {doc_id: text for doc_id, text in rows if doc_id != 2} | {
        4: "",
        None: "",
    }


def test_fully_removes_shifted_passages_above_word_threshold(spark):
    above_threshold = [
        (26, 25),
        (60, 3),
        (3, 60),
        (20, 20, 20),
        (55, 0, 0, 55),
        (5, 9, 45, 4, 2),
        (1,) * 51,
    ]
    at_threshold = [(25, 25), (50,)]
    texts, expected = [], []
    for n, word_counts in enumerate([*above_threshold, *at_threshold] * 4):
        passage = [
            " ".join([f"w{n}x{i}"] * n_words) for i, n_words in enumerate(word_counts)
        ]
        prefix = [f"lead {n} {i}" for i in range(n % 4)]
        texts += [
            "\n".join([f"top {n}", *passage]),
            "\n".join([*prefix, *passage, f"tail {n}"]),
        ]
        expected += [
            texts[-2],
            (
                "\n".join([*prefix, f"tail {n}"])
                if word_counts in above_threshold
                else texts[-1]
            ),
        ]
    deduped_df = remove_repeated_chunks(documents(spark, enumerate(texts)))
    assert [row.text for row in sorted(deduped_df.collect())] == expected


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()
