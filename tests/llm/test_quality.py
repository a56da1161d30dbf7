"""Tests for the quality ledger, compared against pure-Python counts and labelled documents."""

import random
import re
from collections import Counter

import pytest

from hourline.llm import quality, queries
from hourline.llm.quality import (
    BASIC_POLICY,
    NON_ABUSIVE_POLICY,
    WELL_FORMED_POLICY,
    rule_bitmask,
)
from hourline.operators.frames import create_local_dataframe
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    get_physical_plan,
    generate_text,
    uses_python_workers,
    words,
)

# Synthetic low-quality texts, keyed by the rule that each must fail.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(2, 10)} " * 8,
    "long_words": " ".join(word * 4 for word in generate_text(3, 60).split()),
    "short_words": " ".join(word[:2] for word in generate_text(3, 60).split()),
    "symbols": generate_text(4, 60).replace(" ", "$$ "),
    "letterless_words": " ".join(
        f"{word} {n}" for n, word in enumerate(generate_text(5, 60).split(), 100)
    ),
    "repeated_line_text": "\n".join(
        [generate_text(6, 30), generate_text(7, 70), generate_text(6, 30)]
    ),
    "shouting": generate_text(8, 60).upper(),
    "broken_encoding": generate_text(9, 60).replace("a", "�"),
    "bullet_lines": "\n".join(f"• {generate_text(n, 10)}..." for n in range(10, 18)),
    "abuse": f"Idiot! {generate_text(20, 60)} you morons.",
}
CLEAN_TEXT = f"{generate_text(21, 50)}.\n\n{generate_text(22, 40)} idiotypic trashy."


def scrambled(seed):
    rng = random.Random(seed)
    fragments = [*"abc", "é😀", "#", "a\xa0b", *"   \n\n\t\r\x0b\x0c"]
    return "".join(rng.choices(fragments, k=rng.randrange(120)))


def counted(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        len(symbols),
        n_dup_lines,
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    # "plumless" and "buckeroo" collide under CRC-32, so their trigrams must be compared by value.
    edge_cases = [
        None,
        "",
        " \n ",
        "a",
        "a a a a",
        generate_text(0, 30_000, 40),
        "x y plumless x y buckeroo",
    ]
    texts = [*edge_cases, *map(scrambled, range(300))]
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    ledger_df = quality.build_quality_ledger(documents(spark, enumerate(texts)))
    actual = {
        doc_id: tuple(counts)
        for doc_id, *counts in ledger_df["doc_id", *columns].collect()
    }
    assert actual == dict(enumerate(map(counted, texts)))
    assert not uses_python_workers(ledger_df) and "Exchange" not in get_physical_plan(
        ledger_df
    )


def test_each_low_quality_text_sets_its_rule_bit(spark):
    ledger_df = quality.build_quality_ledger(
        documents(spark, enumerate([*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT]))
    )
    *low_quality_rows, clean_row = sorted(quality.apply_policy(ledger_df).collect())
    assert (clean_row.failed, clean_row.kept, clean_row.policy_version) == (
        0,
        True,
        NON_ABUSIVE_POLICY.version,
    )
    for rule, row in zip(LOW_QUALITY_TEXTS, low_quality_rows):
        assert row.failed & rule_bitmask([rule]) and not row.kept, rule


def test_filter_returns_passing_rows_unchanged(spark):
    docs_df = documents(
        spark,
        [
            (1, CLEAN_TEXT),
            (1, CLEAN_TEXT),
            (None, CLEAN_TEXT, None),
            (2, None),
            (3, ""),
        ],
    )
    filtered_df = quality.filter_by_policy(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(map(tuple, filtered_df.collect())) == {
        (1, CLEAN_TEXT, "web", *CONFLICTING_COLUMNS): 2,
        (None, CLEAN_TEXT, None, *CONFLICTING_COLUMNS): 1,
    }
    assert quality.filter_by_policy(documents(spark, [])).isEmpty()


def test_ablation_uses_bitmasks_without_document_text(spark):
    abuse, symbols, bullets, ellipsis = (
        rule_bitmask([rule])
        for rule in ("abuse", "symbols", "bullet_lines", "ellipsis_lines")
    )
    rows = [(0, 1), (abuse, 10), (abuse, 20), (abuse | symbols, 100), (bullets, 2)]
    ledger_df = create_local_dataframe(
        spark, [*rows, (bullets | ellipsis, 7)], "failed long, n_words long"
    )
    actual = {
        tuple(row[:2]): tuple(row[2:])
        for row in quality.ablate_rules(ledger_df).collect()
    }
    assert actual[NON_ABUSIVE_POLICY.version, "abuse"] == (
        2,
        3,
        2,
        30,
        abuse,
        abuse | symbols,
    )
    assert actual[NON_ABUSIVE_POLICY.version, "symbols"][:4] == (2, 1, 0, 0)
    assert actual[WELL_FORMED_POLICY.version, "symbols"][:4] == (4, 1, 1, 100)
    assert actual[WELL_FORMED_POLICY.version, "bullet_lines"][:4] == (4, 2, 1, 7)
    assert actual[BASIC_POLICY.version, "shouting"] == (6, 0, 0, 0, None, None)


def test_filter_decisions_match_labels(spark, larger_sample):
    labels_df = spark.read.parquet(f"{larger_sample}/labels.parquet")
    labelled_pdf = (
        queries.quality_ledger(spark, larger_sample)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    keep_rates = (
        labelled_pdf[~labelled_pdf.base_failed]
        .groupby(["quality", "toxic"])
        .kept.mean()
    )
    assert not labelled_pdf[labelled_pdf.base_failed].kept.any()
    assert keep_rates[1, 0] == pytest.approx(1, abs=0.02)
    assert keep_rates[0, 0] <= 0.02 and keep_rates[1, 1] <= 0.25
