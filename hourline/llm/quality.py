"""Text quality rules, recorded in a ledger with one failure bitmask per document.

Text statistics are computed once, and each rule sets one bit. Policies and ablations use only the
stored bitmasks, so evaluating another policy never rescans the text. Implemented entirely in Spark
SQL; building the ledger requires no shuffle.

Null text has zero words. Rows are evaluated independently, so duplicate rows and null ids are
preserved, and empty input gives an empty ledger. A value exactly at a threshold passes. Texts are
not truncated, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bit_or,
    col,
    concat,
    count,
    crc32,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    ltrim,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from hourline.llm.arrays import (
    index_range,
    let,
    matches,
    normalize_whitespace,
    text_or_empty,
    array_sum,
    words,
)
from hourline.llm.rows import optimization_barrier, unique_column_name

# Common English terms of abuse.
ABUSIVE_WORDS = (
    "asshole bastard bitch clown cretin disgusting dumb idiot imbecile jerk loser moron pathetic "
    "scum stupid trash worthless"
).split()

_NGRAM_SIZE = 3
_POSITION_BITS = 30
# Non-whitespace control characters and the Unicode replacement character.
_INVALID_CHAR_PATTERN = (
    f"[{''.join(map(chr, (*range(0x09), *range(0x0E, 0x20), 0xFFFD)))}]"
)


def _exceeds_percent(
    percent: int, numerator: str, denominator: str
) -> Callable[[Column], Column]:
    return lambda measured: 100 * measured[numerator] > percent * measured[denominator]


# Failure predicate per rule. Order sets the bit index: append new rules to keep stored ledgers valid.
QUALITY_RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda measured: measured["n_words"] < 50,
    "repeated_phrases": _exceeds_percent(50, "n_repeat_words", "n_words"),
    "short_words": lambda measured: measured["word_chars"] < 3 * measured["n_words"],
    "long_words": lambda measured: measured["word_chars"] > 12 * measured["n_words"],
    "symbols": _exceeds_percent(10, "n_symbols", "n_words"),
    "letterless_words": _exceeds_percent(20, "n_letterless_words", "n_words"),
    "repeated_line_text": _exceeds_percent(20, "dup_line_chars", "line_chars"),
    "shouting": _exceeds_percent(30, "n_capitals", "word_chars"),
    "broken_encoding": _exceeds_percent(1, "n_broken_chars", "word_chars"),
    "repeated_lines": _exceeds_percent(30, "n_dup_lines", "n_lines"),
    "bullet_lines": _exceeds_percent(90, "n_bullet_lines", "n_lines"),
    "ellipsis_lines": _exceeds_percent(30, "n_ellipsis_lines", "n_lines"),
    "abuse": lambda measured: (
        (measured["n_insults"] >= 2)
        & (200 * measured["n_insults"] > measured["n_words"])
    ),
}


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask of the named rules."""
    return sum(1 << list(QUALITY_RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any `fatal` rule or more than `tolerated` `minor` rules."""

    version: int
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failure_mask: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        n_minor_failures = bit_count(failure_mask.bitwiseAND(self.minor))
        return (failure_mask.bitwiseAND(self.fatal) == 0) & (
            n_minor_failures <= self.tolerated
        )


_LAYOUT_RULES_MASK = rule_bitmask(["repeated_lines", "bullet_lines", "ellipsis_lines"])
BASIC_POLICY = QualityPolicy(
    1, fatal=rule_bitmask(["too_few_words", "repeated_phrases"])
)
WELL_FORMED_POLICY = QualityPolicy(
    2,
    rule_bitmask(QUALITY_RULES) & ~_LAYOUT_RULES_MASK & ~rule_bitmask(["abuse"]),
    _LAYOUT_RULES_MASK,
    tolerated=1,
)
NON_ABUSIVE_POLICY = QualityPolicy(
    3,
    WELL_FORMED_POLICY.fatal | rule_bitmask(["abuse"]),
    _LAYOUT_RULES_MASK,
    tolerated=1,
)
POLICIES = (BASIC_POLICY, WELL_FORMED_POLICY, NON_ABUSIVE_POLICY)


def build_quality_ledger(docs_df: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, text statistics and `failed`, the bitmask of rules it fails."""
    stats_df = docs_df.select(
        "doc_id",
        optimization_barrier(compute_text_stats(text_or_empty())).alias("measured"),
    )
    return stats_df.select(
        "doc_id", "measured.*", failure_bits(col("measured")).alias("failed")
    )


def apply_policy(
    ledger_df: DataFrame, policy: QualityPolicy = NON_ABUSIVE_POLICY
) -> DataFrame:
    """Add the policy's `kept` flag and its `policy_version` to the ledger."""
    policy_columns = {
        "kept": policy.keeps(col("failed")),
        "policy_version": lit(policy.version),
    }
    return ledger_df.withColumns(policy_columns)


def filter_by_policy(
    docs_df: DataFrame, policy: QualityPolicy = NON_ABUSIVE_POLICY
) -> DataFrame:
    """Return passing rows unchanged. The bitmask is computed inline, so no text is shuffled."""
    failed_col = unique_column_name(docs_df, "failed")
    failure_mask = optimization_barrier(
        let(compute_text_stats(text_or_empty()), failure_bits)
    )
    return (
        docs_df.withColumn(failed_col, failure_mask)
        .filter(policy.keeps(col(failed_col)))
        .drop(failed_col)
    )


def ablate_rules(
    ledger_df: DataFrame, policies: Iterable[QualityPolicy] = POLICIES
) -> DataFrame:
    """Measure the effect of disabling each rule under each policy. An empty ledger gives no rows.

    `n_failed` counts documents that fail the rule; `n_regained` and `words_regained` count the extra
    documents and words kept without it. `always_with` and `ever_with` are the bitwise AND and OR of
    the failing documents' bitmasks.
    """
    failure_mask = col("failed")
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            (failure_mask.bitwiseAND(1 << bit) != 0).alias("fails"),
            policy.keeps(failure_mask).alias("kept"),
            policy.keeps(failure_mask.bitwiseAND(~(1 << bit))).alias("kept_without"),
        )
        for policy in policies
        for bit, rule in enumerate(QUALITY_RULES)
    ]
    mask_counts_df = ledger_df.groupBy("failed").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    fails_rule = col("fails")
    is_regained = col("kept_without") & ~col("kept")

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return (
        mask_counts_df.select("*", inline(array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("n_docs", col("kept")).alias("n_kept"),
            sum_if("n_docs", fails_rule).alias("n_failed"),
            sum_if("n_docs", is_regained).alias("n_regained"),
            sum_if("n_words", is_regained).alias("words_regained"),
            bit_and(when(fails_rule, failure_mask)).alias("always_with"),
            bit_or(when(fails_rule, failure_mask)).alias("ever_with"),
        )
    )


def failure_bits(measured: Column) -> Column:
    """Return the bitmask of rules that the given text statistics fail."""
    flags = (predicate(measured).cast("long") for predicate in QUALITY_RULES.values())
    bits = (shiftleft(flag, index) for index, flag in enumerate(flags))
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def compute_text_stats(text: Column) -> Column:
    """Return a struct of all counts used by the quality rules. Blank lines are ignored."""

    def total_length(strings: Column) -> Column:
        return length(array_join(strings, ""))

    def build_stats(parsed: Column) -> Column:
        tokens, lines = parsed["tokens"], parsed["lines"]

        def count_matches(pattern: str) -> Column:
            return size(matches(parsed["padded"], pattern))

        stats = {
            "n_words": size(tokens),
            "word_chars": total_length(tokens),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(tokens),
            "n_lines": size(lines),
            "line_chars": total_length(lines),
            "dup_line_chars": total_length(lines) - total_length(array_distinct(lines)),
            "n_letterless_words": count_matches(r" [^\p{L} ]++(?= )"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_broken_chars": count_matches(_INVALID_CHAR_PATTERN),
            "n_bullet_lines": size(F.filter(lines, _is_bullet)),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
            "n_insults": count_matches(_build_keyword_pattern(ABUSIVE_WORDS)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    parsed = struct(
        words(text).alias("tokens"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        concat(lit(" "), normalize_whitespace(text), lit(" ")).alias("padded"),
    )
    return let(parsed, build_stats)


def _build_keyword_pattern(keywords: list[str]) -> str:
    """Build a regex for the keywords and their plurals, with a two-letter lookahead to fail fast."""
    first_chars, second_chars = (
        "".join(sorted({word[i] for word in keywords})) for i in (0, 1)
    )
    return rf"(?i)[ \"'(](?=[{first_chars}][{second_chars}])(?:{'|'.join(keywords)})s?(?!\p{{L}})"


def _is_bullet(line: Column) -> Column:
    return ltrim(line).substr(1, 2).isin("- ", "* ", "• ", "‣ ", "◦ ")


def _ends_with_ellipsis(line: Column) -> Column:
    return rtrim(line).endswith("...") | rtrim(line).endswith("…")


def _count_repeated_ngram_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Candidates are found cheaply by sorting integers that pack an n-gram's hash (high bits) and
    position (low bits). Only the candidates are then compared by text, so the count is exact.
    """
    n_ngrams = greatest(size(tokens) - _NGRAM_SIZE + 1, lit(0))

    def mix_hashes(entries: Column, hashes: Column, offset: int) -> Column:
        def mix_hash(entry: Column, token_hash: Column) -> Column:
            return entry.bitwiseXOR(shiftleft(token_hash, _POSITION_BITS + offset))

        return zip_with(entries, F.slice(hashes, offset + 1, n_ngrams), mix_hash)

    def encode_ngrams(hashes: Column) -> Column:
        offsets = range(_NGRAM_SIZE)
        return reduce(
            lambda acc, offset: mix_hashes(acc, hashes, offset),
            offsets,
            index_range(n_ngrams),
        )

    def decode_ngram(entry: Column) -> Column:
        position = entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        ngram = array_join(F.slice(tokens, position + 1, _NGRAM_SIZE), " ")
        return struct(ngram.alias("phrase"), position.alias("at"))

    def count_covered_words(starts: Column) -> Column:
        ngram_size = lit(_NGRAM_SIZE)
        return array_sum(
            _zip_with_next(
                starts, lambda start, next_start: least(ngram_size, next_start - start)
            )
        )

    entries = let(transform(tokens, lambda token: crc32(token)), encode_ngrams)
    candidates = _find_adjacent_duplicates(
        entries, lambda a, b: shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0
    )
    ngrams = transform(array_distinct(candidates), decode_ngram)
    duplicates = _find_adjacent_duplicates(
        ngrams, lambda a, b: a["phrase"] == b["phrase"]
    )
    return count_covered_words(sort_array(duplicates["at"]))


def _find_adjacent_duplicates(
    entries: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort the entries and return both elements of each adjacent pair that satisfies `is_match`."""
    pairs = _zip_with_next(
        sort_array(entries), lambda a, b: when(is_match(a, b), array(a, b))
    )
    return flatten(array_compact(pairs))


def _zip_with_next(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the next one. The last element is paired with null."""
    return let(values, lambda arr: zip_with(arr, F.slice(arr, 2, size(arr)), combine))
