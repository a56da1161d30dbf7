"""Regex-based PII detection and text span replacement, implemented entirely in Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    concat,
    concat_ws,
    forall,
    greatest,
    length,
    lit,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    transform,
    when,
)

from hourline.llm.arrays import (
    excerpts,
    let,
    matches,
    exclusive_prefix_max,
    make_span,
    exclusive_prefix_sums,
    array_sum,
)


@dataclass(frozen=True)
class PiiDetector:
    """Detects one `kind` of entity as the leftmost matches of a Java regex `pattern` that pass `accepts`.

    `cues` is an optional prefilter: every match must contain at least one of these characters, and
    texts that contain none of them are skipped.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: lit(True)
    cues: str = ""

    def find(self, text: Column) -> Column:
        """Return the mentions in a text, each with `start`, `end`, `kind` and `value`."""
        valid_spans = F.filter(
            find_match_spans(text, self.pattern),
            lambda span: self.accepts(span["value"]),
        )
        mentions = transform(
            valid_spans, lambda span: span.withField("kind", lit(self.kind))
        )
        has_match = _contains_cue(text, [self]) & text.rlike(self.pattern)
        return when(has_match, mentions).otherwise(array())


def _contains_cue(text: Column, detectors: Sequence[PiiDetector]) -> Column:
    """Check whether any detector could match, using a single cheap pass over the text."""
    cues = [detector.cues for detector in detectors]
    return text.rlike(f"[{re.escape(''.join(cues))}]") if all(cues) else lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (i % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = array_sum(transform(reverse(matches(value, "[0-9]")), luhn_term))
    return length(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers don't change what matches. They keep matching linear-time
# and prevent stack overflows on very long runs of letters or digits.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
DETECTORS = (
    PiiDetector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="@",
    ),
    PiiDetector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
        digits,
    ),
    PiiDetector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number, digits),
    PiiDetector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, cues="+"),
)


def keyword_detector(kind: str, keywords: Iterable[str]) -> PiiDetector:
    """Build a case-insensitive detector for whole words or phrases, such as names or diagnoses."""
    longest_first = sorted(filter(None, keywords), key=len, reverse=True)
    alternation = "|".join(map(re.escape, longest_first)) or "(?!)"
    return PiiDetector(
        kind, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
    )


def find_mentions(text: Column, detectors: Sequence[PiiDetector] = DETECTORS) -> Column:
    """Return all mentions, ordered by detector and then position. Different kinds may overlap."""
    mentions = concat(*(detector.find(text) for detector in detectors))
    return when(_contains_cue(text, detectors), mentions).otherwise(array())


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return each regex match as `start` and `end` code-point offsets and the matched `value`."""

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(offset: Column, i: Column) -> Column:
            start = offset + length(gaps[i])
            return make_span(start, start + length(values[i])).withField(
                "value", values[i]
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(exclusive_prefix_sums(segment_lengths), build_span)

    return let(
        matches(text, pattern),
        lambda values: let(
            split(text, pattern), lambda gaps: build_spans(values, gaps)
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text with `replacement_fn(span, width)`.

    `width` is the number of the span's characters not covered by an earlier span. Spans with no
    such characters are skipped.
    """

    def rebuild_text(sorted_spans: Column, covered_ends: Column) -> Column:
        def get_replacement(i: Column) -> Column:
            width = sorted_spans[i]["end"] - greatest(
                sorted_spans[i]["start"], covered_ends[i]
            )
            return when(
                (i < size(sorted_spans)) & (width > 0),
                replacement_fn(sorted_spans[i], width),
            )

        gaps = transform(
            sorted_spans, lambda span, i: make_span(covered_ends[i], span["start"])
        )
        tail = make_span(array_max(sorted_spans["end"]), length(text))
        unchanged_segments = excerpts(text, array_append(gaps, tail))
        output_segments = transform(
            unchanged_segments,
            lambda segment, i: concat_ws("", segment, get_replacement(i)),
        )
        return concat_ws("", output_segments)

    replaced_text = let(
        sort_array(spans),
        lambda sorted_spans: let(
            exclusive_prefix_max(sorted_spans["end"]),
            lambda ends: rebuild_text(sorted_spans, ends),
        ),
    )
    return when(size(spans) > 0, replaced_text).otherwise(text)
