"""Row-level array and string expressions that stay efficient on long inputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
)

_SCAN_CHUNK_SIZE = 64
_PAGE_CHARS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda references it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string and replace nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def normalize_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space."""
    return regexp_replace(text, r"[\t\n\x0B\f\r]", " ")


def words(text: Column) -> Column:
    """Split the text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(normalize_whitespace(text), " "), "")


def index_range(count: Column) -> Column:
    """Return the integers from 0 (inclusive) to `count` (exclusive)."""
    return F.slice(sequence(lit(0), count.cast("int")), 1, count.cast("int"))


def array_sum(values: Column) -> Column:
    """Sum an integer array."""
    return aggregate(values, lit(0), lambda acc, x: acc + x)


def exclusive_prefix_sums(values: Column) -> Column:
    """Return the sum of the preceding elements at each position of an integer array."""
    return _scan(values, lambda acc, x: acc + x)


def exclusive_prefix_max(values: Column) -> Column:
    """Return the maximum of 0 and the preceding elements at each position of an integer array."""
    return _scan(values, lambda acc, x: greatest(acc, x))


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an exclusive scan in two levels of short arrays, since each append copies one."""

    def scan_chunk(chunk: Column, initial: Column) -> Column:
        def append_next(acc: Column, x: Column) -> Column:
            return concat(acc, F.array(combine(element_at(acc, -1), x)))

        return F.slice(aggregate(chunk, F.array(initial), append_next), 1, size(chunk))

    def split_into_chunks(array: Column) -> Column:
        chunk_indices = index_range(ceil(size(array) / _SCAN_CHUNK_SIZE))
        return transform(
            chunk_indices,
            lambda i: F.slice(array, i * _SCAN_CHUNK_SIZE + 1, _SCAN_CHUNK_SIZE),
        )

    def scan_all_chunks(chunks: Column) -> Column:
        chunk_totals = transform(
            chunks, lambda chunk: aggregate(chunk, lit(0), combine)
        )
        return let(
            scan_chunk(chunk_totals, lit(0)),
            lambda offsets: flatten(
                transform(chunks, lambda chunk, i: scan_chunk(chunk, offsets[i]))
            ),
        )

    return let(let(values, split_into_chunks), scan_all_chunks)


def make_span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open range `[start, end)`."""
    return struct(start.alias("start"), end.alias("end"))


def excerpts(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, indexed by code point. Empty if `end` precedes `start`.

    `substring` scans from the start of a string, so the text is first split into short pages and
    each span is read from the pages that cover it.
    """

    def extract_span(pages: Column, span: Column) -> Column:
        length = greatest(span["end"] - span["start"], lit(0))
        first_page = span["start"] / _PAGE_CHARS + 1
        num_pages = length / _PAGE_CHARS + 2
        page_text = array_join(
            F.slice(pages, first_page.cast("int"), num_pages.cast("int")), ""
        )
        return substring(page_text, span["start"] % _PAGE_CHARS + 1, length)

    return let(
        matches(text, f"(?s).{{1,{_PAGE_CHARS}}}+"),
        lambda pages: transform(spans, lambda span: extract_span(pages, span)),
    )
