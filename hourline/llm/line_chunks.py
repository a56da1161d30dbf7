"""Passage-level deduplication using content-defined chunking of lines.

A rolling hash is computed over a text's line hashes, and a chunk ends at each local minimum.
Boundaries depend only on nearby lines, so a passage is chunked the same way wherever it appears.
A short passage may not contain a full chunk, so each line also starts and ends the shortest span
of lines long enough to count as a passage. These spans overlap and cover a repeated passage from
its first line to its last. Among byte-identical chunks, only the first occurrence (smallest
`doc_id`, then earliest position) is kept, so the first copy of a line is always preserved.

Chunks with a unique digest are ruled out without shuffling their content. The rest are compared
line by line, so a line is shuffled once however many chunks contain it. Counts and comparisons use
map-side aggregation, and adaptive query execution splits the join on skewed digests. Implemented
entirely in Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_min,
    array_prepend,
    array_remove,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hourline.llm.arrays import (
    index_range,
    let,
    exclusive_prefix_sums,
    text_or_empty,
    words,
)
from hourline.llm.rows import (
    optimization_barrier,
    unique_column_name,
    document_key,
    enable_skew_split,
)
from hourline.workspace import materialize


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for splitting texts into chunks.

    The rolling hash covers `window` lines. A boundary requires the minimum hash within `reach`
    lines, giving chunks of more than `reach` lines, and `2 * reach + 1` on average. Only chunks with
    at least two non-blank lines can be removed. Any span of lines with more than `passage_words`
    words is a passage, whose duplicates are removed in full regardless of chunk boundaries. Set
    `passage_words` to None to disable this.
    """

    window: int = 2
    reach: int = 1
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if not (1 <= self.window <= 64 and self.reach >= 1):
            raise ValueError("window must be from 1 to 64, and reach at least 1")

    def chunks(self, lines: Column) -> Column:
        """Return the distinct line spans eligible for removal, each encoded as a long."""

        def is_multi_line(chunk: Column) -> Column:
            return (
                size(
                    F.filter(
                        _slice_chunk_lines(lines, chunk), lambda line: line.rlike(r"\S")
                    )
                )
                > 1
            )

        def split_at_boundaries(boundaries: Column) -> Column:
            starts = array_prepend(boundaries, 0)
            ends = array_append(boundaries, size(lines))
            return F.filter(zip_with(starts, ends, _encode_chunk), is_multi_line)

        hashes = transform(lines, lambda line: xxhash64(line))
        content_chunks = let(
            let(let(hashes, self._rolled), self._cuts), split_at_boundaries
        )
        if self.passage_words is None:
            return content_chunks
        word_counts = transform(lines, lambda line: size(words(line)))
        return array_union(content_chunks, let(word_counts, self._passages))

    def _passages(self, sizes: Column) -> Column:
        """Return the shortest passages that start and end at each non-blank line.

        Leading blank lines start an additional span, so they are removed along with their passage.
        """
        word_threshold = self.passage_words

        def find_shortest_passages(non_blank: Column, word_offsets: Column) -> Column:
            def count_within_threshold(
                anchor: Column, start: Column, count: Column | int
            ) -> Column:
                nearby_offsets = F.slice(word_offsets, start + 1, count)
                return size(
                    F.filter(
                        nearby_offsets,
                        lambda offset: F.abs(offset - anchor) <= word_threshold,
                    )
                )

            def passages_starting_at(line_no: Column, i: Column) -> Column:
                last_line = get(
                    non_blank,
                    i + count_within_threshold(word_offsets[i], i + 1, word_threshold),
                )
                gap_start = get(non_blank, i - 1) + 1
                return let(
                    last_line + 1,
                    lambda end: array(
                        _encode_chunk(line_no, end), _encode_chunk(gap_start, end)
                    ),
                )

            def passage_ending_at(line_no: Column, i: Column) -> Column:
                count = least(i + 1, lit(word_threshold))
                first_line = get(
                    non_blank,
                    i
                    - count_within_threshold(word_offsets[i + 1], i + 1 - count, count),
                )
                return _encode_chunk(first_line, line_no + 1)

            forward_passages = flatten(transform(non_blank, passages_starting_at))
            return array_compact(
                concat(forward_passages, transform(non_blank, passage_ending_at))
            )

        prefix_sums = exclusive_prefix_sums(array_append(array_remove(sizes, 0), 0))
        return let(
            F.filter(index_range(size(sizes)), lambda i: sizes[i] > 0),
            lambda non_blank: let(
                prefix_sums,
                lambda word_offsets: find_shortest_passages(non_blank, word_offsets),
            ),
        )

    def _rolled(self, hashes: Column) -> Column:
        """Compute a cyclic polynomial rolling hash: XOR the window's hashes, each rotated by its lag."""

        def rotate_lagged_hash(i: Column, lag: int) -> Column:
            value = coalesce(get(hashes, i - lag), lit(0))
            return shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, 64 - lag))

        def hash_window(current_hash: Column, i: Column) -> Column:
            lagged_hashes = (
                rotate_lagged_hash(i, lag) for lag in range(1, self.window)
            )
            return reduce(lambda acc, x: acc.bitwiseXOR(x), lagged_hashes, current_hash)

        return transform(hashes, hash_window)

    def _cuts(self, rolling_hashes: Column) -> Column:
        """Return the line indices that start a chunk, avoiding undersized chunks at either end."""

        def follows_local_minimum(i: Column) -> Column:
            left_min = array_min(F.slice(rolling_hashes, i - self.reach, self.reach))
            right_min = array_min(F.slice(rolling_hashes, i + 1, self.reach))
            in_bounds = (i > self.reach) & (i < size(rolling_hashes) - self.reach)
            return when(
                in_bounds,
                (rolling_hashes[i - 1] < left_min)
                & (rolling_hashes[i - 1] <= right_min),
            )

        return F.filter(index_range(size(rolling_hashes)), follows_local_minimum)


def remove_repeated_chunks(
    docs: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    report: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate chunks from `text` and list their 0-based line numbers in column `report`.

    All rows are kept and other columns pass through. A null text stays null, and a fully duplicated
    text becomes empty. Rows with the same `doc_id` and text count as one document and get the same
    result. Null ids sort last. Empty input produces empty output.
    """
    base_names = ("document", "suspects", "staying", "outcome")
    key_col, candidates_col, retained_col, result_col = (
        unique_column_name(docs, name) for name in base_names
    )
    keyed_df = docs.withColumn(key_col, document_key("text"))
    # Materialized structs have nullable fields. Match that type so joins don't cast the key and reshuffle.
    keyed_df = keyed_df.withColumn(
        key_col, col(key_col).cast(keyed_df.schema[key_col].dataType.simpleString())
    )
    text_lines = split(text_or_empty(), "\n")

    def collect_chunks(occurrences_df: DataFrame, output_col: str) -> DataFrame:
        return occurrences_df.groupBy(col("document").alias(key_col)).agg(
            collect_set("chunk").alias(output_col)
        )

    def remove_lines(removed: Column) -> Column:
        def get_remaining_lines(lines: Column) -> Column:
            return transform(
                array_except(index_range(size(lines)), removed), lambda i: lines[i]
            )

        text = when(
            size(removed) > 0, concat_ws("\n", let(text_lines, get_remaining_lines))
        )
        return struct(
            text.otherwise(col("text")).alias("text"), removed.alias("removed")
        )

    line_cols = (
        col(key_col).alias("document"),
        optimization_barrier(text_lines).alias("lines"),
    )
    candidates_df = materialize(
        collect_chunks(
            _find_duplicate_candidates(keyed_df.select(*line_cols), config),
            candidates_col,
        )
    )
    candidate_lines_df = keyed_df.join(candidates_df, key_col).select(
        *line_cols, col(candidates_col).alias("chunks")
    )
    duplicate_chunks = array_except(
        coalesce(candidates_col, array()), coalesce(retained_col, array())
    )
    # Deriving `doc_id` from the join key lets all joins reuse a single shuffle of the texts.
    return (
        keyed_df.join(candidates_df, key_col, "left")
        .join(
            collect_chunks(_find_first_occurrences(candidate_lines_df), retained_col),
            key_col,
            "left",
        )
        .withColumn(
            result_col,
            optimization_barrier(let(_line_numbers(duplicate_chunks), remove_lines)),
        )
        .withColumn("doc_id", col(key_col)["doc_id"])
        .drop(key_col, candidates_col, retained_col)
        .withColumns(
            {"text": col(result_col)["text"], report: col(result_col)["removed"]}
        )
        .drop(result_col)
    )


def digest(lines: Column) -> Column:
    """Hash a chunk's lines. Matching digests only mark chunks as candidates for exact comparison."""
    return xxhash64(lines)


def _encode_chunk(start: Column, end: Column) -> Column:
    """Encode a span as a long that sorts by position. Sets of structs would be compared pairwise."""
    return shiftleft(start.cast("long"), 32) + (end - start)


def _decode_chunk(chunk: Column) -> tuple[Column, Column]:
    return shiftright(chunk, 32).cast("int"), chunk.bitwiseAND(2**32 - 1).cast("int")


def _slice_chunk_lines(lines: Column, chunk: Column) -> Column:
    start, length = _decode_chunk(chunk)
    return F.slice(lines, start + 1, length)


def _line_numbers(chunks: Column) -> Column:
    """Return the sorted, distinct line numbers covered by the chunks."""

    def expand_chunk(chunk: Column) -> Column:
        start, length = _decode_chunk(chunk)
        return sequence(start, start + length - 1)

    return sort_array(array_distinct(flatten(transform(chunks, expand_chunk))))


def _find_duplicate_candidates(
    lines_df: DataFrame, config: ChunkingConfig
) -> DataFrame:
    """Return the `document` and `chunk` of every chunk whose digest occurs more than once."""
    lines = col("lines")

    def with_digest(chunk: Column) -> Column:
        return struct(
            chunk.alias("chunk"),
            digest(_slice_chunk_lines(lines, chunk)).alias("digest"),
        )

    hashed_chunks = transform(config.chunks(lines), with_digest).alias("found")
    occurrences_df = materialize(lines_df.select("document", hashed_chunks)).select(
        "document", inline("found")
    )
    duplicate_digests_df = (
        occurrences_df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return occurrences_df.join(
        enable_skew_split(duplicate_digests_df), "digest", "left_semi"
    ).drop("digest")


def _find_first_occurrences(candidates_df: DataFrame) -> DataFrame:
    """Return the first `document` and `chunk` in each group of byte-identical `chunks`.

    Lines are compared by digest once that digest is verified to be collision-free. Chunks that
    contain a line with a hash collision are compared by their raw bytes.
    """
    lines = col("lines")

    def hash_line(line: Column) -> Column:
        return digest(array(line))

    def with_comparison_key(chunk: Column) -> Column:
        def build_struct(digests: Column) -> Column:
            chunk_bytes = concat_ws("\n", _slice_chunk_lines(lines, chunk)).cast(
                "binary"
            )
            bytes_if_collision = when(
                arrays_overlap(digests, col("ambiguous")), chunk_bytes
            )
            return struct(
                chunk.alias("chunk"),
                digests.alias("digests"),
                bytes_if_collision.alias("bytes"),
            )

        return let(transform(_slice_chunk_lines(lines, chunk), hash_line), build_struct)

    candidate_lines = transform(_line_numbers(col("chunks")), lambda i: lines[i])
    distinct_lines_df = candidates_df.select(
        explode(candidate_lines).alias("line")
    ).distinct()
    digest_counts_df = distinct_lines_df.groupBy(
        hash_line(col("line")).alias("digest")
    ).count()
    collisions_df = digest_counts_df.filter("count > 1").agg(
        collect_list("digest").alias("ambiguous")
    )
    return (
        candidates_df.crossJoin(broadcast(collisions_df))
        .select("document", inline(transform("chunks", with_comparison_key)))
        .groupBy("digests", "bytes")
        .agg(F.min(struct("document", "chunk")).alias("place"))
        .select("place.*")
    )
