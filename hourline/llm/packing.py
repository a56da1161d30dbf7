"""Pack pieces into training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece. A bitset subset-sum then selects the lengths
that best fill the remaining space. Pieces of equal length are interchangeable, so the search only
needs a length histogram, and each packing pattern is repeated while enough pieces remain. The plan
size is therefore bounded by the capacity rather than the corpus. The plan is computed once
globally, so no space is wasted at partition boundaries. Spark ranks the pieces within each length
and joins them to the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from hourline.llm.batches import small_batches
from hourline.llm.rows import (
    hash_range_bucket,
    non_negative_hash,
    with_exclusive_running_sum,
)
from hourline.operators.frames import LookupTable, create_local_dataframe
from hourline.workspace import materialize

_SLOT_SCHEMA = "length long, first_rank long, ranks long, per_sequence long, first_id long, base long"


def pack_pieces(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, both contiguous from 0.

    Each piece needs `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises
    ValueError. Other columns pass through, but existing `sequence_id` and `offset` columns are
    overwritten. Duplicate rows are packed separately, pieces of equal length are ordered by hash,
    and empty input produces empty output.
    """
    spark = pieces_df.sparkSession
    sort_key = non_negative_hash("doc_id", "piece").alias("draw")
    with small_batches(spark):
        materialized_df = materialize(
            pieces_df.select("length", sort_key, struct("*").alias("row"))
        )
    length_counts = dict(
        materialized_df.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(
        length is not None and 1 <= length <= capacity for length in length_counts
    ):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    histogram_df = broadcast(
        create_local_dataframe(
            spark, length_counts.items(), "length long, n_pieces long"
        )
    )
    bucketed_df = materialized_df.join(histogram_df, "length").select(
        *materialized_df.columns,
        hash_range_bucket(col("draw"), col("n_pieces")).alias("bucket"),
    )
    ranked_df = with_exclusive_running_sum(
        bucketed_df, ["length"], ["draw"], lit(1), "rank"
    )
    slot_lookup = LookupTable.of(
        create_local_dataframe(
            spark, _generate_slots(length_counts, capacity), _SLOT_SCHEMA
        )
    )
    joined_df = ranked_df.join(slot_lookup.joinable(), "length").withColumn(
        "turn", expr("rank - first_rank")
    )
    packed_row = (
        col("row")
        .withField("sequence_id", expr("first_id + turn DIV per_sequence"))
        .withField("offset", expr("base + turn % per_sequence * length"))
    )
    return (
        joined_df.filter("turn >= 0 AND turn < ranks")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its token `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_df.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def plan_packing_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) with the number of sequences that use it."""
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest) + Counter([longest])
        remaining[longest] += 1
        n_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * n_sequences
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_sequences


def solve_subset_sum(length_counts: Mapping[int, int], target: int) -> Counter:
    """Return the multiset of lengths with the largest sum that does not exceed `target`.

    Bit `s` of `reachable` is set if some subset sums to `s`. Lengths are tried in the given order
    until `target` is reached exactly, so passing the longest first saves short pieces for small gaps.
    """
    reachable, mask = 1, (2 << target) - 1
    steps = []
    for length, count in length_counts.items():
        if length > target:
            continue
        for _ in range(min(count, target // length)):
            steps.append((length, reachable))
            reachable = (reachable | reachable << length) & mask
        if reachable >> target:
            break
    remainder = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> remainder & 1:
            selected[length] += 1
            remainder -= length
    return selected


def _generate_slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a row per pattern and length, mapping a range of piece ranks to sequences and offsets."""
    next_rank, first_id = Counter(), 0
    for pattern, n_sequences in plan_packing_patterns(length_counts, capacity):
        base_offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[
                length
            ], count * n_sequences, count, first_id, base_offset
            next_rank[length] += count * n_sequences
            base_offset += count * length
        first_id += n_sequences
