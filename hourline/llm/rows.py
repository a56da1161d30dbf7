"""Schema-agnostic helpers for row keys, deduplication, running sums and query plan tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    lit,
    row_number,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
)


def document_key(*content_cols: str) -> Column:
    """Build a key that distinguishes documents even when `doc_id` is null or duplicated.

    The key is never null, so it is safe as a join key. It sorts by `doc_id`, nulls last.
    """
    hash_inputs = [expr for name in content_cols for expr in (col(name), isnull(name))]
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").alias("doc_id"),
        xxhash64(*hash_inputs).alias("content"),
    )


def unique_column_name(df: DataFrame, col_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while col_name in existing_names:
        col_name += "_"
    return col_name


def optimization_barrier(value: Column) -> Column:
    """Wrap an expensive expression so the optimizer cannot inline it into downstream filters."""
    return explode(array(value))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, deduplicating map-side first. A join on the key reuses the shuffle."""
    row_number_col = unique_column_name(df, "place")
    # Stored structs have nullable fields. Cast now, or a join with them would cast and reshuffle.
    df = df.withColumn(key, col(key).cast(df.schema[key].dataType.simpleString()))
    numbered_df = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return numbered_df.filter(col(row_number_col) == 1).drop(row_number_col)


def enable_skew_split(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate so that AQE can optimize its join with a skewed DataFrame.

    Adaptive query execution splits a skewed partition across tasks only if both sides of the join
    have their own shuffle. An aggregate on the join key would otherwise reuse its existing one.
    """
    return aggregated_df.hint("rebalance")


def non_negative_hash(*values: Column | str) -> Column:
    """Return a non-negative 63-bit hash of the values."""
    return shiftrightunsigned(xxhash64(*values), 1)


def hash_range_bucket(hash_value: Column, group_size: Column) -> Column:
    """Map a non-negative hash to one of about `sqrt(group_size)` order-preserving range buckets."""
    return floor(hash_value / 2.0**63 * ceil(sqrt(group_size)))


def with_exclusive_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value` over the preceding rows of each group, and drop `bucket`.

    Groups are ordered by `bucket`, then by `order_by`. Buckets are summed independently and only
    their totals go to a single task, so this scales to any group size. Keys must not be null.
    """
    bucket_keys = [*keys, "bucket"]

    def sum_preceding(
        column: Column,
        partition_cols: Sequence[str],
        order_cols: Sequence[str | Column],
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(column).over(window), lit(0))

    totals_df = df.groupBy(*bucket_keys).agg(F.sum(value).alias(output_col))
    offsets_df = totals_df.withColumn(
        output_col, sum_preceding(col(output_col), keys, ["bucket"])
    )
    sum_in_bucket = sum_preceding(value, bucket_keys, order_by)
    return (
        df.join(offsets_df, bucket_keys)
        .withColumn(output_col, col(output_col) + sum_in_bucket)
        .drop("bucket")
    )
