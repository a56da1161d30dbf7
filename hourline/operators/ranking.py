"""Exact running aggregates and order statistics for groups of any size.

A window over a whole group would sort it in a single task. Instead, values are range-partitioned
into buckets with similar row counts. A small table of per-bucket totals gives each bucket's
offset within its group, so buckets can be ranked independently. The bucket boundaries only
affect load balancing, not the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from hourline.functions.values import finite_or_null, number
from hourline.operators.frames import LookupTable, aggregate

_MIN_BUCKETS = 128
_MAX_BUCKETS = 65_536
_BUCKETS_PER_PARTITION = 4
_SAMPLES_PER_BUCKET = 100
_COMBINE_TEMPLATES = {"sum": "coalesce({}, 0) + {}", "max": "greatest({}, {})"}


@dataclass(frozen=True)
class Buckets:
    """Ascending bucket boundaries for range-partitioning a numeric column."""

    cuts: tuple[float, ...]

    @classmethod
    def of(cls, rows: DataFrame, value_expr: str) -> Buckets:
        """Use approximate quantiles as boundaries. `rows` may be a superset of the rows to rank."""
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = min(
            max(_BUCKETS_PER_PARTITION * num_partitions, _MIN_BUCKETS), _MAX_BUCKETS
        )
        if num_buckets > _MIN_BUCKETS:
            # High-accuracy sketches of all rows would be too large to merge; a sample is enough.
            sample_size = _SAMPLES_PER_BUCKET * num_buckets
            rows = rows.sample(sample_size / max(rows.count(), sample_size), seed=0)
        percentiles = f"array({', '.join(number(i / num_buckets) for i in range(1, num_buckets))})"
        finite_value = finite_or_null(f"CAST({value_expr} AS DOUBLE)")
        (quantiles,) = rows.selectExpr(
            f"approx_percentile({finite_value}, {percentiles}, {4 * num_buckets})"
        ).first()
        quantile_counts = Counter(quantile + 0.0 for quantile in quantiles or [0.0])
        # Isolate any value that spans several quantiles in its own bucket.
        tie_boundaries = {
            math.nextafter(boundary, math.inf)
            for boundary, n in quantile_counts.items()
            if n > 1
        }
        return cls(tuple(sorted({*quantile_counts, *tie_boundaries} - {math.inf})))

    def assign(self, rows: DataFrame, value_expr: str) -> DataFrame:
        """Add a `bucket` column that is monotonically non-decreasing in the value."""
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="bucket_value",
            outputCol="bucket",
        )
        input_df = rows.selectExpr(
            "*", f"CAST({value_expr} AS DOUBLE) + 0D AS bucket_value"
        )
        # Make `bucket` non-nullable so a join on it does not rerun the Bucketizer for a null check.
        return bucketizer.transform(input_df).selectExpr(
            *rows.columns, "nvl(int(bucket), 0) AS bucket"
        )


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    measures: dict[str, str],
    buckets: Buckets,
    descending: bool = False,
) -> DataFrame:
    """Add a running aggregate `<column>_so_far` and a group aggregate `<column>_total` per measure.

    `measures` maps each column to `sum` or `max`. The input must have one row per group and value
    of the numeric column `order_col`.
    """
    partition_by = ", ".join(keys)
    direction = "DESC" if descending else "ASC"
    preceding_buckets_window = (
        f"OVER (PARTITION BY {partition_by} ORDER BY bucket {direction} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    bucket_window = f"OVER (PARTITION BY {partition_by}, bucket ORDER BY {order_col} {direction} ROWS UNBOUNDED PRECEDING)"
    total_exprs = []
    offset_exprs = []
    output_exprs = []
    for name, agg_func in measures.items():
        total_exprs.append(f"{agg_func}({name}) AS {name}")
        offset_exprs += [
            f"{agg_func}({name}) {preceding_buckets_window} AS {name}_start",
            f"{agg_func}({name}) OVER (PARTITION BY {partition_by}) AS {name}_total",
        ]
        running_expr = _COMBINE_TEMPLATES[agg_func].format(
            f"{name}_start", f"{agg_func}({name}) {bucket_window}"
        )
        output_exprs += [f"{running_expr} AS {name}_so_far", f"{name}_total"]

    bucketed_df = buckets.assign(rows, order_col)
    offsets_df = aggregate(bucketed_df, [*keys, "bucket"], *total_exprs).selectExpr(
        *keys, "bucket", *offset_exprs
    )
    return bucketed_df.join(offsets_df, [*keys, "bucket"]).selectExpr(
        *rows.columns, *output_exprs
    )


def values_at_position(
    rows: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    position_expr: str,
    buckets: Buckets,
) -> DataFrame:
    """Return the `lower` and `upper` values around a position in each group's sort order.

    `position_expr` is a zero-based SQL expression in terms of the group size `n`, such as
    `(n - 1) / 2`. The input is scanned twice, and only the buckets containing the position are
    shuffled, as distinct values with their counts.
    """
    partition_by = ", ".join(keys)
    bucketed_df = buckets.assign(
        rows.selectExpr(*keys, f"{value_expr} AS value"), "value"
    )
    target_buckets_df = (
        aggregate(bucketed_df, [*keys, "bucket"], "count(*) AS size")
        .selectExpr(
            "*",
            f"sum(size) OVER (PARTITION BY {partition_by} ORDER BY bucket) - size AS skipped",
            f"sum(size) OVER (PARTITION BY {partition_by}) AS n",
        )
        .selectExpr("*", f"{position_expr} AS position")
        .filter("skipped <= ceil(position) AND floor(position) < skipped + size")
        .selectExpr(
            *keys,
            "bucket",
            "position",
            f"min(skipped) OVER (PARTITION BY {partition_by}) AS skipped",
        )
    )
    candidates_df = bucketed_df.join(
        LookupTable.of(target_buckets_df).joinable(), [*keys, "bucket"]
    )
    value_counts_df = aggregate(
        candidates_df, [*keys, "position", "skipped", "value"], "count(*) AS copies"
    )
    return select_at_position(value_counts_df, keys).drop("position")


def median(
    rows: DataFrame, keys: Sequence[str], value_expr: str, buckets: Buckets
) -> DataFrame:
    """Compute the exact `median` per group, averaging the two middle values for an even count."""
    middle_values_df = values_at_position(
        rows, keys, value_expr, "(n - 1) / 2", buckets
    )
    return middle_values_df.selectExpr(*keys, "lower / 2 + upper / 2 AS median")


def select_at_position(candidates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the values at each group's `position` from pre-filtered candidates.

    Each row represents `copies` occurrences of `value`, and `skipped` counts the group's smaller
    values that were filtered out. The result has `position` and the values `lower` and `upper`
    at its floor and ceiling.
    """
    ranked_df = candidates_df.selectExpr(
        "*",
        f"skipped + sum(copies) OVER (PARTITION BY {', '.join(keys)} ORDER BY value "
        "ROWS UNBOUNDED PRECEDING) AS reached",
    )
    return aggregate(
        ranked_df,
        [*keys, "position"],
        "min(IF(reached > floor(position), value, NULL)) AS lower",
        "min(IF(reached > ceil(position), value, NULL)) AS upper",
    )
