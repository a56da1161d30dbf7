"""Find runs of consecutive hours that satisfy a condition (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hourline.operators.blocks import WEEK_BLOCKS, Blocks
from hourline.operators.frames import aggregate

_ONE_HOUR = "INTERVAL 1 HOUR"
_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    condition: str,
    measures: dict[str, tuple[str, str]],
    blocks: Blocks = WEEK_BLOCKS,
) -> DataFrame:
    """Return one row per maximal run of consecutive hourly rows that satisfy the condition.

    The result has `start_ts`, `end_ts`, `n_hours` and the measures. Each measure pairs an
    aggregate function (`sum`, `min` or `max`) with its input expression. Runs are detected per
    block. Only partial runs at block boundaries, at most two per block, are shuffled to a single
    partition per key to be merged.
    """
    measures = {
        "start_ts": ("min", "ts"),
        "end_ts": ("max", "ts"),
        "n_hours": ("sum", "1L"),
        **measures,
    }
    block_window = blocks.window(keys, "ts")
    labelled_df = (
        blocks.overlap(df)
        .selectExpr("*", f"{condition} AS holds")
        .selectExpr(
            "*",
            f"lag(IF(holds, ts, NULL)) {block_window} + {_ONE_HOUR} <=> ts AS continues",
            f"lag(ts) {block_window} IS NULL AS opens_block",
            f"lead(ts) {block_window} IS NULL AS closes_block",
        )
        .filter("holds")
        .selectExpr(
            "*",
            f"count_if(NOT continues) {blocks.window(keys, 'ts', _CUMULATIVE_FRAME)} AS piece",
        )
    )
    partial_runs_df = aggregate(
        labelled_df,
        [*blocks.partition(keys), "piece"],
        "bool_or(opens_block) AS opens_block",
        "bool_or(closes_block) AS closes_block",
        *(
            f"{agg_func}({value_expr}) AS {name}"
            for name, (agg_func, value_expr) in measures.items()
        ),
    ).selectExpr("*", "IF(opens_block OR closes_block, NULL, start_ts) AS inner_start")

    merge_keys = [*keys, "inner_start"]
    merge_window = f"PARTITION BY {', '.join(merge_keys)} ORDER BY start_ts"
    prev_block_end = f"lag(IF(closes_block, end_ts, NULL)) OVER ({merge_window})"
    numbered_df = partial_runs_df.selectExpr(
        "*", f"opens_block AND {prev_block_end} + {_ONE_HOUR} <=> start_ts AS continues"
    ).selectExpr(
        "*", f"count_if(NOT continues) OVER ({merge_window} {_CUMULATIVE_FRAME}) AS run"
    )
    runs_df = aggregate(
        numbered_df,
        [*merge_keys, "run"],
        *(f"{agg_func}({name}) AS {name}" for name, (agg_func, _) in measures.items()),
    )
    return runs_df.select(*keys, *measures)
