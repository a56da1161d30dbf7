"""Autocorrelation of hourly series at every lag up to a maximum."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hourline.operators.blocks import DEFAULT_BLOCKS, Blocks
from hourline.operators.frames import aggregate
from hourline.schema import SERIES_KEYS

_MOMENT_COLUMNS = ("n", "mean_x", "mean_y", "xx", "yy", "xy")
_LAG_KEYS = ("city", "lag_hours")


def autocorrelation(
    df: DataFrame, column: str, max_lag: int, blocks: Blocks = DEFAULT_BLOCKS
) -> DataFrame:
    """Compute the count and Pearson correlation of within-series pairs, per city and lag.

    The input must have one non-null value per series and hour. Pairs are never materialised as
    rows: each task compares whole blocks with their lagged values and emits partial moments.
    """
    blocked_df = aggregate(
        blocks.overlap(df, back=max_lag),
        blocks.partition(SERIES_KEYS),
        f"sort_array(collect_list(struct(hour, {column} AS value, own))) AS points",
    )

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for city in pc.unique(batch["city"]):
                points = batch["points"].filter(pc.equal(batch["city"], city))
                records = [
                    {
                        "city": city.as_py(),
                        "lag_hours": lag,
                        **dict(zip(_MOMENT_COLUMNS, moments)),
                    }
                    for lag, moments in _compute_lagged_moments(points, max_lag)
                ]
                if records:
                    yield pa.RecordBatch.from_pylist(records)

    output_schema = f"city string, lag_hours bigint, {', '.join(f'{name} double' for name in _MOMENT_COLUMNS)}"
    return _merge_moments(
        blocked_df.select("city", "points").mapInArrow(
            compute_partial_moments, output_schema
        )
    )


def _compute_lagged_moments(
    blocks: pa.ListArray, max_lag: int
) -> Iterator[tuple[int, tuple[float, ...]]]:
    """Yield the `_MOMENT_COLUMNS` per lag, over pairs whose later value is not an overlap copy."""
    hours, values, is_own = map(np.asarray, blocks.flatten().flatten())
    # Concatenate the blocks into one dense hourly array, padded so that no pair spans two blocks.
    steps = np.minimum(np.diff(hours, prepend=hours[0]), max_lag + 1)
    steps[np.cumsum(pc.list_value_length(blocks).to_numpy())[:-1]] = max_lag + 1
    indices = np.cumsum(steps) + max_lag
    dense_values = np.full(indices[-1] + 1, np.nan)
    dense_values[indices] = values
    indices, values = indices[is_own], values[is_own]
    for lag in range(1, max_lag + 1):
        lagged = dense_values[indices - lag]
        has_pair = ~np.isnan(lagged)
        if has_pair.any():
            (mean_x, x), (mean_y, y) = _mean_centre(lagged[has_pair]), _mean_centre(
                values[has_pair]
            )
            yield lag, (float(len(x)), mean_x, mean_y, x @ x, y @ y, x @ y)


def _mean_centre(values: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean and the deviations from it, which are exactly 0 for constant input."""
    offsets = values - values[0]
    mean_offset = offsets.mean()
    return values[0] + mean_offset, offsets - mean_offset


def _merge_moments(partials_df: DataFrame) -> DataFrame:
    """Merge partial moments into correlations, centring on the mean of the largest partial."""
    window = f"OVER (PARTITION BY {', '.join(_LAG_KEYS)})"
    centred_df = partials_df.selectExpr(
        "*", *(f"mean_{v} - max_by(mean_{v}, n) {window} AS {v}" for v in "xy")
    )
    totals_df = aggregate(
        centred_df,
        _LAG_KEYS,
        "sum(CAST(n AS BIGINT)) AS n_pairs",
        *(
            f"sum({a}{b} + n * {a} * {b}) - sum(n * {a}) * sum(n * {b}) / sum(n) AS {a}{b}"
            for a, b in ("xx", "yy", "xy")
        ),
    )
    return totals_df.selectExpr(
        "city",
        "CAST(lag_hours AS INT) AS lag_hours",
        "n_pairs",
        "IF(xx > 0 AND yy > 0, xy / sqrt(xx) / sqrt(yy), NULL) AS correlation",
    )
