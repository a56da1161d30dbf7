"""Join each forecast to the latest reading available when it was issued.

This is a bitemporal as-of join: the reading must be for an earlier hour than the forecast, and
must have been fetched by the time the forecast was issued. Readings arrive out of order, so no
single sort order covers both conditions. The hour is matched first, then its version.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hourline.functions.clock import EPOCH, to_epoch_hour, seconds_between
from hourline.operators.blocks import DEFAULT_BLOCKS, Blocks
from hourline.operators.crowding import salt_skewed_keys, salted_join
from hourline.operators.frames import LookupTable, aggregate
from hourline.operators.ranking import Buckets, add_running_aggregates
from hourline.operators.versions import get_latest_records
from hourline.schema import SERIES_KEYS, SERIES_HOUR_KEYS, TARGET
from hourline.workspace import materialize

_FORECAST_COLUMNS = ("forecast_id", *SERIES_HOUR_KEYS, "issued_at")
_MATCH_COLUMNS = ("known_ts", "latest_id", "latest_arrival", "latest_value")
_KNOWN_HOUR_KEYS = (*SERIES_KEYS, "known_ts")


def join_readings_as_of(
    forecasts_df: DataFrame, readings_df: DataFrame, blocks: Blocks = DEFAULT_BLOCKS
) -> DataFrame:
    """Return one row per forecast with `reading_id`, `known_ts`, `known_pm2_5`, `corrected_later`.

    `readings_df` holds all versions of the whole-hour readings. The added columns are null for
    unmatched forecasts.
    """
    block_expr = f"{blocks.number(to_epoch_hour('ts'))} AS block"
    hourly_df = aggregate(
        readings_df,
        [*SERIES_KEYS, block_expr, "ts AS known_ts"],
        "min(fetched_at) AS first_arrival",
        "max(reading_id) AS latest_id",
        "max_by(fetched_at, reading_id) AS latest_arrival",
        f"max_by({TARGET}, reading_id) AS latest_value",
    )
    distinct_forecasts_df = materialize(
        forecasts_df.selectExpr(*_FORECAST_COLUMNS, block_expr).distinct()
    )
    if blocks.hours:
        candidates_df = _match_hours(
            _replicate_to_earlier_block(distinct_forecasts_df, hourly_df), hourly_df
        )
        matched_df = materialize(
            get_latest_records(
                candidates_df, _FORECAST_COLUMNS, "known_ts", _MATCH_COLUMNS
            )
        )
    else:
        matched_df = materialize(_match_hours(distinct_forecasts_df, hourly_df))

    is_uncorrected = "(latest_arrival > issued_at) IS NOT TRUE"
    uncorrected_df = matched_df.filter(is_uncorrected).selectExpr(
        *_FORECAST_COLUMNS,
        "known_ts",
        "latest_id AS reading_id",
        "latest_value AS known_pm2_5",
        "IF(known_ts IS NULL, NULL, false) AS corrected_later",
    )
    corrected_df = _match_versions(
        matched_df.filter(f"NOT {is_uncorrected}"), readings_df
    )
    return uncorrected_df.unionByName(corrected_df)


def _replicate_to_earlier_block(
    forecasts_df: DataFrame, hourly_df: DataFrame
) -> DataFrame:
    """Replicate each forecast to the latest earlier block that had a reading at issue time."""
    block_arrivals_df = aggregate(
        hourly_df, [*SERIES_KEYS, "block"], "min(first_arrival) AS first_arrival"
    )
    index_df = aggregate(
        block_arrivals_df,
        SERIES_KEYS,
        "collect_list(struct(block, first_arrival)) AS index",
    )
    available_blocks = "filter(index, other -> other.block < block AND other.first_arrival <= issued_at)"
    return salted_join(forecasts_df, index_df, SERIES_KEYS, "forecast_id").selectExpr(
        *_FORECAST_COLUMNS,
        f"explode(array_compact(array(block, array_max({available_blocks}).block))) AS block",
    )


def _match_hours(forecasts_df: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Match each forecast to the latest earlier hour in its block that had arrived by issue time.

    Also adds that hour's latest version, which may have arrived after the forecast was issued.
    """

    def match_group(forecasts: pa.Table, hourly: pa.Table) -> pa.Table:
        hourly = hourly.sort_by("known_ts")
        n_earlier = np.searchsorted(
            hourly["known_ts"].to_numpy(), forecasts["ts"].to_numpy()
        )
        arrivals = hourly["first_arrival"].to_numpy()
        cutoffs = forecasts["issued_at"].to_numpy()
        indices = _find_last_arrived(arrivals, n_earlier - 1, cutoffs)
        matches = hourly.select(_MATCH_COLUMNS).take(
            pa.array(indices, mask=indices < 0)
        )
        return pa.table(
            forecasts.select(_FORECAST_COLUMNS).columns + matches.columns,
            [*_FORECAST_COLUMNS, *_MATCH_COLUMNS],
        )

    output_schema = StructType(
        [
            *forecasts_df.select(*_FORECAST_COLUMNS).schema,
            *hourly_df.select(*_MATCH_COLUMNS).schema,
        ]
    )
    keys = [*SERIES_KEYS, "block"]
    salted_df, replicated_df = salt_skewed_keys(
        forecasts_df, hourly_df, keys, "forecast_id"
    )
    cogrouped = salted_df.groupBy(*keys, "salt").cogroup(
        replicated_df.groupBy(*keys, "salt")
    )
    return cogrouped.applyInArrow(match_group, output_schema)


def _find_last_arrived(
    arrivals: np.ndarray, starts: np.ndarray, cutoffs: np.ndarray
) -> np.ndarray:
    """Find the last index at or before each start that arrived by its cutoff; negative if none.

    Builds a sparse table of the earliest arrival in every range of length 1, 2, 4, ..., then uses
    binary lifting to skip late arrivals in ranges of halving length.
    """
    indices = np.arange(len(arrivals))
    sparse_table, range_min = [], arrivals
    for length in 2 ** np.arange(len(arrivals).bit_length()):
        sparse_table.append((length, range_min))
        range_min = np.minimum(range_min, range_min[(indices - length).clip(0)])
    for length, range_min in reversed(sparse_table):
        starts = np.where(range_min[starts.clip(0)] > cutoffs, starts - length, starts)
    return starts


def _match_versions(forecasts_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Find the highest version of each matched hour as of issue time, using a running maximum."""
    forecasts_df = forecasts_df.selectExpr(
        "*", f"{seconds_between(EPOCH, 'issued_at')} AS moment"
    )
    matched_hours = LookupTable.of(forecasts_df.select(*_KNOWN_HOUR_KEYS).distinct())
    arrivals_df = readings_df.selectExpr(
        *SERIES_KEYS,
        "ts AS known_ts",
        f"{seconds_between(EPOCH, 'fetched_at')} AS moment",
        f"struct(reading_id, {TARGET} AS known_pm2_5) AS version",
    ).join(matched_hours.joinable(), list(_KNOWN_HOUR_KEYS), "left_semi")
    combined_df = arrivals_df.unionByName(
        forecasts_df.select(*_KNOWN_HOUR_KEYS, "moment"), allowMissingColumns=True
    )
    events_df = materialize(
        aggregate(combined_df, [*_KNOWN_HOUR_KEYS, "moment"], "max(version) AS version")
    )
    versions_df = add_running_aggregates(
        events_df,
        _KNOWN_HOUR_KEYS,
        "moment",
        {"version": "max"},
        Buckets.of(events_df, "moment"),
    )
    return salted_join(
        forecasts_df, versions_df, [*_KNOWN_HOUR_KEYS, "moment"], "forecast_id"
    ).selectExpr(
        *_FORECAST_COLUMNS, "known_ts", "version_so_far.*", "true AS corrected_later"
    )
