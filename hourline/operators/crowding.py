"""Data skew handling: detect keys with too many rows for one task and process them separately."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hourline.operators.frames import LookupTable, aggregate
from hourline.operators.versions import get_latest_records
from hourline.schema import SERIES_KEYS, SERIES_HOUR_KEYS

CROWDED_ROWS = 50_000


def has_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows for one task."""
    return (
        not aggregate(rows, keys, "count(*) AS n")
        .filter(f"n > {CROWDED_ROWS}")
        .isEmpty()
    )


def count_rows_per_series(readings_df: DataFrame) -> DataFrame:
    """Return `n_rows` per series, computed once so that reuse does not trigger a recount."""
    return LookupTable.of_growing(
        aggregate(readings_df, SERIES_KEYS, "count(*) AS n_rows")
    ).rows


def split_skewed_keys(
    rows: DataFrame, sizes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those with skewed keys and the rest, based on `n_rows` in `sizes`."""
    skewed_keys = LookupTable.of(sizes.filter(f"n_rows > {CROWDED_ROWS}").select(*keys))
    if skewed_keys.is_empty:
        return rows.limit(0), rows
    skewed_df, non_skewed_df = (
        rows.join(skewed_keys.joinable(), list(keys), how)
        for how in ("left_semi", "left_anti")
    )
    return skewed_df, non_skewed_df


def deduplicate_skewed_series(
    readings_df: DataFrame, sizes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Keep the latest reading per hour, only in series skewed by duplicates and corrections.

    `sizes` holds `n_rows` per series. All other series keep their superseded readings for the
    downstream task to drop, so they are shuffled once instead of twice.
    """
    skewed_df, non_skewed_df = split_skewed_keys(readings_df, sizes, SERIES_KEYS)
    if non_skewed_df is readings_df:
        return readings_df
    deduplicated_df = get_latest_records(
        skewed_df, SERIES_HOUR_KEYS, "reading_id", ["reading_id", *columns]
    )
    return deduplicated_df.unionByName(non_skewed_df.select(*deduplicated_df.columns))


def salt_skewed_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Salt skewed keys in `rows` by a hash of `id_column`, and replicate `lookup_df` per `salt`."""
    salt_counts_df = aggregate(rows, keys, f"ceil(count(*) / {CROWDED_ROWS}) AS salts")
    skewed_keys = LookupTable.of(salt_counts_df.filter("salts > 1"))
    left_df, right_df = (
        df.join(skewed_keys.joinable(), list(keys), "left") for df in (rows, lookup_df)
    )
    return (
        left_df.selectExpr(
            *rows.columns, f"pmod(xxhash64({id_column}), nvl(salts, 1)) AS salt"
        ),
        right_df.selectExpr(
            *lookup_df.columns, "explode(sequence(0, nvl(salts, 1) - 1)) AS salt"
        ),
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Left join with salting, so that no single task gets all the rows of a skewed key."""
    salted_df, replicated_df = salt_skewed_keys(rows, lookup_df, keys, id_column)
    return salted_df.join(replicated_df, [*keys, "salt"], "left").drop("salt")
