"""Load, audit and export the CSV cache of gap-filled series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hourline.operators.calendar import CALENDAR_HOURS, ON_CALENDAR
from hourline.operators.filling import interpolate
from hourline.operators.frames import LookupTable, aggregate
from hourline.schema import SERIES_KEYS, SERIES_HOUR_KEYS, TARGET, VARIABLES
from hourline.sources.csv_cache import (
    bad_lines,
    latest_cached_rows,
    validate_lines,
    list_flat_files,
    is_flat_cache,
    read_cache,
    read_cache_lines,
    require_cached,
    write_cache,
)
from hourline.sources.tables import (
    repartition_if_needed,
    read_calendar,
    read_readings,
    read_table,
)
from hourline.workspace import resolve_output_folder, materialize, write_table

CACHE_DIR = "cache"
BAD_LINES_TABLE = "bad_lines"
MISSING_SERIES_TABLE = "missing_from_cache"
UNRECOGNISED_FILES_TABLE = "stray_files"
HOURLY_TABLE = "hourly"


def load_cached_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requested: DataFrame | None = None,
) -> DataFrame:
    """Load the cached files into a typed hourly table, optionally filtered to the `requested` series."""
    lines_df = read_table(spark, data_dir, "cache_lines")
    return load_lines(lines_df, resolve_output_folder(spark, out_dir), requested)


def load_folder(
    spark: SparkSession,
    cache_dir: str,
    out_dir: str,
    requested: DataFrame | None = None,
    cities: DataFrame | None = None,
) -> DataFrame:
    """Load a cache directory with `load_lines`, reporting flat-layout files that map to no series."""
    if is_flat_cache(spark, cache_dir):
        files_df = list_flat_files(spark, cache_dir)
        write_table(
            files_df.filter("site_id IS NULL").select("path"),
            f"{out_dir}/{UNRECOGNISED_FILES_TABLE}",
        )
        if cities is not None:
            require_cached(
                files_df.dropna(),
                cities.select("city"),
                f"{out_dir}/{MISSING_SERIES_TABLE}",
            )
        cities = None
    return load_lines(read_cache_lines(spark, cache_dir), out_dir, requested, cities)


def import_flat_folder(
    spark: SparkSession, cache_dir: str, cities: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the `hourly` table from a flat cache directory and return a per-city summary.

    The summary covers every city that is configured or has a file. `cache_miss` flags those with no file.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    hourly_df = write_table(
        load_folder(spark, cache_dir, out_dir), f"{out_dir}/{HOURLY_TABLE}"
    )
    file_counts_df = aggregate(
        list_flat_files(spark, cache_dir).dropna(), ["city"], "count(*) AS n_files"
    )
    quarantined_df = spark.read.schema("city string").parquet(
        f"{out_dir}/{BAD_LINES_TABLE}"
    )
    count_columns = ("bad_lines", "n_rows", "null_values")
    return (
        file_counts_df.join(cities.select("city"), "city", "full")
        .join(
            aggregate(quarantined_df, ["city"], "count(*) AS bad_lines"), "city", "left"
        )
        .join(describe_series(hourly_df, ["city"]), "city", "left")
        .fillna(0, ["n_files", *count_columns])
        .selectExpr("*", "n_files = 0 AS cache_miss")
        .select(
            "city",
            "n_files",
            "cache_miss",
            *count_columns,
            "first_ts",
            "last_ts",
            "mean_pm2_5",
        )
    )


def load_lines(
    lines_df: DataFrame,
    out_dir: str,
    requested: DataFrame | None = None,
    cities: DataFrame | None = None,
) -> DataFrame:
    """Parse lines from the `cache_lines` table or `read_cache_lines`, quarantining invalid ones.

    `requested` filters the lines to specific series. Every requested series and every city in
    `cities` must have a cache file.
    """
    if cities is not None:
        require_cached(
            lines_df, cities.select("city"), f"{out_dir}/{MISSING_SERIES_TABLE}"
        )
    lines_df = repartition_if_needed(lines_df)
    if requested is not None:
        requested_lookup = LookupTable.of(requested.select(*SERIES_KEYS).distinct())
        require_cached(
            lines_df, requested_lookup.rows, f"{out_dir}/{MISSING_SERIES_TABLE}"
        )
        lines_df = lines_df.join(
            requested_lookup.joinable(), list(SERIES_KEYS), "left_semi"
        )
    validated_df = materialize(validate_lines(lines_df))
    bad_lines(validated_df).write.parquet(
        f"{out_dir}/{BAD_LINES_TABLE}", mode="overwrite"
    )
    return latest_cached_rows(validated_df)


def audit_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cache files that are missing, unlisted, incomplete, or have invalid or duplicate lines."""
    lines_df = read_table(spark, data_dir, "cache_lines")
    calendar = read_calendar(spark, data_dir)
    hourly_counts_df = aggregate(
        validate_lines(repartition_if_needed(lines_df)),
        SERIES_HOUR_KEYS,
        "count_if(kind = 'good') AS good",
        "count_if(kind = 'bad') AS bad",
    )
    file_stats_df = aggregate(
        calendar.attach(hourly_counts_df, "left"),
        SERIES_KEYS,
        f"count_if({ON_CALENDAR}) AS found_hours",
        "sum(bad) AS bad_lines",
        "sum(good) - count(ts) AS repeated_lines",
    )
    expected_df = calendar.cities.rows.selectExpr(
        "city", f"{CALENDAR_HOURS} AS expected_hours"
    )
    cached_df = file_stats_df.join(
        calendar.cities.joinable(expected_df), "city", "left"
    )
    missing_df = expected_df.join(
        lines_df.select("city").distinct(), "city", "left_anti"
    )
    count_columns = ("expected_hours", "found_hours", "bad_lines", "repeated_lines")
    return cached_df.unionByName(missing_df, allowMissingColumns=True).selectExpr(
        *SERIES_KEYS,
        *(f"coalesce({name}, 0) AS {name}" for name in count_columns),
        """CASE WHEN site_id IS NULL THEN 'missing'
                WHEN expected_hours IS NULL THEN 'unlisted'
                WHEN found_hours < expected_hours THEN 'incomplete'
                WHEN bad_lines + repeated_lines > 0 THEN 'untidy'
                ELSE 'ok' END AS status""",
    )


def export_series_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write interpolated readings to a CSV cache, then read it back and summarise each series."""
    cache_dir = f"{resolve_output_folder(spark, out_dir)}/{CACHE_DIR}"
    readings, calendar = read_readings(spark, data_dir)
    write_cache(interpolate(readings, calendar), calendar, cache_dir)
    exported_keys_df = calendar.attach(readings).select(*SERIES_KEYS).distinct()
    summary_df = describe_series(read_cache(spark, cache_dir)).join(
        exported_keys_df, list(SERIES_KEYS)
    )
    return summary_df.withColumnRenamed("null_values", "empty_fields")


def describe_series(
    hourly_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the row count, time range, null count and mean PM2.5 for each key."""
    non_null_count = " + ".join(f"count({name})" for name in VARIABLES)
    return aggregate(
        hourly_df,
        keys,
        "count(*) AS n_rows",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
        f"count(*) * {len(VARIABLES)} - ({non_null_count}) AS null_values",
        f"avg({TARGET}) AS mean_pm2_5",
    )
