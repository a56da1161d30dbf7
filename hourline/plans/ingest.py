"""Ingest raw JSON responses into hourly tables and the CSV cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourline.functions.clock import is_whole_hour
from hourline.functions.values import number
from hourline.operators.calendar import ON_CALENDAR, Calendar
from hourline.operators.filling import interpolate
from hourline.operators.frames import aggregate, create_local_dataframe
from hourline.operators.scope import HourRanges
from hourline.operators.versions import current_readings
from hourline.plans.cache import CACHE_DIR, describe_series
from hourline.schema import (
    FEEDS,
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
    SERIES_HOUR_SCHEMA,
    SERIES_SCHEMA,
    VARIABLES,
    double_columns_ddl,
)
from hourline.sources.csv_cache import read_cache, write_cache
from hourline.sources.keyed_table import KeyedTable
from hourline.sources.responses import (
    RESPONSE_KEYS,
    check_responses,
    explode_feed_rows,
    merge_feeds,
    read_response_files,
    rejected_responses,
    explode_responses,
)
from hourline.sources.tables import repartition_if_needed, read_calendar, read_table
from hourline.workspace import (
    COMMIT_MARKER,
    COMMIT_MARKER_OPTIONS,
    run_concurrently,
    find,
    is_committed,
    resolve_output_folder,
    materialize,
    write_table,
)

REJECTED_TABLE = "rejected_responses"
FINISHED_TABLE = "finished"
REQUESTS_TABLE = "requests"

_LOCATION_COLUMNS = ("lat", "lon", "tz")
_RESPONSE_ID_SCHEMA = "response_id bigint"
_FINISHED_SCHEMA = f"{SERIES_SCHEMA}, finished_in_run int"


def read_responses(
    spark: SparkSession, data_dir: str, responses_dir: str | None = None
) -> DataFrame:
    """Read raw responses from `responses_dir` or the table, partitioned for parallel parsing."""
    if responses_dir:
        return read_response_files(spark, responses_dir)
    return repartition_if_needed(read_table(spark, data_dir, "api_responses"))


def validate_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each response's status (ok or a rejection reason) and quarantine the rejected ones."""
    validated = check_responses(read_responses(spark, data_dir))
    statuses = materialize(
        validated.selectExpr(
            "* EXCEPT (hours)", "IF(status = 'ok', size(hours), 0L) AS n_hours"
        )
    )
    _write_quarantine(
        statuses, f"{resolve_output_folder(spark, out_dir)}/{REJECTED_TABLE}"
    )
    return statuses.select(*RESPONSE_KEYS, "status", "n_hours")


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid responses into typed hourly rows, keeping every delivered version."""
    rows = explode_responses(check_responses(read_responses(spark, data_dir)))
    return rows.selectExpr("response_id", "ts", *SERIES_KEYS, "feed", *VARIABLES)


def merge_weather_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest weather and air values per hour, keeping hours present in only one feed."""
    merged = merge_feeds(
        explode_feed_rows(check_responses(read_responses(spark, data_dir)))
    )
    flags = (f"{feed}_response_id IS NOT NULL AS has_{feed}" for feed in FEEDS)
    return merged.selectExpr(*SERIES_HOUR_KEYS, *VARIABLES, *flags)


def ingest_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    responses_dir: str | None = None,
) -> DataFrame:
    """Turn the responses into one gap-free hourly table, and cache it as CSV per series."""
    out_dir = resolve_output_folder(spark, out_dir)
    ingest(
        read_responses(spark, data_dir, responses_dir),
        read_calendar(spark, data_dir),
        out_dir,
    )
    return read_cache(spark, f"{out_dir}/{CACHE_DIR}")


def ingest(responses: DataFrame, calendar: Calendar, out_dir: str) -> DataFrame:
    """Overwrite the cache and the quarantine table in `out_dir` from the given responses.

    Returns the validated responses, materialized so they can be reused without rereading the source.
    """
    validated = materialize(check_responses(responses))
    cache_path = f"{out_dir}/{CACHE_DIR}"
    run_concurrently(
        responses.sparkSession,
        lambda: write_cache(
            _reindex_to_calendar(validated, calendar),
            calendar,
            cache_path,
            keep_other_series=False,
        ),
        lambda: _write_quarantine(validated, f"{out_dir}/{REJECTED_TABLE}"),
    )
    return validated


def is_ingested(spark: SparkSession, out_dir: str) -> bool:
    """Return whether `ingest` has completed in `out_dir`."""
    return all(
        is_committed(spark, f"{out_dir}/{name}") for name in (CACHE_DIR, REJECTED_TABLE)
    )


def resume_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a partial ingest, resume it, and summarize each series in the final cache."""
    out_dir = resolve_output_folder(spark, out_dir)
    responses = read_responses(spark, data_dir)
    calendar = read_calendar(spark, data_dir)
    ingest_pending_series(responses, calendar, out_dir, waves=2, stop_after=1)
    ingest_pending_series(responses, calendar, out_dir, waves=1)
    summary = describe_series(read_cache(spark, f"{out_dir}/{CACHE_DIR}"))
    return summary.join(read_finished_series(spark, out_dir), list(SERIES_KEYS))


def ingest_pending_series(
    responses: DataFrame,
    calendar: Calendar,
    out_dir: str,
    waves: int = 8,
    stop_after: int | None = None,
) -> int:
    """Cache the series not yet checkpointed as finished, and return the number of waves written.

    Series are processed in batches (waves), each committed only after its files are complete. A
    failure, or stopping after `stop_after` waves, therefore loses at most one wave. A series with
    no valid response stays pending and is cached once one arrives.
    """
    spark = responses.sparkSession
    finished = read_finished_series(spark, out_dir)
    pending = responses.join(finished, list(SERIES_KEYS), "left_anti")
    unprocessed = pending.join(
        _read_committed_waves(spark, out_dir, REJECTED_TABLE, _RESPONSE_ID_SCHEMA),
        "response_id",
        "left_anti",
    )
    with_calendar = calendar.attach(check_responses(unprocessed), "left")
    to_write = with_calendar.filter("status <> 'ok' OR first_hour IS NOT NULL")
    validated, last_run = run_concurrently(
        spark,
        lambda: materialize(to_write.select(*responses.columns, "status", "hours")),
        lambda: finished.selectExpr("coalesce(max(finished_in_run), 0)").first()[0],
    )
    with_wave = validated.selectExpr(
        "*", f"{_wave_number_expr(validated, calendar, waves)} AS wave"
    )
    pending_waves = sorted(
        row.wave for row in with_wave.select("wave").distinct().collect()
    )[:stop_after]
    n_committed = len(_list_committed_waves(spark, out_dir))
    if not (pending_waves or n_committed):
        # The first run must leave a readable cache even when there are no responses.
        pending_waves = [1]
    for wave_id, wave in enumerate(pending_waves, start=n_committed):
        _commit_wave(
            with_wave.filter(f"wave = {wave}"), calendar, out_dir, wave_id, last_run + 1
        )
    return len(pending_waves)


def read_finished_series(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the checkpoint of `ingest_pending_series`: each finished series and its run number."""
    return _read_committed_waves(spark, out_dir, FINISHED_TABLE, _FINISHED_SCHEMA)


def plan_refetch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Plan one fetch request per series, feed and run of consecutive days with missing hours.

    A configured city with no responses is planned as a single series with a null site.
    """
    calendar = read_calendar(spark, data_dir)
    hourly_rows = explode_feed_rows(
        check_responses(read_responses(spark, data_dir))
    ).filter(is_whole_hour("ts"))
    daily_counts = aggregate(
        calendar.attach(merge_feeds(hourly_rows)).filter(ON_CALENDAR),
        [*SERIES_KEYS, "CAST(ts AS DATE) AS day"],
        *(
            f"count(coalesce({', '.join(names)})) AS {feed}"
            for feed, names in FEEDS.items()
        ),
    )
    requested_series = (
        read_table(spark, data_dir, "api_responses").select(*SERIES_KEYS).distinct()
    )
    locations = read_table(spark, data_dir, "cities").select("city", *_LOCATION_COLUMNS)
    stack_args = ", ".join(f"'{feed}', n_hours - coalesce({feed}, 0)" for feed in FEEDS)
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(SERIES_KEYS)}, feed ORDER BY day)"
    )
    incomplete_days = (
        calendar.days(locations.join(requested_series, "city", "left"))
        .join(daily_counts, [*SERIES_KEYS, "day"], "left")
        .selectExpr("*", f"stack({len(FEEDS)}, {stack_args}) AS (feed, missing)")
        .filter("missing > 0")
        .selectExpr("*", f"unix_date(day) - {row_number_expr} AS run")
    )
    requests = aggregate(
        incomplete_days,
        [*SERIES_KEYS, "feed", "run", *_LOCATION_COLUMNS],
        *(
            "min(day) AS from_date",
            "max(day) AS to_date",
            "sum(missing) AS missing_hours",
        ),
    ).select(
        *SERIES_KEYS,
        "feed",
        "from_date",
        "to_date",
        "missing_hours",
        *_LOCATION_COLUMNS,
    )
    return write_table(
        requests, f"{resolve_output_folder(spark, out_dir)}/{REQUESTS_TABLE}"
    )


def upsert_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the responses into the readings table and return its contents.

    A new table is initialized with the latest readings. `action` records the most recent change
    that a merge made to each row.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    table = open_readings_table(spark, out_dir)

    def initialize_table() -> None:
        if not table.next_batch():
            latest = current_readings(read_table(spark, data_dir, "observations"))
            table.upsert(
                latest.selectExpr("*", "'unchanged' AS action"), batch=0, gather=False
            )

    validated, _ = run_concurrently(
        spark,
        lambda: materialize(check_responses(read_responses(spark, data_dir))),
        initialize_table,
    )
    batch = table.next_batch()
    run_concurrently(
        spark,
        lambda: merge_responses(table, validated, batch),
        lambda: _write_quarantine(
            validated, f"{out_dir}/{REJECTED_TABLE}/merge={batch}"
        ),
    )
    return table.read()


def open_readings_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Open the table of hourly readings that responses are merged into."""
    schema = f"{SERIES_HOUR_SCHEMA}, {double_columns_ddl(VARIABLES)}, action string"
    return KeyedTable(spark, f"{out_dir}/readings", schema, SERIES_HOUR_KEYS)


def merge_responses(table: KeyedTable, validated: DataFrame, batch: int) -> None:
    """Upsert new and changed hours from the responses. A feed overwrites only its own variables."""
    incoming = merge_feeds(explode_feed_rows(validated).filter(is_whole_hour("ts")))
    scope = HourRanges.of(explode_responses(validated), SERIES_KEYS, table.period_hours)
    stored = table.read(scope, before=batch).selectExpr(
        *SERIES_HOUR_KEYS, f"struct({', '.join(VARIABLES)}) AS stored"
    )
    merged_fields = ", ".join(
        f"IF({feed}_response_id IS NULL, stored.{name}, {name}) AS {name}"
        for feed, names in FEEDS.items()
        for name in names
    )
    changes = (
        incoming.join(stored, list(SERIES_HOUR_KEYS), "left")
        .selectExpr(*SERIES_HOUR_KEYS, "stored", f"struct({merged_fields}) AS merged")
        .filter("NOT merged <=> stored")
        .selectExpr(
            *SERIES_HOUR_KEYS,
            "merged.*",
            "IF(stored IS NULL, 'inserted', 'updated') AS action",
        )
    )
    table.upsert(changes, batch)


def _reindex_to_calendar(validated: DataFrame, calendar: Calendar) -> DataFrame:
    """Interpolate every series with a valid response, even an empty one, over its full calendar."""
    readings = merge_feeds(explode_feed_rows(validated).filter(is_whole_hour("ts")))
    series = validated.filter("status = 'ok'").select(*SERIES_KEYS).distinct()
    return interpolate(readings, calendar, series=series)


def _write_quarantine(validated: DataFrame, path: str) -> None:
    rejected_responses(validated).write.options(**COMMIT_MARKER_OPTIONS).parquet(
        path, mode="overwrite"
    )


def _wave_number_expr(validated: DataFrame, calendar: Calendar, waves: int) -> str:
    """Return an expression that buckets series into waves by hash.

    Buckets span the observed hash range, so the first and last waves are both non-empty.
    """
    if waves == 1:
        return "1"
    hash_expr = f"CAST(xxhash64({', '.join(SERIES_KEYS)}) AS DOUBLE)"
    valid_responses = calendar.attach(validated.filter("status = 'ok'"))
    min_hash, max_hash = valid_responses.selectExpr(
        f"min({hash_expr})", f"max({hash_expr})"
    ).first()
    if min_hash == max_hash:
        return "1"
    bucket = (
        f"width_bucket({hash_expr}, {number(min_hash)}, {number(max_hash)}, {waves})"
    )
    return f"greatest(least({bucket}, {waves}), 1)"


def _commit_wave(
    validated: DataFrame,
    calendar: Calendar,
    out_dir: str,
    wave_id: int,
    run_number: int,
) -> None:
    run_concurrently(
        validated.sparkSession,
        lambda: write_cache(
            _reindex_to_calendar(validated, calendar),
            calendar,
            f"{out_dir}/{CACHE_DIR}",
        ),
        lambda: _write_quarantine(
            validated, f"{out_dir}/{REJECTED_TABLE}/wave={wave_id}"
        ),
    )
    finished = validated.filter("status = 'ok'").selectExpr(
        *SERIES_KEYS, f"{run_number} AS finished_in_run"
    )
    writer = finished.distinct().write.options(**COMMIT_MARKER_OPTIONS)
    writer.parquet(f"{out_dir}/{FINISHED_TABLE}/wave={wave_id}", mode="overwrite")


def _list_committed_waves(spark: SparkSession, out_dir: str) -> list[str]:
    return [
        wave
        for wave, _ in find(
            spark, f"{out_dir}/{FINISHED_TABLE}", "wave=*", COMMIT_MARKER
        )
    ]


def _read_committed_waves(
    spark: SparkSession, out_dir: str, table_name: str, schema: str
) -> DataFrame:
    """Read the partitions of a table that belong to committed waves."""
    paths = [
        f"{out_dir}/{table_name}/{wave}"
        for wave in _list_committed_waves(spark, out_dir)
    ]
    if not paths:
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths)
