"""Incrementally update hourly tables as responses and readings arrive."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hourline.operators.frames import aggregate
from hourline.operators.scope import HourRanges
from hourline.operators.versions import hourly_readings, invalid_time_readings
from hourline.schema import (
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
    SERIES_HOUR_SCHEMA,
    TABLE_SCHEMAS,
    VARIABLES,
    double_columns_ddl,
)
from hourline.sources.keyed_table import KeyedTable
from hourline.sources.responses import (
    check_responses,
    explode_feed_rows,
    merge_feeds,
    rejected_responses,
)
from hourline.sources.tables import repartition_if_needed
from hourline.streaming.jobs import StreamJob
from hourline.workspace import run_concurrently, materialize

_VERSION_KEYS = (*SERIES_HOUR_KEYS, "reading_id")


class ResponseIngest(StreamJob):
    """Parse incoming responses and upsert them into one hourly table.

    Each feed's variables come from its response with the highest id, regardless of arrival order.
    """

    inputs = ("api_responses",)

    @cached_property
    def hours(self) -> KeyedTable:
        ids_ddl = "weather_response_id bigint, air_response_id bigint"
        schema = f"{SERIES_HOUR_SCHEMA}, {ids_ddl}, {double_columns_ddl(VARIABLES)}"
        return self.table("hours", schema, SERIES_HOUR_KEYS)

    @cached_property
    def rejected(self) -> KeyedTable:
        schema = f"{TABLE_SCHEMAS['api_responses']}, status string"
        return self.table(
            "rejected_responses", schema, ("response_id",), time="fetched_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        checked = materialize(check_responses(repartition_if_needed(batch_df)))
        run_concurrently(
            self.spark,
            lambda: self._merge(explode_feed_rows(checked), batch_id),
            lambda: self.rejected.upsert(rejected_responses(checked), batch_id),
        )

    def result(self) -> DataFrame:
        return self.hours.read()

    def _merge(self, incoming: DataFrame, batch_id: int) -> None:
        scope = HourRanges.of(incoming, SERIES_KEYS, self.period_hours)
        incoming_keys = incoming.select(*SERIES_HOUR_KEYS).distinct()
        stored = self.hours.read(scope, before=batch_id).join(
            incoming_keys, [*SERIES_HOUR_KEYS]
        )
        self.hours.upsert(
            merge_feeds(stored.unionByName(incoming)), batch_id, gather=False
        )


class CurrentReadings(StreamJob):
    """Maintain the latest reading and the version count for each series and hour."""

    inputs = ("observations",)

    @cached_property
    def current(self) -> KeyedTable:
        metadata_ddl = "reading_id bigint, fetched_at timestamp_ntz, n_versions bigint"
        schema = (
            f"{SERIES_HOUR_SCHEMA}, {metadata_ddl}, {double_columns_ddl(VARIABLES)}"
        )
        return self.table("current", schema, SERIES_HOUR_KEYS)

    @cached_property
    def seen(self) -> KeyedTable:
        """The ids counted so far, used to distinguish duplicates from late older versions."""
        return self.table(
            "seen", f"{SERIES_HOUR_SCHEMA}, reading_id bigint", _VERSION_KEYS
        )

    @cached_property
    def untimely(self) -> KeyedTable:
        schema = f"{TABLE_SCHEMAS['observations']}, reason string"
        return self.table(
            "untimely_readings", schema, ("reading_id",), time="fetched_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        readings = hourly_readings(batch_df)
        run_concurrently(
            self.spark,
            lambda: self._merge(readings, batch_id),
            lambda: self.seen.upsert(readings, batch_id, gather=False),
            lambda: self.untimely.upsert(invalid_time_readings(batch_df), batch_id),
        )

    def result(self) -> DataFrame:
        return self.current.read()

    def _merge(self, readings: DataFrame, batch_id: int) -> None:
        """Upsert the latest readings and their version counts.

        To shuffle the values only once, count every row as a version, then subtract duplicates.
        """
        scope = HourRanges.of(readings, SERIES_KEYS, self.period_hours)
        row_struct = f"struct(reading_id, fetched_at, {', '.join(VARIABLES)}) AS row"
        stored = self.current.read(scope, before=batch_id).selectExpr(
            *SERIES_HOUR_KEYS, row_struct, "n_versions"
        )
        combined = (
            readings.selectExpr(*SERIES_HOUR_KEYS, row_struct, "1L AS n_new")
            .unionByName(
                self._redelivered(readings, scope, batch_id), allowMissingColumns=True
            )
            .unionByName(stored, allowMissingColumns=True)
        )
        merged = aggregate(
            combined,
            SERIES_HOUR_KEYS[::-1],
            "max(row) AS row",
            "sum(n_new) AS n_new",
            "sum(nvl(n_new, n_versions)) AS n_versions",
        )
        changed = merged.filter("n_new > 0").selectExpr(
            *SERIES_HOUR_KEYS, "n_versions", "row.*"
        )
        self.current.upsert(changed, batch_id, gather=False)

    def _redelivered(
        self, readings: DataFrame, scope: HourRanges, batch_id: int
    ) -> DataFrame:
        """Return duplicate reading counts as negative `n_new` values. Reads only key columns."""
        seen = self.seen.read(scope, before=batch_id).selectExpr(*_VERSION_KEYS)
        ids = readings.selectExpr(*_VERSION_KEYS).unionByName(seen)
        adjustments = aggregate(ids, _VERSION_KEYS, "1 - count(*) AS n_new")
        return adjustments.filter("n_new < 0").selectExpr(*SERIES_HOUR_KEYS, "n_new")


def stream_ingest_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill `ResponseIngest` from the landed responses and return the hourly table."""
    return ResponseIngest(spark, out_dir).backfill(data_dir)


def stream_current_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill `CurrentReadings` from the landed readings and return the latest versions."""
    return CurrentReadings(spark, out_dir).backfill(data_dir)
