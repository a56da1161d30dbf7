"""The hourly calendar and the time zone of every city."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from hourline.functions import zones
from hourline.functions.clock import from_epoch_hour, midnight_epoch_hour
from hourline.operators.blocks import BLOCK_HOURS, Blocks
from hourline.operators.frames import LookupTable

ON_CALENDAR = "(ts BETWEEN opens_at AND closes_at)"
CALENDAR_HOURS = "greatest(last_hour - first_hour + 1, 0)"


@dataclass(frozen=True)
class Calendar:
    """Per-city hourly calendar from `start_date` 00:00 through `end_date` 00:00.

    `blocks` defines how series on this calendar are partitioned for window operations.
    """

    cities: LookupTable
    blocks: Blocks

    @classmethod
    def of(cls, cities_df: DataFrame, block_hours: int = BLOCK_HOURS) -> Calendar:
        """Build a calendar from the city configuration, which is broadcast only if it is small."""
        if block_hours % 24:
            raise ValueError("Blocks of a calendar must be whole days long")
        first_hour = midnight_epoch_hour("start_date")
        last_hour = midnight_epoch_hour("end_date")
        spans = LookupTable.of(
            cities_df.selectExpr(
                "city", "tz", f"{first_hour} AS first_hour", f"{last_hour} AS last_hour"
            )
        )
        if spans.fetched is None:
            return cls(spans, Blocks(block_hours))
        max_span = pc.max(
            pc.subtract(spans.fetched["last_hour"], spans.fetched["first_hour"])
        )
        return cls(spans, Blocks.for_span((max_span.as_py() or 0) + 1, block_hours))

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the calendar bounds: `first_hour`, `last_hour` and their timestamps.

        A city whose start date is after its end date has no calendar.
        """
        spans_df = self.cities.rows.filter("first_hour <= last_hour").selectExpr(
            "* EXCEPT (tz)",
            f"{from_epoch_hour('first_hour')} AS opens_at",
            f"{from_epoch_hour('last_hour')} AS closes_at",
        )
        return df.join(self.cities.joinable(spans_df), "city", how)

    def days(self, series_df: DataFrame) -> DataFrame:
        """Return one row per series and `day`, with `n_hours`. The last day has only midnight."""
        days_df = self.attach(series_df).selectExpr(
            "*", "explode(sequence(first_hour, last_hour, 24)) AS midnight"
        )
        return days_df.selectExpr(
            *series_df.columns,
            "date_from_unix_date(int(midnight DIV 24)) AS day",
            "IF(midnight = last_hour, 1, 24) AS n_hours",
        )

    def attach_zone(self, df: DataFrame) -> DataFrame:
        """Add the city's configured `tz`, and `zone`, which is null unless `tz` is an IANA name."""
        zone_literals = ", ".join(
            f"'{name}'" for name in _supported_time_zones(df.sparkSession)
        )
        zones_df = self.cities.rows.selectExpr(
            "city", "tz", f"IF(tz IN ({zone_literals}), tz, NULL) AS zone"
        )
        return df.join(self.cities.joinable(zones_df), "city", "left")

    def localize(self, df: DataFrame) -> DataFrame:
        """Convert each local `ts` to `ts_utc`, and add `tz` and the `kind` of local time.

        `kind` is `plain`; `ambiguous` in a DST overlap, where `ts_utc` is null; `shifted` in a
        DST gap, where `ts_utc` is the transition instant; or `unknown`.
        """
        converted_df = self.attach_zone(df).selectExpr(
            "*", f"{zones.to_utc('ts', 'zone')} AS utc"
        )
        classified_df = converted_df.selectExpr(
            "*",
            f"""CASE WHEN utc IS NULL THEN 'unknown'
                     WHEN {zones.to_local("utc", "zone")} <> ts THEN 'shifted'
                     WHEN {zones.has_later_occurrence("ts", "utc", "zone")} THEN 'ambiguous'
                     ELSE 'plain' END AS kind""",
        )
        return classified_df.selectExpr(
            *df.columns,
            "tz",
            "kind",
            f"""CASE kind WHEN 'plain' THEN utc
                          WHEN 'shifted' THEN {zones.dst_gap_transition("ts", "utc", "zone")}
                END AS ts_utc""",
        )


def _supported_time_zones(spark: SparkSession) -> list[str]:
    """Return the IANA zone names that Spark supports. Any other name would fail the whole job."""
    java = spark._jvm.java
    names = java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds()).split()
    # Java lists non-IANA SystemV zones, and supports three IANA names only as short IDs.
    return sorted(
        {name for name in names if "SystemV" not in name} | {"EST", "HST", "MST"}
    )
