"""Track the keys and hours affected by a change, so incremental jobs recompute only those."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hourline.functions.clock import to_epoch_hour, period_index
from hourline.operators.frames import LookupTable, aggregate, create_local_dataframe


@dataclass(frozen=True)
class HourRanges:
    """Inclusive ranges of epoch hours per key.

    `ranges` has the key columns, `from_hour` and `to_hour`; its ranges may overlap. `hull` is a
    small set of ranges that covers them across all keys and is used for partition pruning.
    """

    keys: tuple[str, ...]
    ranges: DataFrame
    hull: frozenset[tuple[int, int]]
    period_hours: int
    origin: LookupTable

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], period_hours: int) -> HourRanges:
        """Build one range per key and period, from the earliest `ts` through the latest."""
        hours_df = df.selectExpr(*keys, f"{to_epoch_hour('ts')} AS hour")
        return cls.of_ranges(
            _merge_ranges_by_period(hours_df, keys, "hour", "hour", period_hours),
            keys,
            period_hours,
        )

    @classmethod
    def of_ranges(
        cls, ranges_df: DataFrame, keys: Sequence[str], period_hours: int
    ) -> HourRanges:
        """Materialize the given ranges. Only per-site ranges grow with the data volume."""
        build_lookup = LookupTable.of_growing if "site_id" in keys else LookupTable.of
        lookup = build_lookup(ranges_df.selectExpr(*keys, "from_hour", "to_hour"))
        hull_table = lookup.fetched
        if hull_table is None:
            hull_table = _merge_ranges_by_period(
                lookup.rows, (), "from_hour", "to_hour", period_hours
            ).toArrow()
        hull = frozenset(
            zip(hull_table["from_hour"].to_pylist(), hull_table["to_hour"].to_pylist())
        )
        return cls(tuple(keys), lookup.rows, hull, period_hours, lookup)

    def widened(self, back: int = 0, ahead: int = 0) -> HourRanges:
        """Return a copy with each range starting `back` hours earlier and ending `ahead` later."""
        ranges_df = self.ranges.selectExpr(
            *self.keys,
            f"from_hour - {back} AS from_hour",
            f"to_hour + {ahead} AS to_hour",
        )
        hull = frozenset((start - back, end + ahead) for start, end in self.hull)
        return replace(self, ranges=ranges_df, hull=hull)

    def aligned(self, unit_hours: int) -> HourRanges:
        """Return a copy with each range expanded to `unit_hours` boundaries, such as whole days."""
        ranges_df = self.ranges.selectExpr(
            *self.keys,
            f"from_hour - pmod(from_hour, {unit_hours}) AS from_hour",
            f"to_hour + pmod(-to_hour - 1, {unit_hours}) AS to_hour",
        )
        hull = (
            (start - start % unit_hours, end + (-end - 1) % unit_hours)
            for start, end in self.hull
        )
        return replace(self, ranges=ranges_df, hull=frozenset(hull))

    def for_all_keys(self) -> HourRanges:
        """Return ranges that cover these hours for every key."""
        hull_df = create_local_dataframe(
            self.ranges.sparkSession, self.hull, "from_hour bigint, to_hour bigint"
        )
        return HourRanges.of_ranges(hull_df, (), self.period_hours)

    def periods(self, period_hours: int) -> set[int]:
        """Return the indices of the periods of the given length that the ranges may overlap."""
        return {
            p
            for start, end in self.hull
            for p in range(start // period_hours, end // period_hours + 1)
        }

    def by_period(self) -> DataFrame:
        """Explode each range into one row per `period` that it overlaps."""
        first_period, last_period = (
            period_index(column, self.period_hours)
            for column in ("from_hour", "to_hour")
        )
        return self.ranges.selectExpr(
            "*", f"explode(sequence({first_period}, {last_period})) AS period"
        )

    def keep(self, df: DataFrame, time_col: str = "ts") -> DataFrame:
        """Filter to the rows that fall within a range for their key."""
        ranges_df = self.by_period()
        ranges_df = ranges_df.toDF(*(f"scope_{name}" for name in ranges_df.columns))
        hour_expr = to_epoch_hour(time_col)
        predicates = [
            *(f"{key} = scope_{key}" for key in self.keys),
            f"{period_index(hour_expr, self.period_hours)} = scope_period",
            f"{hour_expr} BETWEEN scope_from_hour AND scope_to_hour",
        ]
        period_hours = self.period_hours
        max_fanout = 1 + max(
            (end // period_hours - start // period_hours for start, end in self.hull),
            default=0,
        )
        join_condition = expr(" AND ".join(predicates))
        return df.join(
            self.origin.joinable(ranges_df, max_fanout), join_condition, "left_semi"
        )

    def keep_keys(self, df: DataFrame) -> DataFrame:
        """Filter to the rows whose key has a range, regardless of timestamp."""
        keys_df = self.origin.joinable(self.ranges.select(*self.keys))
        return df.join(keys_df, list(self.keys), "left_semi")


def _merge_ranges_by_period(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, period_hours: int
) -> DataFrame:
    """Merge each key's ranges that start in the same period into a single range."""
    return aggregate(
        df,
        [*keys, f"{period_index(start_col, period_hours)} AS period"],
        f"min({start_col}) AS from_hour",
        f"max({end_col}) AS to_hour",
    )
