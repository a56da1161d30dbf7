"""Merge-on-read upserts on plain Parquet, with cost proportional to the change, not the table.

A batch writes only its changed rows to `step=<batch>/period=<p>`, and reads return the latest
version of each key. A batch commits by writing a manifest of the live steps in each period, so it
only ever lists its own directory, and a partially written batch is invisible and safe to retry.
Once a period has too many steps they are compacted into one, which limits read amplification.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourline.functions.clock import to_epoch_hour, period_index
from hourline.operators.frames import create_local_dataframe
from hourline.operators.scope import HourRanges
from hourline.operators.versions import get_latest_records
from hourline.workspace import exists, find, read_text_file, write_text_atomically

PERIOD_HOURS = 28 * 24
# Period length for summary tables, which are always read in full.
UNBOUNDED_PERIOD_HOURS = 2**30


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, updated by a single writer in sequential batches 0, 1, 2, ...

    `time` is a local timestamp expression over the key columns that determines a row's period
    partition. Reads keep the row with the highest `version` per key: by default, the last written.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    time: str = "ts"
    version: str = "batch"
    period_hours: int = PERIOD_HOURS
    fold_after: int = 24

    @cached_property
    def columns(self) -> list[str]:
        """The names of all columns."""
        return StructType.fromDDL(self.schema).names

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns if name not in self.keys]

    def read(
        self, scope: HourRanges | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current rows, optionally limited to a scope or to the snapshot before a batch."""
        live_steps = self._live_steps(before)
        if scope is None:
            return self._standing(self._scan(live_steps))
        steps_in_scope = {
            period: live_steps[period]
            for period in live_steps.keys() & scope.periods(self.period_hours)
        }
        return self._standing(scope.keep(self._scan(steps_in_scope), self.time))

    def read_keys(self, scope: HourRanges, before: int | None = None) -> DataFrame:
        """Read the current rows for the keys in a scope, ignoring its time ranges."""
        return self._standing(scope.keep_keys(self._scan(self._live_steps(before))))

    def upsert(self, rows: DataFrame, batch: int, gather: bool = True) -> None:
        """Upsert rows, which must be unique per key apart from exact duplicates.

        Rerunning the last batch overwrites it.

        With `gather`, rows are first rebalanced by period so that a small batch spread over many
        tasks does not produce many small files. Disable it if partitions are already well sized.
        """
        self._apply(rows.selectExpr(*self.columns, "false AS removed"), batch, gather)

    def revise(self, rows: DataFrame, scope: HourRanges, batch: int) -> None:
        """Replace the table's contents within the scope with `rows`, writing only the changes."""
        values_struct = f"struct({', '.join(self.values)})"
        old_df = self.read(scope, before=batch).selectExpr(
            *self.keys, f"{values_struct} AS old"
        )
        new_df = rows.selectExpr(*self.keys, f"{values_struct} AS new")
        changed_df = new_df.join(old_df, list(self.keys), "full").filter(
            "NOT new <=> old"
        )
        self._apply(
            changed_df.selectExpr(*self.keys, "new.*", "new IS NULL AS removed"), batch
        )

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""

        def is_uncommitted(batch: int) -> bool:
            return not exists(self.spark, self._note(batch))

        upper_bound = 0
        while not is_uncommitted(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, upper_bound // 2, key=is_uncommitted
        )

    def _apply(self, changes: DataFrame, batch: int, gather: bool = True) -> None:
        if self.next_batch() not in (batch, batch + 1):
            raise ValueError(
                f"Batch {batch} is neither the last nor the next one of {self.path}"
            )
        live_steps, step = self._live_steps(before=batch), _format_batch_id(batch)
        for period in self._write(changes, batch, step, gather):
            live_steps.setdefault(period, []).append(step)
        steps_to_compact = {
            p: live_steps.pop(p)
            for p in list(live_steps)
            if len(live_steps[p]) > self.fold_after
        }
        if steps_to_compact:
            compacted_df = self._standing(self._scan(steps_to_compact)).selectExpr(
                "*", "false AS removed"
            )
            compacted_step = f"{step}-folded"
            live_steps |= {
                period: [compacted_step]
                for period in self._write(compacted_df, batch, compacted_step)
            }
        write_text_atomically(self.spark, self._note(batch), json.dumps(live_steps))

    def _write(
        self, rows: DataFrame, batch: int, step: str, gather: bool = True
    ) -> list[int]:
        """Overwrite a step with `rows` and return the period partitions written."""
        with_period_df = rows.selectExpr(
            *self.columns,
            "removed",
            f"{batch}L AS batch",
            f"{period_index(to_epoch_hour(self.time), self.period_hours)} AS period",
        )
        step_dir = f"{self.path}/step={step}"
        output_df = (
            with_period_df.hint("rebalance", "period") if gather else with_period_df
        )
        writer = output_df.write.partitionBy("period")
        writer.option("partitionOverwriteMode", "static").parquet(
            step_dir, mode="overwrite"
        )
        partition_dirs = find(self.spark, step_dir, "period=*")
        return [int(name.removeprefix("period=")) for (name,) in partition_dirs]

    def _scan(self, steps: dict[int, list[str]]) -> DataFrame:
        storage_schema = f"{self.schema}, removed boolean, batch bigint"
        partition_paths = [
            f"{self.path}/step={step}/period={period}"
            for period in steps
            for step in steps[period]
        ]
        if not partition_paths:
            return create_local_dataframe(self.spark, [], storage_schema)
        return self.spark.read.schema(storage_schema).parquet(*partition_paths)

    def _standing(self, versions_df: DataFrame) -> DataFrame:
        latest_df = get_latest_records(
            versions_df, self.keys, self.version, [*self.values, "removed"]
        )
        return latest_df.filter("NOT removed").selectExpr(*self.columns)

    def _live_steps(self, before: int | None = None) -> dict[int, list[str]]:
        """Load the steps to read for each period from the manifest."""
        last_batch = (self.next_batch() if before is None else before) - 1
        manifest = (
            json.loads(read_text_file(self.spark, self._note(last_batch)))
            if last_batch >= 0
            else {}
        )
        return {int(period): steps for period, steps in manifest.items()}

    def _note(self, batch: int) -> str:
        return f"{self.path}/step={_format_batch_id(batch)}/_live_steps.json"


def _format_batch_id(batch: int) -> str:
    return f"{batch:012d}"
