"""Shared logic for streaming jobs: starting, resuming, and backfilling from landed tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hourline.config import DEFAULT_CONFIG, Config
from hourline.functions.clock import to_epoch_hour, from_epoch_hour
from hourline.schema import TABLE_SCHEMAS
from hourline.sources.keyed_table import PERIOD_HOURS, KeyedTable
from hourline.sources.tables import read_table
from hourline.workspace import (
    COMMIT_MARKER,
    COMMIT_MARKER_OPTIONS,
    run_concurrently,
    find,
    resolve_output_folder,
    releasing_stages,
)

# Each landed table's id column (duplicate rows share an id) and arrival time column.
ID_COLUMNS = {
    "api_responses": "response_id",
    "observations": "reading_id",
    "forecasts": "forecast_id",
}
ARRIVAL_COLUMNS = {
    "api_responses": "fetched_at",
    "observations": "fetched_at",
    "forecasts": "issued_at",
}

BATCH_BYTES_PER_CORE = 512 * 2**20


def read_stream(
    spark: SparkSession, folder: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from a directory, using a landed table's schema.

    `batch_bytes` is a soft limit on micro-batch size. The default scales with the number of cores.
    """
    max_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
    ).parquet(folder)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in `out_dir` and resumes from there.

    It accepts arbitrarily late data, so a watermark could never evict its state. State is therefore
    kept in keyed tables on shared storage, and each micro-batch reads only the affected periods.
    """

    inputs: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        config: Config = DEFAULT_CONFIG,
        period_hours: int = PERIOD_HOURS,
    ) -> None:
        self.spark = spark
        self.out_dir = resolve_output_folder(spark, out_dir)
        self.config = config
        self.period_hours = period_hours

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Combine the streams, one for each of `inputs`, into the stream that `apply` processes."""
        (stream,) = streams
        return stream

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query on live streams, with a trigger such as `processingTime="5 minutes"`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with releasing_stages(self.spark):
                self.apply(batch_df, batch_id)

        writer = self.combine(*streams).writeStream.foreachBatch(process_batch)
        writer = writer.option("checkpointLocation", f"{self.out_dir}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def table(
        self, name: str, schema: str, keys: tuple[str, ...], **options: str | int
    ) -> KeyedTable:
        """Return the named keyed table under the job's output directory."""
        options = {"period_hours": self.period_hours, **options}
        return KeyedTable(self.spark, f"{self.out_dir}/{name}", schema, keys, **options)

    def inbox(self, table: str) -> str:
        """Return the input directory from which `catch_up` reads a table's files."""
        return f"{self.out_dir}/inbox/{table}"

    def catch_up(self) -> None:
        """Process all new files in the input directories, then stop."""
        streams = (
            read_stream(self.spark, self.inbox(table), table) for table in self.inputs
        )
        self.start(*streams, availableNow=True).awaitTermination()

    def backfill(self, data_dir: str, deliveries: int = 3) -> DataFrame:
        """Replay the landed tables in arrival order, resuming the query after each delivery.

        Rows already in the input directories are skipped, so a rerun processes only the rest.
        """
        pending = {table: self._undelivered(data_dir, table) for table in self.inputs}
        primary_table = self.inputs[0]
        boundaries = _arrival_boundaries(
            pending[primary_table], ARRIVAL_COLUMNS[primary_table], deliveries
        )
        for hour_range in pairwise([None, *boundaries, None]):
            write_tasks = (
                partial(self._deliver, *table_and_df, *hour_range)
                for table_and_df in pending.items()
            )
            run_concurrently(self.spark, *write_tasks)
            self.catch_up()
        return self.result()

    def _deliveries(self, table: str) -> list[str]:
        committed = find(self.spark, self.inbox(table), "delivery-*", COMMIT_MARKER)
        return [f"{self.inbox(table)}/{delivery}" for delivery, _ in committed]

    def _undelivered(self, data_dir: str, table: str) -> DataFrame:
        landed = read_table(self.spark, data_dir, table)
        folders = self._deliveries(table)
        if not folders:
            return landed
        delivered = self.spark.read.schema(landed.schema).parquet(*folders)
        id_column = ID_COLUMNS[table]
        return landed.join(
            delivered.select(id_column).distinct(), id_column, "left_anti"
        )

    def _deliver(
        self, table: str, df: DataFrame, start_hour: int | None, end_hour: int | None
    ) -> None:
        if start_hour is not None:
            df = df.filter(f"{ARRIVAL_COLUMNS[table]} >= {from_epoch_hour(start_hour)}")
        if end_hour is not None:
            df = df.filter(f"{ARRIVAL_COLUMNS[table]} < {from_epoch_hour(end_hour)}")
        folder = f"{self.inbox(table)}/delivery-{len(self._deliveries(table))}"
        df.write.options(**COMMIT_MARKER_OPTIONS).parquet(folder, mode="append")


def _arrival_boundaries(
    df: DataFrame, arrival_column: str, deliveries: int
) -> list[int]:
    """Return the epoch hours that split the rows into deliveries of roughly equal size."""
    probabilities = [step / deliveries for step in range(1, deliveries)]
    hours = df.selectExpr(f"{to_epoch_hour(arrival_column)} AS hour")
    quantiles = (
        hours.approxQuantile("hour", probabilities, 0.01) if probabilities else []
    )
    return sorted({int(hour) + 1 for hour in quantiles})
