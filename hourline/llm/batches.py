"""Helpers for running Python functions over Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_BATCH_ROWS = 512
_MAX_BATCH_BYTES = 4 * 2**20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batch size, since the JVM and Python both hold copies."""
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, _MAX_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with each row's values and emit the rows it yields in size-bounded batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(map(pa.array, zip(*rows), arrow_schema.types))
        return pa.record_batch(columns, schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for input_row in _values(batches):
            for output_row in func(*input_row):
                buffer.append(output_row)
                buffer_size += sum(
                    len(value)
                    for value in output_row
                    if isinstance(value, (str, bytes))
                )
                if len(buffer) == _MAX_BATCH_ROWS or buffer_size >= _MAX_BATCH_BYTES:
                    yield to_record_batch(buffer)
                    buffer, buffer_size = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(process_partition, spark_schema)


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_BATCH_ROWS):
            chunk = batch.slice(start, _MAX_BATCH_ROWS)
            yield from zip(*(column.to_pylist() for column in chunk.columns))
