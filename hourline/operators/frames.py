"""DataFrame helpers for aggregation and for broadcasting small tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourline.workspace import materialize

BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 32 * 2**20


def aggregate(rows: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Run `groupBy(...).agg(...)` with keys and aggregates given as SQL expressions."""
    return rows.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def alias_expressions(expressions: dict[str, str]) -> list[str]:
    """Alias each expression with its key, for use in `selectExpr` and `aggregate`."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model weights, without a Python task."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_if_small(rows: DataFrame) -> pa.Table | None:
    """Collect the rows as an Arrow table if they fit the broadcast limits, otherwise return None."""
    head = rows.limit(BROADCAST_ROWS + 1).toArrow()
    return (
        head
        if head.num_rows <= BROADCAST_ROWS and head.nbytes <= MAX_BROADCAST_BYTES
        else None
    )


@dataclass(frozen=True)
class LookupTable:
    """A precomputed summary table whose size determines how it is joined to large tables.

    A small table is collected into `fetched` and broadcast. A larger one is materialized and uses
    a shuffle join, where adaptive query execution handles skewed keys.
    """

    rows: DataFrame
    fetched: pa.Table | None

    @classmethod
    def of(cls, rows: DataFrame) -> LookupTable:
        """Build a lookup table that is expected to be small. A large one costs a second pass."""
        collected = collect_if_small(rows)
        if collected is None:
            return cls(materialize(rows), None)
        return cls(rows.sparkSession.createDataFrame(collected, rows.schema), collected)

    @classmethod
    def of_growing(cls, rows: DataFrame) -> LookupTable:
        """Build a lookup table that grows with the data, caching it so any size takes one pass."""
        try:
            return cls.of(rows.persist())
        finally:
            rows.unpersist()

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.fetched is not None and self.fetched.num_rows == 0

    def joinable(
        self, derived: DataFrame | None = None, growth_factor: int = 1
    ) -> DataFrame:
        """Return the rows, or a table `derived` from them, with a broadcast hint if small enough.

        `derived` has at most `growth_factor` times as many rows. If that bound exceeds the
        broadcast limit, the table is counted, since its actual size may be much smaller.
        """
        join_df = self.rows if derived is None else derived
        is_small = self.fetched is not None and (
            self.fetched.num_rows * growth_factor <= BROADCAST_ROWS
            or join_df.count() <= BROADCAST_ROWS
        )
        return broadcast(join_df) if is_small else join_df
