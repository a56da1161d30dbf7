"""Read the landed Parquet tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hourline.operators.calendar import Calendar
from hourline.operators.versions import hourly_readings
from hourline.schema import TABLE_SCHEMAS, VARIABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_calendar(spark: SparkSession, data_dir: str) -> Calendar:
    """Build the calendar from the `cities` table."""
    return Calendar.of(read_table(spark, data_dir, "cities"))


def read_readings(
    spark: SparkSession, data_dir: str, variables: Sequence[str] = VARIABLES
) -> tuple[DataFrame, Calendar]:
    """Return all versions of the on-the-hour readings, and the calendar for gap filling."""
    observations = read_table(spark, data_dir, "observations")
    return hourly_readings(observations, variables), read_calendar(spark, data_dir)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition before expensive parsing, but only if most cores would otherwise be idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() < cores else df
