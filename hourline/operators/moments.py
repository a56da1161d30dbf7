"""Compute means and co-moments of many columns in one pass.

These are sufficient statistics for scalers, ridge weights, losses and gradients, so one pass
serves any number of models and epochs. Fifty columns have over a thousand products, too many
for SQL aggregates, so each task multiplies Arrow batches instead. Moments are kept centred
and merged as in Chan, Golub and LeVeque (1979), so a constant column has a variance of exactly 0.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from hourline.functions.values import double_array
from hourline.operators.encoding import dummy_names

# A task flushes its partial aggregates once it holds this many groups, to bound memory use.
_MAX_OPEN_GROUPS = 1024

# Hourly deltas over an interpolated gap are constant up to a rounding error below this tolerance.
_ROUNDING_TOLERANCE = 1e-11

# Above this many tasks, partial aggregates are merged in two levels.
_MERGE_FAN_IN = 32


@dataclass(frozen=True)
class Moments:
    """Summary statistics of one or more rows.

    `mass` is the sum of the row weights, and `scatter` holds the weighted sums of products of
    deviations from the mean.
    """

    names: tuple[str, ...]
    n_rows: int
    mass: float
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(
        cls, names: Sequence[str], values: np.ndarray, weights: np.ndarray | None = None
    ) -> Moments:
        """Compute the moments of a matrix with shape `(len(names), n_rows)`."""
        n_rows = values.shape[1]
        deviations = values - values[:, :1]
        mean_offset = np.average(deviations, axis=1, weights=weights)
        deviations -= mean_offset[:, None]
        if weights is not None:
            deviations *= np.sqrt(weights)
        return cls(
            names=tuple(names),
            n_rows=n_rows,
            mass=float(n_rows if weights is None else weights.sum()),
            mean=values[:, 0] + mean_offset,
            low=values.min(axis=1),
            high=values.max(axis=1),
            scatter=deviations @ deviations.T,
        )

    def __add__(self, other: Moments) -> Moments:
        total_weight = self.mass + other.mass
        mean_delta = other.mean - self.mean
        between_scatter = np.outer(mean_delta, mean_delta) * (
            self.mass * other.mass / total_weight
        )
        return Moments(
            names=self.names,
            n_rows=self.n_rows + other.n_rows,
            mass=total_weight,
            mean=self.mean + mean_delta * (other.mass / total_weight),
            low=np.minimum(self.low, other.low),
            high=np.maximum(self.high, other.high),
            scatter=self.scatter + other.scatter + between_scatter,
        )

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix."""
        return self.scatter / self.mass

    @property
    def sample_std(self) -> np.ndarray:
        """Sample standard deviations of unweighted rows; 0 for a single row."""
        return np.sqrt(np.diag(self.scatter) / max(self.n_rows - 1, 1))

    @property
    def varies(self) -> np.ndarray:
        """A boolean mask of the columns that vary by more than rounding error."""
        return np.diag(self.covariance) > _ROUNDING_TOLERANCE**2

    def select(self, names: Sequence[str]) -> Moments:
        """Return the moments of a subset of columns, in the given order."""
        indices = [self.names.index(name) for name in names]
        stats = (
            self.mean[indices],
            self.low[indices],
            self.high[indices],
            self.scatter[np.ix_(indices, indices)],
        )
        return Moments(tuple(names), self.n_rows, self.mass, *stats)

    def scaled(self, centre: np.ndarray, scale: np.ndarray) -> Moments:
        """Return the moments of the rows transformed by `(value - centre) / scale`."""
        scaled_stats = (
            (stat - centre) / scale for stat in (self.mean, self.low, self.high)
        )
        scatter = self.scatter / np.outer(scale, scale)
        return Moments(self.names, self.n_rows, self.mass, *scaled_stats, scatter)

    def mean_square(self, coefficients: np.ndarray, intercept: float = 0.0) -> float:
        """Return the mean of `(coefficients @ row + intercept) ** 2` over all rows."""
        variance = coefficients @ self.scatter @ coefficients / self.mass
        return float(
            np.maximum(variance, 0.0) + (coefficients @ self.mean + intercept) ** 2
        )

    def to_bytes(self) -> bytes:
        """Serialize the numeric fields for storage in a binary column."""
        parts = (
            [self.n_rows, self.mass],
            self.mean,
            self.low,
            self.high,
            self.scatter.ravel(),
        )
        return np.concatenate(parts).tobytes()

    @classmethod
    def from_bytes(cls, names: Sequence[str], payload: bytes) -> Moments:
        """Deserialize the output of `to_bytes`."""
        values = np.frombuffer(payload)
        stats = values[2:].reshape(-1, len(names))
        return cls(
            tuple(names), int(values[0]), float(values[1]), *stats[:3], stats[3:]
        )


def combine_moments(parts: Iterable[Moments | None]) -> Moments | None:
    """Merge the moments of all parts. None represents no rows, in both the input and the result."""
    non_empty = (part for part in parts if part is not None)
    first = next(non_empty, None)
    return reduce(operator.add, non_empty, first)


@dataclass(frozen=True)
class _PartialMoments:
    """A task's partial aggregate. Each city dummy is stored as a row of sums, not a dense column.

    That row holds the city's row count, total weight, and summed deviations from the overall means.
    """

    plain: Moments
    by_city: np.ndarray

    @classmethod
    def of(
        cls,
        names: Sequence[str],
        values: np.ndarray,
        weights: np.ndarray | None,
        city_codes: np.ndarray,
        n_cities: int,
    ) -> _PartialMoments:
        moments = Moments.of(names, values, weights)
        by_city = np.zeros((n_cities, 2 + len(names)))
        if len(observed_codes := np.unique(city_codes[city_codes >= 0])):
            city_masks = observed_codes[:, None] == city_codes
            city_weights = city_masks * (1.0 if weights is None else weights)
            deviations = city_weights @ (values.T - moments.mean)
            counts = city_masks.sum(axis=1)
            by_city[observed_codes] = np.column_stack(
                [counts, city_weights.sum(axis=1), deviations]
            )
        return cls(moments, by_city)

    def __add__(self, other: _PartialMoments) -> _PartialMoments:
        moments = self.plain + other.plain
        by_city = self.by_city + other.by_city
        for part in (self, other):
            by_city[:, 2:] += np.outer(
                part.by_city[:, 1], part.plain.mean - moments.mean
            )
        return _PartialMoments(moments, by_city)

    def with_dummies(self, cities: Sequence[str]) -> Moments:
        moments, counts = self.plain, self.by_city[:, 0]
        covers_all_rows = counts == moments.n_rows
        dummy_means = np.where(covers_all_rows, 1.0, self.by_city[:, 1] / moments.mass)
        cross_scatter = self.by_city[:, 2:] * ~covers_all_rows[:, None]
        dummy_scatter = moments.mass * (
            np.diag(dummy_means) - np.outer(dummy_means, dummy_means)
        )
        return Moments(
            (*moments.names, *dummy_names(cities)),
            moments.n_rows,
            moments.mass,
            np.append(moments.mean, dummy_means),
            np.append(moments.low, covers_all_rows),
            np.append(moments.high, counts > 0),
            np.block(
                [[moments.scatter, cross_scatter.T], [cross_scatter, dummy_scatter]]
            ),
        )

    def to_bytes(self) -> bytes:
        return self.plain.to_bytes() + self.by_city.tobytes()

    @classmethod
    def from_bytes(cls, names: Sequence[str], payload: bytes) -> _PartialMoments:
        city_offset = 8 * (2 + len(names) * (3 + len(names)))
        by_city = np.frombuffer(payload[city_offset:]).reshape(-1, 2 + len(names))
        return cls(Moments.from_bytes(names, payload[:city_offset]), by_city)


def partial_moments(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    cities: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute partial moments per group within each task, serialized to the binary column `moments`.

    The columns and the row `weight` must not be null. The dummy-variable sums for `cities` are
    appended to the payload; without cities, the payload matches `Moments.to_bytes`.
    """
    output_schema = StructType(
        [*rows.select(*keys).schema, StructField("moments", BinaryType())]
    )
    arrow_schema = to_arrow_schema(output_schema)
    input_df = rows.selectExpr(
        f"{double_array(columns)} AS row_values",
        *keys,
        *(["city AS category"] if cities else []),
        *([f"double({weight}) AS row_weight"] if weight else []),
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, _PartialMoments] = {}
        for batch in batches:
            values = batch["row_values"].flatten().to_numpy().reshape(-1, len(columns))
            city_codes = _encode_cities(batch, cities)
            for key, indices in _iter_group_indices(batch, keys):
                weights = batch["row_weight"].to_numpy()[indices] if weight else None
                part = _PartialMoments.of(
                    columns,
                    values[indices].T,
                    weights,
                    city_codes[indices],
                    len(cities),
                )
                groups[key] = groups[key] + part if key in groups else part
            if len(groups) >= _MAX_OPEN_GROUPS:
                yield _serialize_groups(groups.items(), arrow_schema)
                groups = {}
        yield _serialize_groups(groups.items(), arrow_schema)

    return input_df.mapInArrow(aggregate_partition, output_schema)


def merge_moments(
    partials: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Merge partial moments into one row per group."""
    return merge_within_partitions(partials.repartition(*keys), keys, names)


def tree_merge_moments(
    partials: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Run `merge_moments` for groups that span all tasks, salting so no task gets every partial."""
    spark = partials.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    if n_tasks > _MERGE_FAN_IN:
        salt_expr = f"pmod(xxhash64(moments), {math.isqrt(n_tasks)}) AS lane"
        partials = merge_moments(
            partials.selectExpr("*", salt_expr), [*keys, "lane"], names
        )
    return merge_moments(partials, keys, names)


def merge_within_partitions(
    partials: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Merge each group's partial moments within a partition, keeping one accumulator at a time."""
    partials = partials.select(*keys, "moments")
    arrow_schema = to_arrow_schema(partials.schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        for key, group in groupby(
            records, lambda record: tuple(record[name] for name in keys)
        ):
            parts = (
                _PartialMoments.from_bytes(names, record["moments"]) for record in group
            )
            yield _serialize_groups([(key, reduce(operator.add, parts))], arrow_schema)

    return partials.sortWithinPartitions(*keys).mapInArrow(
        merge_partition, partials.schema
    )


def collect_moments(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    cities: Sequence[str] = (),
    weight: str | None = None,
) -> dict[tuple, Moments]:
    """Collect moments per group to the driver, for low-cardinality keys such as split, fold or city."""
    partials = partial_moments(rows, keys, columns, cities, weight)
    return {
        tuple(key): _PartialMoments.from_bytes(columns, payload).with_dummies(cities)
        for *key, payload in tree_merge_moments(partials, keys, columns).collect()
    }


def total_moments(
    rows: DataFrame,
    columns: Sequence[str],
    cities: Sequence[str] = (),
    weight: str | None = None,
) -> Moments | None:
    """Return the moments of all rows, or None if there are no rows."""
    single_group_df = rows.selectExpr("*", "0 AS everything")
    return combine_moments(
        collect_moments(
            single_group_df, ["everything"], columns, cities, weight
        ).values()
    )


def _encode_cities(batch: pa.RecordBatch, cities: Sequence[str]) -> np.ndarray:
    """Return the index of each row's city in `cities`, or -1 if it is not listed."""
    if not cities:
        return np.full(batch.num_rows, -1)
    return pc.index_in(batch["category"], pa.array(cities)).fill_null(-1).to_numpy()


def _iter_group_indices(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Iterate over the distinct keys in the batch, each with its row indices."""
    indexed_table = pa.table(batch.select(keys)).append_column(
        "member", [np.arange(batch.num_rows)]
    )
    groups = indexed_table.group_by(list(keys), use_threads=False).aggregate(
        [("member", "list")]
    )
    group_keys = zip(*(groups[name].to_pylist() for name in keys))
    return zip(
        group_keys, (indices.values.to_numpy() for indices in groups["member_list"])
    )


def _serialize_groups(
    groups: Iterable[tuple[tuple, _PartialMoments]], schema: pa.Schema
) -> pa.RecordBatch:
    records = [dict(zip(schema.names, (*key, part.to_bytes()))) for key, part in groups]
    return pa.RecordBatch.from_pylist(records, schema)
