"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Every vector is assigned to a cell. A query probes cells, nearest first, until it reaches a
candidate budget, and the candidates are reranked by exact score. The budget is calibrated to the
target recall using brute-force results for a sample of the queries.

Cells are concatenated and split into equal-sized shards, so a large cell spans several shards.
Each task reranks one shard for one block of queries. The driver only holds the two codebooks, the
per-cell counts and two samples, all bounded by `IndexConfig`.

Vectors are skipped if they are null or zero, have no id, or contain a null or non-finite value.
Shorter vectors are zero-padded. A query never matches its own id, a duplicate id is returned once
with its best score, and ties go to the smaller id. An empty index or query set produces no rows.
Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    max_by,
    pmod,
    row_number,
    xxhash64,
)

from hourline.llm.batches import flat_map
from hourline.llm.multi_index import ProductQuantiser, select_top_k
from hourline.operators.frames import create_local_dataframe
from hourline.workspace import materialize

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, cell long"
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class IndexConfig:
    """Size limits for the index and its tasks.

    The codebooks target `cell_rows` entries per cell, have at most `max_centroids` centroids, and
    are fitted on at most `training_rows` vectors. Recall is measured on at most `recall_queries`
    queries. A task processes about `shard_rows` entries and up to about `block_queries` queries.
    """

    cell_rows: int = 24
    max_centroids: int = 1024
    training_rows: int = 32_768
    recall_queries: int = 256
    shard_rows: int = 8192
    block_queries: int = 32_768
    seed: int = 42


@dataclass(frozen=True)
class IndexMetadata:
    """Metadata broadcast to every task: the quantiser and each cell's size and start offset."""

    quantiser: ProductQuantiser
    sizes: np.ndarray
    starts: np.ndarray
    shard_rows: int

    def share(self, spark: SparkSession) -> Broadcast:
        """Broadcast as plain arrays, so executors can deserialize them without this package."""
        codebooks = (self.quantiser.front, self.quantiser.back)
        return spark.sparkContext.broadcast(
            (codebooks, self.sizes, self.starts, self.shard_rows)
        )

    @classmethod
    def of(cls, broadcast: Broadcast) -> IndexMetadata:
        """Rebuild the metadata from a broadcast variable created by `share`."""
        codebooks, *layout = broadcast.value
        return cls(ProductQuantiser(*codebooks), *layout)

    def walk(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield non-empty cells, nearest first, each with the number of entries scanned before it."""
        n_scanned = 0
        for cell in self.quantiser.traverse(query):
            if size := self.sizes.item(cell):
                yield cell, n_scanned
                n_scanned += size

    def probes(
        self, query: np.ndarray, budget: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the nearest cells needed to cover `budget` entries, grouped by shard."""
        visited = []
        for cell, n_scanned in self.walk(query):
            if n_scanned >= budget:
                break
            visited.append(cell)
        cells = np.sort(np.array(visited, np.int32))
        first_shard = self.starts[cells] // self.shard_rows
        last_shard = (self.starts[cells] + self.sizes[cells] - 1) // self.shard_rows
        spanned_shards = (
            np.arange(*bounds)
            for bounds in zip(
                first_shard[first_shard < last_shard],
                last_shard[first_shard < last_shard],
            )
        )
        for shard in np.unique(np.concatenate([last_shard, *spanned_shards])).tolist():
            yield shard, cells[
                last_shard.searchsorted(shard) : first_shard.searchsorted(
                    shard, "right"
                )
            ]


@dataclass(frozen=True)
class MultiIndex:
    """The indexed `entries` with their `cell` and `shard`, plus the broadcast `IndexMetadata`."""

    entries: DataFrame
    directory: Broadcast
    settings: IndexConfig

    @classmethod
    def build(
        cls, vectors_df: DataFrame, settings: IndexConfig = IndexConfig()
    ) -> MultiIndex:
        """Build an index from all rows with a valid `vec_id` and `embedding`."""
        spark = vectors_df.sparkSession
        valid_df = filter_valid_vectors(vectors_df)
        n_vectors, max_length = valid_df.agg(
            count("*"), F.max(F.size("embedding"))
        ).first()
        dimensions = 2 * math.ceil((max_length or 1) / 2)
        sample = _sample_rows(
            valid_df, n_vectors, settings.training_rows, settings.seed
        )["embedding"]
        n_centroids = min(
            math.isqrt(n_vectors // settings.cell_rows) + 1, settings.max_centroids
        )
        training_vectors = (
            _to_matrix(sample, dimensions) if n_vectors else np.zeros((1, dimensions))
        )
        quantiser = ProductQuantiser.fit(training_vectors, n_centroids, settings.seed)

        @arrow_udf("long")
        def assign_cells(embeddings: pa.Array) -> pa.Array:
            return pa.array(quantiser.cells_of(_to_matrix(embeddings, dimensions)))

        assigned_df = materialize(
            valid_df.withColumn("cell", assign_cells("embedding"))
        )
        cell_counts = assigned_df.groupBy("cell").count().toArrow()
        sizes = np.zeros(quantiser.n_cells, np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        metadata = IndexMetadata(
            quantiser, sizes, np.cumsum(sizes) - sizes, settings.shard_rows
        )

        cell_ranges = zip(range(len(sizes)), metadata.starts.tolist(), sizes.tolist())
        layout_df = F.broadcast(
            create_local_dataframe(
                spark, cell_ranges, "cell long, start long, size long"
            )
        )
        shard_expr = (
            f"(start + pmod(xxhash64(vec_id), size)) DIV {settings.shard_rows} AS shard"
        )
        entries_df = assigned_df.join(layout_df, "cell").selectExpr(
            *assigned_df.columns, shard_expr
        )
        return cls(entries_df, metadata.share(spark), settings)

    def search(
        self, queries_df: DataFrame, k: int = 20, recall: float = 0.97
    ) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id`, exact `score`."""
        queries_df = filter_valid_vectors(queries_df)
        n_queries = queries_df.count()
        sample = _sample_rows(
            queries_df, n_queries, self.settings.recall_queries, self.settings.seed
        )
        budget = self._budget(sample, k, recall)
        metadata_bc = self.directory

        def generate_probes(query_id: int, embedding: list[float]) -> Iterator[tuple]:
            metadata = IndexMetadata.of(metadata_bc)
            query = _to_matrix(pa.array([embedding]), metadata.quantiser.dimensions)[0]
            for shard, cells in metadata.probes(query, budget):
                yield shard, query_id, query, cells

        def rerank(probe_table: pa.Table, entry_table: pa.Table) -> pa.Table:
            return _rerank(
                probe_table,
                entry_table,
                IndexMetadata.of(metadata_bc).quantiser.dimensions,
                k,
            )

        n_blocks = n_queries // self.settings.block_queries + 1
        schema = "shard long, query_id long, query array<double>, cells array<int>"
        # Queries are small but CPU-intensive to probe, so partition by core count rather than data size.
        n_cores = queries_df.sparkSession.sparkContext.defaultParallelism
        probes_df = flat_map(
            queries_df.repartition(max(n_cores, n_blocks), "vec_id"),
            generate_probes,
            schema,
        )
        probes_df = probes_df.withColumn(
            "block", pmod(F.hash("query_id"), lit(n_blocks))
        )
        entries_df = self.entries.withColumn(
            "block", explode(expr(f"sequence(0, {n_blocks - 1})"))
        )
        grouped_probes, grouped_entries = (
            df.groupBy("shard", "block") for df in (probes_df, entries_df)
        )
        candidates_df = grouped_probes.cogroup(grouped_entries).applyInArrow(
            rerank, _CANDIDATE_SCHEMA
        )
        return _merge_top_k(candidates_df, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _budget(self, sample: pa.Table, k: int, recall: float) -> int:
        """Return the number of entries to scan per query to reach the target `recall` on the sample."""
        metadata = IndexMetadata.of(self.directory)
        dimensions = metadata.quantiser.dimensions
        query_ids = sample["vec_id"].to_numpy()
        queries = _to_matrix(sample["embedding"], dimensions)

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = _to_matrix(batch["embedding"], dimensions)
                yield _top_k_batch(
                    query_ids, queries, batch, entries, queries @ entries.T, k
                )

        ground_truth = _merge_top_k(
            self.entries.mapInArrow(brute_force_search, _CANDIDATE_SCHEMA), k
        ).toArrow()
        truth_query_ids = ground_truth["query_id"].to_numpy()
        truth_cells = ground_truth["cell"].to_numpy()
        scan_depths = []
        for query_id, query in zip(query_ids, queries):
            target_cells, depth_by_cell = (
                truth_cells[truth_query_ids == query_id].tolist(),
                {},
            )
            cell_iter = metadata.walk(query)
            for cell in target_cells:
                while cell not in depth_by_cell:
                    depth_by_cell.update([next(cell_iter)])
            scan_depths += [depth_by_cell[cell] for cell in target_cells]
        return max(int(np.quantile(scan_depths or [0], recall, method="higher")), k) + 1


def filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    projected_df = vectors_df.select(col("vec_id").cast("long"), "embedding")
    return projected_df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _sample_rows(df: DataFrame, n_rows: int, max_rows: int, seed: int) -> pa.Table:
    """Sample up to `max_rows` of the `n_rows` rows, independent of row order and partitioning."""
    row_hash = xxhash64(lit(seed), "vec_id", "embedding")
    prefiltered_df = df.filter(
        pmod(row_hash, lit(max(n_rows // (2 * max_rows), 1))) == 0
    )
    sample = prefiltered_df.orderBy(row_hash).limit(max_rows).toArrow()
    return sample if sample.num_rows else df.orderBy(row_hash).limit(max_rows).toArrow()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded or truncated to `dimensions`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def _rerank(
    probe_table: pa.Table, entry_table: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top `k` entries in its probed cells, using one matrix product per cell."""
    entry_table = entry_table.sort_by("cell")
    entries = _to_matrix(entry_table["embedding"], dimensions)
    entry_cells = entry_table["cell"].to_numpy()
    empty = np.empty(0, np.int64)
    result_batches = [_to_record_batch(empty, empty, empty.astype(float), empty)]
    for start in range(
        0, probe_table.num_rows if len(entries) else 0, _QUERY_BATCH_SIZE
    ):
        batch = probe_table.slice(start, _QUERY_BATCH_SIZE).combine_chunks()
        queries = _to_matrix(batch["query"], dimensions)
        probed_cells = pc.list_flatten(batch["cells"]).to_numpy()
        order = np.argsort(probed_cells, kind="stable")
        cells, group_starts = np.unique(probed_cells[order], return_index=True)
        query_idx = np.repeat(
            np.arange(len(queries)), pc.list_value_length(batch["cells"]).to_numpy()
        )
        cell_bounds = (
            entry_cells.searchsorted(cells, side) for side in ("left", "right")
        )
        scores = np.full((len(queries), len(entries)), -np.inf)
        for rows, low, high in zip(
            np.split(query_idx[order], group_starts[1:]), *cell_bounds
        ):
            scores[rows, low:high] = queries[rows] @ entries[low:high].T
        result_batches.append(
            _top_k_batch(
                batch["query_id"].to_numpy(), queries, entry_table, entries, scores, k
            )
        )
    return pa.Table.from_batches(result_batches)


def _top_k_batch(
    query_ids: np.ndarray,
    queries: np.ndarray,
    entry_table: pa.Table | pa.RecordBatch,
    entries: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    ids = entry_table["vec_id"].to_numpy()
    cells = entry_table["cell"].to_numpy()
    scores[query_ids[:, None] == ids] = -np.inf
    n_duplicates = len(ids) - len(np.unique(ids))
    query_idx, entry_idx, top_scores = select_top_k(
        queries, entries, ids, scores, k + n_duplicates
    )
    return _to_record_batch(
        query_ids[query_idx], ids[entry_idx], top_scores, cells[entry_idx]
    )


def _to_record_batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(columns), names=["query_id", "vec_id", "score", "cell"])


def _merge_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    deduplicated_df = (
        candidates_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"), max_by("cell", "score").alias("cell"))
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return deduplicated_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
