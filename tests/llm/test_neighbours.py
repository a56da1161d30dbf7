"""Tests for the inverted multi-index, compared against brute-force search."""

import math

import numpy as np

from hourline.llm import queries
from hourline.llm.multi_index import ProductQuantiser
from hourline.llm.neighbours import IndexMetadata, IndexConfig, MultiIndex
from hourline.operators.frames import create_local_dataframe
from tests.llm.support import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def dot_product(left, right):
    total = 0.0
    for a, b in zip(left, right):
        total += a * b
    return total


def exact_search(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (
            (-dot_product(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def test_cells_are_traversed_in_ascending_distance_order():
    rng = np.random.default_rng(0)
    quantiser = ProductQuantiser.fit(rng.normal(size=(200, 6)), 7, seed=0)
    query = rng.normal(size=6)
    distances = -np.add.outer(quantiser.front @ query[:3], quantiser.back @ query[3:])
    assert list(quantiser.traverse(query)) == np.argsort(distances, axis=None).tolist()


def test_probing_stops_at_budget_and_covers_all_shards_of_a_cell():
    quantiser = ProductQuantiser(np.array([[9.0], [0.0]]), np.array([[0.0], [1.0]]))
    metadata = IndexMetadata(
        quantiser, np.array([4, 25, 0, 6]), np.array([0, 4, 29, 29]), 10
    )

    def get_probes(budget):
        return {
            shard: cells.tolist()
            for shard, cells in metadata.probes(np.ones(2), budget)
        }

    assert get_probes(25) == {0: [1], 1: [1], 2: [1]}
    assert get_probes(30) == {0: [0, 1], 1: [1], 2: [1, 3], 3: [3]}


def test_recall_holds_for_queries_not_used_in_calibration(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 15)) * rng.uniform(0.5, 2, size=(3000, 1))
    df = create_local_dataframe(spark, enumerate(points.tolist()), SCHEMA)
    config = IndexConfig(
        training_rows=500, recall_queries=40, shard_rows=700, block_queries=200
    )
    neighbours = (
        MultiIndex.build(df, config)
        .search(df.filter("vec_id % 10 = 0"), k=10)
        .collect()
    )
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    tenth_best = np.sort(scores, axis=1)[:, -10]
    assert len(neighbours) == 300 * 10
    assert all(
        row.score == dot_product(points[row.query_id], points[row.vec_id])
        for row in neighbours
    )
    assert (
        0.9
        < np.mean([row.score > tenth_best[row.query_id] - 1e-9 for row in neighbours])
        < 1
    )


def test_recall_on_sample_data(spark, sample):
    embeddings_df = spark.read.parquet(f"{sample}/embeddings.parquet")
    vectors = dict(embeddings_df.select("vec_id", "embedding").collect())
    exact = {(q, n, s) for q, _, n, s in exact_search(vectors, list(vectors)[::20], 20)}
    result_df = queries.nearest_neighbours(spark, sample)
    expected_types = {
        "query_id": "bigint",
        "rank": "int",
        "vec_id": "bigint",
        "score": "double",
    }
    assert result_df.dtypes == list(expected_types.items())
    assert len(exact & set(map(tuple, result_df.drop("rank").collect()))) >= 0.9 * len(
        exact
    )


def test_breaks_ties_by_smaller_id_and_ignores_invalid_vectors(spark):
    valid = {n: [0.1, 0.7, -0.3] for n in range(40, 0, -1)} | {
        50: [2.0],
        51: [-1.0, -1.0, 0.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan, 1.0],
        [1.0, math.inf],
    ]
    rows = [
        *valid.items(),
        *enumerate(invalid, 60),
        (None, [9.0, 9.0]),
        *[(2, valid[2])] * 5,
    ]
    df = with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    result_df = MultiIndex.build(df, IndexConfig(shard_rows=16)).search(
        df, k=4, recall=1.0
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        exact_search(valid, valid, 4)
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_local_dataframe(spark, [], SCHEMA)
    assert MultiIndex.build(empty_df).search(empty_df).isEmpty()
