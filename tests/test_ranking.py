"""Check that ranks, splits and early stopping are exact regardless of partitioning."""

from random import Random

import pandas as pd
import pytest

from hourline.config import TrainingConfig
from hourline.operators import frames
from hourline.operators.frames import create_local_dataframe
from hourline.operators.model_logs import apply_early_stopping
from hourline.operators.ranking import Buckets, median, add_running_aggregates
from hourline.operators.timeline import Timeline, row_spans, split_positions
from hourline.schema import SERIES_HOUR_SCHEMA, TABLE_SCHEMAS
from hourline.sources.tables import read_table
from tests.support import assert_frames_equal, at, fetched, run_sql_definition


def chronological_split(df, train_ratio, val_ratio):
    timeline = Timeline.of(row_spans(df), split_positions(train_ratio, val_ratio))
    return df.selectExpr("*", f"{timeline.split()} AS split")


@pytest.fixture
def values(spark):
    rng = Random(3)
    rows = [
        (rng.choice("aaaabc"), rng.choice([7.0, 0.0, -1e300, rng.gauss(7, 1e-9)]))
        for _ in range(900)
    ]
    return create_local_dataframe(
        spark, [*rows, ("alone", 1.5)], "name string, value double"
    )


@pytest.fixture(params=["fitted", "arbitrary"])
def buckets(request, values):
    return (
        Buckets.of(values, "value")
        if request.param == "fitted"
        else Buckets((-5.0, 7.0))
    )


def test_running_totals_are_exact(values, buckets):
    counts_df = values.groupBy("name", "value").count()
    expected = fetched(counts_df).sort_values("value", ascending=False)
    by_name = expected.groupby("name")["count"]
    expected = expected.assign(
        count_so_far=by_name.cumsum(), count_total=by_name.transform("sum")
    )
    actual = add_running_aggregates(
        counts_df, ["name"], "value", {"count": "sum"}, buckets, descending=True
    )
    assert_frames_equal(actual, expected, tolerance=0)


def test_medians_are_exact(values, buckets):
    expected = fetched(values).groupby("name").value.median().reset_index(name="median")
    assert_frames_equal(
        median(values, ["name"], "value", buckets), expected, tolerance=1e-15
    )


def test_clustered_values_are_distributed_across_buckets(values):
    bucketed_df = Buckets.of(values, "value").assign(values, "value")
    assert fetched(bucketed_df).groupby("bucket").value.nunique().max() <= 20


def test_buckets_scale_with_shuffle_partitions_and_stay_balanced(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "100")
    df = session.range(400_000)
    sizes = fetched(
        Buckets.of(df, "id * id").assign(df, "id * id")
    ).bucket.value_counts()
    assert len(sizes) == pytest.approx(400, abs=5)
    assert sizes.max() < 2000


@pytest.mark.parametrize(
    ("n", "sizes"), [(1, [0, 0, 1]), (10, [7, 1, 2]), (2760, [1931, 415, 414])]
)
def test_split_sizes_truncate_floating_point_product(spark, n, sizes):
    keys = [("a", i % 7, at(i // 7)) for i in range(n)]
    df = create_local_dataframe(spark, keys, SERIES_HOUR_SCHEMA)
    counts = dict(chronological_split(df, 0.7, 0.15).groupBy("split").count().collect())
    assert [counts.get(name, 0) for name in ("train", "val", "test")] == sizes


@pytest.mark.parametrize("few_rows", [frames.BROADCAST_ROWS, 3])
def test_split_breaks_ties_by_city_and_site(spark, monkeypatch, few_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", few_rows)
    rng = Random(5)
    keys = {
        (
            rng.choice(["a", "B", "é", "😀", "～"]),
            2**62 * rng.choice([-1, 1]) + site,
            at(hour),
        )
        for hour in (0, 1, 2, 9)
        for site in rng.sample(range(150), 100)
    }
    expected = pd.DataFrame(keys, columns=["city", "site_id", "ts"])
    expected = expected.sort_values(["ts", "city", "site_id"])
    expected["split"] = ["train"] * 240 + ["val"] * 100 + ["test"] * 60
    df = create_local_dataframe(spark, keys, SERIES_HOUR_SCHEMA)
    assert_frames_equal(chronological_split(df, 0.6, 0.25), expected)


def test_early_stopping_ignores_improvements_below_tolerance(spark):
    val_losses = [5.0, 4.0, 3.9999995, 3.9999999, 3.0]
    losses = [(1, epoch, 0.0, loss) for epoch, loss in enumerate(val_losses)]
    losses_df = create_local_dataframe(spark, losses, TABLE_SCHEMAS["epoch_losses"])
    curve = (
        apply_early_stopping(losses_df, TrainingConfig(patience=2))
        .orderBy("epoch_no")
        .collect()
    )
    assert [row.is_best for row in curve] == [False, True, False, False]
    assert [row.is_stop for row in curve] == [False, False, False, True]


def test_early_stopping_is_independent_of_chunk_size(spark, awkward):
    curves_df = apply_early_stopping(
        read_table(spark, awkward, "epoch_losses"), TrainingConfig(), 25
    )
    assert_frames_equal(curves_df, run_sql_definition("learning_curves", awkward))
