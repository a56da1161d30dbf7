"""Score and train models on streaming readings."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hourline.config import DEFAULT_CONFIG, Config
from hourline.functions.clock import period_start
from hourline.functions.values import meets_threshold
from hourline.models.linear import LinearModel, fit_ridge
from hourline.operators.features import (
    add_features,
    feature_names,
    lag_name,
    look_back_hours,
    with_lags,
)
from hourline.operators.frames import create_local_dataframe
from hourline.operators.moments import (
    Moments,
    tree_merge_moments,
    merge_within_partitions,
    merge_moments,
    partial_moments,
    combine_moments,
)
from hourline.schema import (
    MODEL_INPUTS,
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
    SERIES_HOUR_SCHEMA,
    TARGET,
    double_columns_ddl,
)
from hourline.sources.keyed_table import (
    UNBOUNDED_PERIOD_HOURS,
    PERIOD_HOURS,
    KeyedTable,
)
from hourline.sources.model_store import load_model, save_model
from hourline.streaming.readings import ReadingsJob


class LiveScorer(ReadingsJob):
    """Forecast each hour that has a reading, using the latest measured values without imputation.

    A reading feeds the lag features of later hours, so it can add, update or delete their forecasts.
    """

    variables = MODEL_INPUTS

    def __init__(
        self,
        spark: SparkSession,
        model: LinearModel,
        out_dir: str | None = None,
        config: Config = DEFAULT_CONFIG,
        period_hours: int = PERIOD_HOURS,
    ) -> None:
        super().__init__(spark, out_dir, config, period_hours)
        self.model = model

    @cached_property
    def forecasts(self) -> KeyedTable:
        schema = (
            f"{SERIES_HOUR_SCHEMA}, model_id bigint, predicted double, alert boolean"
        )
        return self.table("forecasts", schema, SERIES_HOUR_KEYS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        config = self.config.features
        lookback = look_back_hours(config)
        scope = self.store(batch_df, batch_id).widened(ahead=lookback)
        features = scope.keep(
            add_features(self.readings.read(scope.widened(back=lookback)), config)
        )
        scored = self.model.predict(features, feature_names(config)).selectExpr(
            "*",
            f"{self.model.model_id}L AS model_id",
            f"{meets_threshold('predicted', self.config.threshold)} AS alert",
        )
        self.forecasts.revise(scored, scope, batch_id)

    def result(self) -> DataFrame:
        return self.forecasts.read()


class RidgeUpdater(ReadingsJob):
    """Maintain an exact ridge regression of PM2.5 on its lags, and save it after every batch.

    Moments are stored per series and period, then merged per period. A correction recomputes the
    affected moments rather than subtracting, so a retracted outlier leaves no rounding error.
    """

    @cached_property
    def series_moments(self) -> KeyedTable:
        return self.table(
            "series_moments", f"{SERIES_HOUR_SCHEMA}, moments binary", SERIES_HOUR_KEYS
        )

    @cached_property
    def period_moments(self) -> KeyedTable:
        schema = "ts timestamp_ntz, moments binary"
        return self.table(
            "period_moments", schema, ("ts",), period_hours=UNBOUNDED_PERIOD_HOURS
        )

    @property
    def model_dir(self) -> str:
        """The directory where each batch saves its model, using the batch id as the model id."""
        return f"{self.out_dir}/model"

    @property
    def _columns(self) -> tuple[str, ...]:
        return (*map(lag_name, self.config.features.lag_hours), TARGET)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lags = self.config.features.lag_hours
        columns = self._columns
        scope = (
            self.store(batch_df, batch_id)
            .widened(ahead=max(lags))
            .aligned(self.period_hours)
        )
        lagged = with_lags(self.measured(scope.widened(back=max(lags))), lags).dropna()
        examples = scope.keep(lagged).selectExpr(
            *SERIES_KEYS, f"{period_start('hour', self.period_hours)} AS ts", *columns
        )
        partials = partial_moments(examples, SERIES_HOUR_KEYS, columns)
        self.series_moments.revise(
            merge_moments(partials, SERIES_HOUR_KEYS, columns), scope, batch_id
        )

        affected_periods = scope.for_all_keys()
        partials = merge_within_partitions(
            self.series_moments.read(affected_periods), ["ts"], columns
        )
        self.period_moments.revise(
            tree_merge_moments(partials, ["ts"], columns), affected_periods, batch_id
        )
        if model := self.current_model():
            save_model(self.spark, model, self.model_dir, model_id=batch_id)

    def current_model(self) -> LinearModel | None:
        """Fit a model on all examples so far, or return None if there are fewer than two."""
        period_rows = sorted(self.period_moments.read().collect())
        moments = combine_moments(
            Moments.from_bytes(self._columns, row.moments) for row in period_rows
        )
        if moments is None or moments.n_rows < 2:
            return None
        return fit_ridge(moments, self.config.training.alpha)

    def result(self) -> DataFrame:
        model = self.current_model()
        rows = (
            (name, weight, *model.features.statistics(name), model.features.n_rows)
            for name, weight in (model.terms.items() if model else ())
        )
        values_ddl = double_columns_ddl(("weight", "feature_mean", "feature_std"))
        return create_local_dataframe(
            self.spark, rows, f"feature string, {values_ddl}, n_examples bigint"
        )


def stream_score_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the landed readings with `LiveScorer`, using the latest saved model."""
    return LiveScorer(
        spark, load_model(spark, model_dir or data_dir), out_dir
    ).backfill(data_dir)


def stream_update_ridge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill `RidgeUpdater` from the landed readings and return weights and scaler statistics."""
    return RidgeUpdater(spark, out_dir).backfill(data_dir)
