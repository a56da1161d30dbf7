"""The design matrix: complete feature rows, city dummies and chronological splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from hourline.config import Config, FeatureConfig
from hourline.functions.clock import midnight_epoch_hour
from hourline.operators.blocks import DEFAULT_BLOCKS, Blocks
from hourline.operators.calendar import ON_CALENDAR, Calendar
from hourline.operators.encoding import dummy_categories
from hourline.operators.features import (
    MEASURED_FEATURES,
    add_features,
    completed_features,
    feature_names,
    is_complete,
    nearest_lag_name,
    warm_up_hours,
)
from hourline.operators.filling import interpolate
from hourline.operators.frames import LookupTable, aggregate
from hourline.operators.moments import Moments, collect_moments, total_moments
from hourline.operators.timeline import (
    SPLITS,
    PositionsFn,
    Timeline,
    row_spans,
    split_positions,
)
from hourline.operators.versions import measured_bitmask
from hourline.schema import MODEL_INPUTS, SERIES_KEYS, SERIES_HOUR_KEYS, TARGET
from hourline.workspace import run_concurrently, materialize

# Stored features are ordered by series and time, so one page holds six weeks of a series.
PAGE_ROWS = 6 * 7 * 24


def complete_feature_spans(
    readings_df: DataFrame, calendar: Calendar, config: FeatureConfig
) -> DataFrame:
    """Return the range of hours per series in which `completed_features` has no nulls.

    After gap filling, a variable is either always or never null within a series. The range is
    therefore every hour after the warm-up if each input was measured at least once, and empty
    otherwise. A bitmask with one bit per variable is enough to check this, which avoids building
    or storing the wide feature table just to count its rows.
    """
    series_df = aggregate(
        calendar.attach(measured_bitmask(readings_df, MODEL_INPUTS)),
        [
            *SERIES_KEYS,
            f"first_hour + {warm_up_hours(config)} AS warm_hour",
            "last_hour",
        ],
        f"bit_count(bit_or(IF({ON_CALENDAR}, measured, 0))) AS n_measured",
    )
    is_usable = f"n_measured = {len(MODEL_INPUTS)} AND warm_hour <= last_hour"
    return series_df.selectExpr(
        *SERIES_KEYS,
        f"IF({is_usable}, warm_hour, NULL) AS first_hour",
        f"IF({is_usable}, last_hour, NULL) AS last_hour",
    )


@dataclass(frozen=True)
class Design:
    """Unscaled feature rows without nulls, plus the metadata needed to encode and split them."""

    rows: DataFrame
    features: tuple[str, ...]
    cities: tuple[str, ...]
    timeline: Timeline
    blocks: Blocks

    @classmethod
    def of_readings(
        cls,
        readings_df: DataFrame,
        calendar: Calendar,
        config: Config,
        positions: PositionsFn | None = None,
        leads: Sequence[int] = (),
    ) -> Design:
        """Build from `hourly_readings`, split into train, val and test or at `positions`."""
        spans_df = complete_feature_spans(readings_df, calendar, config.features)
        features_df, timeline = run_concurrently(
            readings_df.sparkSession,
            lambda: completed_features(
                readings_df, calendar, config.features, leads=leads
            ),
            lambda: Timeline.of(spans_df, positions or _split_positions(config)),
        )
        return cls.of_features(features_df, timeline, config, calendar.blocks)

    @classmethod
    def stored(
        cls, readings_df: DataFrame, calendar: Calendar, config: Config
    ) -> Design:
        """Like `of_readings`, but materialise the features for jobs that make several passes.

        Spark cannot skip pages by a wall-clock timestamp, so each row also stores the epoch hour
        of its `midnight` for predicate pushdown.
        """
        features_df = completed_features(readings_df, calendar, config.features)
        with_midnight_df = features_df.selectExpr(
            "*", f"{midnight_epoch_hour('CAST(ts AS DATE)')} AS midnight"
        )
        stored_df = materialize(with_midnight_df, dictionary=False, page_rows=PAGE_ROWS)
        spans_df = _spans_from_stored_features(stored_df, calendar, config.features)
        timeline = Timeline.of(spans_df, _split_positions(config))
        return cls.of_features(stored_df, timeline, config, calendar.blocks)

    @classmethod
    def of_hourly(
        cls, hourly_df: DataFrame, config: Config, blocks: Blocks = DEFAULT_BLOCKS
    ) -> Design:
        """Build and materialise from one row per series and hour, without gap filling."""
        inputs_df = hourly_df.selectExpr(*SERIES_HOUR_KEYS, *MODEL_INPUTS)
        features_df = materialize(
            add_features(inputs_df, config.features, blocks), dictionary=False
        )
        spans_df = row_spans(features_df, is_complete(config.features))
        return cls.of_features(
            features_df, Timeline.of(spans_df, _split_positions(config)), config, blocks
        )

    @classmethod
    def of_features(
        cls, features_df: DataFrame, timeline: Timeline, config: Config, blocks: Blocks
    ) -> Design:
        """Build from precomputed features and the timeline of their complete rows."""
        design_config = config.design
        return cls(
            rows=features_df.filter(is_complete(config.features)),
            features=feature_names(config.features),
            cities=dummy_categories(
                timeline.cities, design_config.reference_city, design_config.max_dummies
            ),
            timeline=timeline,
            blocks=blocks,
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature and target column names."""
        return (*self.features, TARGET)

    def through(self, split: str) -> Design:
        """Filter a `stored` matrix to rows up to the end of train or val, skipping later pages."""
        cut_index = SPLITS.index(split)
        filtered_df = self.rows.filter(self.timeline.before(cut_index))
        if boundary := self.timeline.cuts[cut_index]:
            filtered_df = filtered_df.filter(f"midnight <= {boundary.hour}")
        return replace(self, rows=filtered_df)

    def after(self, split: str) -> Design:
        """Filter a `stored` matrix to rows after train or val, skipping earlier pages."""
        cut_index = SPLITS.index(split)
        filtered_df = self.rows.filter(f"NOT {self.timeline.before(cut_index)}")
        if boundary := self.timeline.cuts[cut_index]:
            filtered_df = filtered_df.filter(f"midnight > {boundary.hour - 24}")
        return replace(self, rows=filtered_df)

    def split_rows(self) -> DataFrame:
        """Return the rows with a `split` column added."""
        return self.rows.selectExpr("*", f"{self.timeline.split()} AS split")

    def train_rows(self) -> DataFrame:
        """Return the rows before the first split boundary."""
        return self.rows.filter(self.timeline.before(0))

    def train_moments(self) -> Moments | None:
        """Compute the moments of features, target and dummies on the train split; None if empty."""
        return total_moments(self.train_rows(), self.columns, self.cities)

    def split_moments(self) -> dict[str, Moments | None]:
        """Compute the moments for train, val and test, in that order; None for an empty split."""
        moments_by_split = collect_moments(
            self.split_rows(), ["split"], self.columns, self.cities
        )
        return {split: moments_by_split.get((split,)) for split in SPLITS}


def target_with_splits(
    readings_df: DataFrame, calendar: Calendar, config: Config
) -> DataFrame:
    """Return the keys, PM2.5 and `split` of the design matrix rows without computing features."""
    spans = LookupTable.of_growing(
        complete_feature_spans(readings_df, calendar, config.features)
    )
    timeline = Timeline.of(spans.rows, _split_positions(config))
    complete_series_df = spans.rows.dropna().toDF(*SERIES_KEYS, "from_hour", "to_hour")
    usable_readings_df = readings_df.join(
        spans.joinable(complete_series_df), list(SERIES_KEYS), "left_semi"
    )
    filled_df = interpolate(
        usable_readings_df, calendar, [TARGET], series=complete_series_df
    )
    return filled_df.selectExpr(
        *SERIES_HOUR_KEYS, TARGET, f"{timeline.split()} AS split"
    )


def _spans_from_stored_features(
    features_df: DataFrame, calendar: Calendar, config: FeatureConfig
) -> DataFrame:
    """Derive `complete_feature_spans` from each series' first rows of stored `completed_features`.

    Only those rows have a null nearest lag, so the scan skips all other pages. Any filled row
    shows whether each input was ever measured; `wind_u` is a proxy for the wind direction.
    """
    has_inputs = " AND ".join(
        f"{c} IS NOT NULL" for c in (TARGET, *MEASURED_FEATURES, "wind_u")
    )
    initial_spans_df = row_spans(
        features_df.filter(f"{nearest_lag_name(config)} IS NULL"), has_inputs
    )
    warm_up_df = initial_spans_df.selectExpr(
        *SERIES_KEYS, f"first_hour + {warm_up_hours(config)} AS warm_hour"
    )
    is_usable = "warm_hour <= last_hour"
    return aggregate(
        calendar.attach(warm_up_df),
        SERIES_KEYS,
        f"min(IF({is_usable}, warm_hour, NULL)) AS first_hour",
        f"max(IF({is_usable}, last_hour, NULL)) AS last_hour",
    )


def _split_positions(config: Config) -> PositionsFn:
    return split_positions(config.design.train_ratio, config.design.val_ratio)
