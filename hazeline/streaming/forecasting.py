"""Streaming forecasts, using either a fixed model or one that is retrained when drift is detected."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.forecast.examples import (
    FEATURES,
    in_random_test_set,
    is_valid_example,
    materialize_inputs,
    with_lags,
)
from hazeline.forecast.experiments import errors_on
from hazeline.forecast.metrics import error_aggregates
from hazeline.forecast.models import Forecaster, fit_one, with_predictions
from hazeline.functions.timestamps import (
    DAY,
    HOUR,
    to_micros,
    period_start_from_number,
    period_number,
)
from hazeline.operators.cleaning import with_calendar_features
from hazeline.operators.lanes import plan_station_buckets
from hazeline.operators.scoring import score_against_profiles
from hazeline.session import create_small_dataframe
from hazeline.sources import folders
from hazeline.sources.schemas import CALENDAR_COLUMNS
from hazeline.streaming.feed import Feed
from hazeline.streaming.monitor import on_final_feed_windows
from hazeline.streaming.running import StreamJob
from hazeline.streaming.sinks import AppendSink, VersionedTable

# Aliases for the values already computed for a reading carried over from an earlier batch.
_KNOWN_VALUE_COLUMNS = {
    "pollution_index": "known_index",
    "pm25_lag1": "known_pm25",
    "pi_lag1": "known_pi",
}

_FEATURES_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)
_LAST_READING_SCHEMA = f"station_id string, ts timestamp, pm25 double, pollution_index double, {_FEATURES_SCHEMA}"
_EXAMPLE_SCHEMA = f"station_id string, ts timestamp, {_FEATURES_SCHEMA}, label double, next_ts timestamp"
_FORECAST_SCHEMA = "station_id string, ts timestamp, pm25 double, pm25_lag1 double, pi_lag1 double, prediction double"
_DRIFT_CHECK_SCHEMA = (
    "window_start timestamp, model_version int, forecasts_checked bigint, rmse double, no_change_rmse double, "
    "drifted boolean, next_version int"
)


def load_or_train_model(
    spark: SparkSession,
    path: str,
    profiles: Callable[[], DataFrame],
    model: Callable[[], Forecaster | None],
) -> tuple[DataFrame, str | None]:
    """Return the station profiles and the model directory, which is ``None`` if no model could be trained.

    Both are built on the first run and written atomically to ``path``. Later runs only load them, so all stored
    forecasts come from the same model even if the historical data has changed.
    """
    if not folders.exists(spark, path):
        with folders.staging(spark, path.rpartition("/")[0]) as staging_dir:
            profiles().write.parquet(f"{staging_dir}/profiles")
            if (trained_model := model()) is not None:
                trained_model.save(staging_dir)
            folders.move(spark, staging_dir, path)
    return spark.read.parquet(f"{path}/profiles"), (
        path if Forecaster.is_saved(spark, path) else None
    )


class StreamingFeatureBuilder:
    """Builds features from finalized windows, keeping each station's latest reading as state between batches."""

    def __init__(self, job: StreamJob, profiles: DataFrame) -> None:
        self._profiles = profiles
        self._carried = VersionedTable(
            job.spark, job.progress_dir("last_readings"), _LAST_READING_SCHEMA
        )

    def advance(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Update the state and return materialized features and labels for new (``is_new``) and carried-over rows."""
        state_df = (
            self._carried.read(before=batch_id)
            .drop(*CALENDAR_COLUMNS)
            .withColumnsRenamed(_KNOWN_VALUE_COLUMNS)
        )
        new_df = readings.withColumn("is_new", F.lit(True))
        combined_df = new_df.unionByName(
            state_df.withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )
        scored_df = (
            score_against_profiles(
                combined_df, self._profiles, layout=plan_station_buckets(combined_df)
            )
            .withColumn(
                "pollution_index", F.expr("if(is_new, pollution_index, known_index)")
            )
            .fillna({"pollution_index": 0.0})
        )
        lags = {
            "pm25_lag1": F.coalesce("pm25_lag1", "known_pm25"),
            "pi_lag1": F.coalesce("pi_lag1", "known_pi"),
        }
        lagged_df = with_calendar_features(with_lags(scored_df)).withColumns(lags)
        columns = [
            *self._carried.schema.names,
            "is_new",
            "pm25_next AS label",
            "next_ts",
        ]
        feature_casts = {name: F.col(name).cast("double") for name in FEATURES}
        features_df = materialize_inputs(
            lagged_df.selectExpr(*columns), "live-inputs"
        ).withColumns(feature_casts)
        self._carried.write(batch_id, features_df.filter("next_ts IS NULL"))
        return features_df.filter("pm25_lag1 IS NOT NULL")


def start_forecasts(
    job: StreamJob, feed: Feed, profiles: DataFrame, model_dir: str | None
) -> AppendSink:
    """Append a forecast to ``forecasts`` for each reading in a finalized hour that has a previous reading.

    Args:
        job: The job to add the queries to.
        feed: The input feed.
        profiles: Precomputed station profiles, used to scale the previous reading's pollution index.
        model_dir: The path of a saved :class:`Forecaster`. If ``None``, the inputs are written with null predictions.
    """
    model = None if model_dir is None else Forecaster.load(job.spark, model_dir)
    feature_builder = StreamingFeatureBuilder(job, profiles)
    sink = AppendSink(job.spark, f"{job.out_dir}/forecasts", _FORECAST_SCHEMA)

    def write_batch(readings: DataFrame, batch_id: int) -> None:
        sink.write(
            batch_id,
            with_predictions(
                feature_builder.advance(readings, batch_id).filter("is_new"), model
            ),
        )

    on_final_feed_windows(job, feed, write_batch)
    return sink


@dataclass(frozen=True)
class DriftPolicy:
    """Drift detection thresholds and the lookback period for retraining.

    The model's error is compared with a persistence baseline that repeats the latest PM2.5 value among its features.
    A pollution plume increases both errors, so it is not mistaken for model drift.

    Attributes:
        tolerance: The model has drifted if its hourly RMSE exceeds the baseline RMSE by this factor.
        min_examples: The minimum number of evaluated forecasts an hour needs before drift can be reported.
        memory: The lookback period of streaming examples used to train a new model.
    """

    tolerance: float = 1.1
    min_examples: int = 30
    memory: timedelta = DAY

    def shows_drift(
        self, num_examples: int, rmse: float | None, baseline_rmse: float | None
    ) -> bool:
        """Return whether an hour's metrics indicate drift. A missing model (``rmse`` is ``None``) counts as drift."""
        return num_examples >= max(self.min_examples, 1) and (
            rmse is None or rmse > self.tolerance * baseline_rmse
        )


class RetrainingForecaster:
    """Starts streaming forecasts, evaluating the model after each finalized hour and retraining it on drift.

    A forecast is evaluated once the station's next reading is finalized. On drift, a challenger is trained on recent
    examples, holding out a random 20% of that hour's examples. If it outperforms the current model on the holdout set,
    it is promoted from the next hour, without stopping the queries. Hours are processed sequentially regardless of
    batching, and the active version is recovered from ``checks``, so decisions are deterministic across restarts.

    Attributes:
        forecasts: All forecasts, each with its ``model_version``. Version 0 is the model in ``model_dir``.
        checks: One row per hour with the error metrics, the drift flag and the next model version to serve.
    """

    def __init__(
        self,
        job: StreamJob,
        feed: Feed,
        profiles: DataFrame,
        model_dir: str | None,
        estimator: Estimator,
        policy: DriftPolicy = DriftPolicy(),
    ) -> None:
        self._job = job
        self._first_model_dir = model_dir
        self._estimator = estimator
        self._policy = policy
        self._loaded: dict[int, Forecaster | None] = {}
        self._version: int | None = None
        self._inputs = StreamingFeatureBuilder(job, profiles)
        self._examples = AppendSink(
            job.spark, f"{job.out_dir}/examples", _EXAMPLE_SCHEMA
        )
        self.forecasts = AppendSink(
            job.spark,
            f"{job.out_dir}/forecasts",
            f"{_FORECAST_SCHEMA}, model_version int",
        )
        self.checks = AppendSink(
            job.spark, f"{job.out_dir}/checks", _DRIFT_CHECK_SCHEMA
        )
        on_final_feed_windows(job, feed, self._handle)

    def _handle(self, readings: DataFrame, batch_id: int) -> None:
        features_df = self._inputs.advance(readings, batch_id)
        hours = sorted(
            row[0]
            for row in readings.select(period_number("ts", HOUR)).distinct().collect()
        )
        if (version := self._version) is None:
            earlier_checks = self.checks.read().filter(
                period_number("window_start", HOUR) < hours[0]
            )
            version = earlier_checks.agg(F.max("next_version")).first()[0] or 0
        forecasts, checks = [], []
        for hour in hours:
            # Key examples by the hour of their label, which is finalized in exactly one batch.
            self._examples.write(
                hour,
                features_df.filter(
                    is_valid_example() & (period_number("next_ts", HOUR) == hour)
                ),
            )
            new_df = features_df.filter(
                F.col("is_new") & (period_number("ts", HOUR) == hour)
            )
            forecasts.append(
                with_predictions(new_df, self._model(version)).withColumn(
                    "model_version", F.lit(version)
                )
            )
            checks.append(self._check(hour, version))
            version = checks[-1][-1]
        self.forecasts.write(batch_id, reduce(DataFrame.union, forecasts))
        checks_df = create_small_dataframe(
            self._job.spark,
            checks,
            _DRIFT_CHECK_SCHEMA.replace("window_start timestamp", "hour_no bigint"),
        )
        self.checks.write(
            batch_id,
            checks_df.withColumn(
                "window_start", period_start_from_number("hour_no", HOUR)
            ).coalesce(1),
        )
        self._version = version

    def _check(self, hour: int, version: int) -> tuple:
        """Evaluate the forecasts whose labels fall in ``hour``, and retrain if drift is detected."""
        end_micros = (hour + 1) * to_micros(HOUR)
        labelled_df = self._labelled_between(end_micros - to_micros(HOUR), end_micros)
        num_examples, rmse, baseline_rmse = (
            with_predictions(labelled_df, self._model(version))
            .agg(
                F.count("*"),
                error_aggregates()["rmse"],
                error_aggregates(prediction="pm25_lag1")["rmse"],
            )
            .first()
        )
        drifted = self._policy.shows_drift(num_examples, rmse, baseline_rmse)
        promoted = drifted and self._challenge(version, end_micros)
        return (
            hour,
            version,
            num_examples,
            rmse,
            baseline_rmse,
            drifted,
            version + promoted,
        )

    def _challenge(self, version: int, end_micros: int) -> bool:
        """Train a challenger on recent examples and save it as the next version if it outperforms the current model."""
        recent_df = self._labelled_between(
            end_micros - to_micros(self._policy.memory), end_micros
        )
        is_holdout = in_random_test_set() & (
            F.unix_micros("next_ts") >= end_micros - to_micros(HOUR)
        )
        holdout_df = recent_df.filter(is_holdout)
        champion = self._model(version)
        challenger = (
            None
            if holdout_df.isEmpty()
            else fit_one(recent_df.filter(~is_holdout), self._estimator)
        )
        if challenger is None:
            return False
        if (
            champion is not None
            and errors_on(holdout_df, challenger).rmse
            >= errors_on(holdout_df, champion).rmse
        ):
            return False
        challenger.save(self._model_dir(version + 1))
        return True

    def _labelled_between(self, start_micros: int, end_micros: int) -> DataFrame:
        in_period = f"next_ts >= timestamp_micros({start_micros}) AND next_ts < timestamp_micros({end_micros})"
        return self._examples.read(
            range(start_micros // to_micros(HOUR), end_micros // to_micros(HOUR))
        ).filter(in_period)

    def _model(self, version: int) -> Forecaster | None:
        if version not in self._loaded:
            path = self._model_dir(version)
            self._loaded = {
                version: (
                    None if path is None else Forecaster.load(self._job.spark, path)
                )
            }
        return self._loaded[version]

    def _model_dir(self, version: int) -> str | None:
        return (
            f"{self._job.out_dir}/models/{version}"
            if version
            else self._first_model_dir
        )
