"""Tests for the forecast jobs on edge-case tables: holdout accuracy, save/load round trips and pandas reference counts."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pytest import approx

from hazeline.forecast import models
from hazeline.forecast.clusters import cluster_stations
from hazeline.forecast.day_ahead import forecast_day_ahead
from hazeline.forecast.examples import (
    FEATURES,
    build_labelled_examples,
    build_model_inputs,
    build_supervised_examples,
)
from hazeline.forecast.experiments import PREDICTION_FOLDERS
from hazeline.forecast.models import (
    Forecaster,
    fit,
    fit_one,
    random_forest,
    standard_models,
)
from hazeline.functions.timestamps import DAY, HOUR
from hazeline.operators.cleaning import clean_readings
from hazeline.operators.scoring import with_pollution_index
from hazeline.plans import forecasts
from hazeline.plans.inputs import load_indexed_readings, load_station_wind
from hazeline.plans.quality import CLEAN_READINGS_SQL
from hazeline.scratch import materialize
from hazeline.session import run_in_parallel
from tests.odd_tables import EXTREME_SPIKE, generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_timestamp,
    collect_by_station,
    make_reading,
    create_measurements_df,
    run_sql,
    require_sample_dir,
    make_hourly_readings,
    to_pandas,
    collect_sorted_tuples,
    write_tables,
)

KEY_COLUMNS = ["station_id", "ts"]


def rmse(labels, predictions) -> float:
    return math.sqrt(((labels - predictions) ** 2).mean())


def read_csv_dir(path) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, sorted(path.glob("*.csv"))))


@pytest.fixture(scope="module")
def readings(odd_dir) -> pd.DataFrame:
    return run_sql(CLEAN_READINGS_SQL, odd_dir).to_pandas().sort_values(KEY_COLUMNS)


@pytest.fixture(scope="module")
def examples(odd_dir, readings) -> pd.DataFrame:
    next_timestamps = readings[KEY_COLUMNS].assign(
        next_ts=readings.groupby("station_id").ts.shift(-1)
    )
    return (
        run_sql(forecasts.SUPERVISED_EXAMPLES_SQL, odd_dir)
        .to_pandas()
        .merge(next_timestamps)
        .sort_values(KEY_COLUMNS)
    )


@pytest.fixture(scope="module")
def stored_examples(spark, odd_dir):
    return build_labelled_examples(load_indexed_readings(spark, odd_dir))


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("forecasts")


@pytest.fixture(scope="module")
def results(spark, odd_dir, out) -> dict[str, pd.DataFrame]:
    """Run the jobs that train full-size models in parallel and return their results by job name."""
    jobs = {
        "report": partial(forecasts.forecast_train_eval, out_dir=f"{out}/report"),
        "RandomForest": partial(forecasts.forest_predictions, out_dir=f"{out}/single"),
        "GBT": partial(forecasts.boosted_predictions, out_dir=f"{out}/single"),
        "backtest": forecasts.forecast_backtest,
        "tuning": partial(forecasts.forecast_tuning, out_dir=f"{out}/tuning"),
        "importance": forecasts.forecast_feature_importance,
        "latest": partial(forecasts.forecast_latest, out_dir=f"{out}/latest"),
    }
    return dict(
        zip(
            jobs,
            map(
                to_pandas,
                run_in_parallel(
                    spark, [partial(job, spark, odd_dir) for job in jobs.values()]
                ),
            ),
        )
    )


def test_examples_require_previous_and_next_readings_and_respect_max_gap(spark):
    rows = [
        make_reading("A", make_timestamp(hour), hour) for hour in (0, 1, 2, 4)
    ] + make_hourly_readings("B", [1, 2])
    scored_df = with_pollution_index(
        clean_readings(create_measurements_df(spark, rows))
    )
    assert collect_sorted_tuples(
        build_supervised_examples(scored_df), "pm25_lag1", "pm25", "pm25_next"
    ) == [(0, 1, 2), (1, 2, 4)]
    assert collect_sorted_tuples(
        build_supervised_examples(scored_df, max_gap=HOUR), "pm25"
    ) == [(1,)]


def test_random_split_is_uniform_and_independent_of_row_order(
    spark, splitting, odd_dir, examples, tmp_path
):
    split = to_pandas(forecasts.random_split(spark, odd_dir)).sort_values(KEY_COLUMNS)
    assert split[KEY_COLUMNS].values.tolist() == examples[KEY_COLUMNS].values.tolist()
    for _, group in [
        (None, split),
        *split.groupby("station_id"),
        *split.groupby(split.ts.dt.date),
    ]:
        assert abs((group.split == "test").sum() - len(group) / 5) <= 3 * math.sqrt(
            len(group)
        )
    reordered_dir = write_tables(
        tmp_path, measurements=generate_edge_case_tables()["measurements"][::-1]
    )
    assert_same_rows(
        forecasts.random_split(splitting, reordered_dir),
        forecasts.random_split(spark, odd_dir),
    )


@pytest.mark.parametrize("model", ["RandomForest", "GBT"])
def test_holdout_predictions_beat_mean_baseline(results, examples, model):
    predictions = results[model].sort_values(KEY_COLUMNS)
    train = predictions[~predictions.is_test]
    test = predictions[predictions.is_test]
    assert list(predictions.label) == list(examples.pm25_next)
    assert train.prediction.isna().all() and np.isfinite(test.prediction).all()
    assert (
        rmse(test.label, test.prediction) ** 2
        < 0.8 * rmse(test.label, train.label.mean()) ** 2
    )


@pytest.mark.parametrize("model", ["RandomForest", "GBT"])
def test_holdout_predictions_are_written_as_csv(results, out, model):
    saved_predictions = read_csv_dir(out / "single" / PREDICTION_FOLDERS[model])
    assert sorted(saved_predictions.prediction) == approx(
        sorted(results[model].prediction.dropna())
    )


def test_random_forest_predictions_stay_within_training_label_range(results):
    predictions = results["RandomForest"]
    train_labels = predictions.label[~predictions.is_test]
    assert (
        predictions.prediction[predictions.is_test]
        .between(train_labels.min(), train_labels.max())
        .all()
    )


def test_standard_models_have_expected_tree_count_and_depth(stored_examples):
    ensembles = [
        model.stages.stages[-1].trees
        for model in fit(stored_examples, list(standard_models().values()))
    ]
    assert [(len(trees), max(tree.depth for tree in trees)) for trees in ensembles] == [
        (15, 6),
        (40, 5),
    ]


@pytest.mark.parametrize("model", ["RandomForest", "GBT"])
def test_reported_metrics_match_saved_predictions(results, examples, out, model):
    predictions = read_csv_dir(out / "report" / PREDICTION_FOLDERS[model])
    assert list(predictions.columns) == [
        "label",
        "prediction",
        "station_id",
        "hour",
        "pm25_lag1",
        "passenger_traffic",
    ]
    expected_rmse = rmse(predictions.label, predictions.prediction)
    metrics = [
        expected_rmse,
        (predictions.label - predictions.prediction).abs().mean(),
        1 - expected_rmse**2 / predictions.label.var(ddof=0),
    ]
    assert list(results["report"].set_index("model").loc[model]) == approx(
        [len(examples), len(predictions), *metrics]
    )
    assert list(
        read_csv_dir(out / "report" / "metrics").set_index("model").loc[model]
    ) == approx(metrics)


def test_backtest_trains_only_on_labels_known_at_cutoff(results, examples):
    folds = results["backtest"]
    assert sorted(zip(folds.fold, folds.model)) == [
        (fold, model) for fold in (1, 2, 3) for model in ("GBT", "RandomForest")
    ]
    for row in folds.itertuples():
        cutoff = examples.ts.max() - row.fold * DAY
        train = examples[examples.next_ts <= cutoff]
        test = examples[examples.ts.between(cutoff, cutoff + DAY, "right")]
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.mean_rmse == approx(rmse(test.pm25_next, train.pm25_next.mean()))
        assert row.mae <= row.rmse
    for _, model_folds in folds.groupby("model"):
        assert (model_folds.test_rows * model_folds.rmse**2).sum() < (
            model_folds.test_rows * model_folds.mean_rmse**2
        ).sum()


def test_tuning_saves_best_random_forest(
    spark, results, examples, stored_examples, out
):
    cutoff = sorted(examples.ts)[math.ceil(0.8 * len(examples)) - 1]
    grid = results["tuning"]
    [best] = grid[grid.is_best].itertuples()
    assert len(grid) == 6 and best.rmse == grid.rmse.min() < best.mean_rmse
    assert (best.train_rows, best.validation_rows) == (
        (examples.ts <= cutoff).sum(),
        (examples.ts > cutoff).sum(),
    )
    predictions = to_pandas(
        Forecaster.load(spark, f"{out}/tuning/model").predict(stored_examples)
    )
    validation = predictions[predictions.ts > cutoff]
    assert rmse(validation.label, validation.prediction) == approx(best.rmse)


def test_feature_importances_sum_to_one_and_are_zero_for_constant_feature(results):
    for model in ("RandomForest", "GBT"):
        importances = (
            results["importance"].set_index(["model", "feature"]).importance[model]
        )
        assert list(importances.index) == [*FEATURES, "station_id"]
        assert (
            importances.sum() == approx(1)
            and importances.min() == importances["month"] == 0
        )
        assert (
            importances["pm25_lag1"] + importances["pi_lag1"]
            > importances["is_holiday"] + importances["month"]
        )


def test_lag_feature_is_most_important_without_extreme_outlier(spark, tmp_path):
    rows = [
        row
        for row in generate_edge_case_tables()["measurements"]
        if row["pm25"] != EXTREME_SPIKE
    ]
    importances = to_pandas(
        forecasts.forecast_feature_importance(
            spark, write_tables(tmp_path, measurements=rows)
        )
    )
    for model in ("RandomForest", "GBT"):
        assert importances.set_index(["model", "feature"]).importance[
            model
        ].idxmax() in ("pm25_lag1", "pi_lag1")


def test_forecasts_every_station_with_at_least_two_readings(
    spark, odd_dir, results, readings, out
):
    lagged = readings.assign(pm25_lag1=readings.groupby("station_id").pm25.shift())
    latest_readings = lagged.groupby("station_id").tail(1).dropna(subset="pm25_lag1")
    actual = results["latest"].sort_values(KEY_COLUMNS)
    columns = [*KEY_COLUMNS, "pm25", "pm25_lag1"]
    assert actual[columns].values.tolist() == latest_readings[columns].values.tolist()
    assert actual.prediction.corr(actual.pm25_lag1) > 0
    inputs_df = build_model_inputs(load_indexed_readings(spark, odd_dir)).where(
        "next_ts IS NULL"
    )
    reloaded_predictions = collect_by_station(
        Forecaster.load(spark, f"{out}/latest/model").predict(inputs_df), "prediction"
    )
    assert reloaded_predictions == dict(zip(actual.station_id, actual.prediction))


@pytest.mark.parametrize("one_hot", [False, True])
def test_save_and_load_preserves_predictions_including_unseen_stations(
    spark, stored_examples, tmp_path, one_hot
):
    [model] = fit(
        stored_examples.where("station_id <> 'A'"), [random_forest(3, 3)], one_hot
    )
    model.save(str(tmp_path))
    predictions_df = model.predict(stored_examples)
    assert np.isfinite(to_pandas(predictions_df).prediction).all()
    assert_same_rows(
        Forecaster.load(spark, str(tmp_path)).predict(stored_examples), predictions_df
    )


def test_model_is_independent_of_file_layout(stored_examples):
    repartitioned_df = materialize(stored_examples.repartition(5), "scattered")
    original_model, repartitioned_model = (
        fit_one(train_df, random_forest(3, 3))
        for train_df in (stored_examples, repartitioned_df)
    )
    assert_same_rows(
        original_model.predict(stored_examples),
        repartitioned_model.predict(stored_examples),
    )


def test_model_is_independent_of_default_parallelism(stored_examples, monkeypatch):
    monkeypatch.setattr(models, "_MIN_PARTITION_EXAMPLES", 100)
    predictions = []
    for cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        predictions.append(
            fit_one(stored_examples, random_forest(3, 3)).predict(stored_examples)
        )
    assert_same_rows(*predictions)


def test_one_hot_encoding_supports_thousands_of_stations(spark):
    columns = [
        "string(id) AS station_id",
        "timestamp_seconds(id) AS ts",
        "double(id % 2) AS label",
    ]
    train_df = materialize(
        spark.range(2500).selectExpr(
            *columns, *(f"id % 2 AS {name}" for name in FEATURES)
        ),
        "wide",
    )
    [model] = fit(train_df, [random_forest(1, 1)], one_hot=True)
    assert model.stages.stages[-1].numFeatures == len(FEATURES) + 2500


def test_sample_clusters_converge_with_inertia_comparable_to_quartile_baseline(spark):
    sample_readings = run_sql(
        CLEAN_READINGS_SQL, require_sample_dir("sf0.01")
    ).to_pandas()
    profiles = (
        sample_readings.groupby(["station_id", sample_readings.ts.dt.hour])
        .pm25.mean()
        .unstack()
        .dropna()
    )
    clusters = to_pandas(
        forecasts.station_profile_clusters(spark, require_sample_dir("sf0.01"))
    ).set_index("station_id")
    centroids = profiles.groupby(clusters.cluster_id).mean()
    min_distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert (
        len(centroids) == 4
        and np.isclose(min_distances, clusters.distance[profiles.index]).mean() >= 0.95
    )
    quartile_means = profiles.groupby(
        pd.qcut(profiles.mean(axis=1), 4, labels=False)
    ).transform("mean")
    assert (clusters.distance**2).sum() <= 1.5 * (
        (profiles - quartile_means) ** 2
    ).values.sum()


def test_clustering_recovers_synthetic_groups(spark, tmp_path):
    profiles = {
        f"S{level}{offset}": [20 * level + offset] * 24
        for level in range(4)
        for offset in range(3)
    }
    rows = [
        row
        for station, profile in profiles.items()
        for row in make_hourly_readings(station, profile)
    ]
    rows += make_hourly_readings("PARTIAL", [5] * 23 + [math.nan]) + rows[:30]
    actual = collect_sorted_tuples(
        forecasts.station_profile_clusters(
            spark, write_tables(tmp_path, measurements=rows)
        )
    )
    expected = [
        (station, profile[0], profile[0] // 20, abs(profile[0] % 20 - 1) * 24**0.5)
        for station, profile in profiles.items()
    ]
    assert actual == [approx(row) for row in expected]


def test_fewer_distinct_profiles_give_fewer_clusters(spark):
    rows = (
        make_hourly_readings("A", [1] * 24)
        + make_hourly_readings("B", [9] * 24)
        + make_hourly_readings("C", [1] * 24)
    )
    assert collect_by_station(
        cluster_stations(clean_readings(create_measurements_df(spark, rows))),
        "cluster_id",
    ) == {"A": 0, "B": 1, "C": 0}


def test_day_ahead_forecast_aligns_with_hourly_means_and_beats_mean_baseline(
    spark, tmp_path
):
    sample_readings = run_sql(
        CLEAN_READINGS_SQL, require_sample_dir("sf0.01")
    ).to_pandas()
    hourly_means = (
        sample_readings.groupby([sample_readings.ts.dt.floor("h"), "station_id"])
        .pm25.mean()
        .unstack()
    )
    hourly_grid = hourly_means.reindex(
        pd.date_range(
            hourly_means.index.min(), hourly_means.index.max() + DAY, freq="h"
        )
    )
    result = to_pandas(
        forecasts.day_ahead_forecast(spark, require_sample_dir("sf0.01"), str(tmp_path))
    )
    for run, origin in (
        ("live", hourly_means.index.max()),
        ("test", hourly_means.index.max() - DAY),
    ):
        run_rows = result[result.run == run]
        stations = (
            hourly_means[origin - 23 * HOUR : origin].dropna(axis=1, how="all").columns
        )
        assert (
            run_rows.target_hour == origin + run_rows.horizon * HOUR
        ).all() and np.isfinite(run_rows.prediction).all()
        for column, expected in (
            ("actual", hourly_grid),
            ("baseline", hourly_grid.ffill().shift(24)),
        ):
            pivoted = run_rows.pivot(
                index="target_hour", columns="station_id", values=column
            )
            np.testing.assert_allclose(
                pivoted, expected.loc[origin + HOUR : origin + DAY, stations]
            )
    assert rmse(run_rows.actual, run_rows.prediction) < rmse(
        run_rows.actual, hourly_means[:origin].stack().mean()
    )
    assert (
        spark.read.parquet(f"{tmp_path}/day_ahead").count()
        == (result.run == "live").sum()
    )


def test_day_ahead_test_run_does_not_leak_future_data(spark, empty_dir):
    def collect_test_forecast(pm25_values: list[float]) -> list[tuple]:
        forecast_df = forecast_day_ahead(
            clean_readings(
                create_measurements_df(spark, make_hourly_readings("A", pm25_values))
            ),
            load_station_wind(spark, empty_dir),
        )
        return collect_sorted_tuples(
            forecast_df.where("run = 'test'"), "horizon", "baseline", "prediction"
        )

    history = [10 + hour % 24 + hour % 5 for hour in range(96)]
    assert collect_test_forecast(history + [1] * 24) == [
        approx(row) for row in collect_test_forecast(history + [900] * 24)
    ]
    assert collect_test_forecast(history[:48]) == [
        (hour + 1, history[hour], history[hour]) for hour in range(24)
    ]
