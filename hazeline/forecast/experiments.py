"""Train, evaluate and compare the forecast models. All functions expect materialized examples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial
from itertools import chain, product

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from hazeline.forecast.examples import (
    in_temporal_train_set,
    in_random_test_set,
    is_valid_example,
)
from hazeline.forecast.metrics import error_aggregates
from hazeline.forecast.models import (
    Forecaster,
    fit,
    fit_one,
    max_concurrent_fits,
    random_forest,
    standard_models,
    with_predictions,
)
from hazeline.functions.frames import alias_columns
from hazeline.functions.timestamps import DAY, to_micros
from hazeline.scratch import materialize
from hazeline.session import run_in_parallel, create_small_dataframe
from hazeline.sources.csv_files import write_csv
from hazeline.sources.schemas import READING_KEY
from hazeline.sources.stored import write_parquet

# Output folder for each model's test predictions, and the features written alongside them.
PREDICTION_FOLDERS = {"RandomForest": "rf_predictions", "GBT": "gbt_predictions"}
_OUTPUT_FEATURE_EXPRS = [
    f"double({name}) AS {name}" for name in ("hour", "pm25_lag1", "passenger_traffic")
]

_TEST_REPORT_SCHEMA = (
    "model string, examples long, test_rows long, rmse double, mae double, r2 double"
)
_BACKTEST_REPORT_SCHEMA = "fold int, model string, train_rows long, test_rows long, mean_rmse double, rmse double, mae double"
_TUNING_REPORT_SCHEMA = (
    "max_depth int, num_trees int, train_rows long, validation_rows long, "
    "mean_rmse double, rmse double, is_best boolean"
)


def train_and_test(
    examples: DataFrame,
    out_dir: str,
    models: Mapping[str, Estimator] | None = None,
    one_hot: bool = False,
) -> DataFrame:
    """Fit the models on a random 80/20 train/test split and write their test predictions and ``metrics``."""
    spark = examples.sparkSession
    models = models or standard_models()
    is_test = in_random_test_set()
    fitted = dict(
        zip(models, fit(examples.filter(~is_test), list(models.values()), one_hot))
    )
    num_examples = examples.count()

    def evaluate_model(name: str) -> tuple:
        folder = PREDICTION_FOLDERS.get(name, f"{name}_predictions")
        predictions = with_predictions(examples.filter(is_test), fitted.get(name))
        observation = Observation()
        metrics = {"test_rows": F.count("*"), **error_aggregates()}
        _write_predictions(
            predictions.observe(observation, *alias_columns(metrics)),
            f"{out_dir}/{folder}",
        )
        return (name, num_examples, *(observation.get[metric] for metric in metrics))

    results = run_in_parallel(spark, [partial(evaluate_model, name) for name in models])
    report = create_small_dataframe(spark, results, _TEST_REPORT_SCHEMA)
    write_csv(
        report.select("model", "rmse", "mae", "r2"), f"{out_dir}/metrics", files=1
    )
    return report


def predict_held_out(examples: DataFrame, estimator: Estimator, path: str) -> DataFrame:
    """Return all examples, with a ``prediction`` for the random 20% holdout set. Write the holdout rows to ``path``."""
    split = examples.withColumn("is_test", in_random_test_set())
    train = split.filter("NOT is_test")
    columns = [*READING_KEY, "label", *_OUTPUT_FEATURE_EXPRS, "is_test", "prediction"]
    predictions = with_predictions(split.filter("is_test"), fit_one(train, estimator))
    holdout = materialize(predictions.selectExpr(*columns), "predictions")
    _write_predictions(holdout, path)
    return with_predictions(train, None).selectExpr(*columns).union(holdout)


def backtest(
    examples: DataFrame,
    num_folds: int = 3,
    horizon: timedelta = DAY,
    models: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Evaluate the models on each of the last ``num_folds`` periods, training only on labels known before the period.

    ``mean_rmse`` is the RMSE of always predicting the mean training label. Folds run concurrently as memory allows.
    """
    spark = examples.sparkSession
    models = models or standard_models()
    num_rows, end_micros = examples.agg(
        F.count("*"), F.max(F.unix_micros("ts"))
    ).first()

    def run_fold(fold: int) -> list[tuple]:
        cutoff = end_micros - fold * to_micros(horizon)
        test = examples.filter(
            f"ts > timestamp_micros({cutoff}) AND ts <= timestamp_micros({cutoff + to_micros(horizon)})"
        )
        if test.isEmpty():
            return []
        train = examples.filter(f"next_ts <= timestamp_micros({cutoff})")
        fitted = fit(train, [model.copy() for model in models.values()])
        return [
            (fold, name, model.train_rows, *errors_on(test, model))
            for name, model in zip(models, fitted)
        ]

    fold_tasks = [
        partial(run_fold, fold)
        for fold in range(1, num_folds + 1)
        if end_micros is not None
    ]
    results = run_in_parallel(spark, fold_tasks, max_concurrent_fits(spark, num_rows))
    return create_small_dataframe(
        spark, list(chain.from_iterable(results)), _BACKTEST_REPORT_SCHEMA
    )


def tune_forest(
    examples: DataFrame,
    model_dir: str,
    depths: Sequence[int] = (4, 6, 8),
    sizes: Sequence[int] = (15, 30),
) -> DataFrame:
    """Grid-search forests, validating on the latest 20% of examples. Save the best; ties go to the smaller forest."""
    spark = examples.sparkSession
    is_train = in_temporal_train_set(examples)
    validation = examples.filter(~is_train)
    grid = sorted(product(depths, sizes))
    fitted = (
        []
        if validation.isEmpty()
        else fit(examples.filter(is_train), [random_forest(*params) for params in grid])
    )
    errors = run_in_parallel(
        spark, [partial(errors_on, validation, model) for model in fitted]
    )
    best_index = min(
        range(len(fitted)), key=lambda index: errors[index].rmse, default=None
    )
    if best_index is not None:
        fitted[best_index].save(model_dir)
    rows = [
        (
            *params,
            model.train_rows,
            error.rows,
            error.mean_rmse,
            error.rmse,
            index == best_index,
        )
        for index, (params, model, error) in enumerate(zip(grid, fitted, errors))
    ]
    return create_small_dataframe(spark, rows, _TUNING_REPORT_SCHEMA)


def compute_feature_importances(
    examples: DataFrame, models: Mapping[str, Estimator] | None = None
) -> DataFrame:
    """Train each model on all examples and return each feature's fraction of the total error reduction."""
    models = models or standard_models()
    rows = [
        (name, feature, importance)
        for name, model in zip(models, fit(examples, list(models.values())))
        for feature, importance in model.importances().items()
    ]
    return create_small_dataframe(
        examples.sparkSession, rows, "model string, feature string, importance double"
    )


def forecast_next_readings(
    inputs: DataFrame, estimator: Estimator, out_dir: str
) -> DataFrame:
    """Train on all labelled ``inputs``, save the model, and forecast from each station's latest reading.

    Forecasts use the model reloaded from ``out_dir/model`` and are written to ``out_dir/forecasts``.
    """
    model = fit_one(inputs.filter(is_valid_example()), estimator)
    if model is not None:
        model.save(f"{out_dir}/model")
        model = Forecaster.load(inputs.sparkSession, f"{out_dir}/model")
    forecasts = with_predictions(inputs.filter("next_ts IS NULL"), model)
    columns = [*READING_KEY, "pm25", "pm25_lag1", "pi_lag1", "prediction"]
    return write_parquet(forecasts.select(*columns), f"{out_dir}/forecasts")


def errors_on(test: DataFrame, model: Forecaster) -> Row:
    """Return test metrics: ``rows``, ``rmse``, ``mae``, and ``mean_rmse`` (from predicting the mean training label)."""
    errors = error_aggregates()
    metrics = {
        "rows": F.count("*"),
        "mean_rmse": error_aggregates(prediction="mean_label")["rmse"],
        "rmse": errors["rmse"],
        "mae": errors["mae"],
    }
    return (
        model.predict(test)
        .withColumn("mean_label", F.lit(model.mean_label))
        .agg(*alias_columns(metrics))
        .first()
    )


def _write_predictions(predictions: DataFrame, path: str) -> None:
    write_csv(
        predictions.selectExpr(
            "label", "prediction", "station_id", *_OUTPUT_FEATURE_EXPRS
        ),
        path,
    )
