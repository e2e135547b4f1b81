"""Forecasting queries for feature engineering, model training, evaluation and inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.forecast import experiments
from hazeline.forecast.clusters import cluster_stations
from hazeline.forecast.day_ahead import forecast_day_ahead
from hazeline.forecast.encoding import one_hot_encode_examples
from hazeline.forecast.examples import (
    FEATURES,
    prepare_forecast_readings,
    in_random_test_set,
    is_valid_example,
    build_labelled_examples,
    build_model_inputs,
    build_supervised_examples,
    with_lags,
)
from hazeline.forecast.metrics import baseline_errors
from hazeline.forecast.models import boosted_trees, random_forest
from hazeline.plans.inputs import (
    load_forecast_readings,
    load_for_station_aggregation,
    materialized_station_series,
    resolve_output_dir,
    load_station_series,
    load_station_wind,
)
from hazeline.plans.shared_sql import CALENDAR_EXPRS, INDEXED_CTE
from hazeline.sources.schemas import CALENDAR_COLUMNS, READING_KEY
from hazeline.sources.stored import write_parquet

EXAMPLES_CTE = f"""{INDEXED_CTE},
examples AS (
    SELECT station_id, ts, {CALENDAR_EXPRS}, passenger_traffic, temp_c, humidity, event_level, is_holiday,
        pm25, pollution_index, lag(pm25) OVER s AS pm25_lag1, lag(pollution_index) OVER s AS pi_lag1,
        lead(pm25) OVER s AS pm25_next, lead(pollution_index) OVER s AS pi_next
    FROM indexed WINDOW s AS (PARTITION BY station_id ORDER BY ts)
    QUALIFY pm25_lag1 IS NOT NULL AND pm25_next IS NOT NULL)"""

SUPERVISED_EXAMPLES_SQL = f"WITH {EXAMPLES_CTE} SELECT * FROM examples"


def supervised_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build supervised examples with features and per-station lag and lead values of PM2.5 and the pollution index."""
    return build_supervised_examples(load_forecast_readings(spark, data_dir)).select(
        *READING_KEY,
        *CALENDAR_COLUMNS,
        *("passenger_traffic", "temp_c", "humidity", "event_level", "is_holiday"),
        *("pm25", "pollution_index", "pm25_lag1", "pi_lag1", "pm25_next", "pi_next"),
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign examples to a random 80/20 train/test split that is deterministic across runs and file layouts."""
    examples = with_lags(load_station_series(spark, data_dir), {"pm25": "pm25"}).filter(
        is_valid_example()
    )
    return examples.select(
        *READING_KEY,
        F.when(in_random_test_set(), "test").otherwise("train").alias("split"),
    )


ONE_HOT_EXAMPLES_SQL = f"""WITH {EXAMPLES_CTE},
cutoff AS (SELECT ts FROM examples QUALIFY row_number() OVER (ORDER BY ts) = ceil(0.8 * count(*) OVER ())),
divided AS (SELECT *, ts <= (SELECT ts FROM cutoff) AS is_train FROM examples),
slots AS (
    SELECT station_id, (row_number() OVER (ORDER BY count(*) DESC, station_id) - 1)::INT AS station_slot
    FROM divided WHERE is_train GROUP BY station_id)
SELECT station_id, ts, is_train, pm25_next AS label, [{", ".join(FEATURES)}]::DOUBLE[] AS features,
    station_slot, (11 + (SELECT count(*) FROM slots))::INT AS vector_size
FROM divided LEFT JOIN slots USING (station_id)"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split examples by time and build numeric features with a one-hot station encoding fitted on the training set."""
    return one_hot_encode_examples(_examples(spark, data_dir))


BASELINE_ERRORS_SQL = f"""WITH {EXAMPLES_CTE},
errors AS (
    SELECT 'current' AS baseline, station_id, pm25_next AS label, pm25_next - pm25 AS miss FROM examples
    UNION ALL SELECT 'previous', station_id, pm25_next, pm25_next - pm25_lag1 FROM examples)
SELECT baseline, station_id, count(*) AS examples, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
    CASE WHEN min(label) < max(label) THEN 1 - sum(miss * miss) / (count(*) * var_pop(label)) END AS r2
FROM errors GROUP BY GROUPING SETS ((baseline, station_id), (baseline))"""


def persistence_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-station and overall error metrics for the two persistence baselines a trained model should beat."""
    return baseline_errors(load_station_series(spark, data_dir))


def forecast_train_eval(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the random forest and GBT models, write metrics and predictions to CSV, and return the test metrics."""
    return experiments.train_and_test(
        _examples(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def forest_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all examples with random forest predictions for the test set, and write those predictions to CSV."""
    path = f"{resolve_output_dir(spark, out_dir)}/{experiments.PREDICTION_FOLDERS['RandomForest']}"
    return experiments.predict_held_out(
        _examples(spark, data_dir), random_forest(), path
    )


def boosted_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all examples with GBT predictions for the test set, and write those predictions to CSV."""
    path = (
        f"{resolve_output_dir(spark, out_dir)}/{experiments.PREDICTION_FOLDERS['GBT']}"
    )
    return experiments.predict_held_out(
        _examples(spark, data_dir), boosted_trees(), path
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both models on each of the last three days, training only on data available before that day."""
    return experiments.backtest(_examples(spark, data_dir))


def forecast_tuning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate six random forest configurations on the latest examples and save the best to the ``model`` directory."""
    return experiments.tune_forest(
        _examples(spark, data_dir), f"{resolve_output_dir(spark, out_dir)}/model"
    )


def forecast_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for both models."""
    return experiments.compute_feature_importances(_examples(spark, data_dir))


def forecast_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each station's next PM2.5 reading with a saved and reloaded GBT model."""
    with materialized_station_series(spark, data_dir) as readings:
        inputs = build_model_inputs(prepare_forecast_readings(readings))
    return experiments.forecast_next_readings(
        inputs, boosted_trees(), resolve_output_dir(spark, out_dir)
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their daily PM2.5 profiles."""
    return cluster_stations(load_for_station_aggregation(spark, data_dir))


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    with materialized_station_series(spark, data_dir) as readings:
        return build_labelled_examples(prepare_forecast_readings(readings))


def day_ahead_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the next day's hourly PM2.5 forecast to ``day_ahead`` and return it with a backtest on the last day."""
    forecasts = forecast_day_ahead(
        load_station_series(spark, data_dir), load_station_wind(spark, data_dir)
    )
    live_forecasts = write_parquet(
        forecasts.filter("run = 'live'"),
        f"{resolve_output_dir(spark, out_dir)}/day_ahead",
    )
    return live_forecasts.union(forecasts.filter("run = 'test'"))
