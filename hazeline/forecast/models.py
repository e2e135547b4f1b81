"""Random forest and GBT forecast models, and a wrapper for a fitted model and its target encoding."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.forecast.encoding import (
    compute_label_totals,
    compute_target_encoding,
    with_target_encoding,
)
from hazeline.forecast.examples import FEATURES, SEED
from hazeline.forecast.trees import can_fit, fit_in_blocks
from hazeline.session import run_in_parallel
from hazeline.sizes import cluster_memory
from hazeline.sources import folders
from hazeline.sources.schemas import READING_KEY

# Each tree level scans all training partitions. The partition count affects sampling, so it depends only on the row
# count: small datasets get up to _SMALL_PARTITION_COUNT, and large ones enough to stay within the per-partition limit.
_MIN_PARTITION_EXAMPLES = 15_000
_MAX_PARTITION_EXAMPLES = 2_000_000
_SMALL_PARTITION_COUNT = 8

# Spark config key for the minimum number of examples for block-based training. Smaller datasets use MLlib.
MIN_BLOCK_EXAMPLES_SETTING = "spark.hazeline.trees.minBlockExamples"
_MIN_BLOCK_EXAMPLES = 1_000_000

# Memory budget in bytes per example for the cached blocks of one fit.
_MEMORY_PER_EXAMPLE = 72


def random_forest(max_depth: int = 6, num_trees: int = 15) -> RandomForestRegressor:
    """Create a random forest regressor with the project's default hyperparameters."""
    return RandomForestRegressor(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=64,
        subsamplingRate=0.7,
        featureSubsetStrategy="sqrt",
        minInstancesPerNode=5,
        seed=SEED,
    )


def boosted_trees(max_depth: int = 5, num_trees: int = 40) -> GBTRegressor:
    """Create a gradient-boosted tree regressor with the project's default hyperparameters."""
    return GBTRegressor(
        maxIter=num_trees,
        maxDepth=max_depth,
        maxBins=64,
        stepSize=0.1,
        subsamplingRate=0.7,
        seed=SEED,
    )


def standard_models() -> dict[str, Estimator]:
    """Return the default estimators, keyed by the names used in reports."""
    return {"RandomForest": random_forest(), "GBT": boosted_trees()}


@dataclass(frozen=True)
class Forecaster:
    """A fitted model and the encoding it needs to forecast a station's next PM2.5 reading.

    Attributes:
        stages: Pipeline of vector assembly stages followed by the fitted tree ensemble.
        levels: Lookup table of target encodings by station.
        mean_label: The mean training label, also the fallback encoding for stations unseen in training.
        train_rows: The number of training examples.
    """

    stages: PipelineModel
    levels: DataFrame
    mean_label: float
    train_rows: int

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` to a materialized DataFrame with ``station_id`` and the feature columns."""
        encoded_df = with_target_encoding(rows, self.levels, self.mean_label)
        return self.stages.transform(encoded_df).select(*rows.columns, "prediction")

    def importances(self) -> dict[str, float]:
        """Return feature importances, with all station encoding features summed under ``station_id``."""
        scores = self.stages.stages[-1].featureImportances.toArray().tolist()
        return {
            **dict(zip(FEATURES, scores)),
            "station_id": math.fsum(scores[len(FEATURES) :]),
        }

    def save(self, path: str) -> None:
        """Save the model and its target encoding to a directory."""
        self.stages.write().overwrite().save(f"{path}/stages")
        self.levels.write.mode("overwrite").parquet(f"{path}/station_levels")
        metadata = {"mean_label": self.mean_label, "train_rows": self.train_rows}
        folders.write_text_line(
            self.levels.sparkSession, f"{path}/training.json", json.dumps(metadata)
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether :meth:`save` has finished writing to ``path``."""
        return folders.exists(spark, f"{path}/training.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forecaster:
        """Load a forecaster written by :meth:`save`."""
        encoding_df = spark.read.schema(
            "station_id string, station_level double"
        ).parquet(f"{path}/station_levels")
        metadata = json.loads(folders.read_text_line(spark, f"{path}/training.json"))
        return cls(PipelineModel.load(f"{path}/stages"), encoding_df, **metadata)


def fit(
    train_df: DataFrame, estimators: Sequence[Estimator], one_hot: bool = False
) -> list[Forecaster]:
    """Fit the station encoding and all estimators on materialized examples. Return an empty list for empty input.

    Stations are target-encoded, or one-hot encoded if ``one_hot`` is set. Tree training keeps a dense copy of every
    vector, so one-hot memory use grows with the station count. Examples are partitioned and sorted by key because
    sampling depends on row position; this makes the model reproducible on any cluster. MLlib fits run in parallel.
    Large datasets use block-based training instead if the estimators support it (see :mod:`hazeline.forecast.trees`).
    """
    spark = train_df.sparkSession
    totals_df = compute_label_totals(train_df)
    row_count, mean_label = totals_df.selectExpr(
        "sum(examples)", "sum(total) / sum(examples)"
    ).first()
    if not row_count:
        return []
    encoding_df = compute_target_encoding(totals_df, mean_label)
    feature_stages = (
        _build_one_hot_stages() if one_hot else [_build_assembler("station_level")]
    )
    is_large = row_count >= int(
        spark.conf.get(MIN_BLOCK_EXAMPLES_SETTING, str(_MIN_BLOCK_EXAMPLES))
    )
    if is_large and not one_hot and can_fit(estimators):
        featurizer = PipelineModel(feature_stages)
        models = fit_in_blocks(
            train_df, FEATURES, encoding_df, mean_label, row_count, estimators
        )
    else:
        encoded_df = with_target_encoding(train_df, encoding_df, mean_label)
        featurizer = Pipeline(stages=feature_stages).fit(encoded_df)
        models = _fit_on_vectors(encoded_df, featurizer, row_count, estimators)
    return [
        Forecaster(
            PipelineModel([*featurizer.stages, model]),
            encoding_df,
            mean_label,
            row_count,
        )
        for model in models
    ]


def _fit_on_vectors(
    encoded_df: DataFrame,
    featurizer: PipelineModel,
    rows: int,
    estimators: Sequence[Estimator],
) -> list:
    spark = encoded_df.sparkSession
    min_partitions = min(
        _SMALL_PARTITION_COUNT, math.ceil(rows / _MIN_PARTITION_EXAMPLES)
    )
    num_partitions = max(min_partitions, math.ceil(rows / _MAX_PARTITION_EXAMPLES))
    partitioned_df = encoded_df.repartition(
        num_partitions, *READING_KEY
    ).sortWithinPartitions(*READING_KEY)
    cached_df = partitioned_df.select(
        "station_id", "station_level", *FEATURES, "label"
    ).persist()
    try:
        cached_df.count()
        return run_in_parallel(
            spark,
            [
                partial(estimator.fit, featurizer.transform(cached_df))
                for estimator in estimators
            ],
        )
    finally:
        cached_df.unpersist()


def fit_one(train_df: DataFrame, estimator: Estimator) -> Forecaster | None:
    """Fit a single estimator with :func:`fit`. Return ``None`` for empty input."""
    return next(iter(fit(train_df, [estimator])), None)


def max_concurrent_fits(spark: SparkSession, rows: int) -> int:
    """Return how many fits on ``rows`` examples can run concurrently without evicting each other's cached blocks."""
    return max(1, cluster_memory(spark) // (_MEMORY_PER_EXAMPLE * max(rows, 1)))


def with_predictions(rows: DataFrame, forecaster: Forecaster | None) -> DataFrame:
    """Add ``prediction``, which is null if there is no model."""
    return (
        rows.withColumn("prediction", F.lit(None).cast("double"))
        if forecaster is None
        else forecaster.predict(rows)
    )


def _build_assembler(station_column: str) -> VectorAssembler:
    return VectorAssembler(inputCols=[*FEATURES, station_column], outputCol="features")


def _build_one_hot_stages() -> list:
    return [
        StringIndexer(
            inputCol="station_id", outputCol="station_slot", handleInvalid="keep"
        ),
        OneHotEncoder(inputCol="station_slot", outputCol="station_code"),
        _build_assembler("station_code"),
    ]
