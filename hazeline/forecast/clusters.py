"""Cluster stations by the shape and level of their daily PM2.5 profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.forecast.examples import SEED
from hazeline.functions.numbers import round_for_ranking
from hazeline.functions.timestamps import hour_of_day
from hazeline.scratch import materialize
from hazeline.session import run_in_parallel, create_small_dataframe

_HOUR_COLUMNS = [f"at_{hour}" for hour in range(24)]
_STATIONS_PER_PARTITION = 200_000
_RESULT_SCHEMA = (
    "station_id string, profile_mean double, cluster_id int, distance double"
)


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute mean PM2.5 by hour of day (``at_0`` to ``at_23``) for stations with readings in all 24 hours."""
    hourly = readings.groupBy("station_id", hour_of_day("ts").alias("hour")).agg(
        F.avg("pm25").alias("mean")
    )
    pivot_exprs = [
        F.expr(f"max(if(hour = {hour}, mean, NULL)) AS {name}")
        for hour, name in enumerate(_HOUR_COLUMNS)
    ]
    return (
        hourly.withColumn("mean", round_for_ranking("mean"))
        .groupBy("station_id")
        .agg(*pivot_exprs)
        .dropna()
    )


def cluster_stations(
    readings: DataFrame, num_clusters: int = 4, num_runs: int = 3, seed: int = SEED
) -> DataFrame:
    """Cluster the daily profiles with k-means and compute each station's ``distance`` to its cluster centroid.

    Keeps the lowest-cost model from ``num_runs`` seeded runs. Clusters are numbered by ascending mean PM2.5.
    """
    spark = readings.sparkSession
    profiles = materialize(compute_daily_profiles(readings), "profiles")
    num_stations = profiles.count()
    if num_stations == 0:
        return create_small_dataframe(spark, [], _RESULT_SCHEMA)
    # Initial centroids are sampled by row position, so fix the partitioning and sort order for reproducible results.
    num_partitions = 2 + num_stations // _STATIONS_PER_PARTITION
    partitioned = profiles.repartition(
        num_partitions, "station_id"
    ).sortWithinPartitions("station_id")
    assembler = VectorAssembler(inputCols=_HOUR_COLUMNS, outputCol="features")
    # The block solver fails when there are fewer distinct profiles than clusters.
    estimators = [
        KMeans(k=num_clusters, seed=seed + i, initSteps=3, maxIter=50, solver="row")
        for i in range(num_runs)
    ]
    models = run_in_parallel(
        spark,
        [
            partial(kmeans.fit, assembler.transform(partitioned))
            for kmeans in estimators
        ],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    assigned = best_model.transform(assembler.transform(profiles))
    means = (
        assigned.groupBy("prediction")
        .agg(F.array(*map(F.avg, _HOUR_COLUMNS)).alias("centre"))
        .collect()
    )
    sorted_means = sorted(means, key=lambda row: (sum(row.centre), row.prediction))
    centroid_rows = [
        (row.prediction, cluster_id, row.centre)
        for cluster_id, row in enumerate(sorted_means)
    ]
    squared_dist = " + ".join(
        f"pow({name} - centre[{hour}], 2)" for hour, name in enumerate(_HOUR_COLUMNS)
    )
    centroids = create_small_dataframe(
        spark, centroid_rows, "prediction int, cluster_id int, centre array<double>"
    )
    return assigned.join(F.broadcast(centroids), "prediction").selectExpr(
        "station_id",
        f"({' + '.join(_HOUR_COLUMNS)}) / 24 AS profile_mean",
        "cluster_id",
        f"sqrt({squared_dist}) AS distance",
    )
