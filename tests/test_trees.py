"""Tests for block-based tree training on synthetic data, with MLlib as the reference."""

from __future__ import annotations

import gc
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pytest import approx

from hazeline.forecast import blocks, trees
from hazeline.forecast.examples import (
    FEATURES,
    prepare_forecast_readings,
    build_model_inputs,
)
from hazeline.forecast.experiments import errors_on
from hazeline.forecast.models import (
    MIN_BLOCK_EXAMPLES_SETTING,
    Forecaster,
    boosted_trees,
    fit,
    fit_one,
    random_forest,
)
from hazeline.operators.cleaning import clean_readings
from hazeline.scratch import materialize
from hazeline.session import session_settings
from tests.support import (
    assert_same_rows,
    make_reading,
    create_measurements_df,
    to_pandas,
    collect_sorted_tuples,
)
from tests.test_physical_plans import collect_task_metrics


@pytest.fixture(scope="module")
def train(spark):
    feature_exprs = [
        f"double(pmod(xxhash64(id, '{name}'), 12)) AS {name}" for name in FEATURES
    ]
    features_df = spark.range(0, 6000, 1, 3).selectExpr(
        "string(id % 7) AS station_id", "timestamp_seconds(id) ts", *feature_exprs
    )
    label_expr = "3 * pm25_lag1 + hour * humidity / 9 + int(station_id) + pmod(xxhash64(ts), 99991) / 50000 AS label"
    return materialize(features_df.selectExpr("*", label_expr), "examples")


@pytest.fixture
def in_blocks(spark, train, monkeypatch):
    def fit_in_blocks(*estimators):
        with session_settings(
            spark, {MIN_BLOCK_EXAMPLES_SETTING: "0"}
        ), monkeypatch.context() as patch:
            for estimator_cls in (GBTRegressor, RandomForestRegressor):
                patch.setattr(estimator_cls, "fit", None)
            return fit(train, estimators)

    return fit_in_blocks


@pytest.mark.parametrize(
    "make",
    [lambda: boosted_trees(3, 12), lambda: random_forest(5, 1).setBootstrap(False)],
    ids=["boosted", "forest"],
)
def test_predictions_and_importances_match_mllib_without_sampling(
    train, in_blocks, make
):
    estimator = make().setSubsamplingRate(1.0).setFeatureSubsetStrategy("all")
    [block_model], mllib_model = in_blocks(estimator), fit_one(train, estimator)
    assert_same_rows(block_model.predict(train), mllib_model.predict(train))
    assert block_model.importances() == approx(mllib_model.importances())


def test_forest_shape_prediction_range_and_save_load_round_trip(
    spark, train, in_blocks, tmp_path
):
    [model] = in_blocks(random_forest())
    assert [tree.depth for tree in model.stages.stages[-1].trees] == [6] * 15
    metrics = errors_on(train, model)
    predictions = to_pandas(model.predict(train))
    assert (
        metrics.rmse < metrics.mean_rmse / 2
        and predictions.prediction.between(
            predictions.label.min(), predictions.label.max()
        ).all()
    )
    model.save(str(tmp_path))
    assert_same_rows(
        Forecaster.load(spark, str(tmp_path)).predict(train), model.predict(train)
    )


def test_jointly_fitted_forests_share_passes_and_match_separate_fits(
    train, in_blocks, monkeypatch
):
    passes, original_summed = [], trees._summed
    monkeypatch.setattr(
        trees, "_summed", lambda *args: passes.append(1) or original_summed(*args)
    )
    deep_model, wide_model = in_blocks(random_forest(4, 2), random_forest(2, 4))
    assert len(passes) == 4
    for model, estimator in (
        (deep_model, random_forest(4, 2)),
        (wide_model, random_forest(2, 4)),
    ):
        assert_same_rows(model.predict(train), in_blocks(estimator)[0].predict(train))


@pytest.mark.parametrize("with_replacement", [False, True])
def test_tree_sample_size_matches_subsampling_rate(with_replacement):
    hashes = np.random.default_rng(1).integers(2**32, size=100_000, dtype=np.uint32)
    block = (np.zeros((1, len(hashes)), np.uint8), hashes, np.ones(len(hashes)))
    [histograms] = blocks.histograms(
        [block],
        [
            (
                12345,
                trees._compute_sampling_thresholds(0.7, with_replacement),
                {},
                {1: [0]},
            )
        ],
        (1, 1, 2, 2),
    )
    assert histograms[0, 0, :, 0] == approx([70_000, 70_000], rel=0.01)


def test_can_fit_rejects_mllib_only_params(spark):
    assert trees.can_fit([random_forest(), boosted_trees()])
    assert not trees.can_fit([boosted_trees().setLossType("absolute")])


def test_bundled_feature_histograms_match_per_feature_histograms():
    rng = np.random.default_rng(2)
    bins_per_feature = [24, 7, 2, 64, 64, 1, 64]
    bins = np.array(
        [rng.integers(num_bins, size=5000) for num_bins in bins_per_feature], np.uint8
    )
    block = (bins, np.zeros(5000, np.uint32), rng.normal(size=5000))
    request = (
        1,
        trees._compute_sampling_thresholds(1.0, False),
        {1: (3, 20)},
        {3: list(range(7))},
    )
    [[actual]] = blocks.histograms(
        [block, block], [request], (1, 7, 2, 64), bins_per_feature
    )
    right_child_mask = bins[3] > 20
    expected = [
        [
            2 * np.bincount(feature_bins[right_child_mask], weights, 64)
            for weights in (None, block[2][right_child_mask])
        ]
        for feature_bins in bins
    ]
    assert actual == approx(np.array(expected))
    assert len(blocks._bundle_features(dict(enumerate(bins_per_feature)), 4096)) == 3


def test_histograms_do_not_freeze_gc_outside_spark_task():
    initial_freeze_count = gc.get_freeze_count()
    blocks.histograms([], [], (1, 1, 2, 2))
    assert gc.get_freeze_count() == initial_freeze_count


def test_model_input_timestamps_round_trip_exactly_as_int64(spark):
    timestamps = [
        datetime(year, 2, 3, 4, 5, 6, 789_012) for year in (1800, 1969, 2024, 9999)
    ]
    inputs_df = build_model_inputs(
        prepare_forecast_readings(
            clean_readings(
                create_measurements_df(
                    spark, [make_reading("A", ts, 1) for ts in timestamps]
                )
            )
        )
    )
    assert collect_sorted_tuples(inputs_df, "ts", "next_ts") == list(
        zip(timestamps[1:], [*timestamps[2:], None])
    )
    parquet_columns = [
        column
        for path in inputs_df.inputFiles()
        for column in pq.read_metadata(path).schema
    ]
    assert {
        column.physical_type
        for column in parquet_columns
        if column.name in ("ts", "next_ts")
    } == {"INT64"}


def test_boosting_does_not_recache_bins_per_tree(spark, in_blocks, monkeypatch):
    sc = spark.sparkContext._jsc.sc()
    cached_bytes_by_rdd = {}
    original_summed = trees._summed
    baseline_rdd_id = sc.newRddId()

    def sum_and_record_cache_sizes(*args):
        result = original_summed(*args)
        sc.listenerBus().waitUntilEmpty()
        cached_bytes_by_rdd.update(
            {
                info.id(): info.memSize()
                for info in sc.getRDDStorageInfo()
                if info.id() > baseline_rdd_id
            }
        )
        return result

    monkeypatch.setattr(trees, "_summed", sum_and_record_cache_sizes)
    in_blocks(boosted_trees(2, 4))
    assert 8 * 6000 <= cached_bytes_by_rdd[max(cached_bytes_by_rdd)] < 9 * 6000


def test_boosting_is_deterministic_after_cache_eviction(
    spark, train, in_blocks, monkeypatch
):
    jsc = spark.sparkContext._jsc
    original_summed = trees._summed
    [expected_model] = in_blocks(boosted_trees(2, 4))
    baseline_rdd_id = jsc.sc().newRddId()

    def evict_cache_and_sum(*args):
        for rdd_id, rdd in dict(jsc.getPersistentRDDs()).items():
            if rdd_id > baseline_rdd_id:
                rdd.unpersist(True)
        return original_summed(*args)

    monkeypatch.setattr(trees, "_summed", evict_cache_and_sum)
    assert_same_rows(
        in_blocks(boosted_trees(2, 4))[0].predict(train), expected_model.predict(train)
    )


def test_binning_assigns_boundary_values_to_lower_bin():
    def pack_and_unpack(*vectors):
        batch = pa.record_batch(
            {
                "features": vectors,
                "hash": range(len(vectors)),
                "label": [0.5] * len(vectors),
            }
        )
        [packed_batch] = blocks.pack_blocks(
            [batch.slice(1)], [np.arange(255.0), np.array([])]
        )
        return blocks.unpack([column[0].as_py() for column in packed_batch.columns])

    bins, hashes, labels = pack_and_unpack(
        [9.0, 9.0], [-1.0, 3.0], [7.0, 3.0], [7.5, 3.0], [300.0, 3.0]
    )
    assert bins.tolist() == [[0, 7, 8, 255], [0] * 4]
    assert hashes.tolist() == [1, 2, 3, 4] and labels.tolist() == [0.5] * 4
    with pytest.raises(ValueError, match="finite"):
        pack_and_unpack([9.0, 9.0], [None, 3.0])


@pytest.mark.parametrize(
    "make",
    [lambda: random_forest(4, 3), lambda: boosted_trees(2, 3)],
    ids=["forest", "boosted"],
)
def test_levels_are_joined_to_station_runs_when_too_large_to_broadcast(
    train, in_blocks, splitting, monkeypatch, make
):
    monkeypatch.setattr(trees, "_BORDER_EXAMPLES", 100)
    estimator = make().setMaxBins(8)
    [expected_model], fitted_models = in_blocks(estimator), []
    sorted_df = splitting.read.parquet(*train.inputFiles()).sortWithinPartitions(
        "station_id"
    )
    materialized_df = materialize(sorted_df, "examples")
    splitting.conf.set(MIN_BLOCK_EXAMPLES_SETTING, "0")
    splitting.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    task_metrics = collect_task_metrics(
        splitting, lambda: fitted_models.append(fit_one(materialized_df, estimator))
    )
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        )
        < 6000 / 10
    )
    assert_same_rows(
        fitted_models[0].predict(materialized_df), expected_model.predict(train)
    )


def test_pack_runs_matches_pack_blocks_for_unsorted_stations(monkeypatch):
    def unpack_examples(batches):
        unpacked_blocks = [
            blocks.unpack([column[0].as_py() for column in batch.columns])
            for batch in batches
        ]
        return [
            np.concatenate(arrays, axis=-1).tolist() for arrays in zip(*unpacked_blocks)
        ]

    monkeypatch.setattr(blocks, "_BLOCK_EXAMPLES", 3)
    station_ids = ["A", "A", None, None, "B", "A", "B", "B"]
    station_levels = {"A": 0.0, "B": 9.0, None: 2.0}
    bin_edges = [np.arange(5.0)] * 2
    shared_columns = {"hash": range(-4, 4), "label": np.arange(8) / 3}
    batch_with_levels = pa.record_batch(
        {
            "features": [
                [float(n), station_levels[station_id]]
                for n, station_id in enumerate(station_ids)
            ],
            **shared_columns,
        }
    )
    batch_without_levels = pa.record_batch(
        {
            "features": [[float(n)] for n in range(8)],
            **shared_columns,
            "station_id": station_ids,
        }
    )
    [runs] = blocks.bin_station_runs([batch_without_levels], bin_edges[:1])
    assert runs["station_id"].to_pylist() == ["A", None, "B", "A", "B"]
    joined_runs = pa.record_batch(
        {
            "examples": runs["examples"],
            "level": [*map(station_levels.get, runs["station_id"].tolist())],
        }
    )
    assert unpack_examples(
        blocks.pack_runs([joined_runs], bin_edges)
    ) == unpack_examples(blocks.pack_blocks([batch_with_levels], bin_edges))


def test_fit_scans_input_once_each_for_levels_bin_edges_and_binning(
    spark, in_blocks, monkeypatch
):
    monkeypatch.setattr(trees, "_BORDER_EXAMPLES", 100)
    task_metrics = collect_task_metrics(
        spark, lambda: in_blocks(random_forest(1, 1).setMaxBins(8))
    )
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics) // 6000 == 3
    )


def test_batched_forest_histograms_match_per_node_histograms():
    rng = np.random.default_rng(3)
    sampling_thresholds = trees._compute_sampling_thresholds(0.7, True)
    bins = rng.integers(8, size=(9, 40_000), dtype=np.uint8)
    hashes = rng.integers(2**32, size=40_000, dtype="u4")
    block = (bins, hashes, rng.normal(size=40_000))
    splits = {node: (node.bit_length(), node % 5 + 1) for node in range(1, 32)}
    requests = [
        (
            2 * tree_index + 1001,
            sampling_thresholds,
            splits,
            {
                node: [node % 4, 4 + tree_index % 5]
                for node in range(32 + tree_index, 64)
            },
        )
        for tree_index in range(12)
    ]
    per_node_requests = [
        (*tree_spec, {node: features_by_node[node]})
        for *tree_spec, features_by_node in requests
        for node in features_by_node
    ]
    [actual] = blocks.histograms([block], requests, (len(per_node_requests), 2, 2, 8))
    expected = [
        blocks.histograms([block], [request], (1, 2, 2, 8))[0]
        for request in per_node_requests
    ]
    assert actual == approx(np.concatenate(expected))


def test_numeric_model_inputs_have_no_parquet_dictionaries_or_statistics(spark):
    readings = [
        make_reading("A", datetime(2024, 2, 3, 4, minute), 1) for minute in range(60)
    ]
    file_metadata = map(
        pq.read_metadata,
        build_model_inputs(
            prepare_forecast_readings(
                clean_readings(create_measurements_df(spark, readings))
            )
        ).inputFiles(),
    )
    [row_group] = [
        metadata.row_group(0).to_dict()
        for metadata in file_metadata
        if metadata.num_rows
    ]
    numeric_columns = [
        column
        for column in row_group["columns"]
        if column["path_in_schema"] != "station_id"
    ]
    assert {
        (column["has_dictionary_page"], column["is_stats_set"])
        for column in numeric_columns
    } == {(False, False)}
