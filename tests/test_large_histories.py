"""Tests that large histories avoid redundant work and keep resource use bounded. All readings are synthetic."""

from __future__ import annotations

import re
import threading

import pandas as pd
import pytest

from hazeline.forecast import experiments, models
from hazeline.operators.lanes import (
    BUCKET_COLUMN,
    BUCKET_COUNT_COLUMN,
    MIN_BUCKET_ROWS_SETTING,
    MIN_TABLE_BYTES_SETTING,
    TASK_ROWS_SETTING,
)
from hazeline.operators.scoring import station_profiles, with_window_scores
from hazeline.plans import forecasts, network, streams
from hazeline.plans.inputs import load_station_series
from hazeline.scratch import materialize
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_reading,
    run_sql,
    make_hourly_readings,
    to_arrow_table,
    write_tables,
)
from tests.test_physical_plans import get_executed_plan, collect_task_metrics

NUM_READINGS = 3000


@pytest.fixture(scope="module")
def star_dir(tmp_path_factory) -> str:
    """Write a star network: 20 stations with 100 hourly readings each and a hub with 1000, all with a few spikes."""

    def make_pm25(index: int) -> float:
        return 900.0 if index % 100 in (40, 41, 43) else index * 7 % 11

    station_ids = [f"S{i}" for i in range(20)]
    rows = [
        row
        for offset, station_id in enumerate(station_ids)
        for row in make_hourly_readings(
            station_id, map(make_pm25, range(offset, offset + 100))
        )
    ]
    rows += [
        make_reading("HUB", make_timestamp(0, 6 * i), make_pm25(i)) for i in range(1000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("star"),
        measurements=[
            {"reading_id": i, "received_at": make_timestamp(0), **row}
            for i, row in enumerate(rows)
        ],
        stations=[{"station_id": station_id} for station_id in ["HUB", *station_ids]],
        station_edges=[
            {"src_station_id": station_id, "dst_station_id": "HUB"}
            for station_id in station_ids
        ],
    )


@pytest.fixture(params=[200, NUM_READINGS], ids=["hub in lanes", "no hot station"])
def large(new_session, request):
    """Return a session configured so that the readings need more than one task per core."""
    session = new_session(as_on_large_data=False)
    session.conf.set(MIN_TABLE_BYTES_SETTING, "0")
    session.conf.set(MIN_BUCKET_ROWS_SETTING, request.param)
    session.conf.set(TASK_ROWS_SETTING, "400")
    return session


def count_shuffle_read_rows(spark, action) -> int:
    """Count the shuffle records read across all jobs triggered by ``action``."""
    return sum(
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in collect_task_metrics(spark, action)
    )


def get_cached_rdd_ids(spark) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_training_examples_shuffle_readings_once(large, star_dir):
    cached_ids_before = get_cached_rdd_ids(large)
    assert (
        count_shuffle_read_rows(large, lambda: forecasts._examples(large, star_dir))
        < 1.2 * NUM_READINGS
    )
    assert get_cached_rdd_ids(large) <= cached_ids_before
    assert_same_rows(
        forecasts.feature_vectors(large, star_dir),
        run_sql(forecasts.ONE_HOT_EXAMPLES_SQL, star_dir),
    )


def test_backtest_folds_run_sequentially_when_memory_is_limited(
    spark, star_dir, monkeypatch
):
    thread_ids = []
    monkeypatch.setattr(
        models, "cluster_memory", lambda _: 100 * NUM_READINGS, raising=False
    )
    monkeypatch.setattr(
        experiments, "fit", lambda *_: thread_ids.append(threading.get_ident()) or []
    )
    forecasts.forecast_backtest(spark, star_dir)
    assert len(thread_ids) == 3 and len(set(thread_ids)) == 1


def test_stream_forecast_cleans_history_once_for_profiles_and_model(
    large, star_dir, tmp_path, monkeypatch
):
    train_dfs, artifacts = [], []
    monkeypatch.setattr(
        streams, "fit_one", lambda train_df, _: train_dfs.append(train_df)
    )
    shuffle_read_rows = count_shuffle_read_rows(
        large,
        lambda: artifacts.extend(
            streams._train_on_history(large, star_dir, str(tmp_path))
        ),
    )
    assert shuffle_read_rows < 1.2 * NUM_READINGS
    assert_same_rows(
        artifacts[0], station_profiles(load_station_series(large, star_dir))
    )
    assert_same_rows(train_dfs[0], forecasts._examples(large, star_dir))


def test_window_scores_sort_unsorted_readings_once_by_hash(large, star_dir):
    sorted_df = load_station_series(large, star_dir)
    scored_df = with_window_scores(
        materialize(sorted_df.drop(BUCKET_COLUMN, BUCKET_COUNT_COLUMN), "readings")
    ).drop(BUCKET_COLUMN, BUCKET_COUNT_COLUMN)
    assert re.findall(r"Sort \[(\w+)", get_executed_plan(scored_df)) == ["_hash"]
    assert_same_rows(
        scored_df,
        with_window_scores(sorted_df).drop(BUCKET_COLUMN, BUCKET_COUNT_COLUMN),
    )


def test_lag_correlation_bounds_rows_per_task_with_many_links(new_session, tmp_path):
    station_ids = [f"S{i}" for i in range(30)]
    rows = [
        make_reading(station_id, make_timestamp(30 * i), i * step % 13)
        for step, station_id in enumerate(station_ids)
        for i in range(25)
    ]
    data_dir = write_tables(
        tmp_path,
        measurements=[
            {"reading_id": i, "received_at": make_timestamp(0), **row}
            for i, row in enumerate(rows)
        ],
        stations=[{"station_id": station_id} for station_id in station_ids],
        station_edges=[
            {"src_station_id": src, "dst_station_id": dst}
            for src in station_ids
            for dst in station_ids
        ],
    )
    session = new_session(as_on_large_data=False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(TASK_ROWS_SETTING, "4000")
    correlations_df = network.link_lag_correlation(session, data_dir)
    results = []
    task_metrics = collect_task_metrics(
        session, lambda: results.append(to_arrow_table(correlations_df))
    )
    join_metrics = [
        metrics
        for metrics in task_metrics
        if metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
    ]
    num_link_weeks = 30 * 29 * 5
    assert (
        max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in join_metrics
        )
        < num_link_weeks / 4
    )
    assert_same_rows(results[0], run_sql(network.LAGGED_CORRELATIONS_SQL, data_dir))


def test_stream_forecast_shuffles_history_once_and_skips_it_on_restart(
    large, star_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(streams, "fit_one", lambda *_: None)
    for max_rows in (1.2 * NUM_READINGS, 0.1 * NUM_READINGS):
        assert (
            count_shuffle_read_rows(
                large, lambda: streams.stream_forecast(large, star_dir, str(tmp_path))
            )
            < max_rows
        )
