"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pytest

from hazeline.graph.network import Network
from hazeline.graph.paths import find_nearest_sources
from hazeline.operators.joins import lookup
from hazeline.operators.lanes import MIN_TABLE_BYTES_SETTING, TASK_ROWS_SETTING
from hazeline.plans import anomalies, forecasts, ingest, network, quality, summaries
from hazeline.scratch import materialize
from hazeline.sizes import estimate_size_bytes
from hazeline.sources import tables
from tests.support import (
    make_timestamp,
    require_sample_dir,
    make_hourly_readings,
    write_tables,
)


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def verbose(splitting):
    splitting.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return splitting


@pytest.mark.parametrize(
    "query",
    [
        anomalies.trailing_anomalies,
        forecasts.supervised_table,
        ingest.read_csv_feed,
        network.daily_propagation,
        quality.reporting_gaps,
        summaries.latest_snapshot,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(splitting, odd_dir, query):
    plan = get_executed_plan(query(splitting, odd_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


@pytest.mark.parametrize("query", [quality.clean_readings, quality.stuck_sensor_runs])
def test_partial_deduplication_runs_before_first_shuffle(splitting, odd_dir, query):
    first_stage = get_executed_plan(query(splitting, odd_dir)).rpartition("Exchange")[2]
    assert re.search("WindowGroupLimit.*Partial", first_stage)


def test_scan_prunes_columns_and_pushes_down_filters(verbose, odd_dir):
    plan = get_executed_plan(quality.time_features(verbose, odd_dir))
    [read_schema] = re.findall("ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "reading_id",
        "timestamp",
        "station_id",
        "pm25",
    ]
    assert "PushedFilters: [IsNotNull(station_id)]" in plan


@pytest.mark.parametrize(
    "query",
    [
        anomalies.station_pollution_index,
        anomalies.zscore_anomalies,
        anomalies.window_scores_backfill,
        forecasts.persistence_metrics,
        forecasts.supervised_table,
        quality.late_arrival_report,
    ],
)
def test_readings_are_scanned_once_when_joined_to_their_aggregates(
    splitting, odd_dir, query
):
    assert get_executed_plan(query(splitting, odd_dir)).count("FileScan") == 1


def test_csv_parser_codegen_stays_below_jit_method_size_limit(spark, odd_dir, capsys):
    ingest.read_csv_feed(spark, odd_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_unquoted_lines_are_parsed_with_whole_stage_codegen(spark, odd_dir):
    generate_prefixes = re.findall(
        r"(\S+) Generate ", get_executed_plan(ingest.read_csv_feed(spark, odd_dir))
    )
    assert [prefix[0] for prefix in generate_prefixes] == ["*", "*"]


@pytest.mark.parametrize(("values", "is_broadcast"), [(1, True), (5000, False)])
def test_table_small_on_disk_is_broadcast_only_if_rows_are_small(
    new_session, values, is_broadcast
):
    session = new_session(as_on_large_data=False)
    lookup_df = materialize(
        session.range(400).selectExpr("id", f"array_repeat(0D, {values}) AS series"),
        "series",
    )
    assert estimate_size_bytes(lookup_df) < 100_000
    joined_df = lookup(session.range(1000), lookup_df, ["id"]).selectExpr(
        "size(series)"
    )
    assert ("BroadcastExchange" in get_executed_plan(joined_df)) == is_broadcast


def collect_task_metrics(spark, action) -> list[dict]:
    """Run ``action`` and return the metrics of all its tasks from the Spark event log."""
    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    flush_events = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    flush_events()
    with log_path.open("rb") as log_file:
        log_file.seek(0, 2)
        action()
        flush_events()
        task_end_events = [
            json.loads(line)
            for line in log_file
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ]
    return [event["Task Metrics"] for event in task_end_events]


def count_shuffle_write_rows(spark, action) -> int:
    """Count the shuffle records written across all jobs triggered by ``action``."""
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in collect_task_metrics(spark, action)
    )


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (quality.stuck_sensor_runs, 1.2),
        (quality.reporting_gaps, 1.2),
        (anomalies.zscore_anomalies, 1.2),
        (anomalies.anomaly_flag_revisions, 1.2),
        # Exact medians for the hub station (10% of the rows) need several extra shuffles of just those rows.
        (anomalies.hour_of_day_anomalies, 2),
    ],
)
def test_readings_are_shuffled_once_per_query(splitting, query, most):
    data_dir = require_sample_dir("sf0.01")
    shuffle_write_rows = count_shuffle_write_rows(
        splitting,
        lambda: query(splitting, data_dir).write.format("noop").mode("append").save(),
    )
    assert (
        0.9
        < shuffle_write_rows / tables.read_measurements(splitting, data_dir).count()
        < most
    )


def test_nearest_source_search_does_not_reshuffle_settled_stations(new_session):
    session = new_session(as_on_large_data=False)
    num_stations = 5000
    num_hops = 12
    stations_df = session.range(num_stations).selectExpr("string(id) AS station_id")
    edges_df = session.range(num_hops).selectExpr(
        "string(id + 1) src_station_id", "string(id) dst_station_id", "1D distance_m"
    )
    graph = Network(stations_df, edges_df)
    sources_df = stations_df.where(f"int(station_id) >= {num_hops}")
    result_rows = []
    assert (
        count_shuffle_write_rows(
            session,
            lambda: result_rows.extend(
                find_nearest_sources(graph, sources_df).collect()
            ),
        )
        < 2.1 * num_stations
    )
    assert max(row.distance_m for row in result_rows) == num_hops


def make_noop_write_action(query, spark, data_dir):
    return lambda: query(spark, data_dir).write.format("noop").mode("append").save()


@pytest.fixture(scope="module")
def line_dir(tmp_path_factory) -> str:
    """Write a linear network of 10 stations with 120 hourly readings each."""
    station_ids = [f"S{i}" for i in range(10)]
    rows = [
        row
        for station_id in station_ids
        for row in make_hourly_readings(station_id, [hour // 8 for hour in range(120)])
    ]
    wind_observation = {"grid_lat": 0, "grid_lon": 0, "speed_ms": 2, "from_deg": 90}
    return write_tables(
        tmp_path_factory.mktemp("line"),
        measurements=[
            {"reading_id": i, "received_at": make_timestamp(0), **row}
            for i, row in enumerate(rows)
        ],
        stations=[
            {"station_id": station_id, "lat": 0, "lon": i / 1000}
            for i, station_id in enumerate(station_ids)
        ],
        station_edges=[
            {"src_station_id": src, "dst_station_id": dst}
            for src, dst in zip(station_ids, station_ids[1:])
        ],
        wind_grid=[
            {"wind_id": hour, "observed_at": make_timestamp(hour), **wind_observation}
            for hour in range(120)
        ],
    )


def test_wind_propagation_does_not_reshuffle_all_hours_each_step(spark, line_dir):
    assert (
        count_shuffle_write_rows(
            spark, make_noop_write_action(network.wind_propagation, spark, line_dir)
        )
        < 4 * 1200
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.stuck_sensor_runs,
        summaries.hourly_series,
        summaries.next_hour_features,
        network.link_lag_correlation,
        summaries.pollution_rose,
    ],
)
def test_rows_per_task_stay_bounded_on_large_inputs(new_session, line_dir, query):
    session = new_session(as_on_large_data=False)
    session.conf.set(MIN_TABLE_BYTES_SETTING, "0")
    session.conf.set(TASK_ROWS_SETTING, "60")
    task_metrics = collect_task_metrics(
        session, make_noop_write_action(query, session, line_dir)
    )
    assert (
        max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in task_metrics
        )
        < 1200 / 2
    )


def test_wind_join_bounds_rows_per_task_without_broadcast(new_session, line_dir):
    session = new_session(as_on_large_data=False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MIN_TABLE_BYTES_SETTING, "0")
    session.conf.set(TASK_ROWS_SETTING, "60")
    task_metrics = collect_task_metrics(
        session, make_noop_write_action(summaries.pollution_rose, session, line_dir)
    )
    assert (
        max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in task_metrics
        )
        < 1200 / 2
    )
