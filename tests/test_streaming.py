"""Streaming job tests: late data, window finalization, and restarts without data loss or duplicates."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hazeline.forecast.examples import build_labelled_examples
from hazeline.forecast.models import Forecaster, fit_one, random_forest
from hazeline.operators.cleaning import clean_readings
from hazeline.operators.scoring import station_profiles, with_pollution_index
from hazeline.plans import streams
from hazeline.plans.shared_sql import CALENDAR_EXPRS, FILLED_VALUE_EXPRS, PARSED_CTE
from hazeline.scratch import materialize
from hazeline.sources import schemas, tables
from hazeline.streaming import windows
from hazeline.streaming.feed import watch_csv_files
from hazeline.streaming.forecasting import RetrainingForecaster
from hazeline.streaming.gate import LateDataRouter
from hazeline.streaming.monitor import (
    run_monitor,
    start_alerts,
    start_monitor,
    start_window_statistics,
)
from hazeline.streaming.running import StreamJob
from hazeline.streaming.sinks import AppendSink, VersionedTable
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    make_timestamp,
    csv_line,
    create_df,
    make_reading,
    create_measurements_df,
    run_sql,
    make_hourly_readings,
    to_arrow_table,
    collect_sorted_tuples,
    write_tables,
)


class StreamingJobHarness:
    """Manage input and output directories that persist across restarts of a streaming job."""

    def __init__(self, spark, root: Path) -> None:
        self.spark, self.root = spark, root
        self.in_dir = str(root / "in")
        self.out_dir = str(root / "out")
        self._deliveries = 8
        (root / "in").mkdir()

    def land(self, *rows: dict) -> None:
        """Atomically add a delivery directory. Numbering passes 9 to expose incorrect lexicographic ordering."""
        self._deliveries += 1
        staging_dir = self.root / str(self._deliveries)
        staging_dir.mkdir()
        (staging_dir / "gateway.csv").write_text(
            "\n".join([CSV_HEADER, *map(csv_line, rows)])
        )
        staging_dir.rename(self.root / "in" / staging_dir.name)

    def land_file(self, name: str, mtime_offset_seconds: int, *rows: dict) -> None:
        """Atomically add a standalone file whose modification time is offset from a fixed timestamp."""
        (self.root / name).write_text("\n".join([CSV_HEADER, *map(csv_line, rows)]))
        os.utime(self.root / name, (1.7e9 + mtime_offset_seconds,) * 2)
        (self.root / name).rename(self.root / "in" / name)

    def job(self) -> StreamJob:
        return StreamJob(self.spark, self.out_dir)

    def gate(self, job: StreamJob) -> LateDataRouter:
        return LateDataRouter(job, watch_csv_files(self.spark, self.in_dir))


@pytest.fixture
def drill(spark, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path)


@pytest.mark.parametrize("as_backlog", [False, True])
def test_late_data_routing_is_independent_of_batching(drill, as_backlog):
    deliveries = [
        [make_reading("A", "soon", 0)],
        [
            make_reading(None, make_timestamp(5), None),
            make_reading("A", make_timestamp(0), 1),
        ],
        [
            make_reading("A", make_timestamp(3), 2),
            make_reading("A", make_timestamp(2, 59), 3),
            make_reading("A", make_timestamp(9), 4),
        ],
        [make_reading("A", make_timestamp(6), 5)],
    ]
    for delivery_number, rows in enumerate(deliveries, 1):
        drill.land(*rows)
        if not as_backlog or delivery_number == len(deliveries):
            with drill.job() as job:
                router = drill.gate(job)
                job.catch_up()
    assert collect_sorted_tuples(router.late.read(), "pm25", "behind_seconds") == [
        (3, 60),
        (5, 3600),
    ]
    assert [row.pm25 for row in router.on_time.read().orderBy("arrival").collect()] == [
        0,
        None,
        1,
        2,
        4,
    ]


def test_monitor_finalizes_open_window_after_restart(drill, capsys):
    def run_and_collect():
        with drill.job() as job:
            scored_sink = start_monitor(job, drill.in_dir)
            job.catch_up()
        return collect_sorted_tuples(scored_sink.read(), "pm25", "is_anomaly")

    drill.land(
        *(make_reading("A", make_timestamp(0, minute), 10) for minute in range(10)),
        make_reading("B", make_timestamp(2, 59), 1),
    )
    assert run_and_collect() == []
    drill.land(
        make_reading("A", make_timestamp(0, 1), 99),
        make_reading("A", make_timestamp(0, 59), 21),
        make_reading(None, make_timestamp(3), None),
    )
    drill.land(make_reading("A", make_timestamp(0, 30), 99))
    assert run_and_collect() == run_and_collect() == [(10, 0)] * 10 + [(21, 1)]
    [alert] = [
        json.loads(line.removeprefix("anomaly"))
        for line in capsys.readouterr().out.splitlines()
    ]
    assert list(alert) == ["ts", "station_id", "pm25", "pollution_index", "z_pm25"]


@pytest.mark.parametrize("as_backlog", [False, True])
@pytest.mark.parametrize(
    "files",
    [{"batch_9.csv": 0, "batch_10.csv": 0}, {"west.csv": 0, "east.csv": 1}],
    ids=str,
)
def test_standalone_files_are_separate_deliveries_even_in_backlog(
    spark, drill, files, as_backlog
):
    deliveries = [{4: 1, 5: 2}, {4: 99, 0: 7, 9: 3}]
    for (name, mtime_offset), pm25_by_hour in zip(files.items(), deliveries):
        drill.land_file(
            name,
            mtime_offset,
            *(
                make_reading("A", make_timestamp(hour), value)
                for hour, value in pm25_by_hour.items()
            ),
        )
        if not as_backlog or pm25_by_hour is deliveries[-1]:
            output_df = run_monitor(spark, drill.in_dir, drill.out_dir, poll_every=None)
    assert collect_sorted_tuples(output_df, "ts", "pm25") == [
        (make_timestamp(4), 1),
        (make_timestamp(5), 2),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{drill.out_dir}/late"), "ts", "pm25"
    ) == [(make_timestamp(0), 7)]


def test_file_with_old_mtime_is_ingested(spark, drill):
    drill.land_file("new.csv", 9 * 24 * 3600, make_reading("A", make_timestamp(4), 1))
    run_monitor(spark, drill.in_dir, drill.out_dir, poll_every=None)
    drill.land_file(
        "old.csv",
        0,
        make_reading("A", make_timestamp(5), 2),
        make_reading("A", make_timestamp(9), 3),
    )
    assert collect_sorted_tuples(
        run_monitor(spark, drill.in_dir, drill.out_dir, poll_every=None), "pm25"
    ) == [(1,), (2,)]


def test_monitor_file_listing_stays_bounded_across_batches(drill):
    with drill.job() as job:
        scored_sink = start_monitor(job, drill.in_dir)
        for hour in range(10):
            drill.land(make_reading("A", make_timestamp(hour), hour))
            job.catch_up()
    assert collect_sorted_tuples(scored_sink.read(), "pm25") == [
        (hour,) for hour in range(7)
    ]
    for watched_dir in ("on_time", "_progress/stored/new"):
        assert len(list(Path(drill.out_dir, watched_dir).glob("[!.]*"))) <= 3
    with drill.job() as job:
        assert drill.gate(job).on_time.read().count() == 10


def test_sink_failure_stops_job_and_batch_retry_is_idempotent(drill, monkeypatch):
    original_write = AppendSink.write

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("disk gone")

    drill.land(*make_hourly_readings("A", range(5)))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk gone"
    ), drill.job() as job:
        patch.setattr(AppendSink, "write", write_then_fail)
        start_monitor(job, drill.in_dir)
        job.run_until_failure()
    assert not any(query.isActive for query in job.queries)

    drill.land(make_reading("A", make_timestamp(5), 5))
    with drill.job() as job:
        scored_sink = start_monitor(job, drill.in_dir)
        job.catch_up()
    assert collect_sorted_tuples(scored_sink.read(), "pm25") == [(0,), (1,), (2,)]


def test_out_of_order_reading_merges_sessions_at_exact_30_minute_gap(drill):
    with drill.job() as job:
        read_silences = job.append_parquet(
            "silences", windows.detect_silences(drill.gate(job).on_time.read_stream())
        )
        drill.land(
            *(
                make_reading(station, make_timestamp(hour), None)
                for station in "AB"
                for hour in (0, 1)
            )
        )
        job.catch_up()
        drill.land(
            make_reading("A", make_timestamp(0.5), None),
            make_reading("C", make_timestamp(1, 1), None),
            make_reading(None, make_timestamp(3.5), None),
        )
        job.catch_up()
    assert collect_sorted_tuples(read_silences()) == [
        ("A", make_timestamp(0), make_timestamp(1)),
        ("B", make_timestamp(0), make_timestamp(0)),
        ("B", make_timestamp(1), make_timestamp(1)),
    ]


REFERENCE_SQL_BY_STREAM = {
    streams.stream_late_readings: streams.LATE_LINES_SQL,
    streams.stream_latest_state: streams.LATEST_STATE_SQL,
    streams.stream_history_scores: streams.INSTANT_SCORES_SQL,
    streams.stream_zone_trend: streams.ZONE_TREND_SQL,
    streams.stream_silent_stations: streams.SILENCES_SQL,
    streams.stream_hourly_propagation: streams.HOURLY_PROPAGATION_SQL,
}


@pytest.fixture(scope="module")
def before_the_last_delivery(tmp_path_factory) -> str:
    tables = generate_edge_case_tables()
    last_drop_no = tables["feed_lines"][-1]["drop_no"]
    tables["feed_lines"] = [
        line for line in tables["feed_lines"] if line["drop_no"] < last_drop_no
    ]
    return write_tables(tmp_path_factory.mktemp("earlier"), **tables)


@pytest.mark.parametrize("query", list(REFERENCE_SQL_BY_STREAM))
def test_restarted_job_matches_reference_sql(
    spark, before_the_last_delivery, odd_dir, tmp_path, query
):
    query(spark, before_the_last_delivery, str(tmp_path))
    assert_same_rows(
        query(spark, odd_dir, str(tmp_path)),
        run_sql(REFERENCE_SQL_BY_STREAM[query], odd_dir),
    )


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_window_stats,
        streams.stream_anomaly_alerts,
        streams.stream_clean_readings,
    ],
)
def test_history_replay_ingests_new_files_after_restart(spark, tmp_path, query):
    rows = [
        make_reading(
            "A", make_timestamp(0, 4 * n), 50 if n % 15 == 14 else 10, reading_id=n
        )
        for n in range(120)
    ]
    (tmp_path / "tables").mkdir()
    data_dir = write_tables(tmp_path / "tables", measurements=rows[:70])
    initial_count = len(
        collect_sorted_tuples(query(spark, data_dir, f"{tmp_path}/out"))
    )
    create_df(spark, rows[65:], schemas.MEASUREMENTS_SCHEMA).write.mode(
        "append"
    ).parquet(f"{data_dir}/measurements.parquet")
    resumed_output = to_arrow_table(query(spark, data_dir, f"{tmp_path}/out"))
    assert 0 < initial_count < resumed_output.num_rows
    assert_same_rows(resumed_output, query(spark, data_dir, f"{tmp_path}/unbroken"))


@pytest.mark.parametrize(("rows", "on_disk"), [(1000, False), (10**7, True)])
def test_state_store_uses_rocksdb_unless_table_fits_in_heap(drill, rows, on_disk):
    drill.land(make_reading("A", make_timestamp(0), 1))
    with StreamJob.sized_for(drill.spark.range(rows), drill.out_dir) as job:
        job.append_parquet(
            "clean", windows.deduplicate_stream(drill.gate(job).on_time.read_stream())
        )
        job.catch_up()
        [state_operator] = job.queries[-1].lastProgress.stateOperators
    assert (
        any("rocksdb" in metric for metric in state_operator.customMetrics) == on_disk
    )


def test_large_state_store_does_one_lookup_per_new_reading(drill):
    drill.land(make_reading("A", make_timestamp(0), 1))
    with StreamJob.sized_for(drill.spark.range(10**12), drill.out_dir) as job:
        job.append_parquet(
            "clean", windows.deduplicate_stream(drill.gate(job).on_time.read_stream())
        )
        job.catch_up()
        state_operators = [
            op
            for progress in job.queries[-1].recentProgress
            for op in progress.stateOperators
        ]
    assert max(op.customMetrics["rocksdbGetCount"] for op in state_operators) == 1


def test_versioned_table_deletes_only_old_versions_from_current_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id long").write(0, spark.range(0, 1))
    table = VersionedTable(spark, str(tmp_path), "id long")
    for batch_id in (1, 2, 3, 4, 5, 5):
        table.write(batch_id, table.read(before=batch_id).selectExpr("id + 1 AS id"))
    assert collect_sorted_tuples(table.read()) == [(5,)]
    assert sorted(
        int(batch_dir.name.removeprefix("batch=")) for batch_dir in tmp_path.iterdir()
    ) == [0, 3, 4, 5]


@pytest.mark.parametrize("salted", [False, True])
def test_stream_deduplication_keeps_one_intact_row_per_key_after_restart(
    spark, splitting, odd_dir, tmp_path, salted
):
    valid_rows_sql = f"""WITH {PARSED_CTE} SELECT DISTINCT station_id, ts, reading_id, {FILLED_VALUE_EXPRS}, {CALENDAR_EXPRS}
        FROM parsed WHERE station_id IS NOT NULL AND ts IS NOT NULL AND isfinite(pm25)"""
    valid_rows = {
        tuple(row.values()) for row in run_sql(valid_rows_sql, odd_dir).to_pylist()
    }
    initial_session, restart_session = (
        (splitting, spark) if salted else (spark, splitting)
    )
    streams.stream_clean_readings(initial_session, odd_dir, str(tmp_path))
    deduplicated_rows = collect_sorted_tuples(
        streams.stream_clean_readings(restart_session, odd_dir, str(tmp_path))
    )
    assert len(list((tmp_path / "_progress/clean/state").iterdir())) == 1 + salted
    assert set(deduplicated_rows) <= valid_rows
    assert [row[:2] for row in deduplicated_rows] == sorted(
        {row[:2] for row in valid_rows}
    )


def test_stream_forecasts_match_saved_model_when_history_changes_between_runs(
    spark, before_the_last_delivery, odd_dir, tmp_path, tmp_path_factory
):
    def get_model_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns for path in (tmp_path / "model").rglob("*")
        }

    streams.stream_forecast(spark, before_the_last_delivery, str(tmp_path))
    initial_mtimes = get_model_mtimes()
    changed_tables = generate_edge_case_tables() | {
        "measurements": make_hourly_readings("A", range(500, 560))
    }
    changed_dir = write_tables(tmp_path_factory.mktemp("changed"), **changed_tables)
    stream_forecasts_df = streams.stream_forecast(spark, changed_dir, str(tmp_path))
    assert get_model_mtimes() == initial_mtimes
    lags_df, readings_df = (
        spark.createDataFrame(run_sql(sql, odd_dir)).withColumn(
            "ts", F.col("ts").cast("timestamp")
        )
        for sql in (streams.LIVE_LAGS_SQL, streams.MONITORED_READINGS_SQL)
    )
    features_df = lags_df.join(readings_df.drop("pm25"), ["station_id", "ts"])
    batch_forecasts_df = (
        Forecaster.load(spark, f"{tmp_path}/model")
        .predict(features_df)
        .select(*stream_forecasts_df.columns)
    )
    assert to_arrow_table(batch_forecasts_df).num_rows > 100
    assert_same_rows(stream_forecasts_df, batch_forecasts_df)


def test_drift_triggers_retraining_and_new_model_survives_restart(spark, drill):
    history_df = clean_readings(
        create_measurements_df(
            spark, make_hourly_readings("A", [10 + hour % 3 for hour in range(60)])
        )
    )
    profiles_df = materialize(station_profiles(history_df), "profiles")
    fit_one(
        build_labelled_examples(with_pollution_index(history_df)), random_forest(2, 2)
    ).save(f"{drill.root}/first")

    for minutes in (range(181), range(181, 301)):
        drill.land(
            *(
                make_reading("A", make_timestamp(0, minute), 100 + minute % 3)
                for minute in minutes
            )
        )
        with drill.job() as job:
            feed = watch_csv_files(spark, drill.in_dir)
            forecaster = RetrainingForecaster(
                job, feed, profiles_df, f"{drill.root}/first", random_forest(2, 2)
            )
            job.catch_up()

    drift_checks = collect_sorted_tuples(
        forecaster.checks.read(),
        "window_start",
        "model_version",
        "drifted",
        "next_version",
    )
    assert drift_checks == [
        (make_timestamp(0), 0, True, 1),
        (make_timestamp(1), 1, False, 1),
        (make_timestamp(2), 1, False, 1),
    ]
    forecast_stats_df = (
        forecaster.forecasts.read()
        .groupBy("model_version")
        .agg(F.count("*"), F.avg("prediction"))
    )
    assert collect_sorted_tuples(forecast_stats_df.toDF("version", "rows", "mean")) == [
        (0, 59, pytest.approx(11, abs=1)),
        (1, 120, pytest.approx(101, abs=1)),
    ]


def test_model_refresh_retrains_on_level_shift(spark, tmp_path):
    raw_lines = [
        csv_line(make_reading("A", make_timestamp(60, minute), 100 + minute % 3))
        for minute in range(241)
    ]
    feed_rows = [
        {"line_seq": n, "drop_no": n // 181, "raw_line": line}
        for n, line in enumerate(raw_lines)
    ]
    data_dir = write_tables(
        tmp_path,
        measurements=make_hourly_readings("A", [10 + hour % 3 for hour in range(60)]),
        feed_lines=feed_rows,
    )
    drift_checks = collect_sorted_tuples(
        streams.stream_model_refresh(spark, data_dir),
        "window_start",
        "drifted",
        "next_version",
    )
    assert drift_checks == [
        (make_timestamp(60), True, 1),
        (make_timestamp(61), False, 1),
    ]


def test_model_refresh_detects_drift_in_later_deliveries(spark, tmp_path):
    raw_lines = [
        csv_line(
            make_reading(
                "A", make_timestamp(60, minute), (10, 100)[minute >= 60] + minute % 3
            )
        )
        for minute in range(241)
    ]
    feed_rows = [
        {"line_seq": n, "drop_no": int(n >= 60), "raw_line": line}
        for n, line in enumerate(raw_lines)
    ]
    history = make_hourly_readings("A", [10 + hour % 3 for hour in range(60)])
    data_dir = write_tables(tmp_path, measurements=history, feed_lines=feed_rows[:60])
    create_df(spark, feed_rows[60:], schemas.FEED_LINES_SCHEMA).write.parquet(
        f"{data_dir}/later_feed_lines.parquet"
    )
    drift_checks = collect_sorted_tuples(
        streams.stream_model_refresh(spark, data_dir),
        "window_start",
        "drifted",
        "next_version",
    )
    assert drift_checks == [
        (make_timestamp(60), False, 0),
        (make_timestamp(61), True, 1),
    ]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write synthetic data: 30 stations with 20 readings in five minutes and one spike each, plus one hot key."""
    rows = [
        make_reading(
            f"S{n % 30}", make_timestamp(0, n // 30 / 4), 500.0 if n < 30 else n % 7
        )
        for n in range(600)
    ]
    rows += [
        *(make_reading("S0", make_timestamp(0), -n) for n in range(300)),
        make_reading(None, make_timestamp(9), 1.0),
    ]
    rows_with_ids = [
        {"reading_id": reading_id, "received_at": make_timestamp(9), **row}
        for reading_id, row in enumerate(rows)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        measurements=rows_with_ids + rows_with_ids[:50],
    )


def replay_history(
    spark, data_dir: str, out_dir: Path, start_query
) -> tuple[AppendSink, int]:
    """Stream the full history through a job and return its sink and the number of state rows updated."""
    with StreamJob(spark, str(out_dir)) as job:
        sink = start_query(
            job, tables.read_measurements_stream(spark, data_dir), "reading_id"
        )
        job.catch_up()
        state_operators = [
            op
            for progress in job.queries[0].recentProgress
            for op in progress.stateOperators
        ]
    return sink, sum(op.numRowsUpdated for op in state_operators)


def test_window_statistics_update_far_fewer_state_rows_than_readings(
    spark, crowded_dir, tmp_path
):
    stats_sink, num_state_updates = replay_history(
        spark, crowded_dir, tmp_path, start_window_statistics
    )
    assert_same_rows(
        stats_sink.read(), run_sql(streams.WINDOW_STATISTICS_SQL, crowded_dir)
    )
    assert stats_sink.read().count() == 30 and 4 < num_state_updates < 20


def test_window_statistics_recover_from_failure_after_sink_write(
    spark, crowded_dir, tmp_path, monkeypatch
):
    original_write = AppendSink.write

    def write_then_fail(sink, batch_id, batch_df):
        original_write(sink, batch_id, batch_df)
        if not sink.read().isEmpty():
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(AppendSink, "write", write_then_fail)
        replay_history(spark, crowded_dir, tmp_path, start_window_statistics)
    stats_sink, _ = replay_history(
        spark, crowded_dir, tmp_path, start_window_statistics
    )
    assert_same_rows(
        stats_sink.read(), run_sql(streams.WINDOW_STATISTICS_SQL, crowded_dir)
    )


def test_alerts_update_far_fewer_state_rows_than_readings(spark, crowded_dir, tmp_path):
    alerts_sink, num_state_updates = replay_history(
        spark, crowded_dir, tmp_path, start_alerts
    )
    assert_same_rows(
        alerts_sink.read(), run_sql(streams.WINDOW_ALERTS_SQL, crowded_dir)
    )
    assert alerts_sink.read().count() == 30 and 4 < num_state_updates < 20
