"""Tests for the batch job, incrementally updated tables and the CLI."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pytest import approx

from hazeline.cli import main
from hazeline.jobs.history import DailySummary
from hazeline.plans import anomalies
from hazeline.plans.catalog import discover_queries
from hazeline.sources import stored
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    make_timestamp,
    csv_line,
    make_reading,
    create_measurements_df,
    run_sql,
    make_hourly_readings,
    collect_sorted_tuples,
)

REPORT_SORT_COLUMNS = {
    "station_stats": "pm25_mean",
    "peaks": "pm25_mean_hour",
    "anomalies": "z_pm25",
    "graph_metrics": "pagerank",
    "propagation": "pi_after",
}


def read_report(report_dir) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, sorted(report_dir.glob("*.csv"))))


def test_daily_table_file_count_stays_bounded_across_updates(new_session, tmp_path):
    session = new_session(as_on_large_data=False)
    table = stored.DailyTable(session, str(tmp_path), "version int, reading_date date")
    for version in range(6):
        date_expr = (
            f"DATE '2024-03-04' + int(id % {1 if version else 2}) AS reading_date"
        )
        table.replace_dates(
            session.range(0, 8, numPartitions=4).selectExpr(
                f"{version} AS version", date_expr
            )
        )
    assert set(collect_sorted_tuples(table.read())) == {
        (5, make_timestamp(0).date()),
        (0, make_timestamp(24).date()),
    }
    assert (
        len(list(tmp_path.glob("update-*")))
        == len(list(tmp_path.glob("update-*/*/*.parquet")))
        == 3
    )


class TestDailySummary:
    FIRST = [
        make_reading("A", make_timestamp(hour), 10, reading_id=10 + hour)
        for hour in (0, 1, 24, 48)
    ]
    EARLIER_COPIES = [
        make_reading("A", make_timestamp(0), 30, reading_id=1),
        make_reading("A", make_timestamp(24), None, reading_id=2),
    ]
    EXPECTED = [(make_timestamp(0).date(), 2, 20), (make_timestamp(48).date(), 1, 10)]

    def test_later_batch_updates_or_retracts_readings_and_replay_is_idempotent(
        self, spark, tmp_path
    ):
        summary = DailySummary(spark, str(tmp_path))
        for batch in (self.FIRST, self.EARLIER_COPIES, self.FIRST):
            summary.apply(create_measurements_df(spark, batch))
        assert (
            collect_sorted_tuples(
                summary.read(), "reading_date", "readings", "pm25_mean"
            )
            == self.EXPECTED
        )

    def test_retry_recovers_from_failure_between_ledger_and_summary_writes(
        self, spark, tmp_path, monkeypatch
    ):
        summary = DailySummary(spark, str(tmp_path))
        original_publish = stored.publish
        summary.apply(create_measurements_df(spark, self.FIRST))

        def fail_on_summary_publish(df, parent_dir, *args):
            if parent_dir.endswith("summary"):
                raise InterruptedError
            original_publish(df, parent_dir, *args)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(stored, "publish", fail_on_summary_publish)
            summary.apply(create_measurements_df(spark, self.EARLIER_COPIES))
        summary.apply(create_measurements_df(spark, self.EARLIER_COPIES))
        assert (
            collect_sorted_tuples(
                summary.read(), "reading_date", "readings", "pm25_mean"
            )
            == self.EXPECTED
        )


class TestCommandLine:
    def test_list_describes_every_query(self, capsys):
        main(["list"])
        assert [
            line.split()[0] for line in capsys.readouterr().out.splitlines()
        ] == list(discover_queries())

    def test_query_writes_full_result(self, spark, odd_dir, tmp_path):
        main(["query", "anomaly_counts", odd_dir, str(tmp_path)])
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/result"),
            run_sql(anomalies.FLAGS_PER_STATION_SQL, odd_dir),
        )

    def test_batch_reads_plain_csv_files(self, spark, tmp_path):
        rows = make_hourly_readings("A", [10] * 30 + [90]) + make_hourly_readings(
            "B", range(31)
        )
        (tmp_path / "measurements.csv").write_text(
            "\n".join([CSV_HEADER, *map(csv_line, rows + rows[:3])])
        )
        (tmp_path / "stations.csv").write_text(
            "station_id,name,lat,lon,zone,transport_type\nA\nB\nB\n"
        )
        (tmp_path / "edges.csv").write_text(
            "src_station_id,dst_station_id,distance_m,line_id\nA,B,5,L1\nB,A,5,L1\n"
        )
        main(["batch", str(tmp_path), f"{tmp_path}/out", "--files", "1", "--one-hot"])
        assert read_report(tmp_path / "out/anomaly_counts").values.tolist() == [
            ["A", 1]
        ]
        assert read_report(tmp_path / "out/graph_metrics").values.tolist() == [
            ["A", 2, 1],
            ["B", 2, 1],
        ]
        assert list(read_report(tmp_path / "out/predictions/metrics").model) == [
            "RandomForest",
            "GBT",
        ]

    def test_monitor_processes_available_files(self, spark, tmp_path):
        (tmp_path / "in").mkdir()
        (tmp_path / "in/readings.csv").write_text(
            "\r\n".join(
                [CSV_HEADER, *map(csv_line, make_hourly_readings("A", [1, 2, 3]))]
            )
        )
        main(
            [
                "monitor",
                f"{tmp_path}/in",
                f"{tmp_path}/out",
                "--once",
                "--window",
                "30",
                "--allowance",
                "10",
            ]
        )
        assert collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/out/data"), "window_end", "pm25"
        ) == [(make_timestamp(0.5), 1), (make_timestamp(1.5), 2)]
