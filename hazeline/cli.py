"""Command-line interface for the batch job, the streaming monitor, and the built-in queries."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from hazeline.jobs.batch import run_batch
from hazeline.plans.catalog import discover_queries, get_query_summary, writes_files
from hazeline.session import build_session
from hazeline.sources.stored import write_parquet
from hazeline.streaming.monitor import POLL_INTERVAL, WindowConfig, run_monitor


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:<30}{get_query_summary(query)}")
    else:
        options.run(build_session(f"hazeline {options.command}"), options)


def _run_batch_command(spark: SparkSession, options: Namespace) -> None:
    reports = run_batch(
        spark,
        options.data_dir,
        options.out_dir,
        options.files,
        options.multiline,
        options.one_hot,
    )
    reports["forecast_metrics"].show()
    print(f"Reports written to {options.out_dir}")


def _run_monitor_command(spark: SparkSession, options: Namespace) -> None:
    window_config = WindowConfig(options.window, options.allowance, options.threshold)
    poll_interval = None if options.once else options.poll
    run_monitor(
        spark,
        options.in_dir,
        options.out_dir,
        window_config,
        options.partitions,
        poll_interval,
    )


def _run_query_command(spark: SparkSession, options: Namespace) -> None:
    query = discover_queries()[options.name]
    result = query(
        spark, options.data_dir, *([options.out_dir] if writes_files(query) else [])
    )
    if options.out_dir:
        result = write_parquet(result, f"{options.out_dir}/result")
    result.show()


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hazeline",
        description="Air-quality analytics for the stations of a transit network.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the ready-made queries")

    batch = subparsers.add_parser(
        "batch", help="turn CSV and JSON inputs into reports and forecasts"
    )
    batch.add_argument(
        "data_dir",
        help="holds stations.csv, edges.csv, and measurements.csv or uploads.json or both",
    )
    batch.add_argument("out_dir", help="receives one folder per report")
    batch.add_argument("--files", type=int, help="the most files per report")
    batch.add_argument(
        "--multiline", action="store_true", help="quoted values may hold line breaks"
    )
    batch.add_argument(
        "--one-hot",
        action="store_true",
        help="one model input per station; for small networks",
    )
    batch.set_defaults(run=_run_batch_command)

    defaults = WindowConfig()
    monitor = subparsers.add_parser(
        "monitor", help="watch a folder for CSV files and report anomalies"
    )
    monitor.add_argument("in_dir", help="the folder to watch")
    monitor.add_argument(
        "out_dir", help="receives the scored readings, the late lines and the progress"
    )
    monitor.add_argument(
        "--window",
        type=_parse_minutes,
        default=defaults.window,
        help="window length in minutes (60)",
    )
    monitor.add_argument(
        "--allowance",
        type=_parse_minutes,
        default=defaults.allowance,
        help="minutes to wait for delays (120)",
    )
    monitor.add_argument(
        "--threshold",
        type=float,
        default=defaults.threshold,
        help="the z-score of an anomaly (3)",
    )
    monitor.add_argument(
        "--partitions", type=int, help="parts of the state; fixed at the first start"
    )
    monitor.add_argument(
        "--poll",
        type=_parse_seconds,
        default=POLL_INTERVAL,
        help="seconds between looks at the folder (10)",
    )
    monitor.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    monitor.set_defaults(run=_run_monitor_command)

    query = subparsers.add_parser(
        "query",
        help="run a ready-made query over Parquet tables and show its first rows",
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the command list"
    )
    query.add_argument("data_dir", help="holds the Parquet tables")
    query.add_argument(
        "out_dir",
        nargs="?",
        help="receives the whole result as Parquet, and the query's own files",
    )
    query.set_defaults(run=_run_query_command)
    return parser
