"""Tests for summary statistics: approximations against exact values, and edge cases of the other aggregations."""

from __future__ import annotations

import pandas as pd
import pytest
from pytest import approx

from hazeline.operators import hourly, quality, statistics
from hazeline.operators.cleaning import clean_readings
from hazeline.plans import summaries
from hazeline.plans.quality import CLEAN_READINGS_SQL, reporting_stations_estimate
from hazeline.plans.shared_sql import PARSED_CTE
from tests.support import (
    make_timestamp,
    make_reading,
    create_measurements_df,
    run_sql,
    make_hourly_readings,
    to_pandas,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def exact(odd_dir) -> pd.DataFrame:
    return run_sql(CLEAN_READINGS_SQL, odd_dir).to_pandas()


def assert_is_percentile(value: float, values: pd.Series, quantile: float) -> None:
    min_rank = (values < value).sum() + 1
    max_rank = (values <= value).sum()
    tolerance = 1 + len(values) / 10_000
    assert min_rank <= max_rank, "not one of the values"
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_station_statistics(splitting, odd_dir, exact):
    stats_pdf = to_pandas(summaries.station_stats(splitting, odd_dir)).set_index(
        "station_id"
    )
    assert sorted(stats_pdf.index) == sorted(set(exact.station_id))
    for station_id, group in exact.groupby("station_id"):
        actual = stats_pdf.loc[station_id]
        expected = [
            group.pm25.mean(),
            group.pm25.min(),
            group.pm25.max(),
            group.co2.mean(),
            group.noise_db.mean(),
        ]
        assert list(actual.drop("pm25_p95")) == approx(expected)
        assert_is_percentile(actual.pm25_p95, group.pm25, 0.95)


def test_line_quantiles(splitting, odd_dir, exact):
    pm25_by_group = {
        ("line", line_id or None): group.pm25
        for line_id, group in exact.groupby(exact.line_id.fillna(""))
    }
    pm25_by_group["network", None] = exact.pm25
    actual = collect_sorted_tuples(summaries.line_pm25_quantiles(splitting, odd_dir))
    assert len(actual) == len(pm25_by_group)
    for scope, line_id, num_readings, *percentiles in actual:
        assert num_readings == len(pm25_by_group[scope, line_id])
        for value, quantile in zip(percentiles, (0.5, 0.95, 0.99)):
            assert_is_percentile(value, pm25_by_group[scope, line_id], quantile)


def test_percentiles_stay_within_error_bound_when_sketches_are_merged(spark):
    num_rows = 300_000
    permuted_df = spark.range(num_rows, numPartitions=7).selectExpr(
        "'L1' AS line_id", f"double(id * 7919 % {num_rows}) AS pm25"
    )
    for percentiles in collect_sorted_tuples(
        statistics.line_quantiles(permuted_df), "pm25_p50", "pm25_p95", "pm25_p99"
    ):
        assert percentiles == approx(
            [quantile * num_rows - 1 for quantile in (0.5, 0.95, 0.99)],
            abs=1 + num_rows / 10_000,
        )


def test_reporting_station_estimate_is_exact_at_low_cardinality(splitting, odd_dir):
    station_hours_sql = "SELECT station_id, date_trunc('hour', ts) AS hour FROM parsed WHERE station_id NOTNULL AND ts NOTNULL"
    raw_pdf = run_sql(f"WITH {PARSED_CTE} {station_hours_sql}", odd_dir).to_pandas()

    def count_stations_in_trailing_24h(hour):
        return raw_pdf.station_id[
            raw_pdf.hour.between(hour - pd.Timedelta(hours=23), hour)
        ].nunique()

    expected = [
        (
            hour,
            len(group),
            group.station_id.nunique(),
            count_stations_in_trailing_24h(hour),
        )
        for hour, group in raw_pdf.groupby("hour")
    ]
    assert (
        collect_sorted_tuples(reporting_stations_estimate(splitting, odd_dir))
        == expected
    )


def test_reporting_station_estimate_ignores_duplicates_at_high_cardinality(spark):
    raw_df = spark.range(200_000).selectExpr(
        "string(id) AS station_id", "timestamp_seconds(id % 2 * 3600) AS ts"
    )
    estimates, estimates_with_duplicates = (
        collect_sorted_tuples(
            quality.estimate_reporting_stations(df),
            "hour_start",
            "stations_hour",
            "stations_day",
        )
        for df in (raw_df, raw_df.union(raw_df).repartition(3))
    )
    assert estimates == estimates_with_duplicates
    assert [*estimates[0][1:], *estimates[1][1:]] == approx(
        [100_000, 100_000, 100_000, 200_000], rel=0.05
    )


def test_hourly_peaks_break_ties_by_lowest_station_and_hour(spark):
    rows = make_hourly_readings("B", [0.1 + 0.2, 5]) + make_hourly_readings(
        "A", [0.3, 0.3]
    )
    peaks_df = statistics.hourly_peaks(
        clean_readings(create_measurements_df(spark, rows)), top=3
    )
    assert [(row.station_id, row.hour) for row in peaks_df.collect()] == [
        ("B", 1),
        ("A", 0),
        ("A", 1),
    ]


def test_only_gaps_up_to_six_hours_are_interpolated(spark):
    rows = [
        make_reading("A", make_timestamp(0), 0),
        make_reading("A", make_timestamp(7), 10),
        make_reading("A", make_timestamp(7, 30), 18),
        make_reading("A", make_timestamp(15), 1),
    ]
    interpolated_rows = [(make_timestamp(hour), 0, 2 * hour) for hour in range(1, 7)]
    actual = collect_sorted_tuples(
        hourly.interpolate_hourly_gaps(
            clean_readings(create_measurements_df(spark, rows))
        ),
        "hour_start",
        "readings",
        "pm25",
    )
    assert actual == [
        (make_timestamp(0), 1, 0),
        *interpolated_rows,
        (make_timestamp(7), 2, 14),
        (make_timestamp(15), 1, 1),
    ]


def test_gap_of_exactly_two_hours_is_not_an_outage(spark):
    rows = [make_reading("A", make_timestamp(hour), 1) for hour in (0, 2, 5)] + [
        make_reading("B", make_timestamp(9), 1)
    ]
    assert collect_sorted_tuples(
        quality.find_outages(clean_readings(create_measurements_df(spark, rows)))
    ) == [
        ("A", make_timestamp(2), make_timestamp(5), 3),
        ("A", make_timestamp(5), None, 4),
    ]


def test_day_with_insufficient_coverage_is_excluded_and_ends_exceedance_streak(spark):
    days = [(24, 30), (18, 40), (17, 99), (24, 26), (24, 25)]
    rows = [
        make_reading("A", make_timestamp(24 * day + hour), pm25)
        for day, (num_hours, pm25) in enumerate(days)
        for hour in range(num_hours)
    ]
    assert collect_sorted_tuples(
        hourly.limit_exceedances(clean_readings(create_measurements_df(spark, rows)))
    ) == [("A", 4, 3, 2, 40)]
