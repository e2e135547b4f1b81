"""Tests for the pollution index and anomaly scores, using hand-calculated expected values."""

from __future__ import annotations

import math

import pytest
from pytest import approx
from hazeline.operators.cleaning import clean_readings
from hazeline.operators.scoring import (
    score_against_profiles,
    station_profiles,
    with_anomaly_scores,
    with_pollution_index,
    with_window_scores,
)
from hazeline.operators.trailing import trailing_scores
from hazeline.scratch import materialize
from tests.support import (
    make_timestamp,
    collect_time_series,
    make_reading,
    create_measurements_df,
    make_hourly_readings,
    collect_sorted_tuples,
)


def create_cleaned_df(spark, rows):
    return clean_readings(create_measurements_df(spark, rows))


def test_min_max_scaling_is_per_station(spark):
    indexed_df = with_pollution_index(
        create_cleaned_df(
            spark,
            make_hourly_readings("A", [0, 5, 10])
            + make_hourly_readings("B", [4, 4])
            + make_hourly_readings("C", [99]),
        )
    )
    assert collect_time_series(indexed_df, "pm25_n") == [0, 0.5, 1, 0, 0, 0]


def test_pollution_index_applies_measure_weights(spark):
    rows = [
        make_reading("A", make_timestamp(0), 1, co2=500, noise_db=40, humidity=60),
        make_reading("A", make_timestamp(1), 2, co2=400, noise_db=70),
    ]
    readings_df = create_cleaned_df(spark, rows)
    assert collect_time_series(
        with_pollution_index(readings_df), "pollution_index"
    ) == approx([0.4, 0.6])
    assert collect_time_series(
        with_anomaly_scores(readings_df, {"co2": 1.0}), "z_pi"
    ) == approx([1, -1])


def test_anomaly_requires_absolute_zscore_above_three(spark):
    rows = (
        make_hourly_readings("ELEVEN", [10] * 10 + [21])
        + make_hourly_readings("LOW", [10] * 10 + [-1])
        + make_hourly_readings("TEN", [0.1] * 9 + [0.7])
    )
    anomalies_df = with_anomaly_scores(create_cleaned_df(spark, rows)).filter(
        "is_anomaly = 1"
    )
    assert collect_sorted_tuples(anomalies_df, "station_id", "z_pm25") == [
        ("ELEVEN", approx(10**0.5)),
        ("LOW", approx(-(10**0.5))),
    ]


def test_co2_outlier_is_flagged_via_pollution_index(spark):
    rows = [
        *make_hourly_readings("A", [0.1] * 15),
        make_reading("A", make_timestamp(15), 0.1, co2=2000),
    ]
    anomalies_df = with_anomaly_scores(create_cleaned_df(spark, rows)).filter(
        "is_anomaly = 1"
    )
    assert collect_sorted_tuples(anomalies_df, "ts", "z_pm25", "z_pi") == [
        (make_timestamp(15), 0, approx(math.sqrt(15)))
    ]


def test_index_zscore_is_zero_when_weighted_terms_cancel(spark):
    rows = [
        make_reading("A", make_timestamp(hour), 0.3, humidity=60.1)
        for hour in range(20)
    ]
    rows.append(make_reading("A", make_timestamp(20), 0.1, co2=700.7, noise_db=55.5))
    assert set(
        collect_time_series(with_anomaly_scores(create_cleaned_df(spark, rows)), "z_pi")
    ) == {0}


def test_new_readings_are_scored_against_profiles_without_clipping(spark):
    profiles_df = materialize(
        station_profiles(create_cleaned_df(spark, make_hourly_readings("A", [10, 20]))),
        "profiles",
    )
    scored_df = score_against_profiles(
        create_cleaned_df(
            spark, make_hourly_readings("A", [40]) + make_hourly_readings("NEW", [40])
        ),
        profiles_df,
    )
    scores = collect_sorted_tuples(
        scored_df, "station_id", "pollution_index", "z_pm25", "is_anomaly"
    )
    assert scores == [("A", approx(1.35), 5, 1), ("NEW", None, None, 0)]


def test_window_end_is_exclusive(spark):
    rows = [
        make_reading("A", make_timestamp(0), 10, co2=400),
        make_reading("A", make_timestamp(0, 59), 30, co2=400),
        make_reading("A", make_timestamp(1), 99),
    ]
    scores = collect_sorted_tuples(
        with_window_scores(create_cleaned_df(spark, rows)),
        "ts",
        "window_start",
        "pollution_index",
        "z_pm25",
    )
    assert scores == [
        (make_timestamp(0), make_timestamp(0), 0, -1),
        (make_timestamp(0, 59), make_timestamp(0), 0.5, 1),
        (make_timestamp(1), make_timestamp(1), 0, 0),
    ]


def test_spike_outside_trailing_window_does_not_affect_baseline(splitting):
    scored_df = trailing_scores(
        create_cleaned_df(
            splitting, make_hourly_readings("A", [1e15] + [0.1] * 24 + [4.1])
        )
    )
    assert collect_time_series(scored_df, "baseline_count") == [*range(25), 24]
    assert collect_time_series(scored_df, "z_pm25")[11] is None
    assert collect_sorted_tuples(
        scored_df.filter("is_anomaly = 1"), "ts", "baseline_mean", "z_pm25"
    ) == [(make_timestamp(25), 0.1, approx(4))]


@pytest.mark.parametrize(
    ("measure", "outlier"), [("co2", 1e160), ("pm25", 1e200), ("co2", 1e-170)]
)
def test_outlier_is_flagged_when_its_square_overflows_or_underflows(
    splitting, measure, outlier
):
    rows = [{**row, measure: 0.0} for row in make_hourly_readings("A", [5] * 30)]
    rows[-1][measure] = outlier
    scored_df = with_anomaly_scores(create_cleaned_df(splitting, rows))
    assert collect_time_series(scored_df, "z_pi")[-1] == approx(math.sqrt(29))
    assert collect_time_series(scored_df, "z_pm25")[-1] == approx(
        math.sqrt(29) if measure == "pm25" else 0
    )
    assert collect_time_series(scored_df, "is_anomaly") == [0] * 29 + [1]
