"""Tests for deduplicating readings and filling missing values."""

from __future__ import annotations

import math

import pytest

from hazeline.operators.cleaning import clean_readings, clean_most_complete
from hazeline.operators.quality import audit_cleaning, find_out_of_range_values
from hazeline.sources.schemas import VALUE_COLUMNS
from tests.support import (
    make_timestamp,
    make_reading,
    create_measurements_df,
    make_hourly_readings,
    collect_sorted_tuples,
)

DUPLICATES_WITH_INVALID_FIRST = [
    make_reading("A", make_timestamp(1), None, co2=400),
    make_reading("A", make_timestamp(1), 6),
    make_reading("A", make_timestamp(1), 5, co2=400),
]


@pytest.mark.parametrize("in_lanes", [True, False])
def test_keeps_first_duplicate_and_drops_invalid_rows(spark, in_lanes):
    rows = [
        make_reading("A", make_timestamp(1), 1),
        make_reading("A", f"{make_timestamp(1).isoformat()}Z", 9, co2=400),
        make_reading("A", make_timestamp(2), math.nan),
        make_reading("A", make_timestamp(3), math.inf),
        make_reading("A", "soon", 2),
        make_reading(None, make_timestamp(3), 2),
        make_reading("a", make_timestamp(1), -3, co2=9999),
    ]
    actual = collect_sorted_tuples(
        clean_readings(create_measurements_df(spark, rows), in_lanes=in_lanes),
        "station_id",
        "ts",
        "pm25",
        "co2",
    )
    assert actual == [
        ("A", make_timestamp(1), 1, 420),
        ("a", make_timestamp(1), -3, 9999),
    ]


def test_fills_missing_values_with_defaults(spark):
    incomplete_df = create_measurements_df(
        spark,
        [make_reading("A", make_timestamp(1), 7, co2=math.nan, noise_db=-math.inf)],
    )
    assert collect_sorted_tuples(clean_readings(incomplete_df), *VALUE_COLUMNS) == [
        (None, 420, 7, 40, 50, 15, 0, 0, 0)
    ]


def test_reading_with_invalid_first_duplicate_is_dropped_and_audited(spark):
    raw_df = create_measurements_df(spark, DUPLICATES_WITH_INVALID_FIRST)
    assert clean_readings(raw_df).isEmpty()
    assert collect_sorted_tuples(
        audit_cleaning(raw_df), "raw_rows", "repeats", "no_pm25", "kept"
    ) == [(3, 2, 1, 0)]


def test_clean_most_complete_keeps_reading_with_invalid_first_duplicate(spark):
    cleaned_df = clean_most_complete(
        create_measurements_df(spark, DUPLICATES_WITH_INVALID_FIRST)
    )
    assert collect_sorted_tuples(cleaned_df, "reading_id", "pm25", "filled_values") == [
        (2, 5, 6)
    ]


def test_deduplication_without_reading_id_is_independent_of_row_order(spark):
    duplicates = [make_reading("A", make_timestamp(1), pm25) for pm25 in range(20)]
    forward_df, reversed_df = (
        clean_readings(create_measurements_df(spark, rows).drop("reading_id"))
        for rows in (duplicates, duplicates[::-1])
    )
    assert forward_df.count() == 1
    assert collect_sorted_tuples(forward_df, "pm25") == collect_sorted_tuples(
        reversed_df, "pm25"
    )


def test_reports_out_of_range_values_with_share_of_observed_range(spark):
    readings_df = clean_readings(
        create_measurements_df(
            spark,
            make_hourly_readings("A", [10, -50, 30, -20])
            + make_hourly_readings("B", [0, 1000]),
        ),
        defaults={},
    )
    assert collect_sorted_tuples(find_out_of_range_values(readings_df)) == [
        ("A", "pm25", 4, 2, make_timestamp(1), make_timestamp(3), 0.75)
    ]
