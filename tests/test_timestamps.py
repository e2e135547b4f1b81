"""Tests for timestamp parsing and calendar arithmetic with a non-UTC session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from hazeline.functions.timestamps import (
    HOUR,
    from_utc_wall_clock,
    parse_timestamp,
    period_start,
    utc_date,
)
from hazeline.operators.cleaning import with_calendar_features
from hazeline.session import create_small_dataframe
from hazeline.sources.schemas import CALENDAR_COLUMNS
from tests.support import make_timestamp, collect_sorted_tuples


def create_parsed_timestamps_df(spark, timestamp_strings):
    return create_small_dataframe(
        spark, [(text,) for text in timestamp_strings], "text string"
    ).withColumn("ts", parse_timestamp("text"))


def test_supported_formats_parse_as_utc(splitting):
    expected = {
        "2024-02-29 07:05:09": datetime(2024, 2, 29, 7, 5, 9),
        "  2024-02-29T07:05:09Z ": datetime(2024, 2, 29, 7, 5, 9),
        "2024-02-29 07:05:09.25  ": datetime(2024, 2, 29, 7, 5, 9, 250_000),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-11-03 01:30:00": datetime(2024, 11, 3, 1, 30),
        "1969-12-31 23:59:59.999999": datetime(1969, 12, 31, 23, 59, 59, 999_999),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    assert (
        dict(collect_sorted_tuples(create_parsed_timestamps_df(splitting, expected)))
        == expected
    )


def test_unsupported_formats_and_invalid_timestamps_parse_as_null(splitting):
    unsupported_formats = [
        None,
        "",
        "now",
        "2024-02-29",
        "2024-2-9 7:05:09",
        "2024-02-29 07:05",
        "1709190309",
    ]
    unsupported_suffixes = [
        f"2024-02-29 07:05:09{suffix}"
        for suffix in ("+01:00", " UTC", "ZZ", ".", ".1234567", "\n")
    ]
    invalid_timestamps = [
        "2023-02-29 07:05:09",
        "2024-13-01 00:00:00",
        "2024-02-29 24:00:00",
        "2024-02-29 23:59:60",
    ]
    assert set(
        collect_sorted_tuples(
            create_parsed_timestamps_df(
                splitting,
                unsupported_formats + unsupported_suffixes + invalid_timestamps,
            ),
            "ts",
        )
    ) == {(None,)}


def test_calendar_features(splitting):
    features_df = with_calendar_features(
        create_parsed_timestamps_df(
            splitting,
            ["2025-10-06 07:00:00", "2025-10-12 10:00:00", "2025-11-01 00:00:00"],
        )
    )
    assert collect_sorted_tuples(features_df, *CALENDAR_COLUMNS) == [
        (0, 6, 11, 0),
        (7, 1, 10, 1),
        (10, 7, 10, 0),
    ]


def test_flags_peak_hours(splitting):
    features_df = with_calendar_features(
        create_parsed_timestamps_df(
            splitting, [str(make_timestamp(hour, 59)) for hour in range(24)]
        )
    )
    assert collect_sorted_tuples(features_df.filter("is_peak_hour = 1"), "hour") == [
        (7,),
        (8,),
        (9,),
        (17,),
        (18,),
        (19,),
    ]


def test_periods_round_down_before_unix_epoch(splitting):
    periods_df = create_parsed_timestamps_df(splitting, ["1969-12-31 23:30:00"]).select(
        period_start("ts", HOUR), utc_date("ts")
    )
    assert collect_sorted_tuples(periods_df) == [
        (datetime(1969, 12, 31, 23), date(1969, 12, 31))
    ]


def test_timestamp_ntz_in_session_dst_gap_is_preserved(splitting):
    ntz_df = splitting.range(1).select(
        F.expr("TIMESTAMP_NTZ '2024-03-10 02:30:00.5' AS clock")
    )
    assert collect_sorted_tuples(ntz_df.select(from_utc_wall_clock("clock"))) == [
        (datetime(2024, 3, 10, 2, 30, 0, 500_000),)
    ]
