"""Tests for reading and writing CSV, JSON and stored tables. The malformed lines and payloads are synthetic."""

from __future__ import annotations

import json
import math
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hazeline.graph.network import ENDPOINT_COLUMNS
from hazeline.plans import ingest
from hazeline.session import create_small_dataframe
from hazeline.sources import schemas, tables
from hazeline.sources.csv_lines import parse_lines
from hazeline.sources.stored import DailyTable
from tests.support import CSV_HEADER, BASE_TIME, assert_same_rows, collect_sorted_tuples

VALID_CSV_LINE = f"{BASE_TIME},A,L1,500,12.5,50,40,-3e0,120,0,1"


def lines(spark, raw_lines):
    return parse_lines(
        create_small_dataframe(
            spark, [(raw_line,) for raw_line in raw_lines], "raw_line string"
        )
    )


def test_csv_fields_are_parsed_by_position(spark):
    expected = ("A", BASE_TIME, "L1", 500.0, 12.5, 50.0, 40.0, -3.0, 120, 0, 1)
    assert collect_sorted_tuples(
        lines(spark, [None, "", " ", CSV_HEADER, VALID_CSV_LINE]),
        *schemas.CLEAN_COLUMNS,
    ) == [expected]


def test_parser_strips_quotes_and_preserves_whitespace(spark):
    parsed_df = lines(spark, [f'"{BASE_TIME}", a ,"L1, ""east""","NaN",""'])
    [(station_id, line_id, co2, pm25)] = collect_sorted_tuples(
        parsed_df, "station_id", "line_id", "co2", "pm25"
    )
    assert (station_id, line_id, pm25) == (" a ", 'L1, "east"', None)
    assert math.isnan(co2)


def test_parser_reports_first_validation_error_per_line(spark):
    expected_reasons = {
        VALID_CSV_LINE: None,
        f"{VALID_CSV_LINE},": "field_count",
        VALID_CSV_LINE.replace("12.5", "12,5"): "field_count",
        "," * 50_000: "field_count",
        VALID_CSV_LINE.replace("120", "12.5"): "bad_number",
        VALID_CSV_LINE.replace("120", "3000000000"): "bad_number",
        "soon,,L1,low,,,,,,,": "bad_number",
        "soon,,L1,,,,,,,,": "bad_timestamp",
        VALID_CSV_LINE.replace(",A,", ",,"): "no_station",
    }
    assert (
        dict(
            collect_sorted_tuples(lines(spark, expected_reasons), "raw_line", "reason")
        )
        == expected_reasons
    )


def test_format_string_fragments_are_not_parsed_as_values(spark):
    parsed_df = lines(
        spark,
        [f"{BASE_TIME},A,L1,489.4%,.2f,31.7%,.2f,55.1%,.2f,48.0%,.2f,9.1%,.2f,80,0,0"],
    )
    assert collect_sorted_tuples(parsed_df, "co2", "pm25", "humidity", "reason") == [
        (None, None, None, "field_count")
    ]


def test_every_data_line_is_accepted_or_quarantined(spark, odd_dir, tmp_path):
    rejected_df = ingest.csv_feed_quarantine(spark, odd_dir, str(tmp_path))
    valid_df = ingest.read_csv_feed(spark, odd_dir).join(
        rejected_df, "line_seq", "left_anti"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/lines/verdict=accepted").select(
            *valid_df.columns
        ),
        valid_df,
    )


def test_corrupt_payloads_are_quarantined(spark, odd_dir, tmp_path):
    corrupt_df = ingest.read_json_uploads(spark, odd_dir, str(tmp_path)).filter(
        "is_corrupt"
    )
    payloads_df = (
        tables.json_uploads(spark, odd_dir)
        .distinct()
        .join(corrupt_df, "upload_id", "left_semi")
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), payloads_df)


def test_every_edge_row_is_valid_or_quarantined(spark, odd_dir, tmp_path):
    ingest.validate_edges(spark, odd_dir, str(tmp_path))
    valid_df, invalid_df = (
        spark.read.parquet(f"{tmp_path}/{subdir}") for subdir in ("valid", "quarantine")
    )
    assert collect_sorted_tuples(invalid_df, "status") == [("missing_end",)] * 3 + [
        ("unknown_end",)
    ]
    assert collect_sorted_tuples(
        valid_df.union(invalid_df.drop("status")), *ENDPOINT_COLUMNS
    ) == collect_sorted_tuples(tables.station_edges(spark, odd_dir), *ENDPOINT_COLUMNS)


class TestDailyTable:
    SCHEMA = "reading_date date, value int"
    FIRST, SECOND = date(2024, 3, 4), date(2024, 3, 5)

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = DailyTable(spark, str(tmp_path), self.SCHEMA)
        table.replace_dates(
            create_small_dataframe(
                spark,
                [(self.FIRST, 1), (self.SECOND, 2), (self.SECOND, 3)],
                self.SCHEMA,
            )
        )
        return table

    def test_update_replaces_matching_dates_without_modifying_existing_files(
        self, spark, table, tmp_path
    ):
        mtimes_before = {
            path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
        }
        table.replace_dates(
            create_small_dataframe(spark, [(self.SECOND, 9)], self.SCHEMA)
        )
        assert collect_sorted_tuples(table.read()) == [
            (self.FIRST, 1),
            (self.SECOND, 9),
        ]
        assert collect_sorted_tuples(table.read([str(self.FIRST)])) == [(self.FIRST, 1)]
        assert {
            path: path.stat().st_mtime_ns for path in mtimes_before
        } == mtimes_before

    def test_failed_update_leaves_table_unchanged(self, table):
        rows_before = collect_sorted_tuples(table.read())
        with pytest.raises(PySparkException):
            table.replace_dates(
                table.read().withColumn(
                    "value", F.expr("if(value = 3, raise_error('stop'), 0)")
                )
            )
        assert collect_sorted_tuples(table.read()) == rows_before
