"""Tests for skew handling: hot keys are split across tasks, and results match a plain window or join."""

from __future__ import annotations

import statistics
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hazeline.operators.cleaning import deduplicate_readings
from hazeline.operators.joins import lookup
from hazeline.operators.lanes import (
    BUCKET_COLUMN,
    BUCKET_COUNT_COLUMN,
    BucketLayout,
    bucket_by_station,
    plan_station_buckets,
)
from hazeline.operators.order_stats import (
    medians,
    with_row_index,
    quantile,
    value_counts,
)
from hazeline.operators.sequences import (
    find_runs,
    with_adjacent_readings,
    with_running_max,
)
from hazeline.scratch import materialize
from hazeline.session import create_small_dataframe
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_reading,
    create_measurements_df,
    make_hourly_readings,
    collect_sorted_tuples,
)

NUM_ROWS = 30_000


def create_station_window():
    return Window.partitionBy("station_id").orderBy("ts")


@pytest.fixture(scope="module")
def skewed(new_session):
    """Return a DataFrame in which one hot key holds a third of the rows, nearly all within one second."""
    session = new_session(as_on_large_data=True)
    df = session.range(NUM_ROWS).selectExpr(
        "if(id % 3 = 0, 'HUB', string(id % 1000)) AS station_id",
        "timestamp_micros(if(id < 27000, id, id * 60000000)) AS ts",
        "double(pmod(hash(id), 1000)) AS pm25",
    )
    return materialize(df, "skewed")


def test_only_hot_key_is_split_into_balanced_buckets(skewed):
    bucket_sizes = collect_sorted_tuples(
        bucket_by_station(skewed)
        .groupBy("station_id", BUCKET_COUNT_COLUMN, BUCKET_COLUMN)
        .count()
    )
    assert {
        station_id for station_id, num_buckets, _, _ in bucket_sizes if num_buckets > 1
    } == {"HUB"}
    assert max(count for *_, count in bucket_sizes) < NUM_ROWS / 25
    assert sum(count for *_, count in bucket_sizes) == NUM_ROWS


def test_splits_any_number_of_hot_keys(splitting):
    splitting.conf.set("spark.sql.shuffle.partitions", "100")
    key_expr = f"string(if(id % 10 = 0, id + {NUM_ROWS}, id % 100)) AS station_id"
    df = splitting.range(NUM_ROWS).selectExpr(key_expr, "timestamp_seconds(id) AS ts")
    key_stats_df = (
        bucket_by_station(df)
        .groupBy("station_id", BUCKET_COUNT_COLUMN)
        .agg(F.count("*"), F.count_distinct(BUCKET_COLUMN))
    )
    for _, num_buckets, count, used_buckets in collect_sorted_tuples(
        key_stats_df.toDF("station_id", "lanes", "count", "used")
    ):
        assert num_buckets == used_buckets and (
            num_buckets == 1 if count == 1 else num_buckets > 10
        )


def test_small_table_is_not_split(spark):
    assert (
        plan_station_buckets(
            create_measurements_df(spark, make_hourly_readings("A", range(50)))
        ).cuts
        == {}
    )


def test_adjacent_readings_match_lag_and_lead_across_empty_buckets(skewed):
    predicate = "unix_micros(ts) NOT BETWEEN 5000 AND 15000"
    actual_df = with_adjacent_readings(
        bucket_by_station(skewed).filter(predicate), ["pm25"]
    )
    lag_pm25 = F.lag("pm25").over(create_station_window())
    lead_pm25 = F.lead("pm25").over(create_station_window())
    expected_df = skewed.filter(predicate).select(
        "station_id", "ts", lag_pm25.alias("before"), lead_pm25.alias("after")
    )
    assert_same_rows(
        actual_df.selectExpr(
            "station_id", "ts", "previous.pm25 AS before", "next.pm25 AS after"
        ),
        expected_df,
    )


def test_adjacent_readings_preserve_nulls_across_buckets(skewed):
    pm25_with_nulls = {"pm25": F.expr("if(pmod(xxhash64(ts), 3) = 0, NULL, pm25)")}
    actual_df = with_adjacent_readings(
        bucket_by_station(skewed).withColumns(pm25_with_nulls), ["pm25"]
    )
    lag_pm25 = F.lag("pm25").over(create_station_window())
    lead_pm25 = F.lead("pm25").over(create_station_window())
    expected_df = skewed.withColumns(pm25_with_nulls).select(
        "station_id", "ts", lag_pm25.alias("before"), lead_pm25.alias("after")
    )
    assert_same_rows(
        actual_df.selectExpr(
            "station_id", "ts", "previous.pm25 AS before", "next.pm25 AS after"
        ),
        expected_df,
    )


def test_running_max_carries_across_buckets(skewed):
    actual_df = with_running_max(
        bucket_by_station(skewed), ["station_id"], "ts", "pm25", "peak"
    ).drop(BUCKET_COLUMN, BUCKET_COUNT_COLUMN)
    preceding_window = create_station_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    assert_same_rows(
        actual_df, skewed.withColumn("peak", F.max("pm25").over(preceding_window))
    )


def test_run_can_span_many_buckets(splitting):
    bucketed_df = bucket_by_station(
        create_measurements_df(
            splitting, make_hourly_readings("A", [1] * 3 + [2] * 50 + [1] * 7)
        )
    )
    assert bucketed_df.select(BUCKET_COLUMN).distinct().count() > 10
    runs = collect_sorted_tuples(
        find_runs(bucketed_df, ["pm25"], keep="readings > 3"),
        "run_start",
        "run_end",
        "readings",
        "pm25",
    )
    assert runs == [
        (make_timestamp(3), make_timestamp(52), 50, 2),
        (make_timestamp(53), make_timestamp(59), 7, 1),
    ]


def test_heavily_duplicated_reading_is_deduplicated_before_shuffle(splitting):
    raw_df = create_measurements_df(
        splitting,
        make_hourly_readings("A", range(200))
        + [make_reading("A", make_timestamp(7), -1)] * 100,
    )
    assert plan_station_buckets(raw_df).has_flood
    assert collect_sorted_tuples(deduplicate_readings(raw_df), "pm25") == [
        (value,) for value in range(200)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_uses_salted_join_above_broadcast_threshold(skewed, how):
    lookup_df = create_small_dataframe(
        skewed.sparkSession,
        [("HUB", 1), ("HUB", 2), ("7", 3)],
        "station_id string, extra int",
    )
    joined_df = lookup(skewed, lookup_df, ["station_id"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "station_id", how))
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and BUCKET_COLUMN in plan


def test_layout_without_hot_keys_has_one_bucket_per_key(skewed):
    assert collect_sorted_tuples(
        BucketLayout(["station_id"], "ts")
        .distribute(skewed)
        .select(BUCKET_COLUMN, BUCKET_COUNT_COLUMN)
        .distinct()
    ) == [(0, 1)]


def test_medians_are_exact(splitting):
    rng = Random(3)
    groups = {
        size: [float(rng.randrange(size // 2 + 1)) for _ in range(size)]
        for size in (1, 2, 3, 10, 401, 600)
    }
    df = create_small_dataframe(
        splitting,
        [(size, x) for size, values in groups.items() for x in values],
        "key int, x double",
    )
    expected = [
        (size, size, statistics.median(values)) for size, values in groups.items()
    ]
    assert (
        collect_sorted_tuples(
            medians(value_counts(df, ["key"], "x"), ["key"], "median")
        )
        == expected
    )


def test_quantile_uses_nearest_rank_method(splitting):
    assert quantile(splitting.range(1, 102), "id", Fraction(4, 5)) == 81
    assert quantile(splitting.range(1, 101), "id", Fraction(4, 5)) == 80
    assert quantile(splitting.range(0), "id", Fraction(4, 5)) is None


def test_row_index_handles_special_characters_in_bucket_boundaries(splitting):
    texts = sorted(
        f"{prefix}{index}"
        for prefix in ("'", '"', "\\", "${x}", "\n", "é", "🚉")
        for index in range(9)
    )
    df = create_small_dataframe(
        splitting, [(text,) for text in reversed(texts)], "text string"
    )
    assert collect_sorted_tuples(
        with_row_index(df, "text", "place"), "place", "text"
    ) == list(enumerate(texts))


def test_separate_runs_at_opposite_ends_of_bucket_are_not_merged(spark):
    readings_df = create_measurements_df(
        spark, make_hourly_readings("A", [1, 1, 1, 2, 1, 1, 1])
    )
    bucketed_df = readings_df.withColumns(
        {"lane": F.expr("int((reading_id + 1) DIV 3)"), "lanes": F.lit(3)}
    )
    runs_df = find_runs(bucketed_df, same=["pm25"])
    assert collect_sorted_tuples(runs_df, "run_start", "readings") == [
        (make_timestamp(0), 3),
        (make_timestamp(3), 1),
        (make_timestamp(4), 3),
    ]


@pytest.mark.parametrize("bound", [30, 500, 970])
def test_find_runs_with_predicate_matches_filtering_all_runs(skewed, bound):
    flagged_df = bucket_by_station(skewed).withColumn(
        "high", F.expr(f"if(pm25 % 50 = 0, NULL, pm25 > {bound})")
    )
    actual_df = find_runs(flagged_df, ["high"], maxima=["pm25"], among="high")
    assert_same_rows(
        actual_df, find_runs(flagged_df, ["high"], maxima=["pm25"]).filter("high")
    )
