"""Sensor health and data quality reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.numbers import finite_or_null
from hazeline.functions.timestamps import (
    HOUR,
    from_utc_wall_clock,
    to_micros,
    micros_between,
    period_start_from_number,
    period_number,
)
from hazeline.operators.cleaning import (
    DEFAULTS,
    has_valid_pm25,
    has_key,
    drop_null_keys,
    count_missing_values,
)
from hazeline.operators.joins import lookup
from hazeline.operators.lanes import plan_buckets, select_for_shuffle_reuse
from hazeline.operators.sequences import (
    find_runs,
    deduplicate_in_buckets,
    with_running_max,
)
from hazeline.scratch import materialize
from hazeline.sources.schemas import READING_KEY

# Distinct counts are exact up to 2 ** 14 stations, and have a standard error of 0.8% above that.
_SKETCH_BITS = 14

# The inclusive (min, max) range that a working sensor can report for each measure.
PLAUSIBLE_RANGES = {
    "co2": (250, 5000),
    "pm25": (0, 1000),
    "noise_db": (20, 140),
    "humidity": (0, 100),
    "temp_c": (-40, 60),
}


def audit_cleaning(raw_df: DataFrame) -> DataFrame:
    """Count each station's raw rows by cleaning outcome: null key, duplicate, missing PM2.5, or kept."""
    per_reading = raw_df.groupBy(*READING_KEY).agg(
        F.count("*").alias("copies"),
        F.min_by(F.when(has_valid_pm25(), count_missing_values()), "reading_id").alias(
            "holes"
        ),
    )
    return (
        per_reading.withColumn("keyed", has_key())
        .groupBy("station_id")
        .agg(
            F.expr("sum(copies) AS raw_rows"),
            F.expr("sum(if(keyed, 0, copies)) AS no_key"),
            F.expr("sum(if(keyed, copies - 1, 0)) AS repeats"),
            F.expr("count_if(keyed AND holes IS NULL) AS no_pm25"),
            F.expr("count_if(keyed AND holes IS NOT NULL) AS kept"),
            F.expr("sum(if(keyed, coalesce(holes, 0), 0)) AS filled_values"),
        )
    )


def find_conflicting_duplicates(raw_df: DataFrame) -> DataFrame:
    """Find readings that were sent more than once with different values. All missing values compare as equal.

    A first pass over the key and ID columns finds the few resent readings, and only their values are compared. Rows
    that share a ``reading_id`` are identical, so each ID belongs to exactly one version.
    """
    numeric_cols = ["pm25", *DEFAULTS]
    keyed_df = drop_null_keys(raw_df)
    resent_keys = (
        keyed_df.groupBy(*READING_KEY)
        .agg(F.expr("min(reading_id) < max(reading_id) AS resent"))
        .filter("resent")
    )
    versions = (
        lookup(
            keyed_df,
            materialize(resent_keys.drop("resent"), "resent"),
            READING_KEY,
            "left_semi",
            like=raw_df,
        )
        .withColumns({name: finite_or_null(name) for name in numeric_cols})
        .groupBy(*READING_KEY, "line_id", *numeric_cols)
        .agg(
            F.count_distinct("reading_id").alias("ids"),
            F.min("reading_id").alias("first_id"),
        )
    )
    return (
        versions.groupBy(*READING_KEY)
        .agg(
            F.sum("ids").alias("copies"),
            F.count("*").alias("versions"),
            F.min("first_id").alias("first_reading_id"),
            F.min("pm25").alias("pm25_min"),
            F.max("pm25").alias("pm25_max"),
        )
        .filter("versions > 1")
    )


def arrival_delays(
    raw_df: DataFrame, allowed_lateness: timedelta = 2 * HOUR
) -> DataFrame:
    """Compute each station's arrival delays and count its late and out-of-order readings."""
    arrivals = raw_df.select(
        "station_id",
        "reading_id",
        "ts",
        from_utc_wall_clock("received_at").alias("received"),
    )
    layout = plan_buckets(arrivals, ["station_id"], "reading_id")
    deduped_df = deduplicate_in_buckets(
        drop_null_keys(arrivals), layout, "reading_id", ranking=[]
    )
    return (
        with_running_max(
            select_for_shuffle_reuse(deduped_df, arrivals.columns),
            ["station_id"],
            "reading_id",
            "ts",
            "newest_before",
        )
        .withColumn("delay", micros_between("ts", "received"))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("arrivals"),
            F.expr(f"count_if(delay > {to_micros(allowed_lateness)}) AS late"),
            F.expr("count_if(ts < newest_before) AS out_of_order"),
            F.expr("avg(delay) / 1e6 AS delay_mean"),
            F.expr("max(delay) / 1e6 AS delay_max"),
        )
    )


def find_outages(readings: DataFrame, max_gap: timedelta = 2 * HOUR) -> DataFrame:
    """Find gaps in each station's readings. A gap still open at the network's latest timestamp has a null ``gap_end``.

    Gaps are found between runs of continuous reporting. A station has at most one run per ``max_gap`` interval.
    """
    active_runs = materialize(find_runs(readings, max_gap=max_gap), "spells")
    next_run_start = F.lead("run_start").over(
        Window.partitionBy("station_id").orderBy("run_start")
    )
    return (
        active_runs.withColumns(
            {
                "gap_end": next_run_start,
                "latest_ts": active_runs.select(F.max("run_end")).scalar(),
            }
        )
        .withColumn("length", micros_between("run_end", "coalesce(gap_end, latest_ts)"))
        .filter(f"length > {to_micros(max_gap)}")
        .selectExpr(
            "station_id",
            "run_end AS gap_start",
            "gap_end",
            f"length / {to_micros(HOUR)} AS gap_hours",
        )
    )


def find_stuck_runs(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs in which a PM2.5 sensor keeps reporting exactly the same value."""
    runs = find_runs(readings, same=["pm25"], keep=f"readings >= {min_readings}")
    return runs.select("station_id", "run_start", "run_end", "readings", "pm25")


def find_out_of_range_values(
    readings: DataFrame, ranges: Mapping[str, tuple[float, float]] = PLAUSIBLE_RANGES
) -> DataFrame:
    """Summarize out-of-range values per station and ``measure``. Expects readings without imputed values.

    Cleaning keeps out-of-range values, and they widen the bounds used to scale the pollution index. ``range_share``
    is the fraction of the station's range due to them alone; it is null if the station has only one distinct value.
    """

    def build_range_check(name: str, lower: float, upper: float) -> Column:
        value = f"if(abs({name}) < double('Infinity'), {name}, NULL)"
        in_range, out_of_range = (
            f"FILTER (WHERE {value} {negation} BETWEEN {lower} AND {upper})"
            for negation in ("", "NOT")
        )
        valid_range = f"coalesce(max({value}) {in_range} - min({value}) {in_range}, 0D)"
        return F.expr(f"""
            struct('{name}' AS measure, count({value}) AS readings, count(*) {out_of_range} AS implausible,
                min(ts) {out_of_range} AS first_ts, max(ts) {out_of_range} AS last_ts,
                1 - try_divide({valid_range}, max({value}) - min({value})) AS range_share)
        """)

    per_measure = F.array(
        *(build_range_check(name, *limits) for name, limits in ranges.items())
    )
    per_station = readings.groupBy("station_id").agg(per_measure.alias("findings"))
    return per_station.select("station_id", F.inline("findings")).filter(
        "implausible > 0"
    )


def estimate_reporting_stations(raw_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct stations reporting in each hour and in the 24 hours ending with it.

    One pass builds a sketch per hour, and the 24-hour estimates are unions of those. A theta sketch retains the
    smallest hashes, so duplicates and row order do not affect the estimates.
    """
    hourly_sketches = (
        drop_null_keys(raw_df)
        .groupBy(period_number("ts", HOUR).alias("hour_no"))
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(F.xxhash64("station_id"), _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("stations", F.theta_sketch_estimate("sketch"))
    )
    return (
        hourly_sketches.withColumn("age", F.expr("explode(sequence(0, 23))"))
        .groupBy(period_start_from_number("hour_no + age", HOUR).alias("hour_start"))
        .agg(
            F.expr("max(if(age = 0, rows, NULL)) AS raw_rows"),
            F.expr("max(if(age = 0, stations, NULL)) AS stations_hour"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
                "stations_day"
            ),
        )
        .filter("raw_rows IS NOT NULL")
    )
