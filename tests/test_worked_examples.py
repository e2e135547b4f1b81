"""End-to-end query tests on small tables with hand-computed expected results."""

from __future__ import annotations

from random import Random

from pytest import approx

from hazeline.plans import anomalies, network, summaries
from tests.support import (
    make_timestamp,
    collect_by_station,
    make_reading,
    make_hourly_readings,
    collect_sorted_tuples,
    write_tables,
)


def make_linear_network_tables(*station_ids: str) -> dict[str, list[dict]]:
    """Build station and edge rows for a path graph running west to east along the equator."""
    return {
        "stations": [
            {"station_id": station_id, "lat": 0.0, "lon": float(index)}
            for index, station_id in enumerate(station_ids)
        ],
        "station_edges": [
            {"src_station_id": src, "dst_station_id": dst}
            for src, dst in zip(station_ids, station_ids[1:])
        ],
    }


def test_event_holiday_effect_uses_same_hour_of_regular_days_as_baseline(
    spark, tmp_path
):
    rows = [
        make_reading("A", make_timestamp(8), 10, passenger_traffic=100),
        make_reading("A", make_timestamp(24 + 8), 20, passenger_traffic=200),
        make_reading(
            "A", make_timestamp(48 + 8), 12, passenger_traffic=50, is_holiday=1
        ),
        make_reading("A", make_timestamp(48 + 9), 99, is_holiday=1),
        make_reading("A", make_timestamp(72 + 8), 45, event_level=2),
    ]
    effects_df = summaries.event_holiday_effect(
        spark, write_tables(tmp_path, measurements=rows)
    )
    assert collect_sorted_tuples(effects_df) == [
        (0, 2, 1, 45, 30, -150),
        (1, 0, 1, 12, -3, -100),
    ]


def test_daily_worst_stations_include_previous_rank_outside_top_ten(spark, tmp_path):
    rows = [
        make_reading(f"S{number:02}", make_timestamp(0), 50 - number)
        for number in range(1, 13)
    ]
    rows += [
        make_reading("S12", make_timestamp(24), 9),
        make_reading("NEW", make_timestamp(24), 9),
        make_reading("S01", make_timestamp(25), 3),
    ]
    rankings_df = summaries.daily_worst_stations(
        spark, write_tables(tmp_path, measurements=rows)
    )
    assert collect_sorted_tuples(
        rankings_df, "reading_date", "place", "station_id", "previous_place"
    ) == [
        *(
            (make_timestamp(0).date(), rank, f"S{rank:02}", None)
            for rank in range(1, 11)
        ),
        *(
            (make_timestamp(24).date(), *row)
            for row in [(1, "NEW", None), (2, "S12", 12), (3, "S01", 1)]
        ),
    ]


def test_line_stats_are_sorted_by_pm25_descending(spark, tmp_path):
    rows = [
        make_reading("A", make_timestamp(hour), pm25, line_id=f"L{hour}")
        for hour, pm25 in enumerate([5, 9, 1, 9])
    ]
    line_stats_df = summaries.line_stats(
        spark, write_tables(tmp_path, measurements=rows)
    )
    assert [row.line_id for row in line_stats_df.collect()] == ["L1", "L3", "L0", "L2"]


def test_links_neighbour_anomalies_within_one_hour_before_or_after(spark, tmp_path):
    spike_hours = {"A": 10, "B": 11, "C": 13}
    rows = [
        row
        for station_id, spike_hour in spike_hours.items()
        for row in make_hourly_readings(
            station_id, [90 * (hour == spike_hour) for hour in range(20)]
        )
    ]
    linked_df = network.linked_anomalies(
        spark,
        write_tables(
            tmp_path, measurements=rows, **make_linear_network_tables(*"ABCD")
        ),
    )
    assert collect_sorted_tuples(linked_df) == [
        ("A", make_timestamp(10), 1, 1, 1),
        ("B", make_timestamp(11), 1, 2, 1),
        ("C", make_timestamp(13), 1, 1, 0),
    ]


def test_pm25_shifted_two_hours_correlates_perfectly_at_lag_two(spark, tmp_path):
    pm25_values = Random(0).sample(range(100), 40)
    data_dir = write_tables(
        tmp_path,
        measurements=make_hourly_readings("A", pm25_values)
        + make_hourly_readings("B", [0, 0, *pm25_values[:38]]),
        **make_linear_network_tables(*"AB"),
    )
    lag_correlations = collect_sorted_tuples(
        network.link_lag_correlation(spark, data_dir),
        "lag_hours",
        "pairs",
        "correlation",
    )
    assert [
        (lag, num_pairs, abs(correlation) > 0.5)
        for lag, num_pairs, correlation in lag_correlations
    ] == [(lag, 40 - lag, lag == 2) for lag in range(4)]
    assert lag_correlations[2][2] == approx(1)


def test_flag_revisions_are_classified_as_kept_withdrawn_raised_or_new(spark, tmp_path):
    pm25_by_station = {
        "KEPT": ([0] * 11 + [9], [0]),
        "DWARFED": ([0] * 11 + [9], [900]),
        "RAISED": ([9, 0, 0], [0] * 9),
    }
    rows = [
        {
            **row,
            "reading_id": hour,
            "received_at": make_timestamp(0 if hour < len(previous_values) else 24),
        }
        for station_id, (previous_values, new_values) in pm25_by_station.items()
        for hour, row in enumerate(
            make_hourly_readings(station_id, previous_values + new_values)
        )
    ]
    assert collect_sorted_tuples(
        anomalies.anomaly_flag_revisions(
            spark, write_tables(tmp_path, measurements=rows)
        )
    ) == [
        ("DWARFED", make_timestamp(11), "withdrawn"),
        ("DWARFED", make_timestamp(12), "new"),
        ("KEPT", make_timestamp(11), "kept"),
        ("RAISED", make_timestamp(0), "raised"),
    ]


def test_station_without_passengers_does_not_propagate_pollution(spark, tmp_path):
    rows = [
        make_reading("A", make_timestamp(0), 0, passenger_traffic=10),
        make_reading("A", make_timestamp(1), 8, passenger_traffic=30),
    ]
    propagation_df = network.passenger_flow_propagation(
        spark,
        write_tables(tmp_path, measurements=rows, **make_linear_network_tables(*"ABC")),
    )
    initial_pollution_index = 0.7 * 0.45
    assert collect_sorted_tuples(propagation_df) == [
        approx(row)
        for row in [
            ("A", 20, initial_pollution_index),
            ("B", 0, initial_pollution_index * (1 - 0.7**5)),
            ("C", 0, 0),
        ]
    ]


def test_west_wind_gives_upwind_neighbour_more_weight(spark, tmp_path):
    wind_row = {
        "wind_id": 1,
        "grid_lat": 0,
        "grid_lon": 0,
        "observed_at": make_timestamp(1, 30),
        "speed_ms": 3.0,
        "from_deg": 270.0,
    }
    data_dir = write_tables(
        tmp_path,
        measurements=make_hourly_readings("A", [0, 8]),
        wind_grid=[wind_row],
        **make_linear_network_tables(*"ABC"),
    )
    a, b, c = 0.7 * 0.45, 0, 0
    for _ in range(5):
        a, b, c = 0.7 * a + 0.3 * b, 0.7 * b + 0.3 * (4 * a + c) / 5, 0.7 * c + 0.3 * b
    propagation_df = network.wind_propagation(spark, data_dir).filter("pi_after > 0")
    assert collect_by_station(propagation_df, "pi_after") == approx(
        {"A": a, "B": b, "C": c}
    )
    assert collect_sorted_tuples(summaries.pollution_rose(spark, data_dir)) == [
        ("A", "W", 1, 1, 8, 3)
    ]
