"""Edge-case tables for a small station network. All rows, including the invalid ones, are synthetic.

The data is skewed: the hub station has over a third of the readings, and one reading is duplicated 300 times.
The history spans the start of daylight saving time in New York.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from random import Random

from tests.support import CSV_HEADER, make_timestamp, csv_line, make_reading

HUB = "HUB"
CHAIN_STATION_IDS = ["A", "B", "C", "D", "E"]
EDGE_CASE_STATION_IDS = ["a", "A ", 'Gare «Nord», "quai" 🚉']
HISTORY_HOURS = 12 * 24
EXTREME_SPIKE = 400.0

_INVALID_VALUES = [None, None, math.nan, math.inf, -math.inf]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Return the rows of every edge-case table, keyed by table name."""
    return {
        "measurements": _generate_measurements(Random(1)),
        "stations": _generate_stations(),
        "station_edges": _generate_edges(),
        "feed_lines": _generate_feed_lines(Random(2)),
        "json_uploads": _generate_uploads(),
        "wind_grid": _generate_wind(Random(3)),
    }


def _generate_station_readings(
    rng: Random, station_id: str, timestamps: list[datetime]
) -> list[dict]:
    """Generate readings with autocorrelated PM2.5, occasional spikes, and some null or non-finite values."""
    baseline = rng.uniform(12, 40)
    drift = 0.0
    rows = []
    for ts in timestamps:
        drift = 0.95 * drift + rng.gauss(0, 2)
        sensor_values = {
            "pm25": baseline + drift + (45 if rng.random() < 0.015 else 0),
            "co2": 9999 if rng.random() < 0.005 else rng.uniform(400, 900),
            "noise_db": rng.uniform(40, 80),
            "humidity": rng.uniform(30, 101),
            "temp_c": rng.uniform(-5, 25),
        }
        context_values = {
            "line_id": rng.choice(["L1", "L2", "l1"]),
            "passenger_traffic": rng.randrange(-20, 500),
            "is_holiday": int(ts.day == 8),
            "event_level": rng.choice([0] * 12 + [1, 3]),
        }
        values = {
            name: rng.choice(_INVALID_VALUES) if rng.random() < 0.03 else x
            for name, x in sensor_values.items()
        }
        values |= {
            name: None if rng.random() < 0.03 else x
            for name, x in context_values.items()
        }
        rows.append(make_reading(station_id, ts, **values))
    return rows


def _generate_measurements(rng: Random) -> list[dict]:
    hours = [make_timestamp(hour) for hour in range(HISTORY_HOURS + 1)]
    irregular_timestamps = sorted(
        make_timestamp(rng.uniform(0, HISTORY_HOURS)) for _ in range(1200)
    )
    rows = _generate_station_readings(
        rng, HUB, irregular_timestamps[:500] + irregular_timestamps[540:]
    )
    for row in rows[100:260]:
        row["pm25"] = 17.3
    for station_id, timestamps in zip(
        CHAIN_STATION_IDS,
        [hours, hours, hours[:40] + hours[45:90] + hours[120:], hours[:-30], hours],
    ):
        rows += _generate_station_readings(rng, station_id, timestamps)
    rows[-3]["pm25"] = EXTREME_SPIKE
    for station_id in [*EDGE_CASE_STATION_IDS, "UNREGISTERED"]:
        rows += _generate_station_readings(rng, station_id, hours[:30])
    rows += [
        make_reading(HUB, make_timestamp(50, minute), 90.0 if minute == 31 else 20.0)
        for minute in range(1, 60, 2)
    ]
    rows += _generate_station_readings(rng, "NEWCOMER", hours[-12:])
    rows += [
        make_reading("CONSTANT", ts, 0.1, co2=0.3, passenger_traffic=ts.hour)
        for ts in hours[:40]
    ]
    rows += [
        make_reading("ZEROS", ts, math.copysign(0, ts.hour % 2 - 1)) for ts in hours[:8]
    ]
    rows += [make_reading("ONCE", hours[5], -4.0), make_reading(None, hours[5], 4.0)]
    rows += [
        make_reading("RESET", ts, 9.5)
        for ts in ("1969-12-31 23:30:00", "1970-01-01 00:00:00")
    ]
    rows += [
        make_reading("A", ts, 5.0)
        for ts in (None, "", "soon", "2024-02-30 10:00:00", "2024-03-05 24:00:00")
    ]
    for row in rng.sample(rows[:2400], 80):
        padded_iso_timestamp = f" {row['timestamp'].replace(' ', 'T')}Z "
        rows.append(
            {
                **row,
                "timestamp": padded_iso_timestamp,
                "pm25": rng.choice([row["pm25"], None, 33.0]),
            }
        )

    def generate_received_at(row: dict) -> datetime:
        try:
            event_time = max(
                datetime.fromisoformat(row["timestamp"].strip(" Z")), make_timestamp(0)
            )
        except (AttributeError, ValueError):
            event_time = make_timestamp(30)
        return event_time + timedelta(hours=rng.choice([0.01] * 12 + [-0.5, 2, 50]))

    received_rows = sorted(
        ({**row, "received_at": generate_received_at(row)} for row in rows),
        key=lambda row: row["received_at"],
    )
    rows_with_ids = [
        {**row, "reading_id": reading_id}
        for reading_id, row in enumerate(received_rows)
    ]
    rows_with_duplicates = (
        rows_with_ids + rng.sample(rows_with_ids, 20) + [rows_with_ids[700]] * 300
    )
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _generate_stations() -> list[dict]:
    station_ids = [
        HUB,
        *CHAIN_STATION_IDS,
        *EDGE_CASE_STATION_IDS,
        "NEWCOMER",
        "CONSTANT",
        "ONCE",
        "MUTE",
        "ISLAND",
        "ISLET",
        "ALONE",
    ]
    names = [
        "Main",
        ' a, "b" ',
        "",
        None,
        "two\nlines",
        "back\\slash",
        "駅" * 2000,
        "#1",
        "null",
    ]
    coordinates = [
        (48.85, 2.35),
        (48.851, 2.351),
        (-0.001, -0.001),
        (90, -180),
        (91, 0),
        (None, 3),
        (math.nan, 3),
    ]
    zones = ["core", " Core ", "RING", "", None]
    return [
        {
            "station_id": station_id,
            "name": names[index % len(names)],
            **dict(zip(("lat", "lon"), coordinates[index % len(coordinates)])),
            "zone": zones[index % len(zones)],
            "transport_type": "subway" if index % 3 else "Busway",
        }
        for index, station_id in enumerate(station_ids)
    ]


def _generate_edges() -> list[dict]:
    undirected_edges = [
        (src, dst, 500.0) for src, dst in zip(CHAIN_STATION_IDS, CHAIN_STATION_IDS[1:])
    ] + [("ISLAND", "ISLET", 0.0)]
    undirected_edges += [
        (HUB, dst, 900.0) for dst in ("A", "C", "CONSTANT", *EDGE_CASE_STATION_IDS)
    ]
    directed_edges = [
        ("E", "MUTE", 250.0),
        ("MUTE", "ONCE", math.nan),
        ("NEWCOMER", "D", -1.0),
        ("A", "B", 100.0),
    ]
    invalid_edges = [
        ("C", "C", 5.0),
        ("A", None, 1.0),
        (None, "A", 1.0),
        (None, None, None),
        ("B", "UNREGISTERED", 1.0),
    ]
    rows = (
        undirected_edges
        + [(dst, src, distance) for src, dst, distance in undirected_edges]
        + directed_edges * 2
        + invalid_edges
    )
    return [
        {"src_station_id": src, "dst_station_id": dst, "distance_m": distance}
        for src, dst, distance in rows
    ]


def _generate_feed_lines(rng: Random) -> list[dict]:
    batches: dict[int, list[str | None]] = {
        batch_index: [CSV_HEADER] for batch_index in range(5)
    }
    for station_id, interval_minutes in [
        (HUB, 0.7),
        ("A", 3),
        ("B", 4),
        ("CONSTANT", 20),
        ("STRANGER", 5),
        ("", 45),
    ]:
        minutes = [
            index * interval_minutes for index in range(int(300 / interval_minutes))
        ]
        minutes = [
            minute for minute in minutes if station_id != "B" or not 20 < minute < 70
        ]
        for minute, row in zip(
            minutes,
            _generate_station_readings(
                rng, station_id, [make_timestamp(HISTORY_HOURS, m) for m in minutes]
            ),
        ):
            for delay in rng.choice([[0]] * 20 + [[0, 0], [0, 1], [2], [4]]):
                batches[min(int(minute // 60) + delay, 4)].append(csv_line(row))
                row = {**row, "pm25": 1.0}
    batches[0] += [
        csv_line(make_reading("RESET", f"1969-12-31 19:{minute}:00", 9.5))
        for minute in (10, 20)
    ]
    ts = make_timestamp(HISTORY_HOURS, 61.5)
    batches[1] += [
        None,
        "",
        "  ",
        "junk " * 4000,
        "," * 30_000,
        f"{ts},A",
        f"{ts},C,L1,4,5,6,7,8,9,1,0,0,0",
    ]
    batches[1] += [
        f'"{ts}","D","L1, east",500,12.5,50,50,10,12.5,0,0',
        f"{ts},E,L1,low,3,,,,,,",
        "never,A,,,1,,,,,,",
    ]
    lines = [
        (batch_index, line) for batch_index, batch in batches.items() for line in batch
    ]
    return [
        {
            "line_seq": line_seq,
            "drop_no": 8 + batch_index,
            "file_name": f"{batch_index}-{line_seq % 2}.csv",
            "raw_line": line,
        }
        for line_seq, (batch_index, line) in enumerate(lines)
    ]


def _generate_uploads() -> list[dict]:
    revision = make_reading("A", make_timestamp(7), 11.0, co2=500, passenger_traffic=12)
    well_formed = [
        revision,
        {**revision, "pm25": 12.0, "log": {"pm25": "x"}},
        {**revision, "pm25": None},
        {},
    ]
    well_formed += [
        make_reading("C", make_timestamp(42), 8.0),
        make_reading(EDGE_CASE_STATION_IDS[2], make_timestamp(400), 8.0),
        make_reading("B", "soon", 8.0),
    ]
    corrupt = [
        {**revision, "pm25": "12"},
        {**revision, "co2": True},
        {**revision, "event_level": 1.5},
        [revision],
    ]
    payloads = [
        *map(json.dumps, well_formed + corrupt),
        json.dumps(revision)[:-4],
        "no json",
        "",
        None,
    ]
    rows = [
        {"upload_id": upload_id, "payload": payload}
        for upload_id, payload in enumerate(payloads)
    ]
    return rows + rows[::5]


def _generate_wind(rng: Random) -> list[dict]:
    cells = [(781, 37), (-1, -1), (1440, -2880), (1456, 0), (None, 37)]
    rows = [
        {
            "wind_id": wind_id,
            **dict(zip(("grid_lat", "grid_lon"), rng.choice(cells))),
            "observed_at": (
                make_timestamp(rng.randrange(HISTORY_HOURS), rng.choice([0, 0, 59]))
                if wind_id % 50
                else None
            ),
            "speed_ms": rng.choice(
                [0.0, 1.5, 3.0, 8.0, 12.0, -99.0, rng.choice(_INVALID_VALUES)]
            ),
            "from_deg": rng.choice(
                [
                    22.5 * rng.randrange(17),
                    rng.uniform(-9, 369),
                    rng.choice(_INVALID_VALUES),
                ]
            ),
        }
        for wind_id in range(4000)
    ]
    return rows + rows[::9]
