"""Test data builders. All names, codes and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from aerolake.sources.schemas import INPUT_TABLES

NAN, INFINITY = float("nan"), float("inf")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Synthetic test values, intentionally malformed.
MALFORMED_TIMESTAMPS = [
    "",
    "n/a",
    "2024-02-30 10:00:00",
    "2024-07-01 24:00:00",
    "2024-07-01 10:00:60",
    "2024-7-1 10:00:00",
    "2024-07-01T10:00:00",
    "2024-07-01 10:00",
    " 2024-07-01 10:00:00",
    "2024-07-01 10:00:00\n",
    "2024-07-01 10:00:00.5",
    "0000-01-01 00:00:00",
    "07/01/2024 10:00",
]
EDGE_CASE_STRINGS = [
    "None",
    " padded ",
    "comma, inside",
    'a "quoted" word',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends\r\n",
    "#hash",
    "\ttab",
    "null",
    "zero\x00,byte",
    "Zürich ✈ 𝔛",
]


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the input table's schema."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in INPUT_TABLES[table_name].items()
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables to a directory; unspecified tables are written empty."""
    for table_name in INPUT_TABLES:
        write_table(
            output_dir / f"{table_name}.parquet", table_name, rows.pop(table_name, [])
        )
    assert not rows, f"unknown tables {list(rows)}"
    return str(output_dir)


def flight(
    flight_id: str | None = "F1", at: str = "2024-07-01 15:20:00", **overrides
) -> dict:
    """Build an on-time flight scheduled to depart at the given time."""
    departure = datetime.fromisoformat(at)
    arrival = str(departure + timedelta(hours=1))
    row = {
        name: 0 for name, dtype in INPUT_TABLES["flights_raw"].items() if dtype == "int"
    }
    row |= {
        "flight_id": flight_id,
        "flight_date": departure.date(),
        "crs_dep_time": at,
        "crs_arr_time": arrival,
        "actual_dep_time": at,
        "actual_arr_time": arrival,
        "airline_code": "X1",
        "tail_number": "T1",
        "origin_airport": "AAA",
        "destination_airport": "BBB",
        "distance_miles": 300,
        "air_time_mins": 45,
        "cancellation_reason": "None",
        "delay_reason": "None",
        "turnaround_buffer_mins": 45,
    }
    return row | overrides


def update(
    update_id: int, issued_day: int, flight_id: str | None = "F1", **overrides
) -> dict:
    """Build a flight update issued on the given day of August 2024."""
    metadata = {"update_id": update_id, "issued_at": datetime(2024, 8, issued_day)}
    return metadata | flight(flight_id, **overrides)


def report(at: str = "2024-07-01 15:00:00", **overrides) -> dict:
    """Build a weather report with mild conditions."""
    row = {
        "airport_code": "AAA",
        "utc_timestamp": at,
        "temperature": 70.0,
        "wind_speed": 5.0,
        "visibility": 9.0,
        "precipitation": 0.0,
        "snowfall": 0.0,
        "weather_condition": "Overcast",
    }
    return row | overrides


def airport(code: str, status: str | None = "Hub", **overrides) -> dict:
    """Build an airport row, with hub status by default."""
    return {
        "airport_code": code,
        "airport_name": f"{code} Field",
        "hub_status": status,
    } | overrides


_CODES = ["AAA"] * 5 + ["BBB"] * 3 + ["CCC", "aaa", " AAA", "", "A-B", "ｚ", "𝔛"]
_DAYS = [date(2024, 7, day) for day in range(1, 21)] + [
    date(2023, 7, 30),
    date(2024, 3, 10),
    date(2024, 6, 1),
    date(2024, 12, 25),
]
# 02:00 on 10 March 2024 falls in the daylight saving gap in America/New_York.
_HOURS = [2, 13, 14, 17, 18, 23]


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.04 else value for name, value in row.items()}


def _make_edge_case_time(rng: random.Random, *minutes: str) -> str:
    return f"{rng.choice(_DAYS)} {rng.choice(_HOURS):02}:{rng.choice(minutes)}"


def _make_edge_case_flight(rng: random.Random, flight_id: str) -> dict:
    buffer_mins = rng.choice([15, 34, 35, 50, 51, 600])
    delays = (
        [14, 15, 16, 45, 180, 181] if buffer_mins < 35 else [-31, -30, 0, 3, 14, 14, 15]
    )
    row = flight(
        flight_id,
        _make_edge_case_time(rng, "00:00", "20:00", "30:00", "59:59"),
        airline_code=rng.choice(["X1", "X1", "X2", "X3", "x1", "", "ZZ"]),
        tail_number=rng.choice(["UNKNOWN", "UNKNOWN", "T1", "T2", "T3", "T4", ""]),
        origin_airport=rng.choice(_CODES),
        destination_airport=rng.choice(_CODES),
        distance_miles=rng.choice([300, 300, 300, 301, 2400, 0, -1]),
        air_time_mins=rng.choice([45, 46, 47, 50, 200, 0, 61, -5]),
        dep_delay_mins=rng.choice(delays),
        arr_delay_mins=rng.choice(delays),
        taxi_out_mins=rng.randrange(30),
        cancelled_flag=rng.choice([0] * 16 + [1, 1, 2, -1]),
        cancellation_reason=rng.choice(
            ["None", "Weather", "Carrier", "NAS", "weather", ""]
        ),
        delay_reason=rng.choice([*EDGE_CASE_STRINGS, ""]),
        turnaround_buffer_mins=buffer_mins,
    )
    for cause in ("carrier", "weather", "nas", "late_aircraft"):
        row[f"{cause}_delay_mins"] = rng.choice([0, 0, -2, 20])
    for name in ("crs_dep_time", "crs_arr_time", "actual_dep_time", "actual_arr_time"):
        if rng.random() < 0.05:
            row[name] = rng.choice(MALFORMED_TIMESTAMPS)
    if rng.random() < 0.03:
        row["flight_date"] = rng.choice(_DAYS)
    return _inject_nulls(rng, row)


def _make_edge_case_weather_report(rng: random.Random) -> dict:
    is_malformed = rng.random() < 0.05
    row = report(
        (
            rng.choice(MALFORMED_TIMESTAMPS)
            if is_malformed
            else _make_edge_case_time(rng, "00:00", "00:00", "30:00")
        ),
        airport_code=rng.choice(["AAA", "AAA", "BBB", "", "QQQ"]),
        temperature=rng.choice(
            [70.125, -0.005, 1.005, 999.994, 999.995, 9999.9, NAN, INFINITY]
        ),
        wind_speed=rng.choice(
            [-1.0, 0.0, 10.0, 10.5, 20.0, 22.0, 22.1, 30.0, 50.0, 51.0, NAN]
        ),
        visibility=rng.choice([2.4, 2.5, 10.0, 10.0, NAN]),
        precipitation=rng.choice([0.0, -0.0, 0.2, 0.21, NAN]),
        snowfall=None,
        weather_condition=rng.choice(
            ["Clear", "Haze", "Fog", "fog", "Thunderstorm", ""]
        ),
    )
    return _inject_nulls(rng, row)


def _make_edge_case_request(rng: random.Random, request_id: int) -> dict:
    inputs = {
        "airline_code": rng.choice(["X1", "NEW"]),
        "origin_airport": rng.choice(_CODES),
        "month_number": 7,
        "scheduled_dep_hour": rng.choice([6, 24]),
        "turnaround_buffer_mins": rng.choice([15, 600]),
        "forecast_wind_speed": rng.choice([3.0, 40.0, NAN]),
    }
    metadata = {"request_id": request_id, "requested_at": datetime(2024, 3, 10, 2, 30)}
    return metadata | _inject_nulls(rng, inputs)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build tables with boundary values for every rule and one row duplicated 300 times."""
    rng = random.Random(seed)
    flights = [_make_edge_case_flight(rng, f"F{i:04}") for i in range(1500)]
    flights += [
        _make_edge_case_flight(rng, rng.choice(["F0001", "F0002", ""]))
        for _ in range(60)
    ]
    flights += rng.sample(flights, 60) + [flight("HOT")] * 300
    weather = [_make_edge_case_weather_report(rng) for _ in range(600)]
    weather += rng.sample(weather, 40)
    updates = [
        {"update_id": update_id, "issued_at": datetime(2024, 8, rng.randint(1, 3))}
        | _make_edge_case_flight(
            rng, rng.choice(["HOT", "F0001", f"F{rng.randrange(1470, 1520):04}"])
        )
        for update_id in rng.sample(range(1000), 150)
    ]
    updates += rng.sample(updates, 20)
    requests = [_make_edge_case_request(rng, request_id) for request_id in range(60)]
    requests += rng.sample(requests, 15)
    for rows in (flights, weather, updates, requests):
        rng.shuffle(rows)
    return {
        "flights_raw": flights,
        "weather_hourly": weather,
        "flight_updates": updates,
        "schedule_requests": requests,
        "aircraft": [
            {"record_no": 5, "tail_number": "T1", "capacity": 90, "year_built": 1999},
            {"record_no": 1, "tail_number": "T1", "capacity": 180, "year_built": 2010},
            {"record_no": 2, "tail_number": "T2"},
            {"record_no": 3, "tail_number": "T2", "capacity": 50, "year_built": 2001},
            {"record_no": 4, "tail_number": "T3", "capacity": 75, "year_built": 2031},
            {"record_no": 7, "tail_number": "", "year_built": -(2**31)},
            {"record_no": 6, "tail_number": "IDLE", "manufacturer": 'Bolt, "Nut" & Co'},
        ],
        "airports": [
            airport("AAA", city="Alder", latitude=40.1234567, longitude=-70.5),
            airport("BBB", city="Birch, Upper"),
            airport("CCC", "hub"),
            airport("ｚ", None, city="Zürich"),
            airport("𝔛", "Regional", city="Xan"),
            airport("IDLE"),
        ],
        "airlines": [
            {
                "airline_code": "X1",
                "airline_name": 'Aéro "One", Inc.',
                "alliance": "None",
            },
            {"airline_code": "X2", "airline_name": "Two", "fleet_size": 3},
            {"airline_code": "X3", "airline_name": "Two", "alliance": "Ring"},
            {"airline_code": "IDLE", "airline_name": "Idle Air"},
        ],
    }
