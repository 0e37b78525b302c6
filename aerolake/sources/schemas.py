"""Explicit schemas for the input tables. Schema inference is never used."""

from collections.abc import Mapping

FLIGHTS_RAW = {
    "flight_id": "string",
    "flight_date": "date",
    "crs_dep_time": "string",
    "crs_arr_time": "string",
    "actual_dep_time": "string",
    "actual_arr_time": "string",
    "airline_code": "string",
    "flight_number": "int",
    "tail_number": "string",
    "origin_airport": "string",
    "destination_airport": "string",
    "distance_miles": "int",
    "crs_duration_mins": "int",
    "air_time_mins": "int",
    "dep_delay_mins": "int",
    "arr_delay_mins": "int",
    "taxi_out_mins": "int",
    "taxi_in_mins": "int",
    "cancelled_flag": "int",
    "cancellation_reason": "string",
    "diversion_flag": "int",
    "delay_reason": "string",
    "carrier_delay_mins": "int",
    "weather_delay_mins": "int",
    "nas_delay_mins": "int",
    "late_aircraft_delay_mins": "int",
    "turnaround_buffer_mins": "int",
}

# These timestamps are ingested as strings because upstream sources send malformed values.
FLIGHT_TIMES = ("crs_dep_time", "crs_arr_time", "actual_dep_time", "actual_arr_time")

TYPED_FLIGHTS = FLIGHTS_RAW | dict.fromkeys(FLIGHT_TIMES, "timestamp_ntz")

INPUT_TABLES = {
    "flights_raw": FLIGHTS_RAW,
    "flight_updates": {
        "update_id": "bigint",
        "issued_at": "timestamp_ntz",
        **FLIGHTS_RAW,
    },
    "weather_hourly": {
        "airport_code": "string",
        "utc_timestamp": "string",
        "temperature": "double",
        "wind_speed": "double",
        "visibility": "double",
        "precipitation": "double",
        "snowfall": "double",
        "weather_condition": "string",
    },
    "aircraft": {
        "record_no": "bigint",
        "tail_number": "string",
        "manufacturer": "string",
        "model": "string",
        "capacity": "int",
        "year_built": "int",
        "engine_type": "string",
    },
    "airports": {
        "airport_code": "string",
        "airport_name": "string",
        "city": "string",
        "state": "string",
        "latitude": "double",
        "longitude": "double",
        "hub_status": "string",
    },
    "airlines": {
        "airline_code": "string",
        "airline_name": "string",
        "alliance": "string",
        "fleet_size": "int",
    },
    "schedule_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "airline_code": "string",
        "origin_airport": "string",
        "destination_airport": "string",
        "month_number": "int",
        "day_of_week": "int",
        "scheduled_dep_hour": "int",
        "is_holiday": "int",
        "is_weekend": "int",
        "distance_miles": "int",
        "aircraft_age": "int",
        "turnaround_buffer_mins": "int",
        "origin_hourly_traffic": "int",
        "carrier_30day_delay_rate": "double",
        "forecast_temp": "double",
        "forecast_wind_speed": "double",
        "forecast_visibility": "double",
        "forecast_precip": "double",
        "is_bad_weather": "int",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert column names and types to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
