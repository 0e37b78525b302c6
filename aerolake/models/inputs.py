"""Feature and target columns of the delay models."""

SEED = 42

LABEL = "is_delayed_15m"
DELAY_TARGET = "arr_delay_mins"

CATEGORICAL_INPUTS = ("airline_code", "origin_airport", "destination_airport")

# Numeric features and the defaults used when a scoring request omits them.
NUMERIC_DEFAULTS = {
    "month": 0.0,
    "day_of_week": 0.0,
    "scheduled_dep_hour": 0.0,
    "is_holiday": 0.0,
    "is_weekend": 0.0,
    "distance_miles": 100.0,
    "aircraft_age": 100.0,
    "turnaround_buffer_mins": 100.0,
    "origin_hourly_traffic": 100.0,
    "carrier_30day_delay_rate": 0.18,
    "forecast_temp": 65.0,
    "forecast_wind_speed": 15.0,
    "forecast_visibility": 10.0,
    "forecast_precip": 0.0,
    "is_bad_weather": 0.0,
    "origin_betweenness_centrality": 0.08,
    "origin_pagerank": 0.08,
    "dest_pagerank": 0.08,
    "route_network_centrality_index": 5.0,
    "turnaround_wind_interaction": 5.0,
    "congestion_weather_index": 5.0,
    "carrier_route_historical_risk": 0.18,
    "is_peak_afternoon_bank": 0.0,
}

NUMERIC_INPUTS = tuple(NUMERIC_DEFAULTS)
MODEL_INPUTS = (*CATEGORICAL_INPUTS, *NUMERIC_INPUTS)
