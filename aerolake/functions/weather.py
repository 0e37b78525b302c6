"""Hazardous weather rules and defaults for missing observations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolake.functions.numbers import nan_to_null

# Weather is hazardous if it crosses any of these thresholds or matches one of these conditions.
STRONG_WIND_KNOTS = 22
LOW_VISIBILITY_MILES = 2.5
HEAVY_PRECIPITATION_INCHES = 0.2
HAZARDOUS_CONDITIONS = ("Thunderstorm", "Heavy Rain", "Snowstorm", "Fog")

# Fair-weather defaults used to impute missing reports or measurements.
FAIR_WEATHER = {
    "temperature": 60.0,
    "wind_speed": 8.0,
    "visibility": 10.0,
    "precipitation": 0.0,
    "weather_condition": "Clear",
}


def is_hazardous() -> Column:
    """Return whether any weather measurement is hazardous. Null and NaN values never match."""
    return (
        (nan_to_null(F.col("wind_speed")) > STRONG_WIND_KNOTS)
        | (nan_to_null(F.col("visibility")) < LOW_VISIBILITY_MILES)
        | (nan_to_null(F.col("precipitation")) > HEAVY_PRECIPITATION_INCHES)
        | F.col("weather_condition").isin(*HAZARDOUS_CONDITIONS)
    )
