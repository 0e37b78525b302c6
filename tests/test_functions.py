"""Test boundary cases for parsing, rounding and business rules."""

from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from aerolake.functions.dates import hour_start, is_in_dates, minutes_between
from aerolake.functions.flights import surge_alert, route_airports
from aerolake.functions.numbers import finite_or_null, rounded_ratio
from aerolake.functions.parsing import parse_date, parse_hour, parse_int, parse_time
from tests.builders import MALFORMED_TIMESTAMPS, INFINITY, NAN


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(expression).collect()
        ]

    return evaluate_expression


@pytest.mark.parametrize(
    "parse, clock", [(parse_time, (23, 59, 59)), (parse_hour, (23, 0, 0))]
)
def test_parses_only_valid_timestamps(evaluate, parse, clock):
    texts = ["2024-02-29 23:59:59", None, *MALFORMED_TIMESTAMPS]
    valid_result, *invalid_results = evaluate(parse("text"), "text string", texts)
    assert valid_result == datetime(2024, 2, 29, *clock)
    assert set(invalid_results) == {None}


def test_parses_only_valid_dates(evaluate):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-09 10:00:00",
        " 2024-02-09",
    ]
    assert (
        evaluate(parse_date("text"), "text string", texts)
        == [date(2024, 2, 29)] + [None] * 5
    )


def test_parses_only_valid_32_bit_integers(evaluate):
    valid_cases = {"+7": 7, "-0": 0, "000000000000012": 12, "-2147483648": -(2**31)}
    invalid_inputs = ["2147483648", " 7", "7 ", "7.0", "1e3", "-", "", "٧"]
    values = evaluate(parse_int("text"), "text string", [*valid_cases, *invalid_inputs])
    assert values == [*valid_cases.values()] + [None] * len(invalid_inputs)


def test_time_arithmetic_ignores_daylight_saving(evaluate):
    start_in_dst_gap = parse_time("start")
    end_time = parse_time("end")
    expression = F.struct(
        hour_start(start_in_dst_gap), minutes_between(start_in_dst_gap, end_time)
    )
    rows = [("2024-03-10 02:30:30", "2024-03-10 04:00:00")]
    assert evaluate(expression, "start string, end string", rows) == [
        (datetime(2024, 3, 10, 2), 89)
    ]


@pytest.mark.parametrize(
    "half_even, mode", [(False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)]
)
def test_ratios_round_exactly_at_and_near_ties(evaluate, half_even, mode):
    large_denominator = 2 * 10**15
    fractions = [(numerator, 200) for numerator in range(-410, 410)]
    fractions += [
        (large_denominator // 200 * 201 + delta, large_denominator)
        for delta in (-1, 0, 1)
    ]
    expected = [
        float((Decimal(n) / d).quantize(Decimal("0.01"), mode)) for n, d in fractions
    ]
    ratio = rounded_ratio(F.col("part"), F.col("whole"), half_even=half_even)
    assert evaluate(ratio, "part long, whole long", [*fractions, (1, 0)]) == [
        *expected,
        None,
    ]


def test_non_finite_values_become_null(evaluate):
    values = [-1.5, NAN, INFINITY, -INFINITY, None]
    assert (
        evaluate(finite_or_null(F.col("x")), "x double", values) == [-1.5] + [None] * 4
    )


def test_surge_alert_lower_bounds_are_inclusive(evaluate):
    alerts = evaluate(surge_alert(F.col("pct")), "pct double", [17.9, 18.0, 27.9, 28.0])
    assert alerts == ["NORMAL", "MODERATE", "MODERATE", "HIGH SURGE ALERT"]


def test_route_airports_returns_distinct_non_null_airports(evaluate):
    routes = [("A", "B"), ("A", "A"), (None, "B"), (None, None)]
    airports = evaluate(
        route_airports(), ["origin_airport", "destination_airport"], routes
    )
    assert airports == [["A", "B"], ["A"], ["B"], None]


def test_is_in_dates_is_null_safe(evaluate):
    first, second = date(2024, 1, 1), date(2024, 1, 2)
    day = F.col("day")
    matches = F.array(
        is_in_dates(day, [first]), is_in_dates(day, [None]), is_in_dates(day, [])
    )
    assert evaluate(matches, "day date", [first, second, None]) == [
        [True, False, False],
        [False, False, False],
        [False, True, False],
    ]
