"""Test modelling row selection, train/test splits and feature encoding."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from aerolake.models.inputs import NUMERIC_INPUTS
from aerolake.models.splits import (
    select_modelling_rows,
    split_at_random,
    split_by_date,
    split_by_id,
)
from aerolake.plans.modelling.datasets import (
    encode_features,
    sample_for_explanation,
    stratified_split,
)
from aerolake.sources.tables import read_table
from tests.builders import make_edge_case_tables
from tests.support import assert_same_rows


def expected_edge_case_labels():
    valid_flights = [
        row
        for row in make_edge_case_tables()["flights_raw"]
        if row["cancelled_flag"] == 0 and row["air_time_mins"] not in (None, -5)
    ]
    id_counts = Counter(row["flight_id"] for row in valid_flights)
    return {
        row["flight_id"]: int((row["arr_delay_mins"] or 0) >= 15)
        for row in valid_flights
        if id_counts[row["flight_id"]] == 1 and row["flight_id"] is not None
    }


def get_group_keys(row):
    month = row.flight_date and row.flight_date.month
    return enumerate([month, row.airline_code, row.origin_airport, row.is_delayed_15m])


def test_split_is_independent_of_row_order_and_partitioning(
    spark, tables, odd_dir, request
):
    split_rows = stratified_split(spark, odd_dir).collect()
    assert_same_rows(
        [row[:2] for row in split_rows], expected_edge_case_labels().items()
    )
    assert sorted(stratified_split(spark, odd_dir, seed=1).collect()) != sorted(
        split_rows
    )
    request.getfixturevalue("as_if_large")
    reversed_dir = tables(flights_raw=make_edge_case_tables()["flights_raw"][::-1])
    assert_same_rows(stratified_split(spark, reversed_dir), split_rows)


def test_split_holds_out_20_percent_per_label_rounded_to_nearest_row(spark):
    rows = [(f"{size}-{n}", size) for size in range(1, 14) for n in range(size)]
    split_df = split_at_random(
        spark.createDataFrame(rows, "flight_id string, is_delayed_15m int")
    )
    holdout_counts = Counter(
        row.is_delayed_15m for row in split_df.filter("split = 'test'").collect()
    )
    assert holdout_counts == Counter({size: round(size / 5) for size in range(1, 14)})


def test_split_and_sample_are_unbiased_by_month_airline_and_origin(spark, sample_dir):
    rows = select_modelling_rows(read_table(spark, sample_dir, "flights_raw")).collect()
    splits = {
        row.flight_id: row.split
        for row in stratified_split(spark, sample_dir).collect()
    }
    sample = sample_for_explanation(spark, sample_dir).collect()
    assert len({row.flight_id for row in sample} & splits.keys()) == len(sample) == 2000

    splits_by_group = defaultdict(list)
    for row in rows:
        for group in get_group_keys(row):
            splits_by_group[group].append(splits[row.flight_id])
    sample_counts = Counter(group for row in sample for group in get_group_keys(row))
    for group, assignments in splits_by_group.items():
        assert sample_counts[group] / 2000 == pytest.approx(
            len(assignments) / len(rows), abs=0.05
        )
        assert (
            len(assignments) < 2000
            or 0.15 <= assignments.count("test") / len(assignments) <= 0.25
        )


def test_sampling_small_dataset_returns_all_rows(spark, odd_dir):
    sample_df = sample_for_explanation(spark, odd_dir).select(
        "flight_id", "is_delayed_15m"
    )
    assert_same_rows(sample_df, expected_edge_case_labels().items())


@pytest.mark.parametrize(
    "split, column", [(split_by_id, "flight_id"), (split_by_date, "flight_date")]
)
def test_ordered_splits_hold_out_last_20_percent(
    spark, odd_dir, as_if_large, split, column
):
    flights_df = select_modelling_rows(read_table(spark, odd_dir, "flights_raw"))
    values = [row[0] for row in flights_df.select(column).dropna().collect()]
    cutoff = sorted(set(values))[len(set(values)) * 4 // 5]
    expected = [(value, "test" if value >= cutoff else "train") for value in values]
    assert_same_rows(split(flights_df).select(column, "split"), expected)


@pytest.mark.parametrize("split", [split_at_random, split_by_id])
def test_split_does_not_checkpoint_feature_columns(spark, checkpointed, split):
    rows = [(f"F{n}", n % 2, n) for n in range(50)]
    flights_df = spark.createDataFrame(
        rows, "flight_id string, is_delayed_15m int, month int"
    )
    split_rows = split(flights_df).collect()
    assert_same_rows([row[:3] for row in split_rows], rows)
    assert Counter(row.split for row in split_rows) == {"train": 40, "test": 10}
    assert "month" not in checkpointed


def test_encoding_empty_input_reports_only_numeric_features(spark, empty_dir):
    expected = [(name, name, 0, None, None) for name in NUMERIC_INPUTS]
    assert_same_rows(encode_features(spark, empty_dir), expected)
