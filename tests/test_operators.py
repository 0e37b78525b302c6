"""Test the generic operators against brute-force results and under data skew."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.operators.asof import as_of_join
from aerolake.operators.execution import run_concurrently
from aerolake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    join_lookup,
)
from aerolake.operators.ordering import with_row_numbers, with_running_totals
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize(
    "hot_key_rows", [0, 200, 10_000], ids=["all hot", "one hot", "none hot"]
)
def test_as_of_join_matches_latest_event(spark, either_size, hot_key_rows, strict):
    rng = random.Random(1)

    def generate_key_and_time():
        time = datetime(2024, 3, 1) + timedelta(hours=6 * rng.randrange(200))
        return rng.choice(["hot"] * 5 + ["a", "b", None]), rng.choice(
            [time] * 9 + [None]
        )

    rows = [generate_key_and_time() for _ in range(400)] + [
        ("unseen", datetime(2024, 4, 1))
    ]
    events = [(*generate_key_and_time(), rng.choice([None, 1, 2])) for _ in range(150)]

    def get_latest(key, time):
        candidates = [
            (ts, value)
            for event_key, ts, value in events
            if key
            and event_key == key
            and time
            and ts
            and (ts < time if strict else ts <= time)
        ]
        return max(
            candidates,
            key=lambda event: (event[0], event[1] or 0),
            default=(None, None),
        )

    joined = as_of_join(
        spark.createDataFrame(rows, "key string, at timestamp_ntz"),
        spark.createDataFrame(events, "key string, at timestamp_ntz, value int"),
        "key",
        "at",
        "event",
        strict=strict,
        hot_key_rows=hot_key_rows,
    )
    assert_same_rows(
        joined.select("key", "at", "event.*"), [r + get_latest(*r) for r in rows]
    )


def test_running_totals_accumulate_across_partitions(spark, either_size):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 6 + ["cold", None]), n, rng.randrange(-5, 9))
        for n in range(500)
    ]
    expected = [
        (
            group,
            position,
            amount,
            sum(a for g, p, a in rows if g == group and p >= position),
            sum(a for g, _, a in rows if g == group),
        )
        for group, position, amount in rows
    ]
    df = spark.createDataFrame(rows, "group string, place int, amount int")
    assert_same_rows(
        with_running_totals(df, ["amount"], [F.desc("place")], ["group"]), expected
    )


def test_row_numbering_splits_single_group_across_partitions(spark, as_if_large):
    numbered = with_row_numbers(spark.range(1000), ["id"])
    rows = numbered.withColumn("task", F.spark_partition_id()).collect()
    assert {(row.position - row.id, row.group_size) for row in rows} == {(1, 1000)}
    assert len({row.task for row in rows}) > 1


@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (1_000, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_size_limit(spark, configure, limit, join):
    configure(
        {BROADCAST_LIMIT_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    lookup = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 200))
    joined = join_lookup(spark.range(100), broadcast_if_small(lookup), "id")
    assert len(joined.collect()) == 100
    assert join in get_executed_plan(joined)


def test_join_lookup_allows_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0)
    df = spark.range(50_000, numPartitions=8).withColumn("key", skewed_key)
    joined = join_lookup(df, df.groupBy("key").count(), "key")
    assert len(joined.collect()) == 50_000
    assert "skew=true" in get_executed_plan(joined)


def test_run_concurrently_preserves_order_and_propagates_job_group_and_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = run_concurrently(
            spark, lambda n: (n, sc.getLocalProperty("spark.jobGroup.id")), [2, 1]
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(2, "nightly"), (1, "nightly")]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
