"""Test that task retries preserve job results and materialized data is not executor-local."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from aerolake.plans.loading.corrections import upsert_flight_updates
from aerolake.plans.modelling.datasets import stratified_split
from aerolake.plans.quality.profiles import approx_flight_profile
from aerolake.sources.scratch import materialize
from aerolake.sources.tables import read_table
from tests.support import assert_same_rows


def inject_task_failure(df):
    def fail_first_attempt_mid_batch(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("machine lost")
            yield batch.slice(len(batch) // 2)

    return df.mapInArrow(fail_first_attempt_mid_batch, df.schema)


@pytest.mark.parametrize(
    "job",
    [
        stratified_split,
        upsert_flight_updates,
        approx_flight_profile,
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(spark, odd_dir, as_if_large, job):
    table_names = ("flights_raw", "flight_updates")
    flaky_tables = {
        name: inject_task_failure(read_table(spark, odd_dir, name))
        for name in table_names
    }
    assert_same_rows(job(spark, flaky_tables), job(spark, odd_dir))


def test_materialize_writes_to_checkpoint_dir_without_caching(spark):
    materialize(spark.range(1))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    files_before = set(checkpoint_dir.rglob("part-*"))
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    df = materialize(spark.range(100, numPartitions=3))
    assert len(set(checkpoint_dir.rglob("part-*")) - files_before) == 3
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    assert df.count() == 100
