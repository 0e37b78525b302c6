"""Test the serialization and garbage collection helpers that reduce overhead in short jobs."""

import gc
import pickle

import pytest
from pyspark import cloudpickle
from aerolake.operators import execution


def test_pre_pickled_function_is_serialized_only_once():
    factors = [2]
    double = execution.PrePickledFunction(lambda value: factors[0] * value)
    assert double(4) == 8
    factors.clear()
    assert pickle.loads(cloudpickle.dumps(double))(4) == 8


def test_worker_gc_freezes_existing_objects_and_collects_new_garbage(spark):
    shorten_gc = execution.shorten_garbage_collection

    def run_gc(_):
        gc.unfreeze()
        before = len(gc.get_objects())
        shorten_gc()
        cycle = []
        cycle.append(cycle)
        del cycle
        return before, len(gc.get_objects()), gc.collect()

    ((before, after, collected),) = (
        spark.sparkContext.parallelize([0], 1).map(run_gc).collect()
    )
    assert after < before / 10 and collected > 0


def test_execution_module_is_pickled_by_value_for_workers_without_package():
    assert "aerolake.operators.execution" in cloudpickle.list_registry_pickle_by_value()
