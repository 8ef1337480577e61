"""Scans release the models they broadcast to their tasks."""

import operator
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkFiles

from assayflow.operators.batches import aggregate_batches, held_for_scans


@pytest.mark.parametrize("is_held", [True, False])
def test_scan_cleans_up_large_model_broadcast(spark, is_held):
    def list_broadcast_files() -> set[Path]:
        return set(Path(SparkFiles.getRootDirectory()).parent.glob("pyspark-*/*"))

    weights = np.ones(2**18)
    files_before = list_broadcast_files()
    with held_for_scans(spark.range(3)) as cached:
        aggregate = (
            cached.aggregate if is_held else partial(aggregate_batches, cached.table)
        )
        assert (
            aggregate(lambda batch: len(batch) * weights.sum(), operator.add)
            == 3 * 2**18
        )
    assert list_broadcast_files() <= files_before
