"""Tests that large fits run sequentially, so their training data is never cached concurrently."""

import time

import pytest
from riskloom.operators import classifiers


class FitReached(Exception):
    """Sentinel exception raised in place of completing a model fit."""


@pytest.fixture(autouse=True)
def few_rows_are_large(monkeypatch):
    monkeypatch.setattr(classifiers, "_SMALL_FIT_ROWS_PER_CORE", 2, raising=False)


def test_only_small_fits_run_in_parallel(spark):
    max_small_fit_rows = 2 * spark.sparkContext.defaultParallelism
    assert classifiers.fit_parallelism(spark.range(max_small_fit_rows)) == 4
    assert classifiers.fit_parallelism(spark.range(max_small_fit_rows + 1)) == 1
