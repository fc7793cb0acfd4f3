"""Tests for batched random forest training and one-vs-rest scoring."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from tallymill.operators.training import as_nominal, task_count

NUM_ROWS = 300
NUM_TREES = 11


@pytest.fixture(scope="module")
def examples(spark):
    """Rows with a signal and a noise feature. The signal sets the label except in every tenth row."""
    signal, noise = (
        F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(90)) / 30 for salt in (1, 2)
    )
    label = F.floor(F.when(F.col("id") % 10 == 0, noise).otherwise(signal))
    features = array_to_vector(F.array(signal, noise)).alias("features")
    return spark.range(NUM_ROWS).select("id", features, as_nominal(label, "label", 3))


def test_task_count_scales_with_row_count():
    assert task_count(0, fewest=4) == task_count(4 * 10**6, fewest=4) == 4
    assert task_count(10**10, fewest=4) == 10**4
