"""The exact median from counted steps, against Python's."""

import random
from statistics import median

import pytest

from payscope.operators.cleaning import learn_fill_values

ROWS = "Experience_Years double, Education_Level string, Location string"


@pytest.mark.parametrize("values", [
    [3.0], [1.0, 2.0], [2.5] * 7 + [9.0], [random.Random(1).uniform(0, 0.001) for _ in range(501)],
    [random.Random(2).gauss(0, 1e9) for _ in range(400)], [1e200, 2e200, 3e200, -1e250], [0.1, 0.1 + 2**-56, 0.1 + 2**-55], [],
])
def test_median_is_exact(spark, values):
    rows = [(v, None, "x") for v in values] + [(None, None, "x"), (float("nan"), None, "x")]
    fills = learn_fill_values(spark.createDataFrame(rows, ROWS))
    assert fills.median_experience == (pytest.approx(median(values), rel=1e-15) if values else None)
    assert (fills.mode_education, fills.mode_location) == (None, "x")
