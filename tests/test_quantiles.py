"""Exact quantiles against numpy, also where the estimated ranges are narrow."""

import random

import numpy as np
import pytest

from auditorium.operators.quantiles import quantiles
from auditorium.operators.reviews import describe

RNG = random.Random(6)
CASES = {
    "one": [3.5], "two": [1.0, 2.0], "three": [5.0, 1.0, 9.0], "equal": [2.0] * 50,
    "few values": [float(RNG.randrange(-1, 2)) for _ in range(999)],
    "tied middle": [0.0] * 500 + [1.0] * 500,
    "normal": [RNG.gauss(0, 1) for _ in range(20_000)],
    "long tail": [RNG.paretovariate(0.5) for _ in range(10_001)],
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("accuracy", [100, 50_000])
def test_equals_numpy(spark, name, accuracy):
    at = [0.0, 0.01, 0.25, 0.5, 0.75, 1.0]
    rows = spark.createDataFrame([(v,) for v in CASES[name]] + [(None,)], "v double").repartition(3)
    found = quantiles(rows, "v", at, accuracy).collect()
    assert len(found) == 1 and list(found[0]) == pytest.approx(np.quantile(CASES[name], at).tolist(), rel=1e-12)


def test_both_ways_to_describe_agree(spark):
    rows = spark.createDataFrame([(v,) for v in CASES["normal"][:997]], "v double")
    assert list(describe(rows, "v", False).first()) == pytest.approx(list(describe(rows, "v").first()))
    empty = rows.filter("v is null")
    assert describe(empty, "v", False).collect() == describe(empty, "v").collect()
