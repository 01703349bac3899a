"""Exact quartiles per group agree with numpy on large, tied, small and missing groups."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurekit.operators.profile import exact_quartiles, grouped_summary


def test_quartiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {"wide": rng.normal(size=60_000), "tied": rng.integers(0, 3, 20_000).astype(float),
              "skewed": np.exp(rng.normal(size=20_000) * 5), "one": np.array([4.5]), "two": np.array([1.0, 2.0]),
              None: np.arange(10.0)}
    rows = [(name, float(v)) for name, values in groups.items() for v in values] + [("none", None), ("two", None)]
    df = spark.createDataFrame(rows, "name string, v double").repartition(7)
    found = {r.name: [r.q25, r.q50, r.q75] for r in exact_quartiles(df.alias("x"), ["name"], F.col("v")).collect()}
    assert found == {name: pytest.approx(list(np.quantile(values, [0.25, 0.5, 0.75])), rel=1e-12)
                     for name, values in groups.items()}


def test_group_without_values_has_a_summary(spark):
    df = spark.createDataFrame([("a", None), (None, 2.0)], "name string, v double")
    found = {r.name: (r["count"], r.q50, r.std) for r in grouped_summary(df, ["name"], F.col("v")).collect()}
    assert found == {"a": (0, None, None), None: (1, 2.0, None)}
