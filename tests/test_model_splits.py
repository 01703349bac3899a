"""Fitting tables of the house and restaurant models, on small made-up tables."""

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.linalg import Vectors

from featurekit.plans import house_models


def _table(spark, n=120):
    rng = np.random.default_rng(3)
    rows = [(i, "train", float(3 * x[0] + x[1]), Vectors.dense(x)) for i, x in enumerate(rng.random((n, 2)))]
    return spark.createDataFrame(rows, ["Id", "split", "label", "features"]).repartition(8)


@pytest.mark.parametrize("models", [house_models])
def test_small_fitting_tables_lie_in_one_partition(spark, models):
    parts = models.split_training(_table(spark))
    assert [rows.rdd.getNumPartitions() for rows in parts] == [1, 1]
    assert sum(rows.count() for rows in parts) == 120


def test_reported_boosting_error_is_that_of_the_chosen_model(spark):
    table = _table(spark)
    _, holdout = house_models.split_training(table)
    scores = house_models.compare_models(table, with_grid=False)
    assert [name for name, _, _ in scores] == ["lasso", "elastic_net", "boosting"]
    for _, r2, model in scores:
        own = RegressionEvaluator(metricName="r2").evaluate(model().transform(holdout))
        assert own == pytest.approx(r2, abs=1e-6)
