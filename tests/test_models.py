"""Early stopping, grids and stored results on small made-up tables."""

import os

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from featurekit.operators import models
from featurekit.operators.profile import correlation_pairs
from featurekit.session import job_folder


def test_boosting_stops_at_the_first_plateau():
    curve = [9, 7, 5, 4, 3] + [4] * 30 + [1]  # best round 5, a plateau, a later dip
    assert models.stopping_round(curve, 10) == (15, 5, True)
    assert models.stopping_round([3, 2, 2, 1], 3) == (4, 4, False)


def _folded(spark):
    rng = np.random.default_rng(6)
    rows = [(i % 3, float(x[0] > 0.5), Vectors.dense(x)) for i, x in enumerate(rng.random((150, 3)))]
    return spark.createDataFrame(rows, ["fold", "label", "features"])


def test_forest_grid_reports_every_point_and_the_first_best(spark):
    rows = models.forest_grid(_folded(spark).cache(), [2, 5], [5, 10], [2, 3]).collect()
    assert len({r[:3] for r in rows}) == 8
    top = max(r.mean_accuracy for r in rows)
    assert [r[:3] for r in rows if r.best] == [min(r[:3] for r in rows if r.mean_accuracy == top)]
    assert top > 0.9


def test_grown_forest_votes_like_its_trees(spark):
    rows = _folded(spark).cache()
    trees = RandomForestClassifier(numTrees=5, maxDepth=30, seed=42, featureSubsetStrategy="sqrt",
                                   maxBins=64).fit(rows).trees
    forest = models.grow_forest(rows, 5)
    x = np.stack([r.features.toArray() for r in rows.collect()])
    (_, votes), = forest.votes(x, 1, [30])
    for n in (2, 5):
        own = [sum(t.predictProbability(Vectors.dense(v))[1] for t in trees[:n]) for v in x]
        assert np.allclose(votes[n - 1][:, 1], own)


def test_grown_forest_is_cut_back_by_rows_and_depth(spark):
    rows = _folded(spark).cache()
    forest = models.grow_forest(rows, 3)
    x = np.stack([r.features.toArray() for r in rows.collect()])
    shares = forest.shares[forest.roots].cumsum(axis=0)[:, None]
    for min_split, depth in ((1, 0), (10_000, 30)):  # nothing but the roots is left
        (_, votes), = forest.votes(x, min_split, [depth])
        assert np.allclose(votes, shares)
    predicted = forest.transform(rows, 2, 30).filter("prediction = label").count()
    assert predicted > 140


def test_forest_grown_a_few_trees_at_a_time(spark, monkeypatch):
    fitted = []
    fit = RandomForestClassifier.fit
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda self, rows: fitted.append(self.getNumTrees()) or fit(self, rows))
    rows = _folded(spark).cache()
    forest = models.grow_forest(rows, 25)
    assert sum(fitted) == len(forest.roots) == 25 and max(fitted) <= 10
    assert (forest.rows[forest.roots] > 0).all() and (np.diff(forest.roots) > 0).all()
    inner = forest.feature >= 0
    below = forest.rows[forest.left[inner]] + forest.rows[forest.right[inner]]
    assert (below == forest.rows[inner]).all()
    assert forest.transform(rows, 2, 30).filter("prediction = label").count() > 140


def test_votes_of_a_few_trees_at_a_time_add_up(spark, monkeypatch):
    held = []
    grow = models.grow_trees
    monkeypatch.setattr(models, "grow_trees", lambda *a, **b: (held.append(len(f.roots)) or f for f in grow(*a, **b)))
    rows = _folded(spark).cache()
    found = models.forest_classes(rows, rows, [4, 25], [2, 20], [3, 30])
    assert held == [10, 10, 5]
    forest = models.grow_forest(rows, 25)
    for size, own in found.items():
        own = own.collect()
        x = np.stack([r.features.toArray() for r in own])
        want = [votes[size - 1].argmax(axis=1) for s in (2, 20) for _, votes in forest.votes(x, s, [3, 30])]
        assert np.array_equal(np.array([r.classes for r in own]).T, want)


def test_linear_grid_matches_single_fits(spark):
    rows = _folded(spark).cache()
    found = models.elastic_net_grid(rows, [0.01, 10.0], [0.5]).collect()
    assert [r.best for r in found] == [True, False] and abs(found[1].mean_r2) < 0.1 < found[0].mean_r2


def test_linear_fit_from_sums_of_products_is_the_best_one(spark):
    rng = np.random.default_rng(8)
    x = rng.random((200, 6)) * [1, 1, 1, 100, 5000, 0] + [0, 0, 0, 2000, 0, 3]
    x[:, 2] = x[:, 0] > 0.5
    y = x[:, 0] - 2 * x[:, 1] + 0.01 * x[:, 3] + rng.normal(0, 0.1, 200)
    rows = spark.createDataFrame([(i % 4, float(v), Vectors.dense(r)) for i, (v, r) in enumerate(zip(y, x))],
                                 ["fold", "label", "features"]).repartition(3)
    moments = models.fold_moments(rows)
    assert sorted(moments) == [0, 1, 2, 3] and all(m[0, 0] == 50 for m in moments.values())
    whole, centred = sum(moments.values()), x - x.mean(axis=0)
    for alpha, ratio in ((0.001, 0.1), (0.05, 0.5), (1.0, 0.9), (0.02, 1.0)):
        w = models.solve_elastic_net(whole, alpha, ratio)
        pull = centred.T @ (y - y.mean() - centred @ w) / 200 - alpha * (1 - ratio) * w
        assert np.allclose(pull[w != 0], alpha * ratio * np.sign(w[w != 0]), atol=1e-6)
        assert (np.abs(pull[w == 0]) <= alpha * ratio + 1e-6).all()
        errors = y - y.mean() - centred @ w
        assert np.isclose(models.moments_r2(whole, w, (whole[0, -1] - whole[0, 1:-1] @ w) / 200),
                          1 - (errors ** 2).sum() / ((y - y.mean()) ** 2).sum())


def test_first_rounds_are_those_of_a_shorter_fit(spark):
    rows = _folded(spark).repartition(1).cache()
    make = lambda n: models.boosted_regressor(n, 0.1, depth=2, row_share=0.8)
    values = lambda model: [r.prediction for r in model.transform(rows).select("prediction").collect()]
    assert np.allclose(values(models.first_rounds(make(6).fit(rows), 4)), values(make(4).fit(rows)))


def test_constant_column_has_no_correlation(spark):
    rows = spark.createDataFrame([(0.1, float(i)) for i in range(98)], "a double, b double").repartition(2)
    found = {(r.col_a, r.col_b): r.r for r in correlation_pairs(rows, ["a", "b"]).collect()}
    assert found == {("a", "a"): None, ("a", "b"): None, ("b", "a"): None, ("b", "b"): 1.0}


def test_correlations_sum_up_batches_and_leave_out_missing_values(spark):
    nan = float("nan")
    # made-up rows: a large offset, a column without values, NaN, and a name with a dot
    rows = [(1.0, 1e9, None, nan, 5.0), (2.0, 1e9 + 1, None, 1.0, 5.0), (4.0, 1e9 + 3, None, nan, None),
            (3.0, 1e9, None, 2.0, 5.0), (None, 1e9 + 7, None, 2.0, 7.0)]
    names = ["a", "b.c", "none", "nan", "level"]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` double" for c in names))
    for parts in (1, 3):
        result = correlation_pairs(df.repartition(parts), names)
        found = {(r.col_a, r.col_b): (r.rows, r.r) for r in result.collect()}
        assert len(found) == 25 and all(found[a, b] == found[b, a] for a, b in found)
        assert found["a", "b.c"] == (4, pytest.approx(4 / 30 ** 0.5, abs=1e-12))
        assert found["a", "none"] == found["none", "none"] == (0, None)
        assert found["a", "nan"] == (4, 1.0) and found["a", "level"] == (3, None)
    # rows aren't unfolded into one row per pair of columns before they are summed up
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1 and plan.index("Generate explode") < plan.index("MapInArrow")
    assert correlation_pairs(df.limit(0), names).collect() == []


def test_stored_results_belong_to_the_tables_files(spark, scratch):
    path = os.path.join(scratch, "t.parquet")
    spark.range(3).write.parquet(path)
    first = job_folder(spark, "job", path)
    assert job_folder(spark, "job", path) == first
    spark.range(9).write.mode("overwrite").parquet(path)
    assert job_folder(spark, "job", path) != first
    assert job_folder(spark, "job", path, follow_changes=False) == job_folder(
        spark, "job", path, follow_changes=False)
