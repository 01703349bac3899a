"""Model fitting on MLlib: penalised linear models, forests, boosted trees, SVMs, tuning.

Every fit is a distributed MLlib job over a DataFrame with a vector column;
only coefficients, trees and metrics come back to the driver.  Penalties are
translated so that MLlib minimises the same objective as the textbook forms
quoted in each docstring.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import product
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, inheritable_thread_target
from pyspark.ml.classification import LinearSVC, RandomForestClassifier
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.session import storage_root

ROWS_PER_PARTITION = 50000
# Trees of a fully grown forest that are fitted at once.
TREES_TOGETHER = 10


def fit_partitions(df: DataFrame) -> DataFrame:
    """Repartition a fitting table to about 50k rows per partition.

    Iterative fits run one job per step; tiny tables in many partitions pay
    task overhead on every step, while large tables keep every core busy.
    """
    n = df.count()
    return df.repartition(max(1, -(-n // ROWS_PER_PARTITION)))


def run_side_by_side(df: DataFrame, fit: Callable, settings: Iterable, parallelism: int) -> list:
    """fit(setting) for every setting, a few at a time; results in order of the settings."""
    with ThreadPool(parallelism) as pool:
        return pool.map(inheritable_thread_target(df.sparkSession)(fit), settings, chunksize=1)


def label_std(df: DataFrame, label: str = "label") -> float:
    s = df.agg(F.stddev_samp(label)).first()[0]
    return float(s) if s and s > 0 else 1.0


def elastic_net_params(alpha: float, l1_ratio: float, label_sd: float) -> tuple[float, float]:
    """MLlib (regParam, elasticNetParam) for the objective

        (1 / 2n) sum (y - b - x.w)^2 + alpha * r * |w|_1 + alpha * (1 - r) / 2 * |w|^2

    on unscaled features.  MLlib divides the label by its standard deviation
    s before fitting, which leaves the L1 term as given but shrinks the L2
    term by s, hence regParam = a r + a (1 - r) s.
    """
    reg = alpha * l1_ratio + alpha * (1.0 - l1_ratio) * label_sd
    return reg, (alpha * l1_ratio / reg if reg > 0 else 0.0)


def elastic_net(alpha: float, l1_ratio: float, label_sd: float, features: str = "features",
                label: str = "label", solver: str = "normal") -> LinearRegression:
    """Least squares with L1 and L2 penalties; l1_ratio 1 is the lasso.

    The 'normal' solver forms the Gram matrix in one pass over the data and
    optimises on it (OWL-QN for the L1 part), so each fit is a single job.
    """
    reg, mix = elastic_net_params(alpha, l1_ratio, label_sd)
    return LinearRegression(featuresCol=features, labelCol=label, regParam=reg,
                            elasticNetParam=mix, standardization=False, solver=solver,
                            maxIter=10000, tol=1e-12)


def fold_moments(train: DataFrame, fold_col: str = "fold") -> dict[int, np.ndarray]:
    """Per fold, the sums of products of 1, every feature and the label: all that least squares needs.

    Features and label are taken from their means over all rows, which keeps the sums
    exact. Their size depends on the features, not on the rows.
    """
    rows = train.select(fold_col, vector_to_array("features").alias("x"), F.col("label").cast("double"))
    means = train.select(Summarizer.mean(F.col("features")), F.avg("label")).first()
    if means[1] is None:
        return {}
    centre = np.append(means[0].toArray(), means[1])
    size = len(centre) + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            folds, x, label = (batch.column(i) for i in range(3))
            values = np.column_stack([x.flatten().to_numpy().reshape(len(batch), -1), label.to_numpy()]) - centre
            values = np.column_stack([np.ones(len(batch)), values])
            for fold in np.unique(folds.to_numpy()):
                own = values[folds.to_numpy() == fold]
                sums[fold] = sums.get(fold, 0.0) + own.T @ own
        for fold, products in sums.items():
            yield pa.RecordBatch.from_pydict({"fold": np.full(size, fold, np.int32), "line": np.arange(size, dtype=np.int32),
                                              "products": list(products)})

    def total(part: pa.Table) -> pa.Table:
        products = part["products"].combine_chunks().flatten().to_numpy().reshape(-1, size).sum(axis=0)
        return part.select(["fold", "line"]).slice(0, 1).append_column("products", pa.array([products]))

    schema = "fold int, line int, products array<double>"
    found = rows.mapInArrow(add, schema).groupBy("fold", "line").applyInArrow(total, schema).toArrow().sort_by("line")
    return {fold: np.stack(found.filter(pc.equal(found["fold"], fold))["products"].to_numpy())
            for fold in found["fold"].unique().to_pylist()}


def solve_elastic_net(moments: np.ndarray, alpha: float, l1_ratio: float, start: np.ndarray | None = None
                      ) -> np.ndarray:
    """Coefficients that minimise the objective of ``elastic_net_params`` for given sums of products.

    For known signs the non-zero coefficients solve a linear system. The search goes
    there, but not past the best place at which one of them becomes zero, and lets in the
    coefficient that the objective pulls at most, until none is pulled harder than the L1 penalty.
    """
    mean = moments[0, 1:] / moments[0, 0]
    products = moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diagonal(products)[:-1], 0.0))
    varied = np.flatnonzero(scale > 1e-7)
    l1, goal = alpha * l1_ratio, products[varied, -1]
    gram = products[np.ix_(varied, varied)] + alpha * (1.0 - l1_ratio) * np.eye(len(varied))
    # without an L2 penalty, features that depend on each other leave the system singular
    solve = np.linalg.solve if l1_ratio < 1 else lambda a, b: np.linalg.lstsq(a, b, rcond=None)[0]
    w = np.zeros(len(varied)) if start is None else start[varied]
    signs = np.sign(w)
    for _ in range(100 * len(varied) + 100):
        at = np.flatnonzero(signs)
        aim = np.zeros(len(w))
        aim[at] = solve(gram[np.ix_(at, at)], goal[at] - l1 * signs[at])
        if np.array_equal(np.sign(aim), signs):
            w = aim
            pull = np.where(signs == 0, np.abs(goal - gram @ w) - l1, 0.0) / scale[varied]
            if not len(w) or pull.max() <= 1e-9 * np.sqrt(products[-1, -1]):
                break
            signs[pull.argmax()] = np.sign(goal - gram @ w)[pull.argmax()]
            continue
        step = aim - w
        crossed = np.flatnonzero(w * aim < 0)
        shares = np.append(w[crossed] / (w - aim)[crossed], 1.0)
        places = w + shares[:, None] * step
        places[np.arange(len(crossed)), crossed] = 0.0
        cost = shares * (step @ (gram @ w - goal)) + shares ** 2 * (step @ gram @ step) / 2 + l1 * np.abs(places).sum(axis=1)
        w = places[cost.argmin()]
        signs = np.sign(w)
    found = np.zeros(len(scale))
    found[varied] = w
    return found


def moments_r2(moments: np.ndarray, w: np.ndarray, intercept: float) -> float:
    """R^2 of a linear model on the rows that the sums of products stand for."""
    errors = np.concatenate([[-intercept], -w, [1.0]])
    return 1.0 - errors @ moments @ errors / (moments[-1, -1] - moments[0, -1] ** 2 / moments[0, 0])


def elastic_net_grid(train: DataFrame, alphas: Sequence[float], ratios: Sequence[float],
                     fold_col: str = "fold") -> DataFrame:
    """Mean held-out-fold R^2 per (alpha, l1_ratio), with the best point flagged.

    ``train`` must carry ``features``, ``label`` and an integer fold column. The rows are
    read once for all points and folds: sums of products per fold give the fits without
    any one fold as well as their errors on it.
    """
    spark = train.sparkSession
    moments = fold_moments(train, fold_col)
    whole = sum(moments.values())

    def held_out_r2(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold, ratio in batch.itertuples(index=False):
                rest, w, found = whole - moments[fold], None, []
                for alpha in sorted(alphas, reverse=True):  # a weaker penalty starts from the stronger one's fit
                    w = solve_elastic_net(rest, alpha, ratio, w)
                    intercept = (rest[0, -1] - rest[0, 1:-1] @ w) / rest[0, 0]
                    found.append((float(alpha), ratio, moments_r2(moments[fold], w, intercept)))
                yield pd.DataFrame(found, columns=["alpha", "l1_ratio", "r2"])

    settings = [(int(k), float(r)) for k in moments for r in ratios]
    scores = spark.createDataFrame(settings, "fold int, l1_ratio double").repartition(len(settings)) \
        .mapInPandas(held_out_r2, "alpha double, l1_ratio double, r2 double") \
        .groupBy("alpha", "l1_ratio").agg(F.avg("r2").alias("mean_r2"))
    mean = {(r.alpha, r.l1_ratio): r.mean_r2 for r in scores.collect()}
    rows = [(float(a), float(r), mean[float(a), float(r)]) for a in alphas for r in ratios]
    best = max(rows, key=lambda t: (t[2], -t[0], -t[1]))
    return spark.createDataFrame([(a, r, m, (a, r) == best[:2]) for a, r, m in rows],
                                 "alpha double, l1_ratio double, mean_r2 double, best boolean")


def forest_regressor(trees: int = 100, depth: int = 10, seed: int = 42,
                     subset: str = "all") -> RandomForestRegressor:
    return RandomForestRegressor(numTrees=trees, maxDepth=depth, seed=seed,
                                 featureSubsetStrategy=subset, maxBins=64)


def boosted_regressor(rounds: int, step: float, depth: int = 5, seed: int = 42,
                      feature_share: str = "all", row_share: float = 1.0,
                      min_rows: int = 1) -> GBTRegressor:
    return GBTRegressor(maxIter=rounds, stepSize=step, maxDepth=depth, seed=seed,
                        featureSubsetStrategy=feature_share, subsamplingRate=row_share,
                        minInstancesPerNode=min_rows, lossType="squared", maxBins=64)


def stopping_round(curve: Sequence[float], patience: int) -> tuple[int, int, bool]:
    """(last round run, best round, whether patience ran out) for an error curve.

    Rounds count from 1. The walk ends at the first stretch of ``patience``
    rounds without improvement; what the curve does later doesn't count.
    """
    best = 0
    for i, error in enumerate(curve):
        if error < curve[best]:
            best = i
        elif i - best >= patience:
            return i + 1, best + 1, True
    return len(curve), best + 1, False


def early_stopped_boosting(train: DataFrame, holdout: DataFrame, make, max_rounds: int,
                           patience: int, loss: str = "squared", first_budget: int | None = None):
    """Boost until the holdout error has not improved for ``patience`` rounds.

    MLlib boosting fits a fixed number of rounds, so the model is fitted with
    a budget, the holdout error of every prefix is read with
    ``evaluateEachIteration``, and the budget doubles (up to ``max_rounds``)
    until patience runs out within it.  Returns (model, per-round holdout
    errors up to the stopping round, best round).
    """
    budget = min(first_budget or max(3 * patience, 30), max_rounds)
    while True:
        model = make(budget).fit(train)
        curve = list(model.evaluateEachIteration(holdout, loss))
        last, best, stopped = stopping_round(curve, patience)
        if stopped or budget >= max_rounds:
            return model, curve[:last], best
        budget = min(budget * 2, max_rounds)


def first_rounds(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """The boosted model as it was after so many rounds, which is what a fit of that length gives."""
    context = SparkContext.getOrCreate()
    kinds, trees = context._jvm.org.apache.spark.ml.regression, model._java_obj.trees()
    kept = context._gateway.new_array(kinds.DecisionTreeRegressionModel, rounds)
    weights = context._gateway.new_array(context._jvm.double, rounds)
    for i in range(rounds):
        kept[i], weights[i] = trees[i], model.treeWeights[i]
    shorter = GBTRegressionModel(kinds.GBTRegressionModel(model.uid, kept, weights))
    return shorter.setFeaturesCol(model.getFeaturesCol())


def linear_svm(c: float, rows: int, features: str = "features", label: str = "label",
               max_iter: int = 200) -> LinearSVC:
    """Soft-margin hinge-loss classifier: C * sum hinge + |w|^2 / 2 on unscaled features.

    MLlib minimises mean hinge + regParam / 2 |w|^2, so regParam = 1 / (C n).
    """
    return LinearSVC(featuresCol=features, labelCol=label, regParam=1.0 / (c * max(rows, 1)),
                     standardization=False, maxIter=max_iter, tol=1e-8)


class GrownForest(NamedTuple):
    """A fitted classification forest whose trees can be cut back when scoring.

    A tree that may only split nodes of at least ``min_split`` rows, or only down
    to ``max_depth``, is the fully grown tree without the nodes below. One fit so
    serves every such setting. Nodes of all trees share one numbering; a leaf's
    feature is -1, ``rows`` are the training rows that reached a node and
    ``shares`` the share of each class among them.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    rows: np.ndarray
    shares: np.ndarray

    def votes(self, x: np.ndarray, min_split: int, depths: Iterable[int]
              ) -> Iterator[tuple[int, np.ndarray]]:
        """For each depth, the class votes of the first 1, 2, ... trees: (trees, rows of x, classes)."""
        for depth, shares in self.leaf_shares(x, min_split, depths):
            yield depth, shares.cumsum(axis=0)

    def leaf_shares(self, x: np.ndarray, min_split: int, depths: Iterable[int]
                    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each depth, the class shares that every tree gives: (trees, rows of x, classes)."""
        ends = (self.feature < 0) | (self.rows < min_split)
        at, own = np.repeat(self.roots[:, None], len(x), axis=1), np.arange(len(x))
        for depth in range(max(depths) + 1):
            if depth in depths:
                yield depth, self.shares[at]
            below = np.where(x[own, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            at = np.where(ends[at], at, below)

    def transform(self, df: DataFrame, min_split: int, max_depth: int) -> DataFrame:
        """df with the predicted class as ``prediction``."""

        @F.pandas_udf("double")
        def predict(features: pd.Series) -> pd.Series:
            if features.empty:
                return pd.Series(dtype="float64")
            (_, votes), = self.votes(np.stack(features), min_split, [max_depth])
            return pd.Series(votes[-1].argmax(axis=1).astype(float))

        return df.withColumn("prediction", predict(vector_to_array("features")))


def grow_trees(train: DataFrame, trees: int, depth: int = 30, seed: int = 42) -> Iterator[GrownForest]:
    """Fit a forest on numeric features, with every node split that can be, a few trees at a time.

    MLlib stores a fitted forest as a table of nodes, from which the trees are read.
    Its nodes pass through the driver, and there are more of them the more rows there are,
    so the driver never holds more than the trees grown together.
    """
    spark = train.sparkSession
    folder = f"{storage_root(spark)}/forest-{uuid.uuid4().hex}"
    for done in range(0, trees, TREES_TOGETHER):
        path = f"{folder}/{done}"
        model = RandomForestClassifier(numTrees=min(TREES_TOGETHER, trees - done), maxDepth=depth, seed=seed + done,
                                       featureSubsetStrategy="sqrt", maxBins=64).fit(train)
        classes = model.numClasses
        model.save(path)
        del model
        stats = [F.get("nodeData.impurityStats", F.lit(i)).alias(f"class_{i}") for i in range(classes)]
        nodes = spark.read.parquet(f"{path}/data").select(
            "treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild", "nodeData.rawCount",
            F.col("nodeData.split.featureIndex").alias("feature"),
            F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"), *stats) \
            .toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
        column = lambda name: nodes[name].to_numpy()
        roots = np.flatnonzero(column("id") == 0)
        first = roots[column("treeID")]
        counts = np.stack([column(f"class_{i}") for i in range(classes)], axis=1)
        yield GrownForest(roots, column("feature"), column("threshold").astype(float), first + column("leftChild"),
                          first + column("rightChild"), column("rawCount"), counts / counts.sum(axis=1, keepdims=True))


def grow_forest(train: DataFrame, trees: int, depth: int = 30, seed: int = 42) -> GrownForest:
    """All trees of ``grow_trees`` in one forest, for tables whose trees fit the driver together."""
    grown, start = [], 0
    for part in grow_trees(train, trees, depth, seed):
        grown.append(part._replace(roots=part.roots + start, left=part.left + start, right=part.right + start))
        start += len(part.feature)
    return GrownForest(*map(np.concatenate, zip(*grown)))


def forest_classes(train: DataFrame, rows: DataFrame, trees: Sequence[int], min_split: Sequence[int],
                   depths: Sequence[int], grown_depth: int = 30, seed: int = 42) -> dict[int, DataFrame]:
    """Per number of trees, rows with the classes that a forest of that size predicts.

    ``classes`` lists one class for every split minimum and depth, the depths of the first
    minimum first. The votes are stored after each few trees, which then can be forgotten.
    """
    spark, points = rows.sparkSession, list(product(min_split, depths))
    folder = f"{storage_root(spark)}/votes-{uuid.uuid4().hex}"
    votes = rows.withColumn("_votes", F.array().cast("array<double>"))
    found, done = {}, 0
    for forest in grow_trees(train, max(trees), grown_depth, seed):
        sizes = [t for t in sorted(trees) if done < t <= done + len(forest.roots)]
        vote = _vote(forest, [t - done for t in sizes], min_split, depths)
        path = f"{folder}/{done}"
        votes.withColumn("_new", vote(vector_to_array("features"), "_votes")) \
            .select(*rows.columns, F.col("_new.votes").alias("_votes"), "_new.classes").write.parquet(path)
        stored = spark.read.parquet(path)
        for i, size in enumerate(sizes):
            found[size] = stored.select(*rows.columns, F.slice("classes", i * len(points) + 1, len(points)).alias("classes"))
        votes, done = stored.drop("classes"), done + len(forest.roots)
    return found


def _vote(forest: GrownForest, sizes: Sequence[int], min_split: Sequence[int], depths: Sequence[int]) -> Callable:
    """A function that adds a forest's votes to earlier ones and gives the classes after its first trees."""

    @F.pandas_udf("votes array<double>, classes array<int>")
    def vote(features: pd.Series, before: pd.Series) -> pd.DataFrame:
        if features.empty:
            return pd.DataFrame({"votes": pd.Series(dtype=object), "classes": pd.Series(dtype=object)})
        x, n = np.stack(features), forest.shares.shape[1]
        points = len(min_split) * len(depths)
        earlier = np.stack(before).reshape(len(x), -1, n) if len(before.iloc[0]) else np.zeros((len(x), points, n))
        votes, classes = np.empty((len(x), points, n)), np.empty((len(x), len(sizes), points), np.int32)
        for i, minimum in enumerate(min_split):
            for j, (_, shares) in enumerate(forest.leaf_shares(x, minimum, depths)):
                point = i * len(depths) + j
                shares[0] += earlier[:, point]
                sums = shares.cumsum(axis=0)
                votes[:, point] = sums[-1]
                for at, size in enumerate(sizes):
                    classes[:, at, point] = sums[size - 1].argmax(axis=1)
        return pd.DataFrame({"votes": list(votes.reshape(len(x), -1)), "classes": list(classes.reshape(len(x), -1))})

    return vote


def forest_grid(train: DataFrame, trees: Sequence[int], min_split: Sequence[int],
                depths: Sequence[int], fold_col: str = "fold", seed: int = 42,
                parallelism: int = 8) -> DataFrame:
    """Mean held-out-fold accuracy per forest setting, best flagged.

    One forest of the largest size is grown per fold; its first trees serve as
    the smaller forests, and trees cut back as those with a greater split
    minimum or a smaller depth.  Ties prefer fewer trees, then a smaller split
    minimum, then a smaller depth.
    """
    folds = [r[0] for r in train.select(fold_col).distinct().orderBy(fold_col).collect()]

    points = list(product(min_split, sorted(depths)))

    def held_out_accuracies(fold: int) -> dict[tuple[int, int, int], float]:
        held_out = train.filter(F.col(fold_col) == fold).select("features", "label")
        predicted = forest_classes(train.filter(F.col(fold_col) != fold), held_out, trees, min_split, sorted(depths),
                                   max(depths), seed)
        own = {}
        for size, rows in predicted.items():
            hits = rows.select("label", F.posexplode("classes").alias("point", "class")).groupBy("point") \
                .agg(F.avg((F.col("class") == F.col("label")).cast("double")).alias("accuracy"))
            own |= {(size, *points[r.point]): r.accuracy for r in hits.collect()}
        return own

    scores = run_side_by_side(train, held_out_accuracies, folds, parallelism)
    rows = [(*point, sum(own[point] for own in scores) / len(folds))
            for point in product(trees, min_split, depths)]
    best = max(rows, key=lambda r: (r[3], -r[0], -r[1], -r[2]))
    return train.sparkSession.createDataFrame(
        [(*r, r == best) for r in rows],
        "trees int, min_split int, max_depth int, mean_accuracy double, best boolean")
