"""House price models on the design matrix: lasso, elastic net, tuning, boosting, leaderboard."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions.scalars import log_target
from featurekit.operators import encode as E
from featurekit.operators import models as M
from featurekit.operators.sampling import assign_folds, holdout_split
from featurekit.plans import house
from featurekit.plans.tabular import DEFAULT_SEED, output_folder
from featurekit.sources import files

HOLDOUT = 0.33
GRID_ALPHAS = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]
GRID_RATIOS = [round(0.1 * i, 1) for i in range(1, 10)]


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, split, label (log price, training rows only) and the feature vector.

    The feature list is the design matrix's vocabulary; it is small (numeric
    columns plus category values) and refused if it looks like a key column.
    """
    df = house.houses(spark, data_dir)
    vocab = E.collect_vocabulary(house.vocabulary(df))
    wide = E.wide_features(df.withColumn("label", log_target(house.LABEL)), vocab)
    return M.fit_partitions(wide.select(house.KEY, "split", "label", "features"))


def training_rows(table: DataFrame) -> DataFrame:
    return table.filter((F.col("split") == "train") & F.col("label").isNotNull())


def split_training(table: DataFrame, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    parts = M.fit_partitions(holdout_split(training_rows(table), house.KEY, HOLDOUT, seed)).cache()
    return (parts.filter(F.col("part") == "train").drop("part"),
            parts.filter(F.col("part") == "holdout").drop("part"))


def predict_prices(model, table: DataFrame) -> DataFrame:
    test = table.filter(F.col("split") == "test")
    return model.transform(test).select(house.KEY, F.exp("prediction").alias("SalePrice"))


def _fit_linear(table: DataFrame, l1_ratio: float, alpha: float = 1.0):
    train = training_rows(table)
    return M.elastic_net(alpha, l1_ratio, M.label_std(train)).fit(train)


def house_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 penalty 1 on unscaled features, fitted on every training house."""
    table = model_table(spark, data_dir).cache()
    return predict_prices(_fit_linear(table, 1.0), table)


def house_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net, penalty 1, mixing 0.5, unscaled features, every training house."""
    table = model_table(spark, data_dir).cache()
    return predict_prices(_fit_linear(table, 0.5), table)


def grid_scores(train: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    folded = M.fit_partitions(assign_folds(train, house.KEY, 5, seed)).cache()
    return M.elastic_net_grid(folded, GRID_ALPHAS, GRID_RATIOS)


def house_elastic_net_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold mean R^2 over 6 penalties x 9 mixing ratios, best point flagged."""
    table = model_table(spark, data_dir).cache()
    return grid_scores(training_rows(table))


def _boosted(rounds: int, seed: int = DEFAULT_SEED):
    return M.boosted_regressor(rounds, 0.1, seed=seed, feature_share="0.9", row_share=0.8)


def boosted_curve(train: DataFrame, holdout: DataFrame, seed: int = DEFAULT_SEED,
                  max_rounds: int = 1000, patience: int = 10):
    # the error is usually lowest after some ten times the patience: one fit then does
    return M.early_stopped_boosting(train, holdout, lambda n: _boosted(n, seed), max_rounds, patience,
                                    first_budget=10 * patience)


def house_boosted_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout MSE per boosting round, stopped 10 rounds after the best."""
    table = model_table(spark, data_dir).cache()
    train, holdout = split_training(table)
    _, curve, best = boosted_curve(train, holdout)
    return spark.createDataFrame([(i + 1, float(v), i + 1 == best) for i, v in enumerate(curve)],
                                 "round int, holdout_l2 double, best boolean")


def _r2(model, holdout: DataFrame) -> float:
    return RegressionEvaluator(metricName="r2").evaluate(model.transform(holdout))


def compare_models(table: DataFrame, with_grid: bool) -> list[tuple[str, float, Callable]]:
    """(name, holdout R^2, function that gives the model) of each candidate fitted on the training part.

    The candidates are fitted side by side, since the steps of one fit leave cores free.
    """
    train, holdout = split_training(table)
    sd = M.label_std(train)

    def linear(name: str, alpha: float, ratio: float):
        model = M.elastic_net(alpha, ratio, sd).fit(train)
        return name, _r2(model, holdout), lambda: model

    def tuned():
        best = grid_scores(train).filter("best").first()
        return linear("elastic_net_grid", best.alpha, best.l1_ratio)

    def boosting():
        model, curve, best_round = boosted_curve(train, holdout)
        spread = holdout.agg(F.var_pop("label")).first()[0]
        r2 = 1 - curve[best_round - 1] / spread if spread else 0.0
        return "boosting", r2, lambda: M.first_rounds(model, best_round)

    fits = [partial(linear, "lasso", 1.0, 1.0), partial(linear, "elastic_net", 1.0, 0.5),
            *[tuned] * with_grid, boosting]
    return M.run_side_by_side(train, lambda fit: fit(), fits, len(fits))


def leaderboard(spark: SparkSession, scores) -> DataFrame:
    return spark.createDataFrame([(n, round(r, 3)) for n, r, _ in scores], "model string, r2 double")


def house_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout R^2 (log scale, 3 places) of lasso, elastic net, tuned elastic net, boosting."""
    table = model_table(spark, data_dir).cache()
    return leaderboard(spark, compare_models(table, with_grid=True))


def house_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models on a 33% holdout, write the leaderboard and the best model's prices."""
    table = model_table(spark, data_dir).cache()
    scores = compare_models(table, with_grid=False)
    folder = output_folder(spark, "house_price_regression", data_dir, "house_train", "house_test")
    leaderboard(spark, scores).write.mode("overwrite").option("header", True).csv(
        f"{folder}/leaderboard")
    _, _, best_model = max(scores, key=lambda s: s[1])
    prices = predict_prices(best_model(), table)
    files.write_result_csv(prices, f"{folder}/result", house.KEY, ["SalePrice"])
    return files.read_result_csv(spark, f"{folder}/result", "Id bigint, SalePrice double")
