"""Shared pieces of the house, restaurant and passenger jobs.

Each of these datasets is a training table with a label and a scoring table
without it.  Jobs stack both under a ``split`` tag so one vocabulary and one
set of statistics covers them, and split again before fitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.operators import profile as P
from featurekit.session import job_folder
from featurekit.sources import files
from featurekit.sources.tables import read_table, table_path

DEFAULT_SEED = 42


def stacked(spark: SparkSession, data_dir: str, train: str, test: str) -> DataFrame:
    """Training and scoring rows under one schema with a ``split`` column.

    Columns missing from the scoring table (the label) are NULL there.
    """
    a = read_table(spark, data_dir, train).withColumn("split", F.lit("train"))
    b = read_table(spark, data_dir, test).withColumn("split", F.lit("test"))
    return a.unionByName(b, allowMissingColumns=True)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet (replacing an earlier run's copy) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> None:
    """A headered CSV result; with ``sort_by`` the part files are in key order."""
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode("overwrite").option("header", True).csv(path)


def output_folder(spark: SparkSession, job: str, data_dir: str, *tables: str) -> str:
    return job_folder(spark, job, *[table_path(data_dir, t) for t in tables])


def missing_profiles(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> DataFrame:
    out = None
    for name in tables:
        prof = P.missing_profile(read_table(spark, data_dir, name), name, with_types=True)
        out = prof if out is None else out.unionByName(prof)
    return out


def tabular_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared type, missing count and percentage per column of the six tabular tables."""
    return missing_profiles(spark, data_dir, ["house_train", "house_test", "passenger_train",
                                              "passenger_test", "restaurant_train",
                                              "restaurant_test"])


def numeric_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles, max of every numeric column of the labelled tables."""
    out = None
    for name in ("house_train", "passenger_train", "restaurant_train"):
        df = read_table(spark, data_dir, name)
        part = P.describe_numeric(df, name, P.numeric_columns(df))
        out = part if out is None else out.unionByName(part)
    return out


def tabular_holdout_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
                          ) -> DataFrame:
    """Exactly ceil(0.33 n) houses and ceil(0.1 n) restaurants held out, by seeded Id hash."""
    from featurekit.operators.sampling import holdout_split
    houses = holdout_split(read_table(spark, data_dir, "house_train").select("Id"),
                           "Id", 0.33, seed)
    shops = holdout_split(read_table(spark, data_dir, "restaurant_train").select("Id"),
                          "Id", 0.1, seed)
    return (houses.select(F.lit("house").alias("table_name"), "Id", "part")
            .unionByName(shops.select(F.lit("restaurant").alias("table_name"), "Id", "part")))


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where test data differ from training data, per shared column of the tabular tables."""
    names = ("house", "passenger", "restaurant")
    counts = []
    for name in names:
        train, test = (read_table(spark, data_dir, f"{name}_{side}") for side in ("train", "test"))
        shared = [c for c in train.columns[1:] if c in test.columns]
        counts.append(store(P.value_counts_by_side(train, test, shared), "/".join([
            output_folder(spark, "train_test_drift", data_dir, f"{name}_train", f"{name}_test"), name]))
            .withColumn("dataset", F.lit(name)))
    return P.drift(reduce(DataFrame.unionByName, counts), ["dataset", "column_name"])


def load_untyped_files(spark: SparkSession, paths: dict[str, str], folder: str) -> DataFrame:
    """Load CSV files without declared types, store each as a table, and describe what was found.

    paths maps table names to files; tables are written below folder. One row per table and
    column: its type, missing and distinct values, and the mean of numbers.
    """
    found = []
    for name, path in paths.items():
        files.read_csv_inferred(spark, path, line_breaks=True).write.mode("overwrite").parquet(f"{folder}/{name}")
        table = spark.read.parquet(f"{folder}/{name}")
        cells = table.select(F.explode(F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"), F.col(f"`{c}`").cast("string").alias("value"),
            (F.lit(None) if kind == "string" else F.col(f"`{c}`")).cast("double").alias("number"))
            for c, kind in table.dtypes])).alias("cell")).select("cell.*")
        # equal values are counted first, so that a column's rows never meet in one task
        found.append(cells.groupBy("column_name", "data_type", "value").agg(
            F.count("*").alias("n"), F.first("number").alias("number")).select(F.lit(name).alias("table_name"), "*"))
    number = F.col("number") * F.col("n")
    return reduce(DataFrame.union, found).groupBy("table_name", "column_name", "data_type").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.count("value").alias("distinct_values"),
        F.try_divide(F.sum(number), F.sum(F.when(F.col("number").isNotNull(), F.col("n")))).alias("mean"))
