"""Scoring of coupling pairs as they arrive, with models that are fitted once and stored.

A forest per coupling type learns from all labelled training pairs. Pairs of a type
without training pairs are scored by a forest over all types. A type's forest is in use
once its report is written; whatever a stop left unfinished is fitted again. Each
micro-batch of pairs meets only the atoms of its own molecules and writes its rows
under its batch id, so a batch that is repeated after a stop replaces itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions.scalars import TYPE_WIDTHS
from featurekit.operators import models as M
from featurekit.plans import coupling as C
from featurekit.plans.coupling_models import (COMMON_FEATURES, TYPES_AT_ONCE, assemble, per_type_forest,
                                              type_feature_columns)
from featurekit.session import job_folder
from featurekit.sources.files import path_exists
from featurekit.sources.tables import SCHEMAS, table_path
from featurekit.streaming.ratings_stream import file_stream, read_parts, run_to_end

SCORES = f"id bigint, type string, {C.LABEL} double"
#: The name of the forest over all types.
ANY_TYPE = "any"


def _columns(name: str) -> list[str]:
    return COMMON_FEATURES if name == ANY_TYPE else type_feature_columns(TYPE_WIDTHS[name])


def fit_type_models(labelled: DataFrame, folder: str) -> None:
    """Store a forest per type of the labelled feature rows, and one over all types.

    Forests with a report in folder stay as they are.
    """
    spark = labelled.sparkSession
    types = [r.type for r in labelled.select("type").distinct().orderBy("type").collect()]
    if not types:
        raise ValueError("no training pair has a label and neighbour features")

    def fit(name: str) -> None:
        if path_exists(spark, f"{folder}/{name}/report/_SUCCESS"):
            return
        own = labelled if name == ANY_TYPE else labelled.filter(F.col("type") == name)
        rows = M.fit_partitions(assemble(own, _columns(name)))
        per_type_forest(rows).write().overwrite().save(f"{folder}/{name}/forest")
        rows.agg(F.count("*").alias("pairs")).write.mode("overwrite").parquet(f"{folder}/{name}/report")

    M.run_side_by_side(labelled, fit, [ANY_TYPE, *types], TYPES_AT_ONCE)


def load_type_models(spark: SparkSession, folder: str) -> dict[str, RandomForestRegressionModel]:
    return {name: RandomForestRegressionModel.load(f"{folder}/{name}/forest") for name in [*TYPE_WIDTHS, ANY_TYPE]
            if path_exists(spark, f"{folder}/{name}/report/_SUCCESS")}


def score_pairs(features: DataFrame, models: dict[str, RandomForestRegressionModel]) -> DataFrame:
    """The predicted constant of every feature row, by its type's forest or else by that over all types."""
    own_type = F.coalesce(F.col("type").isin([t for t in models if t != ANY_TYPE]), F.lit(False))
    parts = [model.transform(assemble(features.filter(~own_type if name == ANY_TYPE else F.col("type") == name),
                                      _columns(name))).select("id", "type", F.col("prediction").alias(C.LABEL))
             for name, model in models.items()]
    return reduce(DataFrame.union, parts)


def start_scoring(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Score the test pairs that have arrived since the last start; models are fitted at the first one."""
    models_folder = f"{folder}/models"
    if not path_exists(spark, f"{models_folder}/{ANY_TYPE}/report/_SUCCESS"):
        labelled = C.neighbor_features(spark, data_dir, splits=("train",)).filter(F.col(C.LABEL).isNotNull()).cache()
        fit_type_models(labelled, models_folder)
        labelled.unpersist()
    models = load_type_models(spark, models_folder)

    def score(batch: DataFrame) -> DataFrame:
        pairs = batch.select(*C.PAIR_COLUMNS, F.lit(None).cast("double").alias(C.LABEL),
                             F.lit("test").alias("split")).dropDuplicates(["id"]).cache()
        atoms = C.atoms(batch.sparkSession, data_dir).drop("symbol") \
            .join(pairs.select("molecule_name").distinct(), "molecule_name", "left_semi")
        return score_pairs(C.features_of(pairs, atoms).cache(), models)

    run_to_end(file_stream(spark, table_path(data_dir, "coupling_test"), SCHEMAS["coupling_test"]),
               f"{folder}/table", f"{folder}/checkpoint", score)


def coupling_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted constants of the test pairs, read as a stream; restart-safe."""
    folder = job_folder(spark, "coupling_stream_scoring", *[table_path(data_dir, t) for t in (
        "coupling_train", "coupling_test", "atom_structures")], follow_changes=False)
    start_scoring(spark, data_dir, folder)
    return read_parts(spark, f"{folder}/table", SCORES).drop("batch_id")
