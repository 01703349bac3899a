"""Stream scoring with stored models, and the sums behind feature importance."""

import threading

import pytest
from pyspark.sql import functions as F

from featurekit.plans import coupling as C
from featurekit.operators.sampling import holdout_split
from featurekit.streaming import coupling_stream as S

from data_folders import data_dir


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The smallest tables with test pairs in two files, and one type left out of training."""
    folder, source = str(tmp_path_factory.mktemp("coupling")), data_dir("sf0.01")
    spark.read.parquet(f"{source}/atom_structures.parquet").write.parquet(f"{folder}/atom_structures.parquet")
    spark.read.parquet(f"{source}/coupling_train.parquet").filter("type <> '2JHN'") \
        .write.parquet(f"{folder}/coupling_train.parquet")
    spark.read.parquet(f"{source}/coupling_test.parquet").filter("id % 2 = 0").coalesce(1) \
        .write.parquet(f"{folder}/coupling_test.parquet")
    return folder


def test_a_restart_scores_only_new_pairs_with_the_same_models(spark, tables, scratch):
    S.start_scoring(spark, tables, scratch)
    first = {r.id: r for r in S.read_parts(spark, f"{scratch}/table", S.SCORES).collect()}
    reports = sorted(r.path for r in spark.read.format("binaryFile").load(f"{scratch}/models/*/report").select("path").collect())
    spark.read.parquet(f"{data_dir('sf0.01')}/coupling_test.parquet").filter("id % 2 = 1").coalesce(1) \
        .write.mode("append").parquet(f"{tables}/coupling_test.parquet")
    S.start_scoring(spark, tables, scratch)
    S.start_scoring(spark, tables, scratch)
    rows = S.read_parts(spark, f"{scratch}/table", S.SCORES).collect()
    assert len(rows) == len({r.id for r in rows}) and all(r == first[r.id] for r in rows if r.id in first)
    features = C.neighbor_features(spark, tables, splits=("test",))
    assert {r.id for r in rows} == {r.id for r in features.select("id").collect()} > set(first)
    assert any(r.type == "2JHN" for r in rows) and all(abs(r[C.LABEL]) < 1000 for r in rows)
    assert reports == sorted(r.path for r in spark.read.format("binaryFile").load(f"{scratch}/models/*/report").select("path").collect())


def test_held_out_pairs_are_predicted_better_than_by_their_types_mean(spark, tables, scratch):
    labelled = C.neighbor_features(spark, tables, splits=("train",)).filter(F.col(C.LABEL).isNotNull())
    parts = holdout_split(labelled, "id", 0.2, 42, groups=["type"]).cache()
    rest, held_out = parts.filter("part = 'train'"), parts.filter("part = 'holdout'")
    S.fit_type_models(rest, scratch)
    means = rest.groupBy("type").agg(F.avg(C.LABEL).alias("mean"))
    scored = S.score_pairs(held_out, S.load_type_models(spark, scratch)).withColumnRenamed(C.LABEL, "predicted")
    row = held_out.join(scored.drop("type"), "id").join(means, "type").selectExpr(
        f"avg(abs({C.LABEL} - predicted)) model", f"avg(abs({C.LABEL} - mean)) mean").first()
    assert row.model < row["mean"]
