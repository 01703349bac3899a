"""Dense codes: 0-based ranks of distinct values, exact whatever the number of ranges."""

import random

import pytest

from featurekit.operators.sampling import dense_codes


@pytest.mark.parametrize("buckets", [None, 1, 2, 500])
def test_long_codes_are_exact_ranks(spark, buckets):
    rng = random.Random(3)
    values = [rng.randint(-10**12, 10**12) for _ in range(3000)]
    values += [7, 7, 7, None, 2**62, -2**62]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r.v: r.c for r in dense_codes(df, "v", "c", buckets=buckets).collect()}
    want = {v: i for i, v in enumerate(sorted({v for v in values if v is not None}))}
    assert got == want


def test_double_codes_put_nan_last(spark):
    df = spark.createDataFrame([(x,) for x in [1.5, float("nan"), -3.0, 1.5, 9.0, None]],
                               "v double")
    got = sorted((r.c, r.v) for r in dense_codes(df, "v", "c", buckets=3).collect())
    assert [c for c, _ in got] == [0, 1, 2, 3]
    assert [v for _, v in got[:3]] == [-3.0, 1.5, 9.0]
    assert got[3][1] != got[3][1]


def test_text_codes_follow_spark_string_order(spark):
    df = spark.createDataFrame([(x,) for x in ["b", "a", "İ", "ç", "a", None]], "v string")
    got = sorted((r.c, r.v) for r in dense_codes(df, "v", "c").collect())
    assert got == [(0, "a"), (1, "b"), (2, "ç"), (3, "İ")]


def test_numbers_are_deduplicated_once(spark, scratch):
    spark.range(100).selectExpr("id % 40 v").write.parquet(f"{scratch}/values")
    coded = dense_codes(spark.read.parquet(f"{scratch}/values"), "v", "c")
    assert sorted(map(tuple, coded.collect())) == [(i, i) for i in range(40)]
    plan = coded._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1
