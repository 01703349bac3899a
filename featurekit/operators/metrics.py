"""Evaluation metrics as aggregates over (label, prediction) columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def r2_score(df: DataFrame, label: str = "label", prediction: str = "prediction",
             groups: Sequence[str] = ()) -> DataFrame:
    """1 - SSres / SStot per group (one pass with the label mean from a sub-aggregate)."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    stats = df.groupBy(*groups).agg(
        F.sum((y - p) * (y - p)).alias("_ssres"), F.var_pop(y).alias("_var"),
        F.count(y).alias("_n"))
    return stats.select(*groups, (F.lit(1.0) - F.try_divide(
        F.col("_ssres"), F.col("_var") * F.col("_n"))).alias("r2"))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def classification_report(df: DataFrame, label: str, prediction: str,
                          classes: Sequence | None = None) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted rows.

    A confusion count ``groupBy(label, prediction)`` is the only pass over
    the data; everything after works on at most classes x classes rows.  0/0
    counts as 0.  Classes are those seen as labels or predictions, or the
    given list.
    """
    y = F.col(label).cast("string")
    p = F.col(prediction).cast("string")
    conf = df.select(y.alias("y"), p.alias("p")).groupBy("y", "p").agg(
        F.count(F.lit(1)).alias("n"))
    if classes is None:
        cls = conf.select(F.col("y").alias("c")).union(conf.select(F.col("p").alias("c"))) \
            .filter(F.col("c").isNotNull()).distinct()
    else:
        spark = df.sparkSession
        cls = spark.createDataFrame([(str(c),) for c in classes], "c string")
    tp = conf.filter(F.col("y") == F.col("p")).select(F.col("y").alias("c"), F.col("n").alias("tp"))
    support = conf.groupBy(F.col("y").alias("c")).agg(F.sum("n").alias("support"))
    predicted = conf.groupBy(F.col("p").alias("c")).agg(F.sum("n").alias("predicted"))
    per = (cls.join(tp, "c", "left").join(support, "c", "left").join(predicted, "c", "left")
           .na.fill(0, ["tp", "support", "predicted"]))
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    per = per.select("c", "tp", "support", prec.alias("precision"), rec.alias("recall"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    per = per.withColumn("f1", f1)
    total = conf.agg(F.lit(1).alias("_k"), F.sum("n").alias("total"),
                     F.sum(F.when(F.col("y") == F.col("p"), F.col("n")).otherwise(0)).alias("hits"))
    rows = per.select(F.col("c").alias("label"), "precision", "recall", "f1",
                      F.col("support").cast("long").alias("support"))
    acc = total.select(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                       F.lit(None).cast("double").alias("recall"),
                       F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col("total")),
                                  F.lit(0.0)).alias("f1"),
                       F.col("total").cast("long").alias("support"))
    sums = per.agg(F.lit(1).alias("_k"), F.avg("precision").alias("mp"), F.avg("recall").alias("mr"),
                   F.avg("f1").alias("mf"),
                   F.sum(F.col("precision") * F.col("support")).alias("wp"),
                   F.sum(F.col("recall") * F.col("support")).alias("wr"),
                   F.sum(F.col("f1") * F.col("support")).alias("wf"),
                   F.sum("support").alias("s"))
    macro = sums.join(total, "_k").select(
        F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
        F.col("mr").alias("recall"), F.col("mf").alias("f1"),
        F.col("total").cast("long").alias("support"))
    weighted = sums.join(total, "_k").select(
        F.lit("weighted avg").alias("label"),
        F.coalesce(F.try_divide(F.col("wp"), F.col("s")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.col("wr"), F.col("s")), F.lit(0.0)).alias("recall"),
        F.coalesce(F.try_divide(F.col("wf"), F.col("s")), F.lit(0.0)).alias("f1"),
        F.col("total").cast("long").alias("support"))
    return rows.unionByName(acc).unionByName(macro).unionByName(weighted)
