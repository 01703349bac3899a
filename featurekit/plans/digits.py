"""Digit image jobs: decode raw files, text export and reload, multiclass classification."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, OneVsRest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekit.functions.scalars import scale_array
from featurekit.operators.metrics import classification_report
from featurekit.plans.tabular import output_folder
from featurekit.sources import idx
from featurekit.sources.tables import read_table

PIXEL_SCALE = 256.0
# Images that are mapped to features at once.
IMAGES_TOGETHER = 256


def decode_and_store(spark: SparkSession, data_dir: str) -> str:
    """Decode every file pair once and store the result split by validity.

    ``valid=true`` holds one row per decoded image; ``valid=false`` is the
    quarantine, one row per rejected pair with its reason.
    """
    folder = output_folder(spark, "digit_file_ingest", data_dir, "digit_files")
    decoded = idx.decode(read_table(spark, data_dir, "digit_files"))
    (decoded.withColumn("valid", F.col("reason").isNull())
     .write.mode("overwrite").partitionBy("valid").parquet(f"{folder}/decoded"))
    return folder


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/decoded/valid=false"
    if not _exists(spark, path):
        return spark.createDataFrame([], "split string, stem string, reason string")
    return spark.read.parquet(path).select("split", "stem", "reason")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def digit_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every valid image/label file pair, with its 784 pixels."""
    folder = decode_and_store(spark, data_dir)
    path = f"{folder}/decoded/valid=true"
    if not _exists(spark, path):
        return spark.createDataFrame([], idx.DECODED_SCHEMA).drop("reason")
    return spark.read.parquet(path).select("split", "stem", "record", "label", "pixels")


def text_lines(images: DataFrame) -> DataFrame:
    """``label,p1,...,p784`` per image, decimal integers without padding."""
    line = F.concat_ws(",", F.col("label").cast("string"),
                       F.array_join(F.col("pixels").cast("array<string>"), ","))
    return images.select("split", "stem", "record", line.alias("line"))


def write_text(lines: DataFrame, path: str) -> None:
    """One text output per split, lines in (stem, record) order, CR LF line ends."""
    (lines.orderBy("split", "stem", "record").select("split", "line")
     .write.mode("overwrite").partitionBy("split").option("lineSep", "\r\n").text(path))


def digit_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    images = digit_file_ingest(spark, data_dir)
    lines = text_lines(images)
    folder = output_folder(spark, "digit_text_export", data_dir, "digit_files")
    write_text(lines, f"{folder}/text")
    return lines


def read_pixel_text(spark: SparkSession, path: str) -> DataFrame:
    """Labelled pixel lines back to (split, label, pixels / 256); short lines are skipped.

    ``path`` holds one ``split=<name>`` folder per split, as written by the
    export.  Lines with fewer than two comma-separated fields carry no image.
    """
    raw = spark.read.option("lineSep", "\r\n").text(path)
    fields = F.split(F.col("value"), ",")
    kept = raw.select("split", fields.alias("f")).filter(F.size("f") >= 2)
    return kept.select("split", F.col("f")[0].cast("int").alias("label"),
                       scale_array(F.slice("f", 2, F.size("f") - 1), PIXEL_SCALE).alias("pixels"))


# --------------------------------------------------------------- classification

def random_fourier_features(dim: int, gamma: float, width: int = 784, seed: int = 42):
    """A pandas UDF mapping a pixel vector to ``dim`` random Fourier features.

    z(x) = sqrt(2 / dim) * cos(x W + b) with W ~ N(0, 2 gamma) and
    b ~ U(0, 2 pi) approximates the radial basis kernel exp(-gamma |x - y|^2)
    by an inner product (Rahimi and Recht, 2007), so a linear classifier on z
    behaves like a kernel machine.  W is re-drawn from the seed on each
    executor; its size depends only on the parameters, not on the data.
    """
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(width, dim))
    b = rng.uniform(0.0, 2.0 * np.pi, size=dim)
    scale = np.sqrt(2.0 / dim)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def rff(pixels: pd.Series) -> pd.Series:
        # a few images at a time: products of a whole batch would take several times its memory
        found = np.empty((len(pixels), dim))
        for at in range(0, len(pixels), IMAGES_TOGETHER):
            part = found[at:at + IMAGES_TOGETHER]
            np.matmul(np.stack(pixels.iloc[at:at + IMAGES_TOGETHER]), w, out=part)
            part += b
            np.cos(part, out=part)
            part *= scale
        return pd.Series(list(found))

    return rff


def pixel_variance(images: DataFrame) -> float:
    """Variance of all scaled pixel values, from per-image sums (one small aggregate)."""
    s = images.select(
        F.aggregate("x", F.lit(0.0), lambda acc, v: acc + v).alias("s1"),
        F.aggregate("x", F.lit(0.0), lambda acc, v: acc + v * v).alias("s2"),
        F.size("x").alias("n")).agg(F.sum("s1"), F.sum("s2"), F.sum("n")).first()
    n = s[2] or 1
    mean = s[0] / n
    return max(s[1] / n - mean * mean, 1e-12)


def fit_digit_classifier(train: DataFrame, dim: int = 1024, c: float = 1.0, max_iter: int = 50,
                         seed: int = 42):
    """RBF-style SVM: random Fourier features then one-vs-rest linear SVMs.

    gamma follows the usual 'scale' default, 1 / (features x pixel variance).
    The hinge loss with penalty C over n rows becomes MLlib's regParam 1/(C n).
    """
    var = pixel_variance(train)
    gamma = 1.0 / (784 * var)
    rff = random_fourier_features(dim, gamma, seed=seed)
    n = train.count()
    svm = LinearSVC(regParam=1.0 / (c * max(n, 1)), maxIter=max_iter, standardization=False)
    ovr = OneVsRest(classifier=svm, parallelism=10)
    feats = train.withColumn("features", array_to_vector(rff("x")))
    model = ovr.fit(feats.select("features", F.col("label").cast("double").alias("label")))
    return model, rff


def digit_classification(spark: SparkSession, data_dir: str, dim: int = 512,
                         max_iter: int = 30) -> DataFrame:
    """Train on split 'train', predict split 'test', report per-digit precision/recall/F1."""
    images = digit_file_ingest(spark, data_dir).withColumn(
        "x", scale_array("pixels", PIXEL_SCALE))
    train = images.filter(F.col("split") == "train").repartition(
        spark.sparkContext.defaultParallelism).cache()
    model, rff = fit_digit_classifier(train, dim=dim, max_iter=max_iter)
    test = images.filter(F.col("split") == "test").withColumn(
        "features", array_to_vector(rff("x")))
    scored = model.transform(test).select(
        F.col("label").cast("int").alias("y"), F.col("prediction").cast("int").alias("p"))
    report = classification_report(scored, "y", "p", classes=range(10))
    train.unpersist()
    return report
