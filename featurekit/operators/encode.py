"""Cleaning and encoding: fills, imputation, recoding, one-hot features, codes.

Encoded tables come in two shapes.  The long shape ``(key, feature, value)``
keeps only non-zero cells; it is built by unpivoting, needs no vocabulary on
the driver and grows linearly with the data.  The wide shape is a vector per
row for model fitting; it needs the ordered feature list (a bounded
vocabulary) and is one projection plus a ``VectorAssembler``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekit.operators.profile import q

# A one-hot vocabulary larger than this is almost certainly a key column.
MAX_CATEGORIES = 20000


def impute_mean(df: DataFrame, columns: Sequence[str], stats_from: DataFrame | None = None
                ) -> DataFrame:
    """Replace NULLs by the column mean of ``stats_from`` (default: ``df`` itself).

    The means are one aggregate row joined back on a constant key, which the
    planner broadcasts: the row's size does not depend on the data.
    """
    source = stats_from if stats_from is not None else df
    means = source.agg(*[F.avg(q(c)).alias(f"_mean_{i}") for i, c in enumerate(columns)])
    joined = df.withColumn("_k", F.lit(1)).join(F.broadcast(means.withColumn("_k", F.lit(1))), "_k")
    filled = joined.withColumns({c: F.coalesce(q(c), F.col(f"_mean_{i}").cast(df.schema[c].dataType))
                                 for i, c in enumerate(columns)})
    return filled.drop("_k", *[f"_mean_{i}" for i in range(len(columns))])


def recode(c: str | Column, mapping: Mapping, default=None) -> Column:
    from featurekit.functions.scalars import lookup
    return lookup(c, mapping, default)


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def long_numeric_cells(df: DataFrame, key, columns: Sequence[str]) -> DataFrame:
    """``(key..., feature, value)`` for numeric columns; NULL counts as 0 and zeros are left out."""
    keys = _keys(key)
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), q(c).cast("double").alias("value"))
                      for c in columns])
    long = df.select(*keys, F.explode(cells).alias("e")).select(*keys, "e.feature", "e.value")
    return long.filter(F.col("value").isNotNull() & (F.col("value") != 0))


def long_one_hot_cells(df: DataFrame, key, columns: Sequence[str]) -> DataFrame:
    """``(key..., '<column>_<value>', 1.0)`` for every non-NULL text cell."""
    keys = _keys(key)
    cells = F.array(*[F.struct(F.lit(c).alias("c"), q(c).alias("v")) for c in columns])
    long = df.select(*keys, F.explode(cells).alias("e")).filter(F.col("e.v").isNotNull())
    return long.select(*keys, F.concat(F.col("e.c"), F.lit("_"), F.col("e.v")).alias("feature"),
                       F.lit(1.0).alias("value"))


def one_hot_vocabulary(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
                       ) -> DataFrame:
    """The ordered feature list: numeric columns, then each text column's values.

    Values of a column are sorted by their UTF-8 bytes (Spark's string order).
    Ranking is per column, over that column's distinct values only.
    """
    spark = df.sparkSession
    num = spark.createDataFrame([(i, c) for i, c in enumerate(numeric)],
                                "position int, feature string").select(
        "position", "feature", F.col("feature").alias("source_column"),
        F.lit(None).cast("string").alias("category"))
    if not categorical:
        return num
    cells = F.array(*[F.struct(F.lit(i).alias("ci"), F.lit(c).alias("c"), q(c).alias("v"))
                      for i, c in enumerate(categorical)])
    values = (df.select(F.explode(cells).alias("e")).select("e.*")
              .filter(F.col("v").isNotNull()).distinct())
    sizes = values.groupBy("ci").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("ci", (F.sum("_n").over(Window.orderBy("ci")) - F.col("_n")
                                  + F.lit(len(numeric))).alias("_off"))
    ranked = values.withColumn("_rn", F.row_number().over(Window.partitionBy("ci").orderBy("v")))
    cat = ranked.join(offsets, "ci").select(
        (F.col("_off") + F.col("_rn") - 1).cast("int").alias("position"),
        F.concat(F.col("c"), F.lit("_"), F.col("v")).alias("feature"),
        F.col("c").alias("source_column"), F.col("v").alias("category"))
    return num.unionByName(cat)


def collect_vocabulary(vocab: DataFrame, limit: int = MAX_CATEGORIES) -> list[tuple]:
    """Bring the bounded feature list to the driver, refusing key-like vocabularies."""
    n = vocab.count()
    if n > limit:
        raise ValueError(f"{n} features exceed the one-hot limit of {limit}; "
                         "a text column with this many values should not be one-hot encoded")
    return [(r.position, r.feature, r.source_column, r.category)
            for r in vocab.orderBy("position").collect()]


def wide_features(df: DataFrame, vocabulary: Sequence[tuple], output: str = "features"
                  ) -> DataFrame:
    """One vector column from a feature list: numeric columns (NULL as 0), then 0/1 flags."""
    exprs = []
    for pos, feature, source, category in vocabulary:
        if category is None:
            exprs.append(F.coalesce(q(source).cast("double"), F.lit(0.0)).alias(f"_f{pos}"))
        else:
            exprs.append(F.when(q(source) == F.lit(category), 1.0).otherwise(0.0).alias(f"_f{pos}"))
    keep = [c for c in df.columns]
    wide = df.select(*[q(c) for c in keep], *exprs)
    names = [f"_f{pos}" for pos, *_ in vocabulary]
    assembled = VectorAssembler(inputCols=names, outputCol=output).transform(wide)
    return assembled.drop(*names)
