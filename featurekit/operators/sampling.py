"""Seeded samples, splits, folds and global ranks that do not depend on layout.

Every row gets a uniform 60-bit hash of (seed, key).  Exact-size selections
("exactly ceil(0.2 n) rows per group") take the rows with the smallest hashes.
Ranking a whole group in one window would put that group on one task, so the
selection is done in three distributed steps instead:

1. count rows per (group, hash bucket) -- a small table;
2. find, per group, the bucket that holds the k-th smallest hash by a running
   sum over that small table;
3. rows below that bucket are in, rows above are out, and only rows of the
   boundary bucket are ranked, in windows partitioned by (group, bucket).

With 2**20 buckets a bucket holds about n / 2**20 rows even when one group
holds a third of the table, so no task sees an unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekit.functions.scalars import stable_hash
from featurekit.operators.relational import join_group_values

BUCKET_BITS = 20
_NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.FloatType, T.DoubleType)
_HASH_BITS = 60


def with_hash(df: DataFrame, key: str, seed: int, name: str = "_h") -> DataFrame:
    return df.withColumn(name, stable_hash(seed, F.col(key)))


def flag_smallest(df: DataFrame, order_col: str, tie_col: str, groups: Sequence[str],
                  quota, flag: str = "_selected") -> DataFrame:
    """Add a boolean ``flag``: is the row among the ``quota`` smallest of its group?

    ``order_col`` must be a uniform non-negative 60-bit long (see
    ``stable_hash``); ``tie_col`` breaks equal hashes.  ``quota`` maps the
    group's row count (a Column) to the number of rows to select.
    """
    groups = list(groups)
    bucketed = df.withColumn("_b", F.shiftright(F.col(order_col), _HASH_BITS - BUCKET_BITS))
    counts = bucketed.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*groups).orderBy("_b")
    whole = Window.partitionBy(*groups)
    cum = counts.select(
        *groups, "_b", "_c",
        (F.sum("_c").over(running) - F.col("_c")).alias("_before"),
        F.sum("_c").over(whole).alias("_n"))
    cum = cum.withColumn("_k", F.least(quota(F.col("_n")).cast("long"), F.col("_n")))
    boundary = (cum.filter((F.col("_before") < F.col("_k"))
                           & (F.col("_before") + F.col("_c") >= F.col("_k")))
                .select(*groups, F.col("_b").alias("_edge"), F.col("_before").alias("_edge_before"),
                        "_k"))
    totals = cum.groupBy(*groups).agg(F.max("_k").alias("_kk"))
    edges = totals.join(boundary, on=groups, how="left")
    joined = join_group_values(bucketed, edges, groups, "left")
    at_edge = F.coalesce(F.col("_b") == F.col("_edge"), F.lit(False))
    in_bucket = Window.partitionBy(*groups, "_b").orderBy(order_col, tie_col)
    rank = F.row_number().over(in_bucket)
    ranked = joined.filter(at_edge).withColumn(flag, rank <= F.col("_kk") - F.col("_edge_before"))
    others = joined.filter(~at_edge).withColumn(flag, F.coalesce(F.col("_b") < F.col("_edge"), F.lit(False)))
    return others.unionByName(ranked).drop("_b", "_edge", "_edge_before", "_k", "_kk")


def holdout_split(df: DataFrame, key: str, share: float, seed: int,
                  groups: Sequence[str] = (), part: str = "part") -> DataFrame:
    """Label each row ``'holdout'`` or ``'train'``: exactly ceil(share * n) holdout rows per group."""
    from featurekit.functions.scalars import ceil_share
    hashed = with_hash(df, key, seed)
    if not groups:
        hashed = hashed.withColumn("_all", F.lit(0))
    flagged = flag_smallest(hashed, "_h", key, list(groups) or ["_all"],
                            lambda n: ceil_share(share, n))
    out = flagged.withColumn(part, F.when(F.col("_selected"), "holdout").otherwise("train"))
    return out.drop("_selected", "_h", "_all")


def exact_sample(df: DataFrame, key: str, seed: int, size=None, fraction: float | None = None
                 ) -> DataFrame:
    """A uniform sample without replacement of exactly ``size`` rows (or all),
    or of exactly ``round(fraction * n)`` rows; one row per distinct ``key``."""
    hashed = with_hash(df, key, seed)
    if size is not None:  # every task keeps its smallest hashes only
        return hashed.orderBy("_h", key).limit(size).drop("_h")
    flagged = flag_smallest(hashed.withColumn("_all", F.lit(0)), "_h", key, ["_all"],
                            lambda n: F.round(F.lit(fraction) * n, 0))
    return flagged.filter("_selected").drop("_selected", "_h", "_all")


def assign_folds(df: DataFrame, key: str, folds: int, seed: int, name: str = "fold") -> DataFrame:
    """A seeded fold number 0 .. folds-1 from the row's hash."""
    return df.withColumn(name, F.pmod(stable_hash(seed, F.col(key)), F.lit(folds)).cast("int"))


def dense_codes(values: DataFrame, col: str, name: str, buckets: int | None = None) -> DataFrame:
    """Number the distinct values of ``col`` 0, 1, ... in ascending order.

    Values are cut into ranges at approximate quantiles (the boundary values
    reach the driver), ranked inside each range, and offset by the sizes of
    the ranges before it.  No step ranks the whole column on one task.  By
    default numbers get one range per four cores of the cluster (at least 64),
    so a range stays small as the data and the cluster grow; other types get
    64 ranges from a bounded sample.
    """
    distinct = values.select(col).filter(F.col(col).isNotNull()).distinct()
    numeric = isinstance(distinct.schema[col].dataType, _NUMERIC)
    if buckets is None:
        cores = values.sparkSession.sparkContext.defaultParallelism
        buckets = max(64, 4 * cores) if numeric else 64
    cuts = _range_cuts(distinct, col, buckets)
    # the join below asks for a range; asked for here, both its sides share one exchange of the values
    with_bucket = _with_range(distinct, col, cuts, numeric).filter(F.col("_r").isNotNull())
    sizes = with_bucket.groupBy("_r").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_r", (F.sum("_size").over(Window.orderBy("_r")) - F.col("_size"))
                           .alias("_offset"))
    ranked = with_bucket.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_r").orderBy(col)))
    return (ranked.join(offsets, "_r")
            .select(col, (F.col("_offset") + F.col("_rn") - 1).cast("int").alias(name)))


def _with_range(distinct: DataFrame, col: str, cuts: list, numeric: bool) -> DataFrame:
    """Add ``_r``, the number of the value range each value falls in, in value order.

    Numbers find their range by binary search over the cuts with MLlib's
    ``Bucketizer`` (on the value cast to double; the cast is monotone, so the
    ranges stay ordered; NaN, which Spark sorts last, gets a last range of
    its own).  Other types count the cuts below the value.
    """
    if not cuts:
        return distinct.withColumn("_r", F.lit(0))
    if numeric:
        splits = [float("-inf")] + sorted(set(float(c) for c in cuts)) + [float("inf")]
        cast = distinct.withColumn("_v", F.col(col).cast("double"))
        out = Bucketizer(splits=splits, inputCol="_v", outputCol="_b", handleInvalid="keep").transform(cast)
        return out.withColumn("_r", F.col("_b").cast("int")).drop("_v", "_b")
    index = F.lit(0)
    for cut in cuts:
        index = index + F.when(F.col(col) > F.lit(cut), 1).otherwise(0)
    return distinct.withColumn("_r", index.cast("int"))


def _range_cuts(distinct: DataFrame, col: str, buckets: int) -> list:
    """About ``buckets - 1`` cut values splitting the distinct values into equal ranges.

    Numbers use the approximate quantile sketch; other types a bounded
    random sample (at most ~50 values per range reach the driver).
    """
    if buckets <= 1:
        return []
    if isinstance(distinct.schema[col].dataType, _NUMERIC):
        probs = [i / buckets for i in range(1, buckets)]
        return sorted(set(distinct.approxQuantile(col, probs, min(0.001, 0.25 / buckets))))
    n = distinct.count()
    if n == 0:
        return []
    fraction = min(1.0, 50.0 * buckets / n)
    sample = sorted(r[0] for r in distinct.sample(fraction=fraction, seed=7).collect())
    if not sample:
        return []
    step = max(1, len(sample) // buckets)
    return sorted(set(sample[step::step]))
