"""Table profiles: missing values, types, numeric summaries, histograms, correlations.

Each profile is one aggregation pass over the table (partial aggregates are
combined map-side), then a reshape of the single result row into long form.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekit.operators.relational import join_group_values

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
PAIR_MOMENTS = pa.schema([(c, pa.int64()) for c in ("a", "b", "n")] + [(c, pa.float64()) for c in (
    "x", "y", "sxx", "syy", "sxy", "x_low", "x_high", "y_low", "y_high")])


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Integer and floating columns in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def q(name: str) -> Column:
    """A column by exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def missing_profile(df: DataFrame, table_name: str, with_types: bool = False) -> DataFrame:
    """One row per column: missing count (NULLs only) and percentage of rows."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(q(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"_m{i}").alias("missing"))
               for i, c in enumerate(cols)]
    long = agg.select("_rows", F.explode(F.array(*entries)).alias("e"))
    out = long.select(
        F.lit(table_name).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        F.col("e.data_type").alias("data_type"),
        F.col("e.missing").cast("long").alias("missing"),
        F.try_divide(F.col("e.missing") * F.lit(100.0), F.col("_rows")).alias("percent"))
    return out if with_types else out.drop("data_type")


def exact_quartiles(df: DataFrame, groups: Sequence[str], value: Column) -> DataFrame:
    """Interpolated quartiles q25, q50 and q75 of ``value`` per group, however large the group.

    A bounded sketch gives a narrow range of values around each quartile, ten times
    as wide as the sketch's error. Values outside the ranges are only counted, so
    just some 0.6% of a large group are sorted to find the exact values; groups of
    up to 10,000 values are sorted whole.
    """
    shares, accuracy = (0.25, 0.5, 0.75), 10_000
    values = df.select(F.struct(*groups).alias("_group"), value.cast("double").alias("_v")) \
        .filter(F.col("_v").isNotNull())
    edges = [min(max(share + side * 10 / accuracy, 0.0), 1.0) for share in shares for side in (-1, 1)]
    ranges = values.groupBy("_group").agg(
        F.percentile_approx("_v", edges, accuracy).alias("_edges"), (F.count("*") <= accuracy).alias("_small"))
    edge, v = F.col("_edges"), F.col("_v")
    # a value between two ranges counts at the end of the range below it
    seat = F.when(F.col("_small"), v).when(v < edge[0], edge[0]).when(v <= edge[1], v)
    for i in (2, 4):
        seat = seat.when(v < edge[i], edge[i - 1]).when(v <= edge[i + 1], v)
    counts = join_group_values(values, ranges, ["_group"]).groupBy("_group", seat.otherwise(edge[5]).alias("_v")) \
        .agg(F.count("*").alias("_n"))
    within = Window.partitionBy("_group")
    upto = counts.withColumns({
        "_upto": F.sum("_n").over(within.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)),
        "_all": F.sum("_n").over(within)})
    place = {share: (F.col("_all") - 1) * share for share in shares}
    at = lambda position: F.min(F.when(F.col("_upto") > position, v))
    found = upto.groupBy("_group").agg(
        F.first("_all").alias("_all"),
        *[at(F.floor(place[s])).alias(f"_low{i}") for i, s in enumerate(shares)],
        *[at(F.ceil(place[s])).alias(f"_high{i}") for i, s in enumerate(shares)])
    return found.select("_group.*", *[
        F.when(F.col(f"_low{i}") == F.col(f"_high{i}"), F.col(f"_low{i}")).otherwise(
            (F.floor(place[s]) + 1 - place[s]) * F.col(f"_low{i}")
            + (place[s] - F.floor(place[s])) * F.col(f"_high{i}")).alias(f"q{int(s * 100)}")
        for i, s in enumerate(shares)])


def join_quartiles(summary: DataFrame, quartiles: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Attach exact_quartiles to one row per group; groups without values get NULL."""
    same = [F.col(f"s.{g}").eqNullSafe(F.col(f"q.{g}")) for g in groups]
    return summary.alias("s").join(quartiles.alias("q"), same, "left").select("s.*", "q.q25", "q.q50", "q.q75")


def describe_numeric(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    Quartiles interpolate linearly at position p * (count - 1) of the sorted
    non-null values, as a summary table conventionally does.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = q(c).cast("double")
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_a{i}"),
                 F.stddev_samp(v).alias(f"_s{i}"), F.min(v).alias(f"_lo{i}"),
                 F.max(v).alias(f"_hi{i}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("count"),
                        F.col(f"_a{i}").alias("mean"), F.col(f"_s{i}").alias("std"),
                        F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
               for i, c in enumerate(columns)]
    e = wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).cast("double").alias("v"))
                                         for c in columns])).alias("e")).select("e.*")
    return e.join(exact_quartiles(long, ["column_name"], F.col("v")), "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("count").cast("long").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        "q25", "q50", "q75", "max")


def grouped_summary(df: DataFrame, groups: Sequence[str], value: Column) -> DataFrame:
    """Per group: count, mean, sample std, min, interpolated quartiles, max of ``value``."""
    v = value.cast("double")
    out = df.groupBy(*groups).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("_std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    return join_quartiles(out, exact_quartiles(df, groups, value), groups).select(
        *groups, "count", "mean", F.when(F.col("count") >= 2, F.col("_std")).alias("std"),
        "min", "q25", "q50", "q75", "max")


def equal_width_histogram(df: DataFrame, value: Column, bins: int,
                          scopes: Sequence[str] = ()) -> DataFrame:
    """Histogram of ``value`` in ``bins`` equal-width bins over [min, max] per scope.

    Bin b spans lo = min + (max - min) * b / bins to hi = min + (max - min) *
    (b + 1) / bins and holds lo <= v < hi; the last bin also holds max.  Empty
    bins are kept; if min = max, bin 0 holds every value.  The per-scope
    bounds are one small aggregate joined back to the distinct values, so
    neither a common value nor a large scope lands on one task.
    """
    scopes = list(scopes)
    if not scopes:
        out = equal_width_histogram(df.withColumn("_all", F.lit(0)), value, bins, ["_all"])
        return out.drop("_all")
    vals = df.select(*scopes, value.cast("double").alias("_v")).filter(F.col("_v").isNotNull()) \
        .groupBy(*scopes, "_v").agg(F.count(F.lit(1)).alias("_n"))
    bounds = vals.groupBy(*scopes).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    nb = F.lit(bins)

    def edge(b: Column) -> Column:
        return F.col("_min") + (F.col("_max") - F.col("_min")) * b / nb

    guess = F.when(F.col("_max") > F.col("_min"),
                   F.least(F.floor((F.col("_v") - F.col("_min")) * nb
                                   / (F.col("_max") - F.col("_min"))), F.lit(bins - 1))
                   ).otherwise(F.lit(0)).cast("int")
    placed = join_group_values(vals, bounds, scopes).withColumn("_g", guess)
    fixed = (F.when((F.col("_g") < bins - 1) & (F.col("_v") >= edge(F.col("_g") + 1)),
                    F.col("_g") + 1)
             .when((F.col("_g") > 0) & (F.col("_v") < edge(F.col("_g"))), F.col("_g") - 1)
             .otherwise(F.col("_g")))
    counts = placed.groupBy(*scopes, fixed.alias("bin")).agg(F.sum("_n").alias("count"))
    grid = bounds.select(*scopes, "_min", "_max",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, on=[*scopes, "bin"], how="left")
    return out.select(*scopes, F.col("bin").cast("int").alias("bin"),
                      edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def _pair_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and pair of columns, what the rows holding both say about the pair.

    That is their number, both means, the centred sums of squares and products,
    and both ranges. NaN counts as the greatest number, as in Spark.
    """
    for batch in batches:
        known = [c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]
        values = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        rows = []
        for a, b in combinations_with_replacement(range(batch.num_columns), 2):
            both = known[a] & known[b]
            x, y = values[a][both], values[b][both]
            row = {"a": a, "b": b, "n": len(x)}
            if len(x):
                dx, dy = x - x.mean(), y - y.mean()
                row |= {"x": x.mean(), "y": y.mean(), "sxx": dx @ dx, "syy": dy @ dy, "sxy": dx @ dy,
                        "x_low": np.fmin.reduce(x), "x_high": x.max(),
                        "y_low": np.fmin.reduce(y), "y_high": y.max()}
            rows.append(row)
        if batch.num_rows:
            yield pa.RecordBatch.from_pylist(rows, PAIR_MOMENTS)


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns over pairwise-complete rows.

    Each batch of rows is summed up for all column pairs at once, and only these
    sums are shuffled. Batches are joined around the common means, so large
    values with small differences lose no digits.  r is NULL below two rows or when
    either column is constant there.  The result is mirrored so that
    r(a, b) = r(b, a), and r(a, a) = 1 wherever it is defined.
    """
    fields = ", ".join(f"{f.name} {'double' if f.type == pa.float64() else 'long'}" for f in PAIR_MOMENTS)
    parts = df.select(*[q(c).cast("double").alias(f"_{i}") for i, c in enumerate(columns)]) \
        .mapInArrow(_pair_moments, fields)
    pair = Window.partitionBy("a", "b")
    centred = parts.withColumns({
        f"d{c}": F.col(c) - F.try_divide(F.sum(F.col("n") * F.col(c)).over(pair), F.sum("n").over(pair))
        for c in ("x", "y")})
    stats = centred.groupBy("a", "b").agg(
        F.sum("n").alias("n"),
        *[F.sum(F.col(f"s{c}{d}") + F.col("n") * F.col(f"d{c}") * F.col(f"d{d}")).alias(f"s{c}{d}")
          for c, d in ("xx", "yy", "xy")],
        *[(F.min(f"{c}_low") < F.max(f"{c}_high")).alias(f"{c}_varies")
          for c in ("x", "y")])  # rounding can leave a constant column a tiny sum of squares
    defined = F.col("x_varies") & F.col("y_varies") & (F.col("sxx") > 0) & (F.col("syy") > 0)
    raw = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(
        F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    r = F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    name = lambda at: F.array(*[F.lit(c) for c in columns])[F.col(at)]
    ways = [F.struct(name(at).alias("col_a"), name(to).alias("col_b")) for at, to in ("ab", "ba")]
    return stats.select(F.explode(F.array_distinct(F.array(*ways))).alias("pair"), F.col("n").alias("rows"),
                        r.alias("r")).select("pair.*", "rows", "r")


def value_counts_by_side(train: DataFrame, test: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How many training and test rows hold each value of each column, NULL included.

    Numbers stand in ``number``, all else in ``text``. The result is partitioned by
    value ranges, and ``part`` numbers the ranges in order; store it before use,
    since a second evaluation could cut the ranges elsewhere.
    """
    numbers = numeric_columns(train)
    sides = [df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(c in numbers).alias("is_number"),
                 (q(c) if c in numbers else F.lit(None)).cast("double").alias("number"),
                 (F.lit(None) if c in numbers else q(c)).cast("string").alias("text"))
        for c in columns])).alias("e")).select("e.*", F.lit(side).alias("side"))
        for df, side in ((train, "train"), (test, "test"))]
    return sides[0].unionByName(sides[1]).groupBy("column_name", "is_number", "number", "text").agg(
        *[F.count_if(F.col("side") == side).alias(side) for side in ("train", "test")]) \
        .repartitionByRange("column_name", "number", "text").withColumn("part", F.spark_partition_id())


def drift(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Missing shares, distance and unseen values per column, from stored value counts.

    The distance of number columns is the greatest difference of the two cumulative
    distributions, that of text columns half the summed difference of the shares.
    Running sums are taken per value range and offset by the ranges before, so no
    column is sorted in one task.
    """
    sides, known = ("train", "test"), F.coalesce("text", F.col("number").cast("string")).isNotNull()
    totals = counts.groupBy(*groups).agg(
        *[F.sum(side).alias(f"{side}_rows") for side in sides],
        *[F.sum(F.when(known, F.col(side)).otherwise(0)).alias(f"{side}_known") for side in sides])
    before = Window.partitionBy(*groups).orderBy("part")
    ranges = counts.filter(known).groupBy(*groups, "part").agg(*[F.sum(s).alias(f"_{s}") for s in sides]) \
        .select(*groups, "part", *[(F.sum(f"_{s}").over(before) - F.col(f"_{s}")).alias(f"{s}_before")
                                   for s in sides])
    upto = Window.partitionBy(*groups, "part").orderBy("number").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    share = {s: F.try_divide(F.col(s), F.col(f"{s}_known")) for s in sides}
    reached = {s: F.try_divide(F.col(f"{s}_before") + F.col(f"{s}_upto"), F.col(f"{s}_known")) for s in sides}
    distances = counts.filter(known).join(ranges, [*groups, "part"]) \
        .withColumns({f"{s}_upto": F.sum(s).over(upto) for s in sides}).join(totals, groups) \
        .groupBy(*groups).agg(
            F.when(F.first("is_number"), F.max(F.abs(reached["train"] - reached["test"])))
            .otherwise(F.sum(F.abs(share["train"] - share["test"])) / 2).alias("drift"),
            F.sum(F.when(F.col("train") == 0, F.col("test")).otherwise(0)).alias("unseen"))
    missing = [F.try_divide(100.0 * (F.col(f"{s}_rows") - F.col(f"{s}_known")), F.col(f"{s}_rows"))
               .alias(f"{s}_missing") for s in sides]
    return totals.join(distances, groups, "left").select(
        *groups, *missing, F.when(F.col("drift") > 1, 1.0).otherwise(F.col("drift")).alias("drift"),
        F.coalesce("unseen", F.lit(0)).cast("long").alias("unseen"))
