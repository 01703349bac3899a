"""Text-file sources and sinks, and tables stored one per group.

CSV results carry a header and a key column; headerless numeric text is for
tools that want bare numbers.  Tables stored one per group (one folder per
value of the group column) can be reloaded a group at a time, which Spark does
by partition pruning, and a rerun skips groups already stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# ---------------------------------------------------------------- CSV sources

MISSING = ("", "NA", "NaN")
_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)$"


def _read_text(spark: SparkSession, path: str, line_breaks: bool) -> DataFrame:
    """A headered CSV with every field as it is written."""
    reader = spark.read.option("header", True).option("escape", '"').option("lineSep", "\n")
    return reader.option("multiLine", line_breaks).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, missing: Sequence[str] = MISSING,
                      line_breaks: bool = False) -> DataFrame:
    """A headered CSV with the types that its fields have; the ``missing`` words read as NULL.

    A column is bigint if all its fields are whole numbers of 64 bits, double if all are
    decimal numbers or if it has none, and otherwise string, unchanged. One aggregate over
    the file finds this for all columns, so a single late text field counts as well.
    Fields may hold line breaks if ``line_breaks`` is on; a file is then read by one task.
    """
    text = _read_text(spark, path, line_breaks)
    fields = {c: F.when(~F.col(f"`{c}`").isin(list(missing)), F.col(f"`{c}`")) for c in text.columns}
    all_true = lambda test: F.coalesce(F.bool_and(test), F.lit(True))
    # fields that are missing give NULL, which the aggregates leave out
    found = text.agg(
        F.array(*[F.count(v) > 0 for v in fields.values()]).alias("any"),
        F.array(*[all_true(v.rlike(_WHOLE) & (v.isNull() | v.try_cast("bigint").isNotNull()))
                  for v in fields.values()]).alias("whole"),
        F.array(*[all_true(v.rlike(_DECIMAL)) for v in fields.values()]).alias("decimal")).first()
    kinds = ["bigint" if some and whole else "double" if decimal else "string"
             for some, whole, decimal in zip(found["any"], found["whole"], found["decimal"])]
    return text.select(*[v.cast(kind).alias(c) for (c, v), kind in zip(fields.items(), kinds)])


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = False) -> DataFrame:
    """A headered CSV with declared types; columns are found by name, absent ones are NULL."""
    text = _read_text(spark, path, line_breaks)
    return text.select(*[
        (F.col(f"`{f.name}`") if f.name in text.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def read_labeled_vectors(spark: SparkSession, path: str, scale: float = 1.0) -> DataFrame:
    """Headerless ``label,v1,...,vn`` lines; lines with fewer than two fields are skipped."""
    fields = F.split(F.col("value"), ",")
    kept = spark.read.text(path).select(fields.alias("f")).filter(F.size("f") >= 2)
    values = F.transform(F.slice("f", 2, F.size("f") - 1),
                         lambda v: v.cast("double") / F.lit(scale))
    return kept.select(F.col("f")[0].cast("int").alias("label"), values.alias("values"))


# ---------------------------------------------------------------- sinks

def write_result_csv(df: DataFrame, path: str, key: str, columns: Sequence[str]) -> None:
    """A headered result file set ordered by ``key`` across its part files."""
    (df.select(key, *columns).orderBy(key)
     .write.mode("overwrite").option("header", True).csv(path))


def read_result_csv(spark: SparkSession, paths: Sequence[str] | str, schema: str) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(paths)


def merge_result_files(spark: SparkSession, paths: Sequence[str], out: str, key: str,
                       schema: str) -> DataFrame:
    """Stack several result files, sort by key and write one result with a header."""
    stacked = read_result_csv(spark, list(paths), schema)
    cols = [c for c in stacked.columns if c != key]
    write_result_csv(stacked, out, key, cols)
    return read_result_csv(spark, out, schema)


def write_numeric_text(df: DataFrame, path: str, columns: Sequence[str],
                       sort_by: Sequence[str] = ()) -> None:
    """Headerless comma-separated numbers, one line per row."""
    out = df.orderBy(*sort_by) if sort_by else df
    line = F.concat_ws(",", *[F.col(c).cast("string") for c in columns])
    out.select(line.alias("value")).write.mode("overwrite").text(path)


# ---------------------------------------------------------------- tables per group

def stored_groups(spark: SparkSession, root: str, column: str) -> set[str]:
    """Groups whose folder under ``root`` was completely written."""
    if not path_exists(spark, root):
        return set()
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = set()
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{column}="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.add(name.split("=", 1)[1])
    return done


def store_per_group(df: DataFrame, root: str, column: str, groups: Iterable[str]) -> list[str]:
    """Write one stored table per group value, skipping groups already stored.

    Each group is its own write into ``root/<column>=<value>``, so a stop
    leaves the finished groups usable and a rerun writes only the rest.
    Returns the groups written by this call.
    """
    spark = df.sparkSession
    done = stored_groups(spark, root, column)
    written = []
    for g in groups:
        if g in done:
            continue
        (df.filter(F.col(column) == F.lit(g)).drop(column)
         .write.mode("overwrite").parquet(f"{root}/{column}={g}"))
        written.append(g)
    return written


def read_groups(spark: SparkSession, root: str, column: str, schema: T.StructType) -> DataFrame:
    """All stored groups; the group column comes back as text from the folder names."""
    stored = T.StructType([f for f in schema.fields if f.name != column]
                          + [T.StructField(column, T.StringType(), True)])
    df = spark.read.schema(stored).parquet(root)
    return df.select(*[F.col(f.name) for f in schema.fields])
