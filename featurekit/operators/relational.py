"""Relational helpers: keyed updates and column-block alignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task of a large exchange gets, so that its memory doesn't grow with the table.
ROWS_PER_TASK = 500_000


def update_from(template: DataFrame, updates: DataFrame, key: str, value: str) -> DataFrame:
    """Overwrite ``value`` for keys present in ``updates``; keep every other template row.

    A left join on the key and a coalesce: no key is added or lost, and
    applying the same updates again gives the same table.  ``updates`` must
    hold at most one row per key.
    """
    new = updates.select(key, F.col(value).alias("_new"))
    out = template.join(new, key, "left")
    return out.withColumn(value, F.coalesce(F.col("_new"), F.col(value)).cast(
        template.schema[value].dataType)).drop("_new").select(*template.columns)


def spread(rows: DataFrame, total: int, *keys: str) -> DataFrame:
    """Deal rows out by keys so that a task gets about ``ROWS_PER_TASK`` of ``total`` rows.

    Rows stay as they are where the session's shuffle partitions are enough for that.
    """
    wanted = -(-total // ROWS_PER_TASK)
    if wanted <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows
    return rows.repartition(wanted, *keys)


def join_group_values(rows: DataFrame, values: DataFrame, groups: Sequence[str], how: str = "inner",
                      total: int = 0) -> DataFrame:
    """Join one row of values per group to all rows of the group, however large it is.

    The few value rows are repeated for every slice of a group, so that the rows of
    one group meet them in as many tasks as there are shuffle partitions. ``total`` is
    the number of rows, if known, for which ``spread`` may add partitions.
    """
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(*rows.columns), F.lit(slices)).cast("int"))
    repeated = values.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    return spread(sliced, total, *groups, "_slice").join(repeated, [*groups, "_slice"], how).drop("_slice")
