"""Nearest-neighbour geometry for pairs of points inside small groups.

The input is a points table ``(group, point_idx, kind, x, y, z)`` and a pairs
table naming two points of a group.  For every pair we find the other points
of its group nearest the pair's midpoint, give them slots 2, 3, ... and
measure distances among the first slots.

Plan shape: pairs and points are both hash-partitioned by the group key once.
Two plans share that partitioning:

* ``expand_candidates`` emits one row per pair and candidate point, with windows
  keyed by group first, so Spark adds no further exchange; it serves jobs that
  return candidates;
* ``nearest_points`` and ``nearest_slots`` gather each group's points once into a
  short array and answer each pair in one projection, so the pairs x points
  expansion is never materialised, sorted or re-aggregated.

The fan-out of a pair to its group's points is bounded by the group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_SLOTS = 10          # widest pair type: slots 0 .. 9
ANCHOR_SLOTS = 4        # distances are measured to slots 0 .. 3


def midpoint(a: Column, b: Column) -> Column:
    return (a.cast("double") + b.cast("double")) / F.lit(2.0)


def euclidean(ax: Column, ay: Column, az: Column, bx: Column, by: Column, bz: Column) -> Column:
    dx = ax.cast("double") - bx.cast("double")
    dy = ay.cast("double") - by.cast("double")
    dz = az.cast("double") - bz.cast("double")
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def expand_candidates(pairs: DataFrame, points: DataFrame, group: str = "molecule_name",
                      idx0: str = "atom_index_0", idx1: str = "atom_index_1") -> DataFrame:
    """Every pair with both endpoints present, matched with each other point.

    ``pairs`` must carry ``id``, ``group``, ``idx0`` and ``idx1``;
    ``points`` carries ``group, atom_index, atom, x, y, z`` with one row per
    (group, atom_index).  The result has the pair's columns, the endpoint
    coordinates ``x_0 .. z_1``, the midpoint distance ``dist_center`` and
    the candidate's ``atom_index, atom, x, y, z``.
    """
    joined = pairs.join(points, on=group, how="inner")
    by_pair = Window.partitionBy(group, "id")
    is0 = F.col("atom_index") == F.col(idx0)
    is1 = F.col("atom_index") == F.col(idx1)
    located = joined.select(
        "*",
        *[F.max(F.when(is0, F.col(a))).over(by_pair).alias(f"{a}_0") for a in "xyz"],
        *[F.max(F.when(is1, F.col(a))).over(by_pair).alias(f"{a}_1") for a in "xyz"],
        F.count(F.when(is0, 1)).over(by_pair).alias("_has0"),
        F.count(F.when(is1, 1)).over(by_pair).alias("_has1"),
    )
    kept = located.filter((F.col("_has0") > 0) & (F.col("_has1") > 0) & ~is0 & ~is1)
    cx, cy, cz = (midpoint(F.col(f"{a}_0"), F.col(f"{a}_1")) for a in "xyz")
    return kept.drop("_has0", "_has1").withColumn(
        "dist_center", euclidean(F.col("x"), F.col("y"), F.col("z"), cx, cy, cz))


def _with_nearest(pairs: DataFrame, points: DataFrame, width: Column, group: str, idx0: str, idx1: str,
                  max_slots: int) -> DataFrame:
    """Pairs with their ``width``, endpoints ``_e0`` and ``_e1`` and the nearest other points ``_near``.

    Each group's points are gathered once into a short array (a group is one
    molecule, a few dozen points), pairs join it on the group key they are already
    partitioned by, and one projection finds the endpoints, measures, and sorts
    by (distance to the midpoint, point index).
    Pairs without both endpoints, without a third point, or with no width get no row.
    """
    members = points.groupBy(group).agg(F.collect_list(
        F.struct("atom_index", "atom", "x", "y", "z")).alias("_pts"))
    def point(idx: str) -> Column:
        return F.try_element_at(F.filter("_pts", lambda p: p["atom_index"] == F.col(idx)),
                                F.lit(1))

    def other(p: Column) -> Column:
        return (p["atom_index"] != F.col(idx0)) & (p["atom_index"] != F.col(idx1))

    # every filter comes before the sort, so the optimizer never copies the
    # endpoint lookups into the per-point lambda when it pushes filters down
    joined = (pairs.withColumn("width", width).join(members, group)
              .filter(F.col("width").isNotNull() & F.exists("_pts", other)))
    located = (joined.withColumns({"_e0": point(idx0), "_e1": point(idx1)})
               .filter(F.col("_e0").isNotNull() & F.col("_e1").isNotNull()))
    centre = [midpoint(F.col("_e0")[a], F.col("_e1")[a]) for a in "xyz"]
    measured = F.transform(F.filter("_pts", other), lambda p: F.struct(
        euclidean(p["x"], p["y"], p["z"], *centre).alias("d"), p["atom_index"].alias("i"),
        p["atom"].alias("atom"), p["x"].alias("x"), p["y"].alias("y"), p["z"].alias("z")))
    return located.withColumn("_near", F.slice(F.sort_array(measured), 1, max_slots - 2))


def nearest_points(pairs: DataFrame, points: DataFrame, width: Column, group: str = "molecule_name",
                   idx0: str = "atom_index_0", idx1: str = "atom_index_1", max_slots: int = MAX_SLOTS) -> DataFrame:
    """One row per pair and slot from 2 to below its width: the point's ``atom_index, atom, x, y, z``
    and its midpoint distance ``dist_center``; equally near points go by index."""
    kept = _with_nearest(pairs, points, width, group, idx0, idx1, max_slots)
    own = F.slice("_near", F.lit(1), F.greatest(F.col("width") - 2, F.lit(0)))
    return kept.select(*pairs.columns, F.posexplode(own).alias("_place", "_p")).select(
        *pairs.columns, (F.col("_place") + 2).alias("slot"), F.col("_p.i").alias("atom_index"),
        *[f"_p.{c}" for c in ("atom", "x", "y", "z")], F.col("_p.d").alias("dist_center"))


def nearest_slots(pairs: DataFrame, points: DataFrame, width: Column,
                  group: str = "molecule_name", idx0: str = "atom_index_0",
                  idx1: str = "atom_index_1", max_slots: int = MAX_SLOTS) -> DataFrame:
    """One row per pair: endpoints ``x_0 .. z_1`` and slots ``atom_k, x_k, y_k, z_k``.

    The same points as ``nearest_points``, side by side. Slots past the width are
    left for the caller to mask.
    """
    kept = _with_nearest(pairs, points, width, group, idx0, idx1, max_slots)
    slots = []
    for k in range(2, max_slots):
        e = F.try_element_at(F.col("_near"), F.lit(k - 1))
        slots += [e["atom"].alias(f"atom_{k}"), *[e[a].alias(f"{a}_{k}") for a in "xyz"]]
    ends = [F.col(f"_e{s}")[a].alias(f"{a}_{s}") for s in (0, 1) for a in "xyz"]
    return kept.select(*pairs.columns, "width", *ends, *slots)


def slot_distance_columns(width: Column, max_slots: int = MAX_SLOTS,
                          fill_missing: bool = True) -> list[Column]:
    """``d_i_j`` for 1 <= i < max_slots and j < min(4, i).

    Slots at or beyond the pair's width give NULL.  Within the width, a slot
    without a point measures 0; the fill comes after the distance so that an
    empty slot is never measured from the origin.
    """
    out = []
    for i in range(1, max_slots):
        for j in range(min(ANCHOR_SLOTS, i)):
            d = euclidean(F.col(f"x_{i}"), F.col(f"y_{i}"), F.col(f"z_{i}"),
                          F.col(f"x_{j}"), F.col(f"y_{j}"), F.col(f"z_{j}"))
            if fill_missing:
                d = F.coalesce(d, F.lit(0.0))
            out.append(F.when(F.lit(i) < width, d).alias(f"d_{i}_{j}"))
    return out


def slot_kind_columns(width: Column, max_slots: int = MAX_SLOTS) -> list[Column]:
    """``atom_k`` for slots 2 .. max_slots-1: 0 when empty, NULL beyond the width."""
    return [F.when(F.lit(k) < width, F.coalesce(F.col(f"atom_{k}"), F.lit(0))).cast("int")
            .alias(f"atom_{k}") for k in range(2, max_slots)]


def distance_column_names(max_slots: int = MAX_SLOTS) -> list[str]:
    return [f"d_{i}_{j}" for i in range(1, max_slots) for j in range(min(ANCHOR_SLOTS, i))]


def kind_column_names(max_slots: int = MAX_SLOTS) -> list[str]:
    return [f"atom_{k}" for k in range(2, max_slots)]
