"""Wide neighbour slots on made-up points: ties, empty slots and dropped pairs."""

from pyspark.sql import functions as F

from featurekit.operators import geometry as G

# made-up molecules: m1 has endpoints 0 and 1 around the origin and three
# other atoms, two of them equally far from the midpoint; m2 has only two atoms
POINTS = [
    ("m1", 0, 1, -1.0, 0.0, 0.0), ("m1", 1, 6, 1.0, 0.0, 0.0),
    ("m1", 4, 8, 0.0, 2.0, 0.0), ("m1", 2, 7, 0.0, -2.0, 0.0), ("m1", 3, 6, 0.0, 0.0, 3.0),
    ("m2", 0, 1, 0.0, 0.0, 0.0), ("m2", 1, 6, 1.0, 0.0, 0.0),
]
PAIRS = [
    (1, "m1", 0, 1, 7),      # three candidates, width 7: slots 5 and 6 stay empty
    (2, "m2", 0, 1, 7),      # no third atom: no row
    (3, "m1", 0, 9, 7),      # endpoint 9 does not exist: no row
    (4, "m1", 0, 1, None),   # no width: no row
]


def _tables(spark):
    return (spark.createDataFrame(PAIRS, "id long, molecule_name string, atom_index_0 int, atom_index_1 int, w int"),
            spark.createDataFrame(POINTS, "molecule_name string, atom_index int, atom int, x double, y double, z double"))


def test_slots_order_ties_and_drops(spark):
    pairs, points = _tables(spark)
    out = G.nearest_slots(pairs, points, F.col("w"))
    rows = out.collect()
    assert [r.id for r in rows] == [1]
    r = rows[0]
    # atoms 2 and 4 are both 2 from the midpoint: the smaller index comes first
    assert (r.atom_2, r.atom_3, r.atom_4) == (7, 8, 6)
    assert (r.y_2, r.y_3, r.z_4) == (-2.0, 2.0, 3.0)
    assert r.atom_5 is None and r.x_6 is None
    w = F.col("width")
    filled = out.select(*G.slot_kind_columns(w), *G.slot_distance_columns(w)).first()
    assert filled.atom_5 == 0 and filled.atom_6 == 0 and filled.atom_7 is None
    assert filled.d_2_0 == 5 ** 0.5 and filled.d_5_0 == 0.0 and filled.d_7_0 is None
