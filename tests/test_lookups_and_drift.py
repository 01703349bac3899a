"""Neighbour lookups, CSV loading and drift against SQL and brute force."""

import os

import numpy as np
import pytest

from featurekit.operators import profile
from featurekit.plans import coupling, reference_sql


def test_pair_files_load_in_any_column_order(spark, scratch):
    train, test = os.path.join(scratch, "train"), os.path.join(scratch, "test")
    for path, lines in ((train, [
            "type,scalar_coupling_constant,id,molecule_name,atom_index_1,atom_index_0",
            "1JHC,0.1,1,molgen_000012,2,1", "1JHC,,2,molgen_-3,2,1", "1JHC,-7.25,3,molgen_99999999999,2,1"]),
            (test, ["id,molecule_name,atom_index_0,atom_index_1,type", "4,molgen_7,1,2,3JHH"])):
        os.makedirs(path)
        with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as out:
            out.write("\n".join(lines))
    found = {tuple(r) for r in coupling.load_pair_files(spark, train, test).collect()}
    assert found == {(1, "train", 12, 1, 2, "1JHC", float(np.float32(0.1))), (2, "train", None, 1, 2, "1JHC", None),
                     (3, "train", None, 1, 2, "1JHC", -7.25), (4, "test", 7, 1, 2, "3JHH", None)}


def test_drift_of_numbers_text_and_missing_values(spark, scratch):
    rng = np.random.default_rng(4)
    sides = [[(float(rng.integers(lo, 60)), rng.choice(["a", "A", "b"]) if i % 3 else None, None)
              for i in range(n)] for lo, n in ((0, 300), (20, 200))]
    train, test = (spark.createDataFrame(rows, "x double, t string, none int") for rows in sides)
    path = os.path.join(scratch, "counts")
    profile.value_counts_by_side(train, test, ["x", "t", "none"]).write.parquet(path)
    counts = spark.read.parquet(path)
    found = {r.column_name: r for r in profile.drift(counts, ["column_name"]).collect()}
    a, b = (np.array([r[0] for r in rows]) for rows in sides)
    gap = max(abs((a <= v).mean() - (b <= v).mean()) for v in np.union1d(a, b))
    assert np.isclose(found["x"].drift, gap) and found["x"].unseen == (~np.isin(b, a)).sum()
    a, b = ([r[1] for r in rows if r[1]] for rows in sides)
    gap = sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in "aAb") / 2
    assert np.isclose(found["t"].drift, gap) and np.isclose(found["t"].train_missing, 100 / 3)
    assert found["none"].drift is None and found["none"].unseen == 0 and found["none"].test_missing == 100
