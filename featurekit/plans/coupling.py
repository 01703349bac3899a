"""Atom-pair coupling jobs: clean inputs, neighbour geometry features, profiles.

Inputs are the atom table (one row per atom of a molecule, with element and
coordinates) and the coupling pair tables (two atoms of a molecule, a coupling
type and, for training pairs, the measured constant).  Every job takes the
folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions import scalars as S
from featurekit.operators import geometry as G
from featurekit.operators import profile as P
from featurekit.operators import sampling
from featurekit.operators.relational import join_group_values
from featurekit.session import job_folder
from featurekit.sources import files
from featurekit.sources.tables import SCHEMAS, read_table, table_path

LABEL = "scalar_coupling_constant"
PAIR_COLUMNS = ["id", "molecule_name", "atom_index_0", "atom_index_1", "type"]


# ---------------------------------------------------------------- inputs

def atoms(spark: SparkSession, data_dir: str, partitioned: bool = False) -> DataFrame:
    """Distinct atoms keyed by (molecule_name, atom_index) with a kind code.

    Repeated rows are copies, so any one of them stands for the atom.  With
    ``partitioned`` the table is hash-partitioned by molecule first, so the
    de-duplication and any later molecule-keyed join reuse one exchange.
    """
    raw = read_table(spark, data_dir, "atom_structures")
    if partitioned:
        raw = raw.repartition("molecule_name")
    distinct = raw.dropDuplicates(["molecule_name", "atom_index"])
    return distinct.select("molecule_name", "atom_index",
                           S.normalized_symbol("atom").alias("symbol"),
                           S.element_code("atom").alias("atom"), "x", "y", "z")


def pairs(spark: SparkSession, data_dir: str, splits=("train", "test"),
          partitioned: bool = False) -> DataFrame:
    """Coupling pairs of the chosen splits, one row per id, label as double.

    Training ids repeat only as verbatim copies; test ids are unique and never
    equal a training id, so de-duplicating on id keeps every pair once.
    """
    parts = []
    if "train" in splits:
        parts.append(read_table(spark, data_dir, "coupling_train").select(
            *PAIR_COLUMNS, F.col(LABEL).cast("double").alias(LABEL), F.lit("train").alias("split")))
    if "test" in splits:
        parts.append(read_table(spark, data_dir, "coupling_test").select(
            *PAIR_COLUMNS, F.lit(None).cast("double").alias(LABEL), F.lit("test").alias("split")))
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    if partitioned:
        return df.repartition("molecule_name").dropDuplicates(["molecule_name", "id"])
    return df.dropDuplicates(["id"])


def load_pair_files(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Coupling pairs of two CSV file sets, with narrow types and molecules as whole numbers."""
    parts = [files.read_csv_typed(spark, path, SCHEMAS["coupling_train"]).withColumn("split", F.lit(split))
             for split, path in (("train", train_path), ("test", test_path))]
    return parts[0].unionByName(parts[1]).select(
        "id", "split", S.strip_prefix_id("molecule_name", "molgen_").alias("molecule_index"),
        "atom_index_0", "atom_index_1", "type", LABEL)


# ---------------------------------------------------------------- neighbour features

def _candidates(spark: SparkSession, data_dir: str, splits=("train", "test")) -> DataFrame:
    p = pairs(spark, data_dir, splits, partitioned=True)
    a = atoms(spark, data_dir, partitioned=True).drop("symbol")
    return G.expand_candidates(p, a)


def pair_candidate_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair with both endpoints present, times every other atom of its molecule,
    with that atom's distance to the pair's midpoint."""
    return _candidates(spark, data_dir).select(
        "id", "atom_index", F.col("atom").cast("int").alias("atom"), "dist_center")


def nearest_atoms_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair, the other atoms nearest its midpoint in slots 2 .. width-1."""
    near = G.nearest_points(pairs(spark, data_dir, partitioned=True), atoms(spark, data_dir, partitioned=True).drop("symbol"),
                            S.lookup("type", S.TYPE_WIDTHS))
    return near.select("id", "slot", "atom_index", F.col("atom").cast("int").alias("atom"),
                       "x", "y", "z", "dist_center")


def features_of(p: DataFrame, a: DataFrame) -> DataFrame:
    """Wide neighbour features of pairs p among the atoms a (see ``pairs`` and ``atoms``).

    Slots 0 and 1 are the endpoints; slots 2 .. width-1 hold the other atoms
    of the molecule by distance to the endpoints' midpoint.  Pairs whose
    molecule lacks an endpoint or any third atom have no row.
    """
    wide = G.nearest_slots(p, a, S.lookup("type", S.TYPE_WIDTHS))
    width = F.col("width")
    return wide.select("id", "split", "type", *G.slot_kind_columns(width),
                       *G.slot_distance_columns(width), LABEL)


def neighbor_features(spark: SparkSession, data_dir: str, splits=("train", "test")) -> DataFrame:
    """Wide neighbour features of every pair, all coupling types in one pass."""
    return features_of(pairs(spark, data_dir, splits, partitioned=True),
                       atoms(spark, data_dir, partitioned=True).drop("symbol"))


def pair_neighbor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbor_features(spark, data_dir)


def pair_feature_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour features stored once per coupling type, then reloaded from storage.

    A rerun finds the types already stored and computes only the missing
    ones, so model runs can restart without rebuilding features.
    """
    inputs = [table_path(data_dir, t) for t in ("coupling_train", "coupling_test",
                                                 "atom_structures")]
    root = f"{job_folder(spark, 'pair_feature_checkpoint', *inputs)}/features"
    feats = neighbor_features(spark, data_dir)
    missing = [t for t in S.COUPLING_TYPES if t not in files.stored_groups(spark, root, "type")]
    if missing:
        todo = feats.filter(F.col("type").isin(missing)).persist()
        files.store_per_group(todo, root, "type", missing)
        todo.unpersist()
    return files.read_groups(spark, root, "type", feats.schema)


def pooled_features(features: DataFrame) -> DataFrame:
    """Stack all types: slots beyond a type's width become 0, the type becomes a code."""
    kinds = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in G.kind_column_names()]
    dists = [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in G.distance_column_names()]
    return features.select("id", "split",
                           S.lookup("type", S.TYPE_CODES).cast("int").alias("type_code"),
                           *kinds, *dists, LABEL)


def pooled_neighbor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled_features(neighbor_features(spark, data_dir))


# ---------------------------------------------------------------- endpoint features

def endpoint_features(spark: SparkSession, data_dir: str, splits=("train", "test")) -> DataFrame:
    """Both endpoints' kinds and coordinates, their distance, molecule and type codes.

    One left join on the molecule (a pair meets only its own molecule's atoms,
    at most a few dozen) followed by an aggregate keyed the same way, so the
    plan has a single exchange per side.  Pairs whose atoms are missing keep
    NULL endpoint columns.
    """
    p = pairs(spark, data_dir, splits, partitioned=True)
    a = atoms(spark, data_dir, partitioned=True).drop("symbol").withColumnsRenamed(
        {"molecule_name": "_m"})
    cond = ((p["molecule_name"] == a["_m"])
            & ((a["atom_index"] == p["atom_index_0"]) | (a["atom_index"] == p["atom_index_1"])))
    j = p.join(a, cond, "left")
    e0 = F.col("atom_index") == F.col("atom_index_0")
    e1 = F.col("atom_index") == F.col("atom_index_1")
    agg = j.groupBy("molecule_name", "id", "split", "atom_index_0", "atom_index_1", "type",
                    LABEL).agg(
        F.max(F.when(e0, F.col("atom"))).alias("atom_0"),
        *[F.max(F.when(e0, F.col(c))).alias(f"{c}_0") for c in "xyz"],
        F.max(F.when(e1, F.col("atom"))).alias("atom_1"),
        *[F.max(F.when(e1, F.col(c))).alias(f"{c}_1") for c in "xyz"])
    dist = G.euclidean(F.col("x_0"), F.col("y_0"), F.col("z_0"),
                       F.col("x_1"), F.col("y_1"), F.col("z_1"))
    return agg.select(
        "id", "split", "type", S.suffix_id("molecule_name").alias("molecule_number"),
        "atom_index_0", "atom_index_1",
        S.lookup("type", S.TYPE_CODES).cast("int").alias("type_code"),
        F.col("atom_0").cast("int").alias("atom_0"), "x_0", "y_0", "z_0",
        F.col("atom_1").cast("int").alias("atom_1"), "x_1", "y_1", "z_1",
        dist.alias("dist"), LABEL)


def coupling_endpoint_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoint_features(spark, data_dir).drop("type")


CORRELATION_COLUMNS = ["molecule_number", "atom_index_0", "atom_index_1", "type_code",
                       "atom_0", "x_0", "y_0", "z_0", "atom_1", "x_1", "y_1", "z_1", "dist",
                       LABEL]


def coupling_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r between every pair of numeric endpoint features and the label."""
    train = endpoint_features(spark, data_dir, splits=("train",))
    return P.correlation_pairs(train, CORRELATION_COLUMNS)


# ---------------------------------------------------------------- molecules and atoms

def molecules_with_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coupling type, the atoms of molecules having a training pair of that type."""
    typed = (read_table(spark, data_dir, "coupling_train")
             .select("type", "molecule_name").distinct())
    return (atoms(spark, data_dir).join(typed, "molecule_name")
            .select("type", "molecule_name", "atom_index", "symbol",
                    F.col("atom").cast("int").alias("atom"), "x", "y", "z"))


def pair_molecule_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair with the number of distinct atoms in its molecule."""
    sizes = (read_table(spark, data_dir, "atom_structures")
             .groupBy("molecule_name")
             .agg(F.count_distinct("atom_index").alias("n_atoms")))
    return (pairs(spark, data_dir).join(sizes, "molecule_name")
            .select("id", "split", "molecule_name", F.col("n_atoms").cast("long")))


def atom_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atoms and molecules per normalised element symbol, with its code."""
    a = atoms(spark, data_dir)
    return a.groupBy("symbol").agg(
        F.first("atom").cast("int").alias("atom"),
        F.count(F.lit(1)).alias("atoms"),
        F.count_distinct("molecule_name").alias("molecules"))


def pair_distance_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoint distance distribution per type over training pairs with both atoms."""
    feats = endpoint_features(spark, data_dir, splits=("train",)).filter(F.col("dist").isNotNull())
    return feats.groupBy("type").agg(
        F.count(F.lit(1)).alias("pairs"), F.min("dist").alias("min_dist"),
        F.avg("dist").alias("mean_dist"), F.max("dist").alias("max_dist"),
        F.avg(LABEL).alias("mean_label"))


# ---------------------------------------------------------------- label profiles

def labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs(spark, data_dir, ("train",)).filter(F.col(LABEL).isNotNull())


def coupling_type_mean_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline error per type: mean |constant - type mean| over labelled training pairs."""
    lab = labelled_pairs(spark, data_dir)
    means = lab.groupBy("type").agg(F.count(F.lit(1)).alias("rows"), F.avg(LABEL).alias("mean_label"))
    dev = join_group_values(lab, means, ["type"]).groupBy("type", "rows", "mean_label").agg(
        F.avg(F.abs(F.col(LABEL) - F.col("mean_label"))).alias("mae"))
    return dev.select("type", "rows", "mean_label", "mae")


def coupling_constant_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max of the constant per type."""
    return P.grouped_summary(labelled_pairs(spark, data_dir), ["type"], F.col(LABEL))


def coupling_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct coupling types with pair counts in training and test and molecules."""
    p = pairs(spark, data_dir)
    return p.groupBy("type").agg(
        F.count_if(F.col("split") == "train").alias("train_pairs"),
        F.count_if(F.col("split") == "test").alias("test_pairs"),
        F.count_distinct("molecule_name").alias("molecules"))


def molecule_name_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, distinct names, most frequent name (ties: smallest) and its frequency."""
    names = pairs(spark, data_dir, ("test",)).filter(F.col("molecule_name").isNotNull())
    per = names.groupBy("molecule_name").agg(F.count(F.lit(1)).alias("n"))
    return per.agg(
        F.sum("n").cast("long").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("molecule_name", F.struct(-F.col("n"), F.col("molecule_name"))).alias("top"),
        F.max("n").alias("freq"))


def coupling_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percentage per column of the coupling and atom tables."""
    out = None
    for name in ("coupling_train", "coupling_test", "atom_structures"):
        prof = P.missing_profile(read_table(spark, data_dir, name), name)
        out = prof if out is None else out.unionByName(prof)
    return out


def coupling_constant_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """100 equal-width bins of the constant, overall (scope 'all') and per type."""
    lab = labelled_pairs(spark, data_dir)
    scoped = lab.select(F.lit("all").alias("scope"), LABEL).unionByName(
        lab.select(F.col("type").alias("scope"), LABEL))
    return P.equal_width_histogram(scoped, F.col(LABEL), bins, ["scope"])


def coupling_constant_bands(spark: SparkSession, data_dir: str, threshold: float = 50.0
                            ) -> DataFrame:
    """Pairs below and at-or-above a constant threshold, summarised per type."""
    lab = labelled_pairs(spark, data_dir)
    band = F.when(F.col(LABEL) < threshold, "below").otherwise("upper")
    return lab.groupBy(band.alias("band"), "type").agg(
        F.count(F.lit(1)).alias("rows"), F.min(LABEL).alias("min"),
        F.avg(LABEL).alias("mean"), F.max(LABEL).alias("max"))


# ---------------------------------------------------------------- samples and splits

DEFAULT_SEED = 42


def coupling_holdout_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                           share: float = 0.2) -> DataFrame:
    """Exactly ceil(share * n) holdout ids within each type, seeded by id hash."""
    lab = labelled_pairs(spark, data_dir).select("id", "type")
    return sampling.holdout_split(lab, "id", share, seed, groups=["type"]).select(
        "id", "type", "part")


def _raw_train_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coupling_train").dropDuplicates(["id"])


def coupling_row_sample(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                        size: int = 1000) -> DataFrame:
    """Exactly ``size`` distinct training pairs (or all), uniformly without replacement."""
    return sampling.exact_sample(_raw_train_pairs(spark, data_dir), "id", seed, size=size)


def coupling_fraction_sample(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                             fraction: float = 0.05) -> DataFrame:
    """Exactly round(fraction * n) distinct training pairs, uniformly."""
    return sampling.exact_sample(_raw_train_pairs(spark, data_dir), "id", seed, fraction=fraction)


# ---------------------------------------------------------------- ingest with quarantine

def atom_structure_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct atoms with normalised symbols; unknown symbols go to a quarantine table."""
    root = job_folder(spark, "atom_structure_ingest", table_path(data_dir, "atom_structures"))
    a = atoms(spark, data_dir, partitioned=True).withColumn(
        "atom", S.element_code("symbol", default=None).cast("int"))
    known = F.col("atom").isNotNull()
    a.filter(~known).withColumn("reason", F.lit("unknown element symbol")) \
        .write.mode("overwrite").parquet(f"{root}/quarantine")
    a.filter(known).write.mode("overwrite").parquet(f"{root}/atoms")
    return spark.read.parquet(f"{root}/atoms").select(
        "molecule_name", "atom_index", "symbol", "atom", "x", "y", "z")


def coupling_pair_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable pairs only: a known type, both endpoint atoms present, a label if training.

    Every other pair is stored in a quarantine table with its reason.
    """
    inputs = [table_path(data_dir, t) for t in ("coupling_train", "coupling_test",
                                                 "atom_structures")]
    root = job_folder(spark, "coupling_pair_ingest", *inputs)
    p = pairs(spark, data_dir, partitioned=True)
    a = (atoms(spark, data_dir, partitioned=True).select("molecule_name", "atom_index")
         .withColumnsRenamed({"molecule_name": "_m"}))
    cond = ((p["molecule_name"] == a["_m"])
            & ((a["atom_index"] == p["atom_index_0"]) | (a["atom_index"] == p["atom_index_1"])))
    found = p.join(a, cond, "left").groupBy(*p.columns).agg(
        F.count_if(F.col("atom_index") == F.col("atom_index_0")).alias("_has0"),
        F.count_if(F.col("atom_index") == F.col("atom_index_1")).alias("_has1"))
    reason = (F.when(~F.coalesce(F.col("type").isin(S.COUPLING_TYPES), F.lit(False)), "unknown coupling type")
              .when((F.col("_has0") == 0) | (F.col("_has1") == 0), "endpoint atom missing")
              .when((F.col("split") == "train") & F.col(LABEL).isNull(), "training label missing"))
    checked = found.withColumn("reason", reason).drop("_has0", "_has1")
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        f"{root}/quarantine")
    checked.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite") \
        .partitionBy("split").parquet(f"{root}/pairs")
    return spark.read.parquet(f"{root}/pairs").select(
        "id", "split", "molecule_name", "atom_index_0", "atom_index_1", "type",
        F.col(LABEL).cast("float").alias(LABEL))
