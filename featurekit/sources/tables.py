"""Declared schemas of the input tables and a reader that applies them.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reading
with a declared schema pins the column types instead of trusting whatever a
writer produced, and lets the scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_B, _I, _L = T.ByteType(), T.IntegerType(), T.LongType()
_F, _D, _S = T.FloatType(), T.DoubleType(), T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 43 text attributes, 3 integer codes and 33 numbers of a house sale, in
# table order.
HOUSE_TEXT_COLUMNS = [
    "MSZoning", "Street", "Alley", "LotShape", "LandContour", "Utilities", "LotConfig",
    "LandSlope", "Neighborhood", "Condition1", "Condition2", "BldgType", "HouseStyle",
    "RoofStyle", "RoofMatl", "Exterior1st", "Exterior2nd", "MasVnrType", "ExterQual",
    "ExterCond", "Foundation", "BsmtQual", "BsmtCond", "BsmtExposure", "BsmtFinType1",
    "BsmtFinType2", "Heating", "HeatingQC", "CentralAir", "Electrical", "KitchenQual",
    "Functional", "FireplaceQu", "GarageType", "GarageFinish", "GarageQual", "GarageCond",
    "PavedDrive", "PoolQC", "Fence", "MiscFeature", "SaleType", "SaleCondition",
]
HOUSE_CODE_COLUMNS = ["MSSubClass", "OverallQual", "OverallCond"]
HOUSE_NUMBER_COLUMNS = [
    "LotFrontage", "LotArea", "YearBuilt", "YearRemodAdd", "MasVnrArea", "BsmtFinSF1",
    "BsmtFinSF2", "BsmtUnfSF", "TotalBsmtSF", "FirstFlrSF", "SecondFlrSF", "LowQualFinSF",
    "GrLivArea", "BsmtFullBath", "BsmtHalfBath", "FullBath", "HalfBath", "Bedroom",
    "Kitchen", "TotRmsAbvGrd", "Fireplaces", "GarageYrBlt", "GarageCars", "GarageArea",
    "WoodDeckSF", "OpenPorchSF", "EnclosedPorch", "ThreeSsnPorch", "ScreenPorch",
    "PoolArea", "MiscVal", "MoSold", "YrSold",
]
# House numbers stored as nullable doubles; the other numbers are bigint.
HOUSE_DOUBLE_COLUMNS = {
    "LotFrontage", "MasVnrArea", "BsmtFinSF1", "BsmtFinSF2", "BsmtUnfSF", "TotalBsmtSF",
    "BsmtFullBath", "BsmtHalfBath", "GarageYrBlt", "GarageCars", "GarageArea",
}
# The house attributes in table order: text, then codes, then numbers.
HOUSE_ATTRIBUTE_ORDER = [
    "MSSubClass", "MSZoning", "LotFrontage", "LotArea", "Street", "Alley", "LotShape",
    "LandContour", "Utilities", "LotConfig", "LandSlope", "Neighborhood", "Condition1",
    "Condition2", "BldgType", "HouseStyle", "OverallQual", "OverallCond", "YearBuilt",
    "YearRemodAdd", "RoofStyle", "RoofMatl", "Exterior1st", "Exterior2nd", "MasVnrType",
    "MasVnrArea", "ExterQual", "ExterCond", "Foundation", "BsmtQual", "BsmtCond",
    "BsmtExposure", "BsmtFinType1", "BsmtFinSF1", "BsmtFinType2", "BsmtFinSF2", "BsmtUnfSF",
    "TotalBsmtSF", "Heating", "HeatingQC", "CentralAir", "Electrical", "FirstFlrSF",
    "SecondFlrSF", "LowQualFinSF", "GrLivArea", "BsmtFullBath", "BsmtHalfBath", "FullBath",
    "HalfBath", "Bedroom", "Kitchen", "KitchenQual", "TotRmsAbvGrd", "Functional",
    "Fireplaces", "FireplaceQu", "GarageType", "GarageYrBlt", "GarageFinish", "GarageCars",
    "GarageArea", "GarageQual", "GarageCond", "PavedDrive", "WoodDeckSF", "OpenPorchSF",
    "EnclosedPorch", "ThreeSsnPorch", "ScreenPorch", "PoolArea", "PoolQC", "Fence",
    "MiscFeature", "MiscVal", "MoSold", "YrSold", "SaleType", "SaleCondition",
]


def _house_type(name: str) -> T.DataType:
    if name in HOUSE_TEXT_COLUMNS:
        return _S
    if name in HOUSE_DOUBLE_COLUMNS:
        return _D
    return _L


_COUPLING_TEST = _struct(("id", _L), ("molecule_name", _S), ("atom_index_0", _B),
                         ("atom_index_1", _B), ("type", _S))
_RESTAURANT_TEST = _struct(("Id", _L), ("Open_Date", _S), ("City", _S), ("City_Group", _S),
                           ("Type", _S), *[(f"P{i}", _D) for i in range(1, 13)])
_PASSENGER_TAIL = [("Pclass", _I), ("Name", _S), ("Sex", _S), ("Age", _D), ("SibSp", _I),
                   ("Parch", _I), ("Ticket", _S), ("Fare", _D), ("Cabin", _S),
                   ("Embarked", _S)]
_HOUSE_TEST = _struct(("Id", _L), *[(c, _house_type(c)) for c in HOUSE_ATTRIBUTE_ORDER])

SCHEMAS: dict[str, T.StructType] = {
    "atom_structures": _struct(("molecule_name", _S), ("atom_index", _B), ("atom", _S),
                               ("x", _F), ("y", _F), ("z", _F)),
    "coupling_train": T.StructType(_COUPLING_TEST.fields
                                   + [T.StructField("scalar_coupling_constant", _F, True)]),
    "coupling_test": _COUPLING_TEST,
    "house_train": T.StructType(_HOUSE_TEST.fields + [T.StructField("SalePrice", _L, True)]),
    "house_test": _HOUSE_TEST,
    "restaurant_train": T.StructType(_RESTAURANT_TEST.fields
                                     + [T.StructField("revenue", _D, True)]),
    "restaurant_test": _RESTAURANT_TEST,
    "city_info": _struct(("ID", _L), ("City_name", _S), ("Area", _D), ("Density", _D)),
    "passenger_train": _struct(("PassengerId", _L), ("Survived", _I), *_PASSENGER_TAIL),
    "passenger_test": _struct(("PassengerId", _L), *_PASSENGER_TAIL),
    "movie_ratings": _struct(("userId", _L), ("movieId", _L), ("rating", _D),
                             ("rated_at", T.TimestampNTZType())),
    "similarity_requests": _struct(("request_id", _L), ("userId", _L), ("movieId", _L)),
    "digit_files": _struct(("file_id", _L), ("split", _S), ("kind", _S), ("file_name", _S),
                           ("content", T.BinaryType())),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared column types."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
