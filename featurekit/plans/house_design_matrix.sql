-- Non-zero cells of the house design matrix.
WITH houses AS (
  SELECT *, 'train' AS split FROM house_train
  UNION ALL BY NAME
  SELECT *, 'test' AS split FROM house_test
)
SELECT Id, split, 'MSSubClass' AS feature, "MSSubClass"::DOUBLE AS value FROM houses WHERE "MSSubClass" IS NOT NULL AND "MSSubClass" <> 0
UNION ALL
SELECT Id, split, 'LotFrontage' AS feature, "LotFrontage"::DOUBLE AS value FROM houses WHERE "LotFrontage" IS NOT NULL AND "LotFrontage" <> 0
UNION ALL
SELECT Id, split, 'LotArea' AS feature, "LotArea"::DOUBLE AS value FROM houses WHERE "LotArea" IS NOT NULL AND "LotArea" <> 0
UNION ALL
SELECT Id, split, 'OverallQual' AS feature, "OverallQual"::DOUBLE AS value FROM houses WHERE "OverallQual" IS NOT NULL AND "OverallQual" <> 0
UNION ALL
SELECT Id, split, 'OverallCond' AS feature, "OverallCond"::DOUBLE AS value FROM houses WHERE "OverallCond" IS NOT NULL AND "OverallCond" <> 0
UNION ALL
SELECT Id, split, 'YearBuilt' AS feature, "YearBuilt"::DOUBLE AS value FROM houses WHERE "YearBuilt" IS NOT NULL AND "YearBuilt" <> 0
UNION ALL
SELECT Id, split, 'YearRemodAdd' AS feature, "YearRemodAdd"::DOUBLE AS value FROM houses WHERE "YearRemodAdd" IS NOT NULL AND "YearRemodAdd" <> 0
UNION ALL
SELECT Id, split, 'MasVnrArea' AS feature, "MasVnrArea"::DOUBLE AS value FROM houses WHERE "MasVnrArea" IS NOT NULL AND "MasVnrArea" <> 0
UNION ALL
SELECT Id, split, 'BsmtFinSF1' AS feature, "BsmtFinSF1"::DOUBLE AS value FROM houses WHERE "BsmtFinSF1" IS NOT NULL AND "BsmtFinSF1" <> 0
UNION ALL
SELECT Id, split, 'BsmtFinSF2' AS feature, "BsmtFinSF2"::DOUBLE AS value FROM houses WHERE "BsmtFinSF2" IS NOT NULL AND "BsmtFinSF2" <> 0
UNION ALL
SELECT Id, split, 'BsmtUnfSF' AS feature, "BsmtUnfSF"::DOUBLE AS value FROM houses WHERE "BsmtUnfSF" IS NOT NULL AND "BsmtUnfSF" <> 0
UNION ALL
SELECT Id, split, 'TotalBsmtSF' AS feature, "TotalBsmtSF"::DOUBLE AS value FROM houses WHERE "TotalBsmtSF" IS NOT NULL AND "TotalBsmtSF" <> 0
UNION ALL
SELECT Id, split, 'FirstFlrSF' AS feature, "FirstFlrSF"::DOUBLE AS value FROM houses WHERE "FirstFlrSF" IS NOT NULL AND "FirstFlrSF" <> 0
UNION ALL
SELECT Id, split, 'SecondFlrSF' AS feature, "SecondFlrSF"::DOUBLE AS value FROM houses WHERE "SecondFlrSF" IS NOT NULL AND "SecondFlrSF" <> 0
UNION ALL
SELECT Id, split, 'LowQualFinSF' AS feature, "LowQualFinSF"::DOUBLE AS value FROM houses WHERE "LowQualFinSF" IS NOT NULL AND "LowQualFinSF" <> 0
UNION ALL
SELECT Id, split, 'GrLivArea' AS feature, "GrLivArea"::DOUBLE AS value FROM houses WHERE "GrLivArea" IS NOT NULL AND "GrLivArea" <> 0
UNION ALL
SELECT Id, split, 'BsmtFullBath' AS feature, "BsmtFullBath"::DOUBLE AS value FROM houses WHERE "BsmtFullBath" IS NOT NULL AND "BsmtFullBath" <> 0
UNION ALL
SELECT Id, split, 'BsmtHalfBath' AS feature, "BsmtHalfBath"::DOUBLE AS value FROM houses WHERE "BsmtHalfBath" IS NOT NULL AND "BsmtHalfBath" <> 0
UNION ALL
SELECT Id, split, 'FullBath' AS feature, "FullBath"::DOUBLE AS value FROM houses WHERE "FullBath" IS NOT NULL AND "FullBath" <> 0
UNION ALL
SELECT Id, split, 'HalfBath' AS feature, "HalfBath"::DOUBLE AS value FROM houses WHERE "HalfBath" IS NOT NULL AND "HalfBath" <> 0
UNION ALL
SELECT Id, split, 'Bedroom' AS feature, "Bedroom"::DOUBLE AS value FROM houses WHERE "Bedroom" IS NOT NULL AND "Bedroom" <> 0
UNION ALL
SELECT Id, split, 'Kitchen' AS feature, "Kitchen"::DOUBLE AS value FROM houses WHERE "Kitchen" IS NOT NULL AND "Kitchen" <> 0
UNION ALL
SELECT Id, split, 'TotRmsAbvGrd' AS feature, "TotRmsAbvGrd"::DOUBLE AS value FROM houses WHERE "TotRmsAbvGrd" IS NOT NULL AND "TotRmsAbvGrd" <> 0
UNION ALL
SELECT Id, split, 'Fireplaces' AS feature, "Fireplaces"::DOUBLE AS value FROM houses WHERE "Fireplaces" IS NOT NULL AND "Fireplaces" <> 0
UNION ALL
SELECT Id, split, 'GarageYrBlt' AS feature, "GarageYrBlt"::DOUBLE AS value FROM houses WHERE "GarageYrBlt" IS NOT NULL AND "GarageYrBlt" <> 0
UNION ALL
SELECT Id, split, 'GarageCars' AS feature, "GarageCars"::DOUBLE AS value FROM houses WHERE "GarageCars" IS NOT NULL AND "GarageCars" <> 0
UNION ALL
SELECT Id, split, 'GarageArea' AS feature, "GarageArea"::DOUBLE AS value FROM houses WHERE "GarageArea" IS NOT NULL AND "GarageArea" <> 0
UNION ALL
SELECT Id, split, 'WoodDeckSF' AS feature, "WoodDeckSF"::DOUBLE AS value FROM houses WHERE "WoodDeckSF" IS NOT NULL AND "WoodDeckSF" <> 0
UNION ALL
SELECT Id, split, 'OpenPorchSF' AS feature, "OpenPorchSF"::DOUBLE AS value FROM houses WHERE "OpenPorchSF" IS NOT NULL AND "OpenPorchSF" <> 0
UNION ALL
SELECT Id, split, 'EnclosedPorch' AS feature, "EnclosedPorch"::DOUBLE AS value FROM houses WHERE "EnclosedPorch" IS NOT NULL AND "EnclosedPorch" <> 0
UNION ALL
SELECT Id, split, 'ThreeSsnPorch' AS feature, "ThreeSsnPorch"::DOUBLE AS value FROM houses WHERE "ThreeSsnPorch" IS NOT NULL AND "ThreeSsnPorch" <> 0
UNION ALL
SELECT Id, split, 'ScreenPorch' AS feature, "ScreenPorch"::DOUBLE AS value FROM houses WHERE "ScreenPorch" IS NOT NULL AND "ScreenPorch" <> 0
UNION ALL
SELECT Id, split, 'PoolArea' AS feature, "PoolArea"::DOUBLE AS value FROM houses WHERE "PoolArea" IS NOT NULL AND "PoolArea" <> 0
UNION ALL
SELECT Id, split, 'MiscVal' AS feature, "MiscVal"::DOUBLE AS value FROM houses WHERE "MiscVal" IS NOT NULL AND "MiscVal" <> 0
UNION ALL
SELECT Id, split, 'MoSold' AS feature, "MoSold"::DOUBLE AS value FROM houses WHERE "MoSold" IS NOT NULL AND "MoSold" <> 0
UNION ALL
SELECT Id, split, 'YrSold' AS feature, "YrSold"::DOUBLE AS value FROM houses WHERE "YrSold" IS NOT NULL AND "YrSold" <> 0
UNION ALL
SELECT Id, split, 'MSZoning_' || "MSZoning" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "MSZoning" IS NOT NULL
UNION ALL
SELECT Id, split, 'Street_' || "Street" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "Street" IS NOT NULL
UNION ALL
SELECT Id, split, 'Alley_' || "Alley" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "Alley" IS NOT NULL
UNION ALL
SELECT Id, split, 'LotShape_' || "LotShape" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "LotShape" IS NOT NULL
UNION ALL
SELECT Id, split, 'LandContour_' || "LandContour" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "LandContour" IS NOT NULL
UNION ALL
SELECT Id, split, 'Utilities_' || "Utilities" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "Utilities" IS NOT NULL
UNION ALL
SELECT Id, split, 'LotConfig_' || "LotConfig" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "LotConfig" IS NOT NULL
UNION ALL
SELECT Id, split, 'LandSlope_' || "LandSlope" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "LandSlope" IS NOT NULL
UNION ALL
SELECT Id, split, 'Neighborhood_' || "Neighborhood" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "Neighborhood" IS NOT NULL
UNION ALL
SELECT Id, split, 'Condition1_' || "Condition1" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "Condition1" IS NOT NULL
UNION ALL
SELECT Id, split, 'Condition2_' || "Condition2" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "Condition2" IS NOT NULL
UNION ALL
SELECT Id, split, 'BldgType_' || "BldgType" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "BldgType" IS NOT NULL
UNION ALL
SELECT Id, split, 'HouseStyle_' || "HouseStyle" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "HouseStyle" IS NOT NULL
UNION ALL
SELECT Id, split, 'RoofStyle_' || "RoofStyle" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "RoofStyle" IS NOT NULL
UNION ALL
SELECT Id, split, 'RoofMatl_' || "RoofMatl" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "RoofMatl" IS NOT NULL
UNION ALL
SELECT Id, split, 'Exterior1st_' || "Exterior1st" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "Exterior1st" IS NOT NULL
UNION ALL
SELECT Id, split, 'Exterior2nd_' || "Exterior2nd" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "Exterior2nd" IS NOT NULL
UNION ALL
SELECT Id, split, 'MasVnrType_' || "MasVnrType" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "MasVnrType" IS NOT NULL
UNION ALL
SELECT Id, split, 'ExterQual_' || "ExterQual" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "ExterQual" IS NOT NULL
UNION ALL
SELECT Id, split, 'ExterCond_' || "ExterCond" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "ExterCond" IS NOT NULL
UNION ALL
SELECT Id, split, 'Foundation_' || "Foundation" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "Foundation" IS NOT NULL
UNION ALL
SELECT Id, split, 'BsmtQual_' || "BsmtQual" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "BsmtQual" IS NOT NULL
UNION ALL
SELECT Id, split, 'BsmtCond_' || "BsmtCond" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "BsmtCond" IS NOT NULL
UNION ALL
SELECT Id, split, 'BsmtExposure_' || "BsmtExposure" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "BsmtExposure" IS NOT NULL
UNION ALL
SELECT Id, split, 'BsmtFinType1_' || "BsmtFinType1" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "BsmtFinType1" IS NOT NULL
UNION ALL
SELECT Id, split, 'BsmtFinType2_' || "BsmtFinType2" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "BsmtFinType2" IS NOT NULL
UNION ALL
SELECT Id, split, 'Heating_' || "Heating" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "Heating" IS NOT NULL
UNION ALL
SELECT Id, split, 'HeatingQC_' || "HeatingQC" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "HeatingQC" IS NOT NULL
UNION ALL
SELECT Id, split, 'CentralAir_' || "CentralAir" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "CentralAir" IS NOT NULL
UNION ALL
SELECT Id, split, 'Electrical_' || "Electrical" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "Electrical" IS NOT NULL
UNION ALL
SELECT Id, split, 'KitchenQual_' || "KitchenQual" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "KitchenQual" IS NOT NULL
UNION ALL
SELECT Id, split, 'Functional_' || "Functional" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "Functional" IS NOT NULL
UNION ALL
SELECT Id, split, 'FireplaceQu_' || "FireplaceQu" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "FireplaceQu" IS NOT NULL
UNION ALL
SELECT Id, split, 'GarageType_' || "GarageType" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "GarageType" IS NOT NULL
UNION ALL
SELECT Id, split, 'GarageFinish_' || "GarageFinish" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "GarageFinish" IS NOT NULL
UNION ALL
SELECT Id, split, 'GarageQual_' || "GarageQual" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "GarageQual" IS NOT NULL
UNION ALL
SELECT Id, split, 'GarageCond_' || "GarageCond" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "GarageCond" IS NOT NULL
UNION ALL
SELECT Id, split, 'PavedDrive_' || "PavedDrive" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "PavedDrive" IS NOT NULL
UNION ALL
SELECT Id, split, 'PoolQC_' || "PoolQC" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "PoolQC" IS NOT NULL
UNION ALL
SELECT Id, split, 'Fence_' || "Fence" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "Fence" IS NOT NULL
UNION ALL
SELECT Id, split, 'MiscFeature_' || "MiscFeature" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "MiscFeature" IS NOT NULL
UNION ALL
SELECT Id, split, 'SaleType_' || "SaleType" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "SaleType" IS NOT NULL
UNION ALL
SELECT Id, split, 'SaleCondition_' || "SaleCondition" AS feature, 1.0::DOUBLE AS value FROM houses WHERE "SaleCondition" IS NOT NULL
UNION ALL
SELECT Id, split, 'log_SalePrice' AS feature, ln(SalePrice::DOUBLE) AS value FROM houses WHERE split = 'train' AND SalePrice > 0 AND SalePrice <> 1
