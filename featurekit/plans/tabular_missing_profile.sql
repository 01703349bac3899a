-- Declared type, missing count and percentage per column of the tabular tables.
SELECT 'house_train' AS table_name, 'Id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "Id" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Id" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'MSSubClass' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "MSSubClass" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "MSSubClass" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'MSZoning' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "MSZoning" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "MSZoning" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'LotFrontage' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "LotFrontage" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "LotFrontage" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'LotArea' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "LotArea" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "LotArea" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Street' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Street" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Street" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Alley' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Alley" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Alley" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'LotShape' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "LotShape" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "LotShape" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'LandContour' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "LandContour" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "LandContour" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Utilities' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Utilities" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Utilities" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'LotConfig' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "LotConfig" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "LotConfig" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'LandSlope' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "LandSlope" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "LandSlope" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Neighborhood' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Neighborhood" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Neighborhood" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Condition1' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Condition1" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Condition1" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Condition2' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Condition2" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Condition2" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'BldgType' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "BldgType" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BldgType" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'HouseStyle' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "HouseStyle" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "HouseStyle" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'OverallQual' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "OverallQual" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "OverallQual" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'OverallCond' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "OverallCond" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "OverallCond" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'YearBuilt' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "YearBuilt" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "YearBuilt" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'YearRemodAdd' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "YearRemodAdd" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "YearRemodAdd" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'RoofStyle' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "RoofStyle" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "RoofStyle" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'RoofMatl' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "RoofMatl" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "RoofMatl" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Exterior1st' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Exterior1st" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Exterior1st" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Exterior2nd' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Exterior2nd" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Exterior2nd" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'MasVnrType' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "MasVnrType" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "MasVnrType" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'MasVnrArea' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "MasVnrArea" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "MasVnrArea" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'ExterQual' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "ExterQual" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "ExterQual" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'ExterCond' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "ExterCond" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "ExterCond" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Foundation' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Foundation" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Foundation" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'BsmtQual' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "BsmtQual" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtQual" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'BsmtCond' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "BsmtCond" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtCond" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'BsmtExposure' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "BsmtExposure" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtExposure" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'BsmtFinType1' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "BsmtFinType1" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtFinType1" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'BsmtFinSF1' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "BsmtFinSF1" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtFinSF1" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'BsmtFinType2' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "BsmtFinType2" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtFinType2" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'BsmtFinSF2' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "BsmtFinSF2" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtFinSF2" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'BsmtUnfSF' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "BsmtUnfSF" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtUnfSF" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'TotalBsmtSF' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "TotalBsmtSF" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "TotalBsmtSF" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Heating' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Heating" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Heating" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'HeatingQC' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "HeatingQC" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "HeatingQC" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'CentralAir' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "CentralAir" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "CentralAir" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Electrical' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Electrical" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Electrical" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'FirstFlrSF' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "FirstFlrSF" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "FirstFlrSF" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'SecondFlrSF' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "SecondFlrSF" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "SecondFlrSF" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'LowQualFinSF' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "LowQualFinSF" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "LowQualFinSF" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'GrLivArea' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "GrLivArea" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "GrLivArea" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'BsmtFullBath' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "BsmtFullBath" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtFullBath" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'BsmtHalfBath' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "BsmtHalfBath" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtHalfBath" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'FullBath' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "FullBath" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "FullBath" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'HalfBath' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "HalfBath" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "HalfBath" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Bedroom' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "Bedroom" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Bedroom" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Kitchen' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "Kitchen" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Kitchen" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'KitchenQual' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "KitchenQual" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "KitchenQual" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'TotRmsAbvGrd' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "TotRmsAbvGrd" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "TotRmsAbvGrd" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Functional' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Functional" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Functional" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Fireplaces' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "Fireplaces" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Fireplaces" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'FireplaceQu' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "FireplaceQu" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "FireplaceQu" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'GarageType' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "GarageType" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "GarageType" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'GarageYrBlt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "GarageYrBlt" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "GarageYrBlt" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'GarageFinish' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "GarageFinish" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "GarageFinish" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'GarageCars' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "GarageCars" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "GarageCars" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'GarageArea' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "GarageArea" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "GarageArea" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'GarageQual' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "GarageQual" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "GarageQual" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'GarageCond' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "GarageCond" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "GarageCond" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'PavedDrive' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "PavedDrive" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "PavedDrive" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'WoodDeckSF' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "WoodDeckSF" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "WoodDeckSF" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'OpenPorchSF' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "OpenPorchSF" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "OpenPorchSF" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'EnclosedPorch' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "EnclosedPorch" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "EnclosedPorch" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'ThreeSsnPorch' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "ThreeSsnPorch" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "ThreeSsnPorch" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'ScreenPorch' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "ScreenPorch" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "ScreenPorch" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'PoolArea' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "PoolArea" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "PoolArea" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'PoolQC' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "PoolQC" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "PoolQC" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Fence' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Fence" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Fence" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'MiscFeature' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "MiscFeature" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "MiscFeature" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'MiscVal' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "MiscVal" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "MiscVal" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'MoSold' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "MoSold" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "MoSold" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'YrSold' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "YrSold" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "YrSold" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'SaleType' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "SaleType" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "SaleType" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'SaleCondition' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "SaleCondition" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "SaleCondition" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'SalePrice' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "SalePrice" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "SalePrice" IS NULL) / count(*) AS percent FROM house_train
UNION ALL
SELECT 'house_test' AS table_name, 'Id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "Id" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Id" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'MSSubClass' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "MSSubClass" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "MSSubClass" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'MSZoning' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "MSZoning" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "MSZoning" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'LotFrontage' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "LotFrontage" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "LotFrontage" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'LotArea' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "LotArea" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "LotArea" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'Street' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Street" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Street" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'Alley' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Alley" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Alley" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'LotShape' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "LotShape" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "LotShape" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'LandContour' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "LandContour" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "LandContour" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'Utilities' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Utilities" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Utilities" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'LotConfig' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "LotConfig" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "LotConfig" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'LandSlope' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "LandSlope" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "LandSlope" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'Neighborhood' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Neighborhood" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Neighborhood" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'Condition1' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Condition1" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Condition1" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'Condition2' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Condition2" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Condition2" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'BldgType' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "BldgType" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BldgType" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'HouseStyle' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "HouseStyle" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "HouseStyle" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'OverallQual' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "OverallQual" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "OverallQual" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'OverallCond' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "OverallCond" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "OverallCond" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'YearBuilt' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "YearBuilt" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "YearBuilt" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'YearRemodAdd' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "YearRemodAdd" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "YearRemodAdd" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'RoofStyle' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "RoofStyle" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "RoofStyle" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'RoofMatl' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "RoofMatl" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "RoofMatl" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'Exterior1st' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Exterior1st" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Exterior1st" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'Exterior2nd' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Exterior2nd" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Exterior2nd" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'MasVnrType' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "MasVnrType" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "MasVnrType" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'MasVnrArea' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "MasVnrArea" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "MasVnrArea" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'ExterQual' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "ExterQual" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "ExterQual" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'ExterCond' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "ExterCond" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "ExterCond" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'Foundation' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Foundation" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Foundation" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'BsmtQual' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "BsmtQual" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtQual" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'BsmtCond' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "BsmtCond" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtCond" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'BsmtExposure' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "BsmtExposure" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtExposure" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'BsmtFinType1' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "BsmtFinType1" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtFinType1" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'BsmtFinSF1' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "BsmtFinSF1" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtFinSF1" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'BsmtFinType2' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "BsmtFinType2" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtFinType2" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'BsmtFinSF2' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "BsmtFinSF2" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtFinSF2" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'BsmtUnfSF' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "BsmtUnfSF" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtUnfSF" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'TotalBsmtSF' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "TotalBsmtSF" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "TotalBsmtSF" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'Heating' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Heating" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Heating" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'HeatingQC' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "HeatingQC" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "HeatingQC" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'CentralAir' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "CentralAir" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "CentralAir" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'Electrical' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Electrical" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Electrical" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'FirstFlrSF' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "FirstFlrSF" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "FirstFlrSF" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'SecondFlrSF' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "SecondFlrSF" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "SecondFlrSF" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'LowQualFinSF' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "LowQualFinSF" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "LowQualFinSF" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'GrLivArea' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "GrLivArea" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "GrLivArea" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'BsmtFullBath' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "BsmtFullBath" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtFullBath" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'BsmtHalfBath' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "BsmtHalfBath" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "BsmtHalfBath" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'FullBath' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "FullBath" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "FullBath" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'HalfBath' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "HalfBath" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "HalfBath" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'Bedroom' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "Bedroom" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Bedroom" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'Kitchen' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "Kitchen" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Kitchen" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'KitchenQual' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "KitchenQual" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "KitchenQual" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'TotRmsAbvGrd' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "TotRmsAbvGrd" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "TotRmsAbvGrd" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'Functional' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Functional" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Functional" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'Fireplaces' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "Fireplaces" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Fireplaces" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'FireplaceQu' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "FireplaceQu" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "FireplaceQu" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'GarageType' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "GarageType" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "GarageType" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'GarageYrBlt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "GarageYrBlt" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "GarageYrBlt" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'GarageFinish' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "GarageFinish" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "GarageFinish" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'GarageCars' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "GarageCars" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "GarageCars" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'GarageArea' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "GarageArea" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "GarageArea" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'GarageQual' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "GarageQual" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "GarageQual" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'GarageCond' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "GarageCond" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "GarageCond" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'PavedDrive' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "PavedDrive" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "PavedDrive" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'WoodDeckSF' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "WoodDeckSF" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "WoodDeckSF" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'OpenPorchSF' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "OpenPorchSF" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "OpenPorchSF" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'EnclosedPorch' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "EnclosedPorch" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "EnclosedPorch" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'ThreeSsnPorch' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "ThreeSsnPorch" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "ThreeSsnPorch" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'ScreenPorch' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "ScreenPorch" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "ScreenPorch" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'PoolArea' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "PoolArea" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "PoolArea" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'PoolQC' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "PoolQC" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "PoolQC" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'Fence' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Fence" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Fence" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'MiscFeature' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "MiscFeature" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "MiscFeature" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'MiscVal' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "MiscVal" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "MiscVal" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'MoSold' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "MoSold" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "MoSold" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'YrSold' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "YrSold" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "YrSold" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'SaleType' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "SaleType" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "SaleType" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'house_test' AS table_name, 'SaleCondition' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "SaleCondition" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "SaleCondition" IS NULL) / count(*) AS percent FROM house_test
UNION ALL
SELECT 'passenger_train' AS table_name, 'PassengerId' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "PassengerId" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "PassengerId" IS NULL) / count(*) AS percent FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Survived' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "Survived" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Survived" IS NULL) / count(*) AS percent FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Pclass' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "Pclass" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Pclass" IS NULL) / count(*) AS percent FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Name' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Name" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Name" IS NULL) / count(*) AS percent FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Sex' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Sex" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Sex" IS NULL) / count(*) AS percent FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Age' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "Age" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Age" IS NULL) / count(*) AS percent FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'SibSp' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "SibSp" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "SibSp" IS NULL) / count(*) AS percent FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Parch' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "Parch" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Parch" IS NULL) / count(*) AS percent FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Ticket' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Ticket" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Ticket" IS NULL) / count(*) AS percent FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Fare' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "Fare" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Fare" IS NULL) / count(*) AS percent FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Cabin' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Cabin" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Cabin" IS NULL) / count(*) AS percent FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Embarked' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Embarked" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Embarked" IS NULL) / count(*) AS percent FROM passenger_train
UNION ALL
SELECT 'passenger_test' AS table_name, 'PassengerId' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "PassengerId" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "PassengerId" IS NULL) / count(*) AS percent FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'Pclass' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "Pclass" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Pclass" IS NULL) / count(*) AS percent FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'Name' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Name" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Name" IS NULL) / count(*) AS percent FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'Sex' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Sex" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Sex" IS NULL) / count(*) AS percent FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'Age' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "Age" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Age" IS NULL) / count(*) AS percent FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'SibSp' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "SibSp" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "SibSp" IS NULL) / count(*) AS percent FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'Parch' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "Parch" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Parch" IS NULL) / count(*) AS percent FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'Ticket' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Ticket" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Ticket" IS NULL) / count(*) AS percent FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'Fare' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "Fare" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Fare" IS NULL) / count(*) AS percent FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'Cabin' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Cabin" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Cabin" IS NULL) / count(*) AS percent FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'Embarked' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Embarked" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Embarked" IS NULL) / count(*) AS percent FROM passenger_test
UNION ALL
SELECT 'restaurant_train' AS table_name, 'Id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "Id" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Id" IS NULL) / count(*) AS percent FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'Open_Date' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Open_Date" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Open_Date" IS NULL) / count(*) AS percent FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'City' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "City" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "City" IS NULL) / count(*) AS percent FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'City_Group' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "City_Group" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "City_Group" IS NULL) / count(*) AS percent FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'Type' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Type" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Type" IS NULL) / count(*) AS percent FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P1' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P1" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P1" IS NULL) / count(*) AS percent FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P2' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P2" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P2" IS NULL) / count(*) AS percent FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P3' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P3" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P3" IS NULL) / count(*) AS percent FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P4' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P4" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P4" IS NULL) / count(*) AS percent FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P5' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P5" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P5" IS NULL) / count(*) AS percent FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P6' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P6" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P6" IS NULL) / count(*) AS percent FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P7' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P7" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P7" IS NULL) / count(*) AS percent FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P8' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P8" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P8" IS NULL) / count(*) AS percent FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P9' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P9" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P9" IS NULL) / count(*) AS percent FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P10' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P10" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P10" IS NULL) / count(*) AS percent FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P11' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P11" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P11" IS NULL) / count(*) AS percent FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P12' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P12" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P12" IS NULL) / count(*) AS percent FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'revenue' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "revenue" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "revenue" IS NULL) / count(*) AS percent FROM restaurant_train
UNION ALL
SELECT 'restaurant_test' AS table_name, 'Id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "Id" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Id" IS NULL) / count(*) AS percent FROM restaurant_test
UNION ALL
SELECT 'restaurant_test' AS table_name, 'Open_Date' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Open_Date" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Open_Date" IS NULL) / count(*) AS percent FROM restaurant_test
UNION ALL
SELECT 'restaurant_test' AS table_name, 'City' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "City" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "City" IS NULL) / count(*) AS percent FROM restaurant_test
UNION ALL
SELECT 'restaurant_test' AS table_name, 'City_Group' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "City_Group" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "City_Group" IS NULL) / count(*) AS percent FROM restaurant_test
UNION ALL
SELECT 'restaurant_test' AS table_name, 'Type' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "Type" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "Type" IS NULL) / count(*) AS percent FROM restaurant_test
UNION ALL
SELECT 'restaurant_test' AS table_name, 'P1' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P1" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P1" IS NULL) / count(*) AS percent FROM restaurant_test
UNION ALL
SELECT 'restaurant_test' AS table_name, 'P2' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P2" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P2" IS NULL) / count(*) AS percent FROM restaurant_test
UNION ALL
SELECT 'restaurant_test' AS table_name, 'P3' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P3" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P3" IS NULL) / count(*) AS percent FROM restaurant_test
UNION ALL
SELECT 'restaurant_test' AS table_name, 'P4' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P4" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P4" IS NULL) / count(*) AS percent FROM restaurant_test
UNION ALL
SELECT 'restaurant_test' AS table_name, 'P5' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P5" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P5" IS NULL) / count(*) AS percent FROM restaurant_test
UNION ALL
SELECT 'restaurant_test' AS table_name, 'P6' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P6" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P6" IS NULL) / count(*) AS percent FROM restaurant_test
UNION ALL
SELECT 'restaurant_test' AS table_name, 'P7' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P7" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P7" IS NULL) / count(*) AS percent FROM restaurant_test
UNION ALL
SELECT 'restaurant_test' AS table_name, 'P8' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P8" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P8" IS NULL) / count(*) AS percent FROM restaurant_test
UNION ALL
SELECT 'restaurant_test' AS table_name, 'P9' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P9" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P9" IS NULL) / count(*) AS percent FROM restaurant_test
UNION ALL
SELECT 'restaurant_test' AS table_name, 'P10' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P10" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P10" IS NULL) / count(*) AS percent FROM restaurant_test
UNION ALL
SELECT 'restaurant_test' AS table_name, 'P11' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P11" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P11" IS NULL) / count(*) AS percent FROM restaurant_test
UNION ALL
SELECT 'restaurant_test' AS table_name, 'P12' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "P12" IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE "P12" IS NULL) / count(*) AS percent FROM restaurant_test
