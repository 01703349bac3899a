-- Summary of every numeric column of the labelled tabular tables.
SELECT 'house_train' AS table_name, 'Id' AS column_name, count("Id"::DOUBLE)::BIGINT AS count, avg("Id"::DOUBLE) AS mean, CASE WHEN count("Id"::DOUBLE) >= 2 THEN stddev_samp("Id"::DOUBLE) END AS std, min("Id"::DOUBLE) AS min, quantile_cont("Id"::DOUBLE, 0.25) AS q25, quantile_cont("Id"::DOUBLE, 0.5) AS q50, quantile_cont("Id"::DOUBLE, 0.75) AS q75, max("Id"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'MSSubClass' AS column_name, count("MSSubClass"::DOUBLE)::BIGINT AS count, avg("MSSubClass"::DOUBLE) AS mean, CASE WHEN count("MSSubClass"::DOUBLE) >= 2 THEN stddev_samp("MSSubClass"::DOUBLE) END AS std, min("MSSubClass"::DOUBLE) AS min, quantile_cont("MSSubClass"::DOUBLE, 0.25) AS q25, quantile_cont("MSSubClass"::DOUBLE, 0.5) AS q50, quantile_cont("MSSubClass"::DOUBLE, 0.75) AS q75, max("MSSubClass"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'LotFrontage' AS column_name, count("LotFrontage"::DOUBLE)::BIGINT AS count, avg("LotFrontage"::DOUBLE) AS mean, CASE WHEN count("LotFrontage"::DOUBLE) >= 2 THEN stddev_samp("LotFrontage"::DOUBLE) END AS std, min("LotFrontage"::DOUBLE) AS min, quantile_cont("LotFrontage"::DOUBLE, 0.25) AS q25, quantile_cont("LotFrontage"::DOUBLE, 0.5) AS q50, quantile_cont("LotFrontage"::DOUBLE, 0.75) AS q75, max("LotFrontage"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'LotArea' AS column_name, count("LotArea"::DOUBLE)::BIGINT AS count, avg("LotArea"::DOUBLE) AS mean, CASE WHEN count("LotArea"::DOUBLE) >= 2 THEN stddev_samp("LotArea"::DOUBLE) END AS std, min("LotArea"::DOUBLE) AS min, quantile_cont("LotArea"::DOUBLE, 0.25) AS q25, quantile_cont("LotArea"::DOUBLE, 0.5) AS q50, quantile_cont("LotArea"::DOUBLE, 0.75) AS q75, max("LotArea"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'OverallQual' AS column_name, count("OverallQual"::DOUBLE)::BIGINT AS count, avg("OverallQual"::DOUBLE) AS mean, CASE WHEN count("OverallQual"::DOUBLE) >= 2 THEN stddev_samp("OverallQual"::DOUBLE) END AS std, min("OverallQual"::DOUBLE) AS min, quantile_cont("OverallQual"::DOUBLE, 0.25) AS q25, quantile_cont("OverallQual"::DOUBLE, 0.5) AS q50, quantile_cont("OverallQual"::DOUBLE, 0.75) AS q75, max("OverallQual"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'OverallCond' AS column_name, count("OverallCond"::DOUBLE)::BIGINT AS count, avg("OverallCond"::DOUBLE) AS mean, CASE WHEN count("OverallCond"::DOUBLE) >= 2 THEN stddev_samp("OverallCond"::DOUBLE) END AS std, min("OverallCond"::DOUBLE) AS min, quantile_cont("OverallCond"::DOUBLE, 0.25) AS q25, quantile_cont("OverallCond"::DOUBLE, 0.5) AS q50, quantile_cont("OverallCond"::DOUBLE, 0.75) AS q75, max("OverallCond"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'YearBuilt' AS column_name, count("YearBuilt"::DOUBLE)::BIGINT AS count, avg("YearBuilt"::DOUBLE) AS mean, CASE WHEN count("YearBuilt"::DOUBLE) >= 2 THEN stddev_samp("YearBuilt"::DOUBLE) END AS std, min("YearBuilt"::DOUBLE) AS min, quantile_cont("YearBuilt"::DOUBLE, 0.25) AS q25, quantile_cont("YearBuilt"::DOUBLE, 0.5) AS q50, quantile_cont("YearBuilt"::DOUBLE, 0.75) AS q75, max("YearBuilt"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'YearRemodAdd' AS column_name, count("YearRemodAdd"::DOUBLE)::BIGINT AS count, avg("YearRemodAdd"::DOUBLE) AS mean, CASE WHEN count("YearRemodAdd"::DOUBLE) >= 2 THEN stddev_samp("YearRemodAdd"::DOUBLE) END AS std, min("YearRemodAdd"::DOUBLE) AS min, quantile_cont("YearRemodAdd"::DOUBLE, 0.25) AS q25, quantile_cont("YearRemodAdd"::DOUBLE, 0.5) AS q50, quantile_cont("YearRemodAdd"::DOUBLE, 0.75) AS q75, max("YearRemodAdd"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'MasVnrArea' AS column_name, count("MasVnrArea"::DOUBLE)::BIGINT AS count, avg("MasVnrArea"::DOUBLE) AS mean, CASE WHEN count("MasVnrArea"::DOUBLE) >= 2 THEN stddev_samp("MasVnrArea"::DOUBLE) END AS std, min("MasVnrArea"::DOUBLE) AS min, quantile_cont("MasVnrArea"::DOUBLE, 0.25) AS q25, quantile_cont("MasVnrArea"::DOUBLE, 0.5) AS q50, quantile_cont("MasVnrArea"::DOUBLE, 0.75) AS q75, max("MasVnrArea"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'BsmtFinSF1' AS column_name, count("BsmtFinSF1"::DOUBLE)::BIGINT AS count, avg("BsmtFinSF1"::DOUBLE) AS mean, CASE WHEN count("BsmtFinSF1"::DOUBLE) >= 2 THEN stddev_samp("BsmtFinSF1"::DOUBLE) END AS std, min("BsmtFinSF1"::DOUBLE) AS min, quantile_cont("BsmtFinSF1"::DOUBLE, 0.25) AS q25, quantile_cont("BsmtFinSF1"::DOUBLE, 0.5) AS q50, quantile_cont("BsmtFinSF1"::DOUBLE, 0.75) AS q75, max("BsmtFinSF1"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'BsmtFinSF2' AS column_name, count("BsmtFinSF2"::DOUBLE)::BIGINT AS count, avg("BsmtFinSF2"::DOUBLE) AS mean, CASE WHEN count("BsmtFinSF2"::DOUBLE) >= 2 THEN stddev_samp("BsmtFinSF2"::DOUBLE) END AS std, min("BsmtFinSF2"::DOUBLE) AS min, quantile_cont("BsmtFinSF2"::DOUBLE, 0.25) AS q25, quantile_cont("BsmtFinSF2"::DOUBLE, 0.5) AS q50, quantile_cont("BsmtFinSF2"::DOUBLE, 0.75) AS q75, max("BsmtFinSF2"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'BsmtUnfSF' AS column_name, count("BsmtUnfSF"::DOUBLE)::BIGINT AS count, avg("BsmtUnfSF"::DOUBLE) AS mean, CASE WHEN count("BsmtUnfSF"::DOUBLE) >= 2 THEN stddev_samp("BsmtUnfSF"::DOUBLE) END AS std, min("BsmtUnfSF"::DOUBLE) AS min, quantile_cont("BsmtUnfSF"::DOUBLE, 0.25) AS q25, quantile_cont("BsmtUnfSF"::DOUBLE, 0.5) AS q50, quantile_cont("BsmtUnfSF"::DOUBLE, 0.75) AS q75, max("BsmtUnfSF"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'TotalBsmtSF' AS column_name, count("TotalBsmtSF"::DOUBLE)::BIGINT AS count, avg("TotalBsmtSF"::DOUBLE) AS mean, CASE WHEN count("TotalBsmtSF"::DOUBLE) >= 2 THEN stddev_samp("TotalBsmtSF"::DOUBLE) END AS std, min("TotalBsmtSF"::DOUBLE) AS min, quantile_cont("TotalBsmtSF"::DOUBLE, 0.25) AS q25, quantile_cont("TotalBsmtSF"::DOUBLE, 0.5) AS q50, quantile_cont("TotalBsmtSF"::DOUBLE, 0.75) AS q75, max("TotalBsmtSF"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'FirstFlrSF' AS column_name, count("FirstFlrSF"::DOUBLE)::BIGINT AS count, avg("FirstFlrSF"::DOUBLE) AS mean, CASE WHEN count("FirstFlrSF"::DOUBLE) >= 2 THEN stddev_samp("FirstFlrSF"::DOUBLE) END AS std, min("FirstFlrSF"::DOUBLE) AS min, quantile_cont("FirstFlrSF"::DOUBLE, 0.25) AS q25, quantile_cont("FirstFlrSF"::DOUBLE, 0.5) AS q50, quantile_cont("FirstFlrSF"::DOUBLE, 0.75) AS q75, max("FirstFlrSF"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'SecondFlrSF' AS column_name, count("SecondFlrSF"::DOUBLE)::BIGINT AS count, avg("SecondFlrSF"::DOUBLE) AS mean, CASE WHEN count("SecondFlrSF"::DOUBLE) >= 2 THEN stddev_samp("SecondFlrSF"::DOUBLE) END AS std, min("SecondFlrSF"::DOUBLE) AS min, quantile_cont("SecondFlrSF"::DOUBLE, 0.25) AS q25, quantile_cont("SecondFlrSF"::DOUBLE, 0.5) AS q50, quantile_cont("SecondFlrSF"::DOUBLE, 0.75) AS q75, max("SecondFlrSF"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'LowQualFinSF' AS column_name, count("LowQualFinSF"::DOUBLE)::BIGINT AS count, avg("LowQualFinSF"::DOUBLE) AS mean, CASE WHEN count("LowQualFinSF"::DOUBLE) >= 2 THEN stddev_samp("LowQualFinSF"::DOUBLE) END AS std, min("LowQualFinSF"::DOUBLE) AS min, quantile_cont("LowQualFinSF"::DOUBLE, 0.25) AS q25, quantile_cont("LowQualFinSF"::DOUBLE, 0.5) AS q50, quantile_cont("LowQualFinSF"::DOUBLE, 0.75) AS q75, max("LowQualFinSF"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'GrLivArea' AS column_name, count("GrLivArea"::DOUBLE)::BIGINT AS count, avg("GrLivArea"::DOUBLE) AS mean, CASE WHEN count("GrLivArea"::DOUBLE) >= 2 THEN stddev_samp("GrLivArea"::DOUBLE) END AS std, min("GrLivArea"::DOUBLE) AS min, quantile_cont("GrLivArea"::DOUBLE, 0.25) AS q25, quantile_cont("GrLivArea"::DOUBLE, 0.5) AS q50, quantile_cont("GrLivArea"::DOUBLE, 0.75) AS q75, max("GrLivArea"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'BsmtFullBath' AS column_name, count("BsmtFullBath"::DOUBLE)::BIGINT AS count, avg("BsmtFullBath"::DOUBLE) AS mean, CASE WHEN count("BsmtFullBath"::DOUBLE) >= 2 THEN stddev_samp("BsmtFullBath"::DOUBLE) END AS std, min("BsmtFullBath"::DOUBLE) AS min, quantile_cont("BsmtFullBath"::DOUBLE, 0.25) AS q25, quantile_cont("BsmtFullBath"::DOUBLE, 0.5) AS q50, quantile_cont("BsmtFullBath"::DOUBLE, 0.75) AS q75, max("BsmtFullBath"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'BsmtHalfBath' AS column_name, count("BsmtHalfBath"::DOUBLE)::BIGINT AS count, avg("BsmtHalfBath"::DOUBLE) AS mean, CASE WHEN count("BsmtHalfBath"::DOUBLE) >= 2 THEN stddev_samp("BsmtHalfBath"::DOUBLE) END AS std, min("BsmtHalfBath"::DOUBLE) AS min, quantile_cont("BsmtHalfBath"::DOUBLE, 0.25) AS q25, quantile_cont("BsmtHalfBath"::DOUBLE, 0.5) AS q50, quantile_cont("BsmtHalfBath"::DOUBLE, 0.75) AS q75, max("BsmtHalfBath"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'FullBath' AS column_name, count("FullBath"::DOUBLE)::BIGINT AS count, avg("FullBath"::DOUBLE) AS mean, CASE WHEN count("FullBath"::DOUBLE) >= 2 THEN stddev_samp("FullBath"::DOUBLE) END AS std, min("FullBath"::DOUBLE) AS min, quantile_cont("FullBath"::DOUBLE, 0.25) AS q25, quantile_cont("FullBath"::DOUBLE, 0.5) AS q50, quantile_cont("FullBath"::DOUBLE, 0.75) AS q75, max("FullBath"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'HalfBath' AS column_name, count("HalfBath"::DOUBLE)::BIGINT AS count, avg("HalfBath"::DOUBLE) AS mean, CASE WHEN count("HalfBath"::DOUBLE) >= 2 THEN stddev_samp("HalfBath"::DOUBLE) END AS std, min("HalfBath"::DOUBLE) AS min, quantile_cont("HalfBath"::DOUBLE, 0.25) AS q25, quantile_cont("HalfBath"::DOUBLE, 0.5) AS q50, quantile_cont("HalfBath"::DOUBLE, 0.75) AS q75, max("HalfBath"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Bedroom' AS column_name, count("Bedroom"::DOUBLE)::BIGINT AS count, avg("Bedroom"::DOUBLE) AS mean, CASE WHEN count("Bedroom"::DOUBLE) >= 2 THEN stddev_samp("Bedroom"::DOUBLE) END AS std, min("Bedroom"::DOUBLE) AS min, quantile_cont("Bedroom"::DOUBLE, 0.25) AS q25, quantile_cont("Bedroom"::DOUBLE, 0.5) AS q50, quantile_cont("Bedroom"::DOUBLE, 0.75) AS q75, max("Bedroom"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Kitchen' AS column_name, count("Kitchen"::DOUBLE)::BIGINT AS count, avg("Kitchen"::DOUBLE) AS mean, CASE WHEN count("Kitchen"::DOUBLE) >= 2 THEN stddev_samp("Kitchen"::DOUBLE) END AS std, min("Kitchen"::DOUBLE) AS min, quantile_cont("Kitchen"::DOUBLE, 0.25) AS q25, quantile_cont("Kitchen"::DOUBLE, 0.5) AS q50, quantile_cont("Kitchen"::DOUBLE, 0.75) AS q75, max("Kitchen"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'TotRmsAbvGrd' AS column_name, count("TotRmsAbvGrd"::DOUBLE)::BIGINT AS count, avg("TotRmsAbvGrd"::DOUBLE) AS mean, CASE WHEN count("TotRmsAbvGrd"::DOUBLE) >= 2 THEN stddev_samp("TotRmsAbvGrd"::DOUBLE) END AS std, min("TotRmsAbvGrd"::DOUBLE) AS min, quantile_cont("TotRmsAbvGrd"::DOUBLE, 0.25) AS q25, quantile_cont("TotRmsAbvGrd"::DOUBLE, 0.5) AS q50, quantile_cont("TotRmsAbvGrd"::DOUBLE, 0.75) AS q75, max("TotRmsAbvGrd"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'Fireplaces' AS column_name, count("Fireplaces"::DOUBLE)::BIGINT AS count, avg("Fireplaces"::DOUBLE) AS mean, CASE WHEN count("Fireplaces"::DOUBLE) >= 2 THEN stddev_samp("Fireplaces"::DOUBLE) END AS std, min("Fireplaces"::DOUBLE) AS min, quantile_cont("Fireplaces"::DOUBLE, 0.25) AS q25, quantile_cont("Fireplaces"::DOUBLE, 0.5) AS q50, quantile_cont("Fireplaces"::DOUBLE, 0.75) AS q75, max("Fireplaces"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'GarageYrBlt' AS column_name, count("GarageYrBlt"::DOUBLE)::BIGINT AS count, avg("GarageYrBlt"::DOUBLE) AS mean, CASE WHEN count("GarageYrBlt"::DOUBLE) >= 2 THEN stddev_samp("GarageYrBlt"::DOUBLE) END AS std, min("GarageYrBlt"::DOUBLE) AS min, quantile_cont("GarageYrBlt"::DOUBLE, 0.25) AS q25, quantile_cont("GarageYrBlt"::DOUBLE, 0.5) AS q50, quantile_cont("GarageYrBlt"::DOUBLE, 0.75) AS q75, max("GarageYrBlt"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'GarageCars' AS column_name, count("GarageCars"::DOUBLE)::BIGINT AS count, avg("GarageCars"::DOUBLE) AS mean, CASE WHEN count("GarageCars"::DOUBLE) >= 2 THEN stddev_samp("GarageCars"::DOUBLE) END AS std, min("GarageCars"::DOUBLE) AS min, quantile_cont("GarageCars"::DOUBLE, 0.25) AS q25, quantile_cont("GarageCars"::DOUBLE, 0.5) AS q50, quantile_cont("GarageCars"::DOUBLE, 0.75) AS q75, max("GarageCars"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'GarageArea' AS column_name, count("GarageArea"::DOUBLE)::BIGINT AS count, avg("GarageArea"::DOUBLE) AS mean, CASE WHEN count("GarageArea"::DOUBLE) >= 2 THEN stddev_samp("GarageArea"::DOUBLE) END AS std, min("GarageArea"::DOUBLE) AS min, quantile_cont("GarageArea"::DOUBLE, 0.25) AS q25, quantile_cont("GarageArea"::DOUBLE, 0.5) AS q50, quantile_cont("GarageArea"::DOUBLE, 0.75) AS q75, max("GarageArea"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'WoodDeckSF' AS column_name, count("WoodDeckSF"::DOUBLE)::BIGINT AS count, avg("WoodDeckSF"::DOUBLE) AS mean, CASE WHEN count("WoodDeckSF"::DOUBLE) >= 2 THEN stddev_samp("WoodDeckSF"::DOUBLE) END AS std, min("WoodDeckSF"::DOUBLE) AS min, quantile_cont("WoodDeckSF"::DOUBLE, 0.25) AS q25, quantile_cont("WoodDeckSF"::DOUBLE, 0.5) AS q50, quantile_cont("WoodDeckSF"::DOUBLE, 0.75) AS q75, max("WoodDeckSF"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'OpenPorchSF' AS column_name, count("OpenPorchSF"::DOUBLE)::BIGINT AS count, avg("OpenPorchSF"::DOUBLE) AS mean, CASE WHEN count("OpenPorchSF"::DOUBLE) >= 2 THEN stddev_samp("OpenPorchSF"::DOUBLE) END AS std, min("OpenPorchSF"::DOUBLE) AS min, quantile_cont("OpenPorchSF"::DOUBLE, 0.25) AS q25, quantile_cont("OpenPorchSF"::DOUBLE, 0.5) AS q50, quantile_cont("OpenPorchSF"::DOUBLE, 0.75) AS q75, max("OpenPorchSF"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'EnclosedPorch' AS column_name, count("EnclosedPorch"::DOUBLE)::BIGINT AS count, avg("EnclosedPorch"::DOUBLE) AS mean, CASE WHEN count("EnclosedPorch"::DOUBLE) >= 2 THEN stddev_samp("EnclosedPorch"::DOUBLE) END AS std, min("EnclosedPorch"::DOUBLE) AS min, quantile_cont("EnclosedPorch"::DOUBLE, 0.25) AS q25, quantile_cont("EnclosedPorch"::DOUBLE, 0.5) AS q50, quantile_cont("EnclosedPorch"::DOUBLE, 0.75) AS q75, max("EnclosedPorch"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'ThreeSsnPorch' AS column_name, count("ThreeSsnPorch"::DOUBLE)::BIGINT AS count, avg("ThreeSsnPorch"::DOUBLE) AS mean, CASE WHEN count("ThreeSsnPorch"::DOUBLE) >= 2 THEN stddev_samp("ThreeSsnPorch"::DOUBLE) END AS std, min("ThreeSsnPorch"::DOUBLE) AS min, quantile_cont("ThreeSsnPorch"::DOUBLE, 0.25) AS q25, quantile_cont("ThreeSsnPorch"::DOUBLE, 0.5) AS q50, quantile_cont("ThreeSsnPorch"::DOUBLE, 0.75) AS q75, max("ThreeSsnPorch"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'ScreenPorch' AS column_name, count("ScreenPorch"::DOUBLE)::BIGINT AS count, avg("ScreenPorch"::DOUBLE) AS mean, CASE WHEN count("ScreenPorch"::DOUBLE) >= 2 THEN stddev_samp("ScreenPorch"::DOUBLE) END AS std, min("ScreenPorch"::DOUBLE) AS min, quantile_cont("ScreenPorch"::DOUBLE, 0.25) AS q25, quantile_cont("ScreenPorch"::DOUBLE, 0.5) AS q50, quantile_cont("ScreenPorch"::DOUBLE, 0.75) AS q75, max("ScreenPorch"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'PoolArea' AS column_name, count("PoolArea"::DOUBLE)::BIGINT AS count, avg("PoolArea"::DOUBLE) AS mean, CASE WHEN count("PoolArea"::DOUBLE) >= 2 THEN stddev_samp("PoolArea"::DOUBLE) END AS std, min("PoolArea"::DOUBLE) AS min, quantile_cont("PoolArea"::DOUBLE, 0.25) AS q25, quantile_cont("PoolArea"::DOUBLE, 0.5) AS q50, quantile_cont("PoolArea"::DOUBLE, 0.75) AS q75, max("PoolArea"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'MiscVal' AS column_name, count("MiscVal"::DOUBLE)::BIGINT AS count, avg("MiscVal"::DOUBLE) AS mean, CASE WHEN count("MiscVal"::DOUBLE) >= 2 THEN stddev_samp("MiscVal"::DOUBLE) END AS std, min("MiscVal"::DOUBLE) AS min, quantile_cont("MiscVal"::DOUBLE, 0.25) AS q25, quantile_cont("MiscVal"::DOUBLE, 0.5) AS q50, quantile_cont("MiscVal"::DOUBLE, 0.75) AS q75, max("MiscVal"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'MoSold' AS column_name, count("MoSold"::DOUBLE)::BIGINT AS count, avg("MoSold"::DOUBLE) AS mean, CASE WHEN count("MoSold"::DOUBLE) >= 2 THEN stddev_samp("MoSold"::DOUBLE) END AS std, min("MoSold"::DOUBLE) AS min, quantile_cont("MoSold"::DOUBLE, 0.25) AS q25, quantile_cont("MoSold"::DOUBLE, 0.5) AS q50, quantile_cont("MoSold"::DOUBLE, 0.75) AS q75, max("MoSold"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'YrSold' AS column_name, count("YrSold"::DOUBLE)::BIGINT AS count, avg("YrSold"::DOUBLE) AS mean, CASE WHEN count("YrSold"::DOUBLE) >= 2 THEN stddev_samp("YrSold"::DOUBLE) END AS std, min("YrSold"::DOUBLE) AS min, quantile_cont("YrSold"::DOUBLE, 0.25) AS q25, quantile_cont("YrSold"::DOUBLE, 0.5) AS q50, quantile_cont("YrSold"::DOUBLE, 0.75) AS q75, max("YrSold"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'house_train' AS table_name, 'SalePrice' AS column_name, count("SalePrice"::DOUBLE)::BIGINT AS count, avg("SalePrice"::DOUBLE) AS mean, CASE WHEN count("SalePrice"::DOUBLE) >= 2 THEN stddev_samp("SalePrice"::DOUBLE) END AS std, min("SalePrice"::DOUBLE) AS min, quantile_cont("SalePrice"::DOUBLE, 0.25) AS q25, quantile_cont("SalePrice"::DOUBLE, 0.5) AS q50, quantile_cont("SalePrice"::DOUBLE, 0.75) AS q75, max("SalePrice"::DOUBLE) AS max FROM house_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'PassengerId' AS column_name, count("PassengerId"::DOUBLE)::BIGINT AS count, avg("PassengerId"::DOUBLE) AS mean, CASE WHEN count("PassengerId"::DOUBLE) >= 2 THEN stddev_samp("PassengerId"::DOUBLE) END AS std, min("PassengerId"::DOUBLE) AS min, quantile_cont("PassengerId"::DOUBLE, 0.25) AS q25, quantile_cont("PassengerId"::DOUBLE, 0.5) AS q50, quantile_cont("PassengerId"::DOUBLE, 0.75) AS q75, max("PassengerId"::DOUBLE) AS max FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Survived' AS column_name, count("Survived"::DOUBLE)::BIGINT AS count, avg("Survived"::DOUBLE) AS mean, CASE WHEN count("Survived"::DOUBLE) >= 2 THEN stddev_samp("Survived"::DOUBLE) END AS std, min("Survived"::DOUBLE) AS min, quantile_cont("Survived"::DOUBLE, 0.25) AS q25, quantile_cont("Survived"::DOUBLE, 0.5) AS q50, quantile_cont("Survived"::DOUBLE, 0.75) AS q75, max("Survived"::DOUBLE) AS max FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Pclass' AS column_name, count("Pclass"::DOUBLE)::BIGINT AS count, avg("Pclass"::DOUBLE) AS mean, CASE WHEN count("Pclass"::DOUBLE) >= 2 THEN stddev_samp("Pclass"::DOUBLE) END AS std, min("Pclass"::DOUBLE) AS min, quantile_cont("Pclass"::DOUBLE, 0.25) AS q25, quantile_cont("Pclass"::DOUBLE, 0.5) AS q50, quantile_cont("Pclass"::DOUBLE, 0.75) AS q75, max("Pclass"::DOUBLE) AS max FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Age' AS column_name, count("Age"::DOUBLE)::BIGINT AS count, avg("Age"::DOUBLE) AS mean, CASE WHEN count("Age"::DOUBLE) >= 2 THEN stddev_samp("Age"::DOUBLE) END AS std, min("Age"::DOUBLE) AS min, quantile_cont("Age"::DOUBLE, 0.25) AS q25, quantile_cont("Age"::DOUBLE, 0.5) AS q50, quantile_cont("Age"::DOUBLE, 0.75) AS q75, max("Age"::DOUBLE) AS max FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'SibSp' AS column_name, count("SibSp"::DOUBLE)::BIGINT AS count, avg("SibSp"::DOUBLE) AS mean, CASE WHEN count("SibSp"::DOUBLE) >= 2 THEN stddev_samp("SibSp"::DOUBLE) END AS std, min("SibSp"::DOUBLE) AS min, quantile_cont("SibSp"::DOUBLE, 0.25) AS q25, quantile_cont("SibSp"::DOUBLE, 0.5) AS q50, quantile_cont("SibSp"::DOUBLE, 0.75) AS q75, max("SibSp"::DOUBLE) AS max FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Parch' AS column_name, count("Parch"::DOUBLE)::BIGINT AS count, avg("Parch"::DOUBLE) AS mean, CASE WHEN count("Parch"::DOUBLE) >= 2 THEN stddev_samp("Parch"::DOUBLE) END AS std, min("Parch"::DOUBLE) AS min, quantile_cont("Parch"::DOUBLE, 0.25) AS q25, quantile_cont("Parch"::DOUBLE, 0.5) AS q50, quantile_cont("Parch"::DOUBLE, 0.75) AS q75, max("Parch"::DOUBLE) AS max FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Fare' AS column_name, count("Fare"::DOUBLE)::BIGINT AS count, avg("Fare"::DOUBLE) AS mean, CASE WHEN count("Fare"::DOUBLE) >= 2 THEN stddev_samp("Fare"::DOUBLE) END AS std, min("Fare"::DOUBLE) AS min, quantile_cont("Fare"::DOUBLE, 0.25) AS q25, quantile_cont("Fare"::DOUBLE, 0.5) AS q50, quantile_cont("Fare"::DOUBLE, 0.75) AS q75, max("Fare"::DOUBLE) AS max FROM passenger_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'Id' AS column_name, count("Id"::DOUBLE)::BIGINT AS count, avg("Id"::DOUBLE) AS mean, CASE WHEN count("Id"::DOUBLE) >= 2 THEN stddev_samp("Id"::DOUBLE) END AS std, min("Id"::DOUBLE) AS min, quantile_cont("Id"::DOUBLE, 0.25) AS q25, quantile_cont("Id"::DOUBLE, 0.5) AS q50, quantile_cont("Id"::DOUBLE, 0.75) AS q75, max("Id"::DOUBLE) AS max FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P1' AS column_name, count("P1"::DOUBLE)::BIGINT AS count, avg("P1"::DOUBLE) AS mean, CASE WHEN count("P1"::DOUBLE) >= 2 THEN stddev_samp("P1"::DOUBLE) END AS std, min("P1"::DOUBLE) AS min, quantile_cont("P1"::DOUBLE, 0.25) AS q25, quantile_cont("P1"::DOUBLE, 0.5) AS q50, quantile_cont("P1"::DOUBLE, 0.75) AS q75, max("P1"::DOUBLE) AS max FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P2' AS column_name, count("P2"::DOUBLE)::BIGINT AS count, avg("P2"::DOUBLE) AS mean, CASE WHEN count("P2"::DOUBLE) >= 2 THEN stddev_samp("P2"::DOUBLE) END AS std, min("P2"::DOUBLE) AS min, quantile_cont("P2"::DOUBLE, 0.25) AS q25, quantile_cont("P2"::DOUBLE, 0.5) AS q50, quantile_cont("P2"::DOUBLE, 0.75) AS q75, max("P2"::DOUBLE) AS max FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P3' AS column_name, count("P3"::DOUBLE)::BIGINT AS count, avg("P3"::DOUBLE) AS mean, CASE WHEN count("P3"::DOUBLE) >= 2 THEN stddev_samp("P3"::DOUBLE) END AS std, min("P3"::DOUBLE) AS min, quantile_cont("P3"::DOUBLE, 0.25) AS q25, quantile_cont("P3"::DOUBLE, 0.5) AS q50, quantile_cont("P3"::DOUBLE, 0.75) AS q75, max("P3"::DOUBLE) AS max FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P4' AS column_name, count("P4"::DOUBLE)::BIGINT AS count, avg("P4"::DOUBLE) AS mean, CASE WHEN count("P4"::DOUBLE) >= 2 THEN stddev_samp("P4"::DOUBLE) END AS std, min("P4"::DOUBLE) AS min, quantile_cont("P4"::DOUBLE, 0.25) AS q25, quantile_cont("P4"::DOUBLE, 0.5) AS q50, quantile_cont("P4"::DOUBLE, 0.75) AS q75, max("P4"::DOUBLE) AS max FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P5' AS column_name, count("P5"::DOUBLE)::BIGINT AS count, avg("P5"::DOUBLE) AS mean, CASE WHEN count("P5"::DOUBLE) >= 2 THEN stddev_samp("P5"::DOUBLE) END AS std, min("P5"::DOUBLE) AS min, quantile_cont("P5"::DOUBLE, 0.25) AS q25, quantile_cont("P5"::DOUBLE, 0.5) AS q50, quantile_cont("P5"::DOUBLE, 0.75) AS q75, max("P5"::DOUBLE) AS max FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P6' AS column_name, count("P6"::DOUBLE)::BIGINT AS count, avg("P6"::DOUBLE) AS mean, CASE WHEN count("P6"::DOUBLE) >= 2 THEN stddev_samp("P6"::DOUBLE) END AS std, min("P6"::DOUBLE) AS min, quantile_cont("P6"::DOUBLE, 0.25) AS q25, quantile_cont("P6"::DOUBLE, 0.5) AS q50, quantile_cont("P6"::DOUBLE, 0.75) AS q75, max("P6"::DOUBLE) AS max FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P7' AS column_name, count("P7"::DOUBLE)::BIGINT AS count, avg("P7"::DOUBLE) AS mean, CASE WHEN count("P7"::DOUBLE) >= 2 THEN stddev_samp("P7"::DOUBLE) END AS std, min("P7"::DOUBLE) AS min, quantile_cont("P7"::DOUBLE, 0.25) AS q25, quantile_cont("P7"::DOUBLE, 0.5) AS q50, quantile_cont("P7"::DOUBLE, 0.75) AS q75, max("P7"::DOUBLE) AS max FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P8' AS column_name, count("P8"::DOUBLE)::BIGINT AS count, avg("P8"::DOUBLE) AS mean, CASE WHEN count("P8"::DOUBLE) >= 2 THEN stddev_samp("P8"::DOUBLE) END AS std, min("P8"::DOUBLE) AS min, quantile_cont("P8"::DOUBLE, 0.25) AS q25, quantile_cont("P8"::DOUBLE, 0.5) AS q50, quantile_cont("P8"::DOUBLE, 0.75) AS q75, max("P8"::DOUBLE) AS max FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P9' AS column_name, count("P9"::DOUBLE)::BIGINT AS count, avg("P9"::DOUBLE) AS mean, CASE WHEN count("P9"::DOUBLE) >= 2 THEN stddev_samp("P9"::DOUBLE) END AS std, min("P9"::DOUBLE) AS min, quantile_cont("P9"::DOUBLE, 0.25) AS q25, quantile_cont("P9"::DOUBLE, 0.5) AS q50, quantile_cont("P9"::DOUBLE, 0.75) AS q75, max("P9"::DOUBLE) AS max FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P10' AS column_name, count("P10"::DOUBLE)::BIGINT AS count, avg("P10"::DOUBLE) AS mean, CASE WHEN count("P10"::DOUBLE) >= 2 THEN stddev_samp("P10"::DOUBLE) END AS std, min("P10"::DOUBLE) AS min, quantile_cont("P10"::DOUBLE, 0.25) AS q25, quantile_cont("P10"::DOUBLE, 0.5) AS q50, quantile_cont("P10"::DOUBLE, 0.75) AS q75, max("P10"::DOUBLE) AS max FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P11' AS column_name, count("P11"::DOUBLE)::BIGINT AS count, avg("P11"::DOUBLE) AS mean, CASE WHEN count("P11"::DOUBLE) >= 2 THEN stddev_samp("P11"::DOUBLE) END AS std, min("P11"::DOUBLE) AS min, quantile_cont("P11"::DOUBLE, 0.25) AS q25, quantile_cont("P11"::DOUBLE, 0.5) AS q50, quantile_cont("P11"::DOUBLE, 0.75) AS q75, max("P11"::DOUBLE) AS max FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'P12' AS column_name, count("P12"::DOUBLE)::BIGINT AS count, avg("P12"::DOUBLE) AS mean, CASE WHEN count("P12"::DOUBLE) >= 2 THEN stddev_samp("P12"::DOUBLE) END AS std, min("P12"::DOUBLE) AS min, quantile_cont("P12"::DOUBLE, 0.25) AS q25, quantile_cont("P12"::DOUBLE, 0.5) AS q50, quantile_cont("P12"::DOUBLE, 0.75) AS q75, max("P12"::DOUBLE) AS max FROM restaurant_train
UNION ALL
SELECT 'restaurant_train' AS table_name, 'revenue' AS column_name, count("revenue"::DOUBLE)::BIGINT AS count, avg("revenue"::DOUBLE) AS mean, CASE WHEN count("revenue"::DOUBLE) >= 2 THEN stddev_samp("revenue"::DOUBLE) END AS std, min("revenue"::DOUBLE) AS min, quantile_cont("revenue"::DOUBLE, 0.25) AS q25, quantile_cont("revenue"::DOUBLE, 0.5) AS q50, quantile_cont("revenue"::DOUBLE, 0.75) AS q75, max("revenue"::DOUBLE) AS max FROM restaurant_train
