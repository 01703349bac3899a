-- The five house sales with the smallest Id.
SELECT Id, Neighborhood, GrLivArea, OverallQual, SalePrice FROM house_train ORDER BY Id LIMIT 5
