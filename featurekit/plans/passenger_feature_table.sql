-- Seven numeric features per passenger, each table filled from its own means.
SELECT PassengerId, 'train' AS split, Survived, Pclass, coalesce(Age, (SELECT avg(Age) FROM passenger_train)) AS Age,
  (CASE Sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END)::INTEGER AS Sex,
  coalesce(Fare, (SELECT avg(Fare) FROM passenger_train)) AS Fare, SibSp, Parch,
  (CASE coalesce(Embarked, 'S') WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END)::INTEGER AS Embarked
FROM passenger_train
UNION ALL
SELECT PassengerId, 'test' AS split, NULL::INTEGER AS Survived, Pclass, coalesce(Age, (SELECT avg(Age) FROM passenger_test)) AS Age,
  (CASE Sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END)::INTEGER AS Sex,
  coalesce(Fare, (SELECT avg(Fare) FROM passenger_test)) AS Fare, SibSp, Parch,
  (CASE coalesce(Embarked, 'S') WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END)::INTEGER AS Embarked
FROM passenger_test
