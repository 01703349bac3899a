-- Family size per passenger.
SELECT PassengerId, 'train' AS split, (SibSp + Parch + 1)::INTEGER AS FSize FROM passenger_train
UNION ALL
SELECT PassengerId, 'test' AS split, (SibSp + Parch + 1)::INTEGER AS FSize FROM passenger_test
