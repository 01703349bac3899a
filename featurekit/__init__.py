"""featurekit: feature engineering, profiling and model jobs on Spark DataFrames."""
