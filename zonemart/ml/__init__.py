"""MLlib gradient-boosted regressors with their splits, evaluation and persistence."""
