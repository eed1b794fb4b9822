"""Gradient-boosted trees, stacking, hyperparameter tuning and model explanations on Spark ML."""
