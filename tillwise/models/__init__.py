"""Estimators: Spark ML learners configured for each model family, plus the
distributed trainers Spark ML lacks (Bayesian ridge, the regularised network)."""
