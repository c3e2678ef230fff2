"""Logistic regression credit models: feature encoding, training, tuning, persistence, scoring and explainability."""
