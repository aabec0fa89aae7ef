"""Train, validate, tune and persist MLlib classifiers for imbalanced data."""
