"""Feature engineering, classifiers and model validation."""
