"""Feature engineering, training and evaluation for recovery prediction models."""
