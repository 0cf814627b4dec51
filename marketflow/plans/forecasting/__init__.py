"""Feature engineering, training, tuning and evaluation for per-ticker price models."""
