"""Models trained on sensor readings: forecasts, early warnings, baselines and fleet profiles."""
