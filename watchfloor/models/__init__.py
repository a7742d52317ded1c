"""Detectors that learn from historical data instead of using static lists and thresholds."""
