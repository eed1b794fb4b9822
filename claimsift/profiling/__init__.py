"""Data profiling of historical claims before model training."""
