"""Preprocessing of raw claims into model inputs: imputation, encoding, train/test splits and class rebalancing."""
