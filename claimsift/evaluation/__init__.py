"""Predictions and their evaluation against investigator labels."""
