"""Fitting, tuning and explaining the tree models."""
