"""Evaluation metrics and diagnostic tables for a single model or per group of a prediction log."""
