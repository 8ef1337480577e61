"""Structured Streaming jobs for cleaning, profiling, scoring and evaluation."""
