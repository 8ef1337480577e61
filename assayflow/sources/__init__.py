"""Readers for assay tables and CSV exports, and writers for reports and keyed tables."""
