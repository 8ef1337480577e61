"""Assay study jobs and their chemistry presets."""
