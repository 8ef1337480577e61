"""Generic operators for numeric tables, with no hard-coded chemistry column names."""
