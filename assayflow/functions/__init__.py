"""Column selectors and row-level expressions."""
