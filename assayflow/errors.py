"""Exceptions that callers are expected to handle."""


class InputError(ValueError):
    """Raised when an input table is missing required columns or has values of the wrong type."""


class FitError(ValueError):
    """Raised when a model cannot be fitted to the training data, for example because it is empty."""
