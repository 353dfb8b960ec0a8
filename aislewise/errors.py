"""Exceptions for invalid input that the caller can fix."""


class InputError(ValueError):
    """Raised when a job receives invalid data or paths."""


class MissingColumnsError(InputError):
    """Raised when a table is missing required columns."""
