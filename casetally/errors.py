"""Errors raised by the library."""


class InputError(ValueError):
    """Raised when an input is missing or invalid, before the job writes any output."""
