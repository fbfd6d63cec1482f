"""User-facing exceptions raised by jobs."""


class InputError(ValueError):
    """Raised when an input is missing, lacks a required column, or violates a job's constraints."""
