"""User-facing exceptions raised by jobs."""


class InputError(ValueError):
    """Raised when the input is missing, empty or does not meet the job's requirements."""
