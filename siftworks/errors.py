"""Exceptions raised for invalid job input."""


class InputError(ValueError):
    """Raised when the input is missing, lacks required columns or has too little data for the job."""
