"""Exceptions raised for missing, invalid or insufficient job input."""


class TillcastError(Exception):
    """Base class for all input errors raised by this package."""


class MissingInputError(TillcastError, FileNotFoundError):
    """The input path does not exist or contains no usable files."""


class InvalidInputError(TillcastError, ValueError):
    """The input has the wrong columns, types or values."""


class NotEnoughDataError(TillcastError, ValueError):
    """The input is well formed but too small for the job."""
