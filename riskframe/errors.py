"""Exceptions raised for invalid job input."""

from collections.abc import Sequence


class InputError(ValueError):
    """The job's input data or arguments are invalid; the message gives the reason."""


class MissingColumnsError(InputError):
    """The input is missing required columns."""

    def __init__(self, columns: Sequence[str], file: str | None = None):
        self.columns = list(columns)
        super().__init__(
            f"Missing required columns{f' in {file}' if file else ''}: {', '.join(columns)}"
        )


class SingleClassError(InputError):
    """The data does not contain both fraud and non-fraud rows."""


class TooManyValuesError(InputError):
    """A set of values, such as a classifier's classes, exceeds its cardinality limit."""
