"""Exceptions raised for missing or invalid job input."""


class SourceError(ValueError):
    """A source, table or column is missing or has the wrong type."""


class MissingTableError(SourceError):
    """The source is reachable but does not contain the requested table."""


class DataError(ValueError):
    """A table contains invalid values that would make the result unreliable."""
