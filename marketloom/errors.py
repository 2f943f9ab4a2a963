"""Exceptions raised for expected job failures. The CLI maps them to exit status 1."""


class MarketloomError(Exception):
    """Base class for all Marketloom exceptions."""


class SchemaMismatchError(MarketloomError):
    """An input has an undeclared column or is missing a required one."""


class UnknownSourceError(MarketloomError):
    """A query or view references a table that is not in the catalog."""


class DataQualityError(MarketloomError):
    """A quality check or data test found invalid rows, so the downstream step must not run."""


class RowCountMismatchError(MarketloomError):
    """A job's row count differs from the count it was expected to preserve."""
