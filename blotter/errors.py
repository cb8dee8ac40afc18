"""Exceptions raised by the readers and writers.

Each one subclasses the closest built-in exception so callers can catch
either the specific type or the familiar Python one.
"""


class BlotterError(Exception):
    """Base class of every error the library raises on purpose."""


class InputNotFoundError(BlotterError, FileNotFoundError):
    """The input path does not exist; raised before any Spark job runs."""


class NoSchemaError(BlotterError, ValueError):
    """The input holds no file from which a schema could be inferred."""


class TableExistsError(BlotterError, FileExistsError):
    """An error-if-exists write found a table with contents at the target."""


class SchemaMismatchError(BlotterError, ValueError):
    """Rows do not fit the table's schema or partitioning."""


class UnsupportedOptionError(BlotterError, ValueError):
    """A writer option that the chosen table format cannot honour."""


class ReplaceWhereViolation(BlotterError, ValueError):
    """A selective replacement received a row that fails its predicate."""


class ColumnNotFoundError(BlotterError, KeyError):
    """A requested column is not in the input."""
