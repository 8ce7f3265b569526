"""Exceptions for job failures that the user can fix."""


class WattvaneError(Exception):
    """Base class for all errors raised by this library."""


class MissingTableError(WattvaneError, FileNotFoundError):
    """An input table does not exist."""


class MissingColumnError(WattvaneError, ValueError):
    """An input table is missing a required column."""


class ConfigurationError(WattvaneError, ValueError):
    """A setting is missing or invalid."""


class ConcurrentWriteError(WattvaneError, RuntimeError):
    """A concurrent writer modified the table during a commit."""


class ConvergenceError(WattvaneError, ArithmeticError):
    """An iterative fit did not converge within the iteration limit."""
