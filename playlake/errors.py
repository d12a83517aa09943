"""Exceptions raised by jobs when reading or writing tables."""


class VerificationError(RuntimeError):
    """Raised when stored or derived data does not reconcile with its source."""


class UnfinishedChangeError(RuntimeError):
    """Raised when a table cannot be read because a change to it is only partially published."""
