"""Exceptions raised during model fitting."""


class ConvergenceError(RuntimeError):
    """A fit reached its iteration limit before its error bound was within tolerance."""


class InsufficientHistoryError(ValueError):
    """Orders exist, but none has an outcome that can be used for forecasting."""
