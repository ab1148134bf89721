"""Exceptions shared by the operators."""


class NotConvergedError(RuntimeError):
    """Raised when an iterative fit reaches its iteration limit without converging."""
