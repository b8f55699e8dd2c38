"""Exceptions raised by riskframe jobs."""


class ValidationError(ValueError):
    """Input data violates a structural rule (empty table, missing column, conflicting labels)."""
