"""Exceptions that callers can handle."""


class RoadRiskError(Exception):
    """Base class for all roadrisk exceptions."""


class MissingInputError(RoadRiskError):
    """Raised when a table, snapshot, model or report required by a job does not exist."""


class DataQualityError(RoadRiskError):
    """Raised when data fails a job's validation rules."""


class AlreadyPublishedError(RoadRiskError):
    """Raised when a write-once location already exists."""


class TooLargeError(RoadRiskError):
    """Raised when data that must fit in a single process's memory exceeds its size limit."""


class SourceError(RoadRiskError):
    """Raised when a dataset cannot be fetched from the remote service."""
