"""Exceptions for expected job failures caused by invalid data or incorrect usage."""


class TripmartError(Exception):
    """Base class for all tripmart errors."""


class ConfigError(TripmartError, ValueError):
    """The configured period, fleets or settings are invalid for the job."""


class NoReadableFileError(TripmartError):
    """None of the job's input files could be opened."""


class DamagedFileError(TripmartError):
    """A required input file is corrupt."""


class UnknownLayoutError(TripmartError):
    """A source is missing a recognised pickup or dropoff column."""


class QualityGateError(TripmartError):
    """A delivery failed its completeness or data quality checks."""


class NotPublishedError(TripmartError):
    """A layer was requested before it was published."""


class NotStoredError(TripmartError):
    """A requested table has not been written by a completed job."""


class StoreConflictError(TripmartError):
    """A job would leave a stored table out of sync with the job that maintains it."""
