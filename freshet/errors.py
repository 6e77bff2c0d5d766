"""Exceptions that fail a job rather than let it write a misleading result."""


class FreshetError(Exception):
    """Base class for errors raised explicitly by this library."""


class NoFloodReportsError(FreshetError):
    """No reports matched the district filter, so every row would be mislabelled 'no flood'."""


class UnusableModelError(FreshetError):
    """The saved model is missing or cannot be served with the available features."""


class ConvergenceError(FreshetError):
    """Model training failed to converge."""


class MissingSharedDirectoryError(FreshetError):
    """The session runs on a cluster, but no directory shared by all executors is configured."""
