"""Classify HTTP status codes for the crawler. A null status means the request received no response."""

from pyspark.sql import Column


def is_error(status: Column) -> Column:
    """Return whether the status is a client or server error (4xx or 5xx)."""
    return status.between(400, 599)


def is_success(status: Column) -> Column:
    """Return whether the request succeeded (2xx)."""
    return status.between(200, 299)


def is_gone(status: Column) -> Column:
    """Return whether the page was not found (404) or permanently removed (410)."""
    return status.isin(404, 410)


def is_blocked(status: Column) -> Column:
    """Return whether the request was forbidden (403) or rate limited (429)."""
    return status.isin(403, 429)


def is_transient_error(status: Column) -> Column:
    """Return whether the fetch failed with a retryable error (no response, 429 or 5xx)."""
    return status.isNull() | (status == 429) | status.between(500, 599)
