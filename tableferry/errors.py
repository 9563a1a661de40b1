"""Library exceptions and error message formatting."""

import re

from py4j.protocol import Py4JJavaError

_TRACE_OR_PLAN = re.compile(r"\n\nJVM stacktrace:|\n\tat |;\n")
_PASSWORD_IN_URL = re.compile(r"(?i)(password|pwd)=[^;&\s]+")


class TransferError(Exception):
    """A transfer was rejected. The target is unchanged."""


class ConfigError(TransferError, ValueError):
    """A job's configuration has missing, invalid or conflicting values."""


class LoginError(TransferError):
    """The configured credentials are missing or were rejected."""


class SchemaMismatch(TransferError):
    """The incoming schema or partitioning is incompatible with the existing target."""


class TargetExists(TransferError):
    """The target exists and the write mode does not allow modifying it."""


class TargetMissing(TransferError):
    """The operation requires an existing target."""


class TargetReplacedError(TransferError):
    """The target table was replaced during the write. The write can be retried."""


def format_error(error: Exception) -> str:
    """Format an error and its root cause as a non-empty message suitable for shared logs.

    Strips stack traces and query plans, and redacts passwords in connection URLs.
    """
    if isinstance(error, Py4JJavaError):
        root_cause = java_error = error.java_exception
        while (cause := root_cause.getCause()) is not None:
            root_cause = cause
        outer_message, root_message = (
            _strip_trace_and_plan(exc.toString()) for exc in (java_error, root_cause)
        )
        message = (
            outer_message
            if root_message in outer_message
            else f"{outer_message} Caused by {root_message}"
        )
    else:
        message = _strip_trace_and_plan(str(error))
    return _PASSWORD_IN_URL.sub(r"\1=***", message) or type(error).__name__


def _strip_trace_and_plan(message: str) -> str:
    return _TRACE_OR_PLAN.split(message, maxsplit=1)[0].strip()
