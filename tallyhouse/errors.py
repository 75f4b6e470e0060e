"""Exceptions that callers are expected to handle separately."""

from __future__ import annotations

from enum import StrEnum


class RejectionReason(StrEnum):
    """The reason a batch failed validation."""

    NO_FILES = "no_files"
    BAD_FILE = "bad_file"
    MISSING_COLUMN = "missing_column"
    BAD_VALUE = "bad_value"
    NO_ROWS = "no_rows"
    BAD_KEYS = "bad_keys"


class BatchRejected(Exception):
    """Raised when an invalid batch is rejected in full, before any table is modified."""

    def __init__(
        self,
        reason: RejectionReason,
        detail: str,
        column: str | None = None,
        rows_read: int = 0,
    ) -> None:
        super().__init__(f"{reason}: {detail}")
        self.reason = reason
        self.column = column
        self.rows_read = rows_read


class PurgeFailed(Exception):
    """Raised when objects submitted for deletion still exist."""


class ArchiveMismatch(Exception):
    """Raised when an archive does not, or would not, round-trip to its source rows."""
