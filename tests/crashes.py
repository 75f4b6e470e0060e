"""Fault injection that crashes a job at a chosen commit, to test recovery on restart."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from tallyhouse.warehouse.table import ParquetTable


class SimulatedCrash(BaseException):
    """A simulated process crash that bypasses ``except Exception`` handlers."""


@contextmanager
def crash_before_commit(
    monkeypatch, number: int, error: type[BaseException] = SimulatedCrash
) -> Iterator[None]:
    """Allow the first ``number`` table commits, then raise ``error`` on every later one."""
    original_commit = ParquetTable.commit
    call_counter = count()

    def commit_or_crash(table: ParquetTable, *args, **kwargs) -> None:
        if next(call_counter) >= number:
            raise error("made-up crash")
        original_commit(table, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(ParquetTable, "commit", commit_or_crash)
        yield
