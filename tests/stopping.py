"""Fault injection to simulate an application crash partway through a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from spendloom.sources.warehouse import Table, Warehouse


@contextmanager
def stopped_before_writing(table: Table) -> Iterator[None]:
    """Make the enclosed job fail when it tries to write `table`, leaving earlier writes in place."""
    original_write = Warehouse._write

    def failing_write(warehouse: Warehouse, target: Table, *args: object) -> None:
        if target == table:
            raise InterruptedError("stopped by the test")
        original_write(warehouse, target, *args)

    with patch.object(Warehouse, "_write", failing_write), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
