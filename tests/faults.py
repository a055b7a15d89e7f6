"""Fault injection helpers that simulate a node failure during a job."""

from __future__ import annotations

from contextlib import contextmanager

import pytest

from airshed.sources.tables import Table


@contextmanager
def stopping_before(table_name: str):
    """Inject a failure just before the named table is published, and expect the block to raise."""
    original_publish = Table.publish

    def failing_publish(table, *args, **notes):
        if table.folder.path.endswith(f"out/{table_name}"):
            raise InterruptedError
        return original_publish(table, *args, **notes)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, check=_was_interrupted
    ):
        patch.setattr(Table, "publish", failing_publish)
        yield


def _was_interrupted(error: Exception) -> bool:
    return isinstance(error, InterruptedError) or "InterruptedError" in str(error)
