"""Inject a failure after a job writes its files but before it commits them."""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count

import pytest

from lexmill.sources.folders import Folder


@contextmanager
def stopped_at_commit(number: int):
    """Fail the given commit (1-based) within the block and assert that the error propagates."""
    commit_counter = count(1)
    original_write_json = Folder.write_json

    def write_or_fail(folder: Folder, name: str, content: dict) -> None:
        if next(commit_counter) == number:
            raise InterruptedError("stopped by the test")
        original_write_json(folder, name, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(Folder, "write_json", write_or_fail)
        yield
