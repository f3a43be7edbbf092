"""Fault injection for interrupting a job between two writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from issuemill.sources.files import Folder


class SimulatedFailure(Exception):
    """Raised to simulate an arbitrary failure partway through a job."""


@contextmanager
def stopped_after_a_commit() -> Iterator[None]:
    """Interrupt the enclosed job or stream right after its first commit. Fail the test if it never commits."""
    original_write_text = Folder.write_text

    def write_and_fail_after_commit(folder: Folder, name: str, text: str) -> None:
        original_write_text(folder, name, text)
        if name.startswith("_commits/"):
            raise SimulatedFailure("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedFailure, StreamingQueryException), match="on purpose"
    ):
        patch.setattr(Folder, "write_text", write_and_fail_after_commit)
        yield
