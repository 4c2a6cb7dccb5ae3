"""Fault injection for failing a job at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tallyward.storage.files import Files


@contextmanager
def stopped_before_publishing(part_of_path: str) -> Iterator[None]:
    """Inject an error into the rename that publishes a matching file or commit, and assert that the block raises it."""
    original_move = Files.move

    def failing_move(files: Files, source: str, target: str) -> None:
        if part_of_path in target:
            raise OSError("stopped for the test")
        original_move(files, source, target)

    with patch.object(Files, "move", failing_move), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
