"""Fault injection helpers that crash a job immediately before or after a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pytest

from tallyhouse.sources.journal import CommitLog


@contextmanager
def stopped_at(table: str, entry: int = 1, after: bool = False) -> Iterator[None]:
    """Inject a failure at the given entry of the table's commit log and expect the block to raise.

    The failure occurs before the entry is written, or just after it if ``after`` is true.
    """
    original_add = CommitLog.add

    def add_or_fail(commit_log: CommitLog, content: dict[str, Any]) -> None:
        is_target = commit_log.folder.removesuffix("/journal").endswith(table)
        should_fail = is_target and commit_log.length + 1 == entry
        if after or not should_fail:
            original_add(commit_log, content)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(CommitLog, "add", add_or_fail)
        yield
