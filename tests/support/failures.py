"""Fault injection helpers for simulating a process crash during a write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tallywick.sources.folder import Folder


@contextmanager
def crash_before_commit(table_name: str) -> Iterator[None]:
    """Inject a failure between writing and committing a table's files, and assert that the block raises."""
    original_create_text = Folder.create_text

    def fail_for_table(folder: Folder, name: str, content: str) -> None:
        if folder.path.endswith(f"/{table_name}"):
            raise OSError("simulated crash")
        original_create_text(folder, name, content)

    with patch.object(Folder, "create_text", fail_for_table), pytest.raises(
        Exception, match="simulated"
    ):
        yield
