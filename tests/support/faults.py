"""Fault injection for failing a job at a chosen step."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(owner: object, method: str, when: Callable[..., bool]) -> Iterator[None]:
    """Patch `owner.method` to raise when its arguments satisfy `when`; expect the block to fail."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        monkeypatch.setattr(owner, method, inject_failure)
        yield
