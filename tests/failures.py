"""Fault injection for simulating a cluster failure at a chosen point in a job."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopping_after(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Inject an error after call number ``call`` to ``method`` and assert the block raises it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_after_call(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == call:
            raise RuntimeError("stopped on purpose")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, method, fail_after_call)
        yield
