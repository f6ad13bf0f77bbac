"""Fault injection helpers that simulate a job crashing at a chosen point."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stopping_at(owner: object, name: str, when: Callable[..., bool]) -> Iterator[None]:
    """Inject a crash at the first ``owner.name`` call matching ``when``; assert the block raises."""
    original = getattr(owner, name)

    def crash_on_match(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash("simulated stop")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="simulated stop"
    ):
        monkeypatch.setattr(owner, name, crash_on_match)
        yield
