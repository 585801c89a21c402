"""Fault injection helpers for crashing a job at a chosen method call."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at(target_class: type, method: str, allowed_calls: int = 0) -> Iterator[None]:
    """Patch a method to raise :class:`SimulatedCrash` after the first ``allowed_calls`` calls."""
    original_method = getattr(target_class, method)
    call_counter = count()

    def call_or_crash(*args: object, **kwargs: object) -> object:
        if next(call_counter) >= allowed_calls:
            raise SimulatedCrash
        return original_method(*args, **kwargs)

    with patch.object(target_class, method, call_or_crash):
        yield
