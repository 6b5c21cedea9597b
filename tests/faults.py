"""Fault injection helpers that simulate a job crashing at a chosen point."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from itertools import count
from unittest.mock import patch


class Stop(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_at(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Raise ``Stop`` before the n-th call to a method, or just after it if ``after`` is set."""
    original = getattr(owner, method)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        should_crash = next(call_counter) == call
        if should_crash and not after:
            raise Stop
        result = original(*args, **kwargs)
        if should_crash:
            raise Stop
        return result

    with patch.object(owner, method, wrapper):
        yield


def iter_crash_points(*targets: tuple[type, str]) -> Iterator[AbstractContextManager]:
    """Yield context managers that crash a job after a method's first call, second call, etc.

    Moves on to the next method once the job completes without crashing.
    """
    completed = set()

    @contextmanager
    def inject_crash(target: tuple[type, str], call: int) -> Iterator[None]:
        with stop_at(*target, call, after=True), suppress(Stop):
            yield
            completed.add(target)

    for target in targets:
        call_counter = count(1)
        while target not in completed:
            yield inject_crash(target, next(call_counter))
