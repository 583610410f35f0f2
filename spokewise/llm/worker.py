"""What a Python worker keeps between tasks."""

from __future__ import annotations

from collections.abc import Callable

_kept: list[tuple[object, object]] = []


def kept[S, T](source: S, build: Callable[[S], T]) -> T:
    """``build(source)``, made once in each Python worker and kept until it is asked for another source.

    Workers outlive their job. They hold one such structure at a time, so those of earlier jobs don't add up.
    ``source`` is a broadcast value: its tasks share one object in a worker.
    """
    if not (_kept and _kept[0][0] is source):
        _kept.clear()
        _kept.append((source, build(source)))
    return _kept[0][1]
