"""Tables that a Python worker keeps from one task to the next, such as the token ids of words seen so far.

Workers outlive a job, and so would its table.  Only the table used last is
kept, so that jobs run one after another don't add up their memory.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def worker_table(name: Hashable, make: Callable[[], Any]) -> Any:
    """The table of that name, made where this worker has none; any other is dropped."""
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


def drop_tables() -> None:
    """Free what earlier jobs left, before work that needs the memory itself."""
    _kept.clear()
