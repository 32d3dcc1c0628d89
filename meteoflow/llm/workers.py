"""The object that a Python worker keeps from one task to the next."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_kept: dict[str, Any] = {}


def kept(key: str, make: Callable[[], Any]) -> Any:
    """The object made for the key.  A new key's object takes the last one's place in memory."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]
