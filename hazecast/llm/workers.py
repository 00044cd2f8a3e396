"""State that a Python worker keeps between its tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import TypeVar

T = TypeVar("T")
_STORE = "_hazecast_worker_state"


def worker_state(key: tuple, build: Callable[[], T]) -> T:
    """The object built by ``build`` for ``key``, made once in each Python worker process.

    Functions reach the workers by value, so a module-level cache would start
    empty with every task. Only derived data belongs here: a task gives the same
    rows whether or not it finds the object already built.
    """
    store = sys.modules.setdefault(_STORE, types.ModuleType(_STORE)).__dict__
    if key not in store:
        store[key] = build()
    return store[key]
