"""Objects that Python workers build once and keep from task to task."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark import Broadcast

_built: dict[str, tuple[int, Any]] = {}


def worker_copy(held: Broadcast, build: Callable[[Any], Any]) -> Any:
    """``build(held.value)``, made once per worker process and broadcast.

    Only the newest result of each builder is kept, so a long-lived worker doesn't collect
    the models of jobs that are over.
    """
    name, key = f"{build.__module__}.{build.__qualname__}", held._jbroadcast.id() if held._jbroadcast else id(held)
    if _built.get(name, (None,))[0] != key:
        _built[name] = (key, build(held.value))
    return _built[name][1]
