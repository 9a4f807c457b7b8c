"""Fault injection to simulate a cluster failure at a chosen step of a job. Supports concurrent jobs."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock
from unittest.mock import patch

from tillwise.sources.tables import Table
from tillwise.sources.warehouse import Warehouse

_PATCHED_STEPS = ("write", "merge", "_publish")

# Active crash points. The patches stay applied until the last crash point is removed.
_crash_points: dict[tuple[str, str, Table], bool] = {}
_patches = ExitStack()
_patch_lock = Lock()


class Stop(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping(
    step: str, folder: str, table: Table, *, afterwards: bool = False
) -> Iterator[None]:
    """Raise `Stop` before the warehouse in `folder` runs `step` on `table`, or after it if `afterwards` is set."""
    with _patch_lock:
        if not _crash_points:
            _patches.enter_context(
                patch.multiple(
                    Warehouse,
                    **{name: _with_crash_injection(name) for name in _PATCHED_STEPS}
                )
            )
        _crash_points[step, folder, table] = afterwards
    try:
        yield
    finally:
        with _patch_lock:
            del _crash_points[step, folder, table]
            if not _crash_points:
                _patches.close()


def _with_crash_injection(step: str) -> Callable:
    original = getattr(Warehouse, step)

    def wrapper(warehouse: Warehouse, table: Table, *args, **kwargs):
        afterwards = _crash_points.get((step, warehouse.folder, table))
        if afterwards is None:
            return original(warehouse, table, *args, **kwargs)
        if afterwards:
            original(warehouse, table, *args, **kwargs)
        raise Stop("stopped for the test")

    return wrapper
