"""What a Python worker keeps between tasks.

Workers outlive tasks and operators. Common words need to be encoded only once if
the next task finds them, but an operator that comes later needs the memory.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

import pyarrow as pa

_kept: dict[Hashable, object] = {}


def kept(name: Hashable, make: Callable[[], object]) -> object:
    """What an earlier task of this process made under ``name``, or else ``make()``.

    Only the latest thing is kept, so asking for another one frees what was there.
    """
    if name not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept[name] = make()
    return _kept[name]
