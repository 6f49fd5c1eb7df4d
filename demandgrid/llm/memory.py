"""A cache of bounded size for values that are slow to compute."""

from __future__ import annotations

from collections.abc import Callable


class Cache(dict):
    """``cache[key]`` is ``compute(key)``, remembered for the keys used lately.

    When ``limit`` keys are held they become the old generation, which still
    answers until the next time; so frequent keys stay.
    """

    def __init__(self, compute: Callable, limit: int = 150_000):
        super().__init__()
        self.compute, self.limit, self.old = compute, limit, {}

    def __missing__(self, key):
        value = self.old.get(key)
        return self.put(key, self.compute(key) if value is None else value)

    def put(self, key, value):
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value
