"""A bounded per-process memory of values computed from strings."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """Maps keys to ``make(key)``, computed at first use.

    Words repeat so often in a corpus that most lookups cost one dictionary access. When
    ``limit`` entries are held they become the older generation, from which only those
    used again are carried on; so common words stay and rare ones go. Keys of more than
    ``longest`` characters are computed each time, which bounds the memory in bytes too.
    """

    def __init__(self, make: Callable, limit: int = 1 << 17, longest: int | None = None):
        super().__init__()
        self.make, self.limit, self.longest, self.older = make, limit, longest, {}

    def __missing__(self, key):
        if self.longest is not None and len(key) > self.longest:
            return self.make(key)
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
