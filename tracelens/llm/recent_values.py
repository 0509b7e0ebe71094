"""A bounded store of values that are costly to compute, for keys that recur."""

from __future__ import annotations

from collections.abc import Callable


class RecentValues(dict):
    """Values by key; a missing one is computed when it is looked up with `[]`.

    Keys live in two generations. When the newer one is full, it takes the place of the older
    one, which is dropped; a key that is looked up again moves to the new one. So frequent keys
    stay, and keys seen once go.
    """

    def __init__(self, compute: Callable, generation_size: int):
        super().__init__()
        self.compute, self.size, self.older = compute, generation_size, {}

    def __missing__(self, key):
        value = self.older[key] if key in self.older else self.compute(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
