"""Results remembered by word, for functions that are applied to the words of many texts."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

LONGEST = 64


class Remembered(dict):
    """Computes a word's value when first asked for it and forgets words that nobody has asked for in a while.

    New words fill one generation. When it holds ``limit`` words it becomes the older one, from which a word that is asked for
    again returns; the rest is dropped with the next change. Words of over 64 characters are never kept.
    """

    def __init__(self, compute: Callable[[str], Any], limit: int):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, word: str) -> Any:
        value = self.older[word] if word in self.older else self.compute(word)
        if len(word) <= LONGEST:
            if len(self) >= self.limit:
                self.older = self.copy()
                self.clear()
            self[word] = value
        return value
