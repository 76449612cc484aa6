"""Bounds for what a Python task holds: texts in portions, and answers remembered for parts that come again."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sized
from typing import TypeVar

from pyspark import cloudpickle

#: Texts are worked on together up to about this many characters.
CHARS_AT_ONCE = 1_000_000

Value = TypeVar("Value", bound=Sized)


class Remembered:
    """Answers for parts of texts, at least for the last ``chars`` characters of parts asked for and at most for twice as many."""

    def __init__(self, chars: int) -> None:
        self.chars, self.held = chars, 0
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def fill(self, parts: set[str], learn: Callable[[list[str]], Iterable[bytes]]) -> dict[str, bytes]:
        """A table that has all ``parts``; ``learn`` gives the answers for unknown ones."""
        if self.held > self.chars:
            self.old, self.new, self.held = self.new, {}, 0
        missing = parts - self.new.keys()
        self.held += sum(map(len, missing))
        known = missing & self.old.keys()
        self.new.update((part, self.old[part]) for part in known)
        unknown = list(missing - known)
        if unknown:
            self.new.update(zip(unknown, learn(unknown)))
        return self.new


def in_portions(values: Iterable[Value], most: int = CHARS_AT_ONCE) -> Iterator[list[Value]]:
    """The values in lists that are about ``most`` long in all, or hold one longer value."""
    portion, length = [], 0
    for value in values:
        portion.append(value)
        length += len(value)
        if length >= most:
            yield portion
            portion, length = [], 0
    if portion:
        yield portion


# Ship the worker-side functions by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
