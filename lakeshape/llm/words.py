"""What counts as a word, a run of characters other than the six ASCII white-space ones, and fast hashes of words."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Texts are hashed together up to about this many bytes.
BYTES_AT_ONCE = 250_000


def word_count(text: Column) -> Column:
    """Number of words in the whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class WordHasher:
    """Hashes all words of many texts at once.

    Bytes are numbers weighted by powers of an odd base, so the hash of any word
    is a difference of two running sums, moved to the start by the power's inverse.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, fold_case: bool = False) -> None:
        self.codes = mix(np.arange(1, 257, dtype="uint64")) | np.uint64(1)
        if fold_case:
            self.codes[65:91] = self.codes[97:123]
        self.codes[[32, *range(9, 14)]] = 0
        self.powers = self.inverses = np.array([], "uint64")

    def _reach(self, length: int) -> None:
        if length > len(self.powers):
            steps = np.full(length, self.BASE, "uint64")
            back = np.full(length, pow(self.BASE, -1, 2**64), "uint64")
            steps[0] = back[0] = 1
            self.powers, self.inverses = np.multiply.accumulate(steps), np.multiply.accumulate(back)

    def hash(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of the texts' words in order, and at which of them each text starts and ends."""
        data = np.frombuffer(b" " + b" ".join(texts) + b" ", "u1")
        self._reach(len(data))
        codes = self.codes[data]
        inside = codes != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.cumsum(codes * self.powers[: len(data)], dtype="uint64")
        words = mix((sums[ends - 1] - sums[starts - 1]) * self.inverses[starts])
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        return words, np.concatenate([[0], np.searchsorted(starts, text_ends + 1)])


def binary_portions(texts: pa.Array, most: int = BYTES_AT_ONCE) -> Iterator[list[bytes]]:
    """The texts as bytes, null as empty, in lists of about ``most`` bytes or one longer text."""
    portion, length = [], 0
    for value in texts.cast(pa.binary()):
        portion.append(value.as_py() or b"")
        length += len(portion[-1])
        if length >= most:
            yield portion
            portion, length = [], 0
    if portion:
        yield portion


# Ship the worker-side functions by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
