"""Quality rules from compression ratios.

Text that repeats itself compresses far better than prose of its length, and
random strings hardly compress at all. The whole document and each of its
fixed-size chunks are compressed with zstandard; a ratio (plain bytes by
compressed bytes) outside the band for that length speaks against the text. A
few word counts are taken along the way for simple base rules.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.session import read_table

#: From how many bytes on a band holds, its lowest and its highest ratio. Longer prose compresses better.
#: The lowest ratios are just below those of clean English, French, German and Spanish; other scripts need their own.
BANDS = (
    (0, 0.4, 2.5), (250, 1.2, 3.0), (350, 1.25, 3.0), (500, 1.33, 3.0), (700, 1.43, 3.0), (1_000, 1.53, 3.5),
    (1_400, 1.65, 3.5), (2_000, 1.74, 3.5), (2_800, 1.84, 3.5), (4_000, 1.93, 4.0), (6_000, 2.04, 4.0),
    (8_000, 2.1, 4.0), (12_000, 2.16, 4.0), (20_000, 2.2, 5.0),
)
CHUNK_BYTES = 4_096
LEVEL = 3

SPACES = b" \t\n\r\x0b\f"
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
MEASURES = "struct<n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, typical boolean>"


def repeated_window_words(words: list[bytes]) -> int:
    """How many words lie in three-word windows that occur more than once."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(word, len(seen)) for word in words], "int64")
    pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + len(again)] |= again
    return int(inside.sum())


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def _measures(bands: Sequence[tuple[int, float, float]], chunk_bytes: int):
    def outside(data: bytes, packer: zstandard.ZstdCompressor) -> bool:
        _, low, high = [band for band in bands if band[0] <= len(data)][-1]
        return not low <= len(data) / len(packer.compress(data)) <= high

    def typical(text: bytes, packer: zstandard.ZstdCompressor) -> bool:
        if not text:
            return True
        if outside(text, packer):
            return False
        if len(text) <= chunk_bytes:
            return True
        chunks = [*range(0, len(text) - chunk_bytes, chunk_bytes), len(text) - chunk_bytes]
        return not any(outside(text[at : at + chunk_bytes], packer) for at in chunks)

    def rows(texts: pa.Array) -> Iterator[tuple]:
        packer = zstandard.ZstdCompressor(level=LEVEL)
        for value in texts.cast(pa.binary()):
            text = value.as_py() or b""
            words = text.split()
            yield (
                len(words),
                len(text.translate(None, SPACES + CONTINUATION_BYTES)),
                len(text) - len(text.translate(None, SYMBOLS)),
                repeated_lines(text),
                repeated_window_words(words),
                typical(text, packer),
            )

    def measure(texts: pa.Array) -> pa.Array:
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "typical"]
        columns = list(zip(*rows(texts))) or [()] * len(names)
        kinds = [pa.int64()] * 5 + [pa.bool_()]
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    return F.arrow_udf(measure, MEASURES)


def measure_texts(
    documents: DataFrame,
    text: str = "text",
    bands: Sequence[tuple[int, float, float]] = BANDS,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add a struct ``measures`` with the word counts and ``typical``, the verdict of the compression bands.

    Words are runs of characters other than ASCII white space. Null and empty
    texts have counts of 0 and are typical; the base rules reject them. A single
    chunk outside its band speaks against a text, however long it is. The last
    chunk ends with the text and may overlap the one before, so that all of them
    are full. Texts up to a chunk long are judged as a whole alone. A column named
    ``measures`` is replaced.
    """
    return documents.withColumn("measures", _measures(bands, chunk_bytes)(F.col(f"`{text}`")))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for all documents.

    ``base_failed``: under 50 words, or over half of the words in repeated
    three-word windows. ``kept``: neither that nor outside the compression bands.
    """
    measured = measure_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "measures.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("typical")).alias("kept"),
    )


# Ship the worker-side functions by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
