"""A quality classifier: logistic regression over hashed word n-grams.

Features are the n-grams of a text's words, and of the words' shapes, in which
runs of letters, capitals and digits shrink to one sign and a repeated word
reads ``=``. Shapes carry over to words that training never saw. All n-grams are
hashed into one table of weights.

``train`` reads a bounded sample of labelled texts once and updates the weights
after each text by the follow-the-regularised-leader rule, which keeps most of
them at zero. ``score`` is the sparse dot product of a text's n-grams with the
weights, turned into a probability; it runs over whole texts in Arrow batches.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.session import read_table

TABLE_BITS = 18
#: Labelled texts to train on at most: more hardly help, and one task reads them in turn.
TRAINING_TEXTS = 10_000
#: Learning rate, its smoothing, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
#: Words that a task remembers the hashes of.
REMEMBERED = 100_000

SIGNS = bytes(
    ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b >= 128 else ord("0") if 48 <= b <= 57 else b for b in range(256)
)
REPEATED = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], "uint64")


class WordHashes(dict):
    """The hashes of a word and of its shape, looked up by the word."""

    def __missing__(self, word: bytes) -> tuple[int, int]:
        if len(self) >= REMEMBERED:
            self.clear()
        shape = re.sub(rb"(.)\1+", rb"\1", word.translate(SIGNS), flags=re.DOTALL)
        self[word] = pair = (xxhash.xxh3_64_intdigest(word), xxhash.xxh3_64_intdigest(shape, seed=1))
        return pair


def ngram_slots(text: bytes, hashes: WordHashes) -> np.ndarray:
    """The table slots of a text's n-grams: words alone and in pairs, shapes alone, in pairs and in threes."""
    words = text.split()
    if not words:
        return np.array([], "int64")
    both = np.array([hashes[word] for word in words], "uint64")
    word, shape = both[:, 0], both[:, 1].copy()
    shape[1:][word[1:] == word[:-1]] = REPEATED
    a, b, c = FACTORS
    grams = [word * a, word[:-1] * b + word[1:] * a, shape * c, shape[:-1] * b + shape[1:] * c, shape[:-2] * a + shape[1:-1] * b + shape[2:] * c]
    return (np.concatenate(grams) >> np.uint64(64 - TABLE_BITS)).astype("int64")


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = 2**TABLE_BITS + 1  # the last one is the bias
    leader, squares = np.zeros(size), np.zeros(size)

    def weights(slots: np.ndarray | slice) -> np.ndarray:
        z = leader[slots]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(squares[slots])) / ALPHA + L2)

    hashes = WordHashes()
    for batch in batches:
        for text, label in zip(batch["text"].cast(pa.binary()), batch["label"].to_pylist()):
            slots, counts = np.unique(ngram_slots(text.as_py() or b"", hashes), return_counts=True)
            slots = np.append(slots, size - 1)
            values = np.append(counts / math.sqrt(max(counts.sum(), 1)), 1.0)
            now = weights(slots)
            chance = 1 / (1 + math.exp(-max(-35.0, min(35.0, float(now @ values)))))
            slope = (chance - label) * values
            step = (np.sqrt(squares[slots] + slope**2) - np.sqrt(squares[slots])) / ALPHA
            leader[slots] += slope - step * now
            squares[slots] += slope**2
    yield pa.record_batch({"weights": pa.array([weights(slice(None)).astype("<f4").tobytes()], pa.binary())})


def train(labelled: DataFrame) -> np.ndarray:
    """Weights learned from ``text`` and ``label`` (0 or 1), read once in the order of column ``place``.

    Null texts are empty ones. Without rows all weights are 0 and every score is
    0.5. One task reads the rows, so their number must be bounded.
    """
    rows = labelled.repartition(1).sortWithinPartitions("place").select("text", "label")
    found = rows.mapInArrow(_train, "weights binary").collect()
    return np.frombuffer(found[0]["weights"], "<f4") if found else np.zeros(2**TABLE_BITS + 1, "float32")


def score(documents: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``score``, the chance that a text has label 1; it replaces a column of that name.

    Null and empty texts get the score of the bias alone.
    """

    def chances(texts: pa.Array) -> pa.Array:
        hashes, bias, scores = WordHashes(), float(weights[-1]), []
        for value in texts.cast(pa.binary()):
            slots = ngram_slots(value.as_py() or b"", hashes)
            total = bias + float(weights[slots].sum()) / math.sqrt(max(len(slots), 1))
            scores.append(1 / (1 + math.exp(-max(-35.0, min(35.0, total)))))
        return pa.array(scores, pa.float64())

    return documents.withColumn("score", F.arrow_udf(chances, "double")(F.col(f"`{text}`")))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is for testing only: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0, F.lit(False))


def train_on_labels(documents: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> np.ndarray:
    """Weights learned from ``labels.quality`` of at most ``most`` documents that are not held out.

    The sample is random but repeatable. Labels that are null or whose document
    is missing are left out; a document with two labels is trained on both.
    """
    sample = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out())
        .select("doc_id", F.col("quality").alias("label"), F.xxhash64("doc_id", "quality").alias("place"))
        .orderBy("place")
        .limit(most)
    )
    return train(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, predicted as good from 0.3 on."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weights = train_on_labels(documents, read_table(spark, tables_dir, "labels"))
    scored = score(documents, weights)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


# Ship the worker-side functions by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
