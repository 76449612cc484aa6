r"""SentencePiece encoding and decoding with a table of each prefix's last token.

Merging a text's characters by score is not needed to know its tokens. Every
prefix of a text has exactly one last token, and a token is it if

* its piece ends the prefix, which one pass of an Aho-Corasick automaton over all
  pieces finds, and
* it is compatible with the last token of what stands before it: the two pieces
  joined, and merged on their own, give these two tokens again.

The table of last tokens is filled from left to right; the ids are then read
from its end backwards. The time grows with the text's length alone, also for
runs without a space.

Texts are cut where no piece can reach across, and what a part encodes to is
remembered within a task.
"""

from __future__ import annotations

import codecs
import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from lakeshape.llm.worker_memory import Remembered, in_portions
from lakeshape.session import read_table

#: Stands for a space inside pieces.
SPACE = "▁"
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNKNOWN_TEXT = " ⁇ "
#: Below all scores: two pieces that do not merge.
NEVER = -np.inf
#: These bound a task's memory: characters of parts, and pairs of tokens, that it remembers.
REMEMBERED_CHARS = 3_000_000
REMEMBERED_PAIRS = 1_000_000


class PieceModel:
    """The pieces of a BPE model file with byte fallback, unchanged texts and a space put before each text."""

    def __init__(self, path: str) -> None:
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        kinds = {piece.type for piece in model.pieces}
        if (
            model.trainer_spec.model_type != model.trainer_spec.BPE
            or rules.precompiled_charsmap or rules.remove_extra_whitespaces or model.trainer_spec.treat_whitespace_as_suffix
            or not (rules.add_dummy_prefix and rules.escape_whitespaces)
            or BYTE not in kinds or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}
        ):
            raise ValueError(f"{path} needs rules for texts or pieces that are not supported")
        self.pieces = [piece.piece for piece in model.pieces]
        self.kinds = [piece.type for piece in model.pieces]
        self.scores = {piece.piece: piece.score for piece in model.pieces if piece.type == NORMAL}
        self.begin, self.end = self.pieces.index(model.trainer_spec.bos_piece), self.pieces.index(model.trainer_spec.eos_piece)
        if {char for piece in self.scores for char in piece} - self.scores.keys():
            raise ValueError(f"{path} has pieces with characters that are no pieces")

    def part_pattern(self) -> str:
        """Matches the parts of a text that no piece reaches across.

        Characters that stand side by side in some piece belong to one alphabet.
        A part is a run of one alphabet with the spaces before it, or any other
        character alone.
        """
        groups: dict[str, set[str]] = {}
        for piece in self.scores:
            chars = set(piece.lstrip(SPACE))
            if len(piece) > 1 and chars:
                joined = chars.union(*(groups[char] for char in chars if char in groups))
                groups.update(dict.fromkeys(joined, joined))
        alphabets = {min(group): f"[{re.escape(''.join(sorted(group)))}]+" for group in groups.values()}
        largest_first = sorted(alphabets.values(), key=len, reverse=True)
        return "|".join([f"{SPACE}*(?:{'|'.join(largest_first)})" if largest_first else "(?!)", f"{SPACE}+", "."])


class PieceEncoder:
    """Encodes and decodes texts within one task."""

    def __init__(self, model: PieceModel) -> None:
        codecs.register_error("each_bad_byte", lambda error: ("�", error.start + 1))
        self.scores = model.scores
        self.ids = {piece: i for i, (piece, kind) in enumerate(zip(model.pieces, model.kinds)) if kind == NORMAL}
        self.bytes = np.zeros(256, "<u4")
        for i, (piece, kind) in enumerate(zip(model.pieces, model.kinds)):
            if kind == BYTE:
                self.bytes[int(piece[3:-1], 16)] = i
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()
        self.parts = re.compile(model.part_pattern(), re.DOTALL).findall
        self.known, self.pairs = Remembered(REMEMBERED_CHARS), {}
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (model.begin, model.end))
        self.outputs = [self._output(piece, kind) for piece, kind in zip(model.pieces, model.kinds)]
        self.spaced = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}
        self.silent = {i for i, kind in enumerate(model.kinds) if kind == CONTROL}

    @staticmethod
    def _output(piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[3:-1], 16)])
        return {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}.get(kind, piece.replace(SPACE, " ")).encode()

    def merged(self, text: str) -> list[str]:
        """A few characters merged by score, the leftmost pair first among equals."""
        symbols, score = list(text), self.scores.get
        pairs = [score(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
        while pairs and (best := max(pairs)) > NEVER:
            at = pairs.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = score(symbols[at - 1] + symbols[at], NEVER)
            if at < len(pairs):
                pairs[at] = score(symbols[at] + symbols[at + 1], NEVER)
        return symbols

    def compatible(self, left: str, right: str) -> bool:
        """Whether the two pieces stay apart, and whole, when their characters are merged together."""
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        self.pairs[left, right] = fit = self.merged(left + right) == [left, right]
        return fit

    def _encode_part(self, part: str) -> bytes:
        last, known = [""] * (len(part) + 1), self.pairs
        for end, (length, piece) in self.automaton.iter(part):
            if not last[end + 1]:
                start = end + 1 - length
                fit = not start or known.get((last[start], piece))
                if fit or fit is None and self.compatible(last[start], piece):
                    last[end + 1] = piece
        if not last[-1]:  # a character that no piece has
            return self.bytes[np.frombuffer(part.encode(), "u1")].tobytes()
        found, at = [], len(part)
        while at:
            found.append(self.ids[last[at]])
            at -= len(last[at])
        return array("I", found[::-1]).tobytes()

    def _encode_parts(self, parts: Iterable[str]) -> Iterator[bytes]:
        return map(self._encode_part, parts)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, with those of begin and end, as little-endian unsigned 32-bit integers."""
        split = [self.parts(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        known = self.known.fill({part for parts in split for part in parts}, self._encode_parts)
        return [b"".join([self.begin, *[known[part] for part in parts], self.end]) for parts in split]

    def decode(self, encoded: Iterable[bytes]) -> list[str]:
        """The texts that ids stand for, without the space that encoding puts first."""
        texts = []
        for value in encoded:
            ids = np.frombuffer(value, "<u4").tolist()
            text = b"".join([self.outputs[i] for i in ids])
            first = next((i for i in ids if i not in self.silent), None)
            texts.append((text[1:] if first in self.spaced else text).decode("utf-8", "each_bad_byte"))
        return texts


class PieceCodec:
    """A model file as DataFrame operations. Spark's driver reads the file; executors need no copy of it."""

    def __init__(self, model_path: str) -> None:
        model = PieceModel(model_path)

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            coder = PieceEncoder(model)
            for texts in batches:
                portions = in_portions(text.as_py() or "" for text in texts)
                yield pa.array([ids for some in portions for ids in coder.encode(some)], pa.binary())

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            coder = PieceEncoder(model)
            for ids in batches:
                yield pa.array(coder.decode(value.as_py() or b"" for value in ids), pa.string())

        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            coder = PieceEncoder(model)
            for texts in batches:
                ids, decoded = [], []
                for some in in_portions(text.as_py() or "" for text in texts):
                    ids += coder.encode(some)
                    decoded += coder.decode(ids[-len(some) :])
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])

        self._encode, self._decode = F.arrow_udf(encode, "binary"), F.arrow_udf(decode, "string")
        self._both = F.arrow_udf(both, "struct<ids binary, decoded string>")

    def encode(self, documents: DataFrame, text: str = "text", ids: str = "ids") -> DataFrame:
        """Add ``ids``: the whole text's token ids with those of begin and end, four bytes each, lowest first.

        Null and empty texts have these two alone. Strings that look like control
        pieces are ordinary text. A column named like ``ids`` is replaced.
        """
        return documents.withColumn(ids, self._encode(F.col(f"`{text}`")))

    def decode(self, encoded: DataFrame, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
        """Add ``decoded``: the text that ``ids`` stand for; null ids stand for an empty one. A column of that name is replaced."""
        return encoded.withColumn(decoded, self._decode(F.col(f"`{ids}`")))

    def round_trip(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add a struct ``coded`` with ``ids`` and ``decoded`` as above, in one pass. A column of that name is replaced."""
        return documents.withColumn("coded", self._both(F.col(f"`{text}`")))


def piece_digests(documents: DataFrame, codec: PieceCodec) -> DataFrame:
    """Encode all documents, decode the ids again, and describe both by their hashes."""
    return codec.round_trip(documents.select("doc_id", "text")).select(
        "doc_id",
        F.floor(F.octet_length("coded.ids") / 4).alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and hashes of all documents under the 32k piece vocabulary.

    ``tokenizer_dir`` holds the model file; it defaults to the environment's ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return piece_digests(read_table(spark, tables_dir, "documents"), PieceCodec(os.path.join(folder, "piece_bpe_32k.model")))


# Ship the worker-side functions by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
