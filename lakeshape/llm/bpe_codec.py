r"""Byte-level BPE encoding and decoding with recursive queries.

Spark deals the documents out; each task splits its texts into pieces and runs
an in-memory DuckDB over the pieces it has not met yet. There a piece is a set
of rows, one for each token and position. A recursive query joins neighbouring
tokens with the merge table and contracts each piece's leftmost pair of lowest
rank, until no pair is left that merges. An ordered aggregation over the ids
joined with the vocabulary decodes them.

Long pieces are merged as overlapping windows, all at once. Where two windows
have a token in common, the one's tokens up to it and the other's from it on are
the tokens of both together: no merge ever crosses the border of two tokens if
none does when these two are merged by themselves.

Ranks are in the ``.tiktoken`` format, where a token's rank is its id: a line
has a token in base64 and its id. Two neighbours merge if their bytes joined are
a token. A piece that is a token as a whole is not taken apart.
"""

from __future__ import annotations

import base64
import contextlib
import os
import sys
from collections.abc import Callable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.worker_memory import Remembered, in_portions
from lakeshape.session import read_table

#: How texts are split before merging; it belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: These bound a task's memory: characters of pieces that it remembers, and pieces merged at once.
REMEMBERED_CHARS = 3_000_000
PIECES_AT_ONCE = 20_000
#: Merges of a piece in one query, and rows that its steps hold in all. Longer pieces go on in the next query.
STEPS_AT_ONCE = 40
STEP_ROWS = 4_000_000
#: Bytes of a window, of which half are in the next one too, and bytes of windows merged at once.
WINDOW = 256
WINDOW_BYTES_AT_ONCE = 100_000

# A row knows where its follower is, so a merge rewrites one row and drops another.
MERGE_STEPS_SQL = """
WITH RECURSIVE step(piece, depth, pos, token, follower) AS (
    SELECT piece, 0, pos, token, follower FROM start
    UNION ALL
    SELECT t.piece, t.depth + 1, t.pos,
           CASE WHEN t.pos = b.pos THEN b.merged ELSE t.token END,
           CASE WHEN t.pos = b.pos THEN b.after ELSE t.follower END
    FROM step t JOIN (
        SELECT piece, arg_min(merged, pair) AS merged, arg_min(pos, pair) AS pos, arg_min(gone, pair) AS gone,
               arg_min(after, pair) AS after
        FROM (
            SELECT l.piece, m.merged, l.pos, r.pos AS gone, r.follower AS after, (m.merged::BIGINT << 32) + l.pos AS pair
            FROM step l
            JOIN step r ON r.piece = l.piece AND r.pos = l.follower
            JOIN merges m ON m.first = l.token AND m.second = r.token
        )
        GROUP BY piece
    ) b ON b.piece = t.piece
    WHERE t.pos <> b.gone AND t.depth < {steps}
)
SELECT piece, depth, pos, token, follower
FROM step JOIN (SELECT piece, max(depth) AS depth FROM step GROUP BY piece) USING (piece, depth)
ORDER BY piece, pos
"""

DECODE_SQL = """
SELECT text, string_agg(chars, '') AS chars
FROM (SELECT text, chars FROM ids JOIN vocabulary USING (token) ORDER BY pos)
GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file's tokens and ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens whose bytes joined are a token: ``first, second, merged``."""
    rows = [
        (ranks[token[:i]], ranks[token[i:]], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    return pa.table({name: pa.array([r[i] for r in rows], pa.int32()) for i, name in enumerate(("first", "second", "merged"))})


class Codec:
    """Encodes and decodes texts within one task. ``close`` gives its tables free."""

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table, pattern: str) -> None:
        self.ranks = ranks
        self.single = np.array([ranks[bytes([i])] for i in range(256)], "int32")
        self.lengths = np.zeros(max(ranks.values()) + 1, "int64")
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.split = regex.compile(pattern).findall
        self.known = Remembered(REMEMBERED_CHARS)
        self.db = duckdb.connect(":memory:", config={"threads": 1, "memory_limit": "500MB", "temp_directory": ""})
        self.db.register("merge_rows", merges)
        self.db.sql("CREATE TABLE merges AS SELECT * FROM merge_rows")
        # One character for each byte, since a token can be part of a character.
        chars = pa.array([token.decode("latin-1") for token in ranks])
        self.db.register("tokens", pa.table({"token": pa.array(ranks.values(), pa.int32()), "chars": chars}))
        self.db.sql("CREATE TABLE vocabulary AS SELECT * FROM tokens")

    def close(self) -> None:
        self.db.close()

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Merge single bytes to tokens until no pair is left."""
        lengths = np.array([len(piece) for piece in pieces])
        first = np.repeat(lengths.cumsum() - lengths, lengths)
        pos = (np.arange(lengths.sum()) - first).astype("int32")
        start = pa.table({
            "piece": np.repeat(np.arange(len(pieces), dtype="int32"), lengths),
            "pos": pos,
            "token": self.single[np.frombuffer(b"".join(pieces), "u1")],
            "follower": pos + 1,
        })
        done = [b""] * len(pieces)
        while start.num_rows:
            self.db.register("start", start)
            steps = max(1, min(STEPS_AT_ONCE, STEP_ROWS // start.num_rows))
            state = self.db.sql(MERGE_STEPS_SQL.format(steps=steps)).to_arrow_table()
            piece, depth, token = (state[c].to_numpy() for c in ("piece", "depth", "token"))
            tokens = token.astype("<u4")
            cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(piece)]
            for a, b in zip(cuts, cuts[1:]):
                done[piece[a]] = tokens[a:b].tobytes()
            start = state.filter(pa.array(depth == steps)).drop_columns(["depth"])
        return done

    def _tokens(self, windows: list[bytes], starts: list[int]) -> Iterator[list[tuple[int, int]]]:
        """Each window's tokens with the places where they end in the whole piece."""
        for start, ids in zip(starts, self._merge(windows)):
            tokens = np.frombuffer(ids, "<u4")
            yield list(zip(tokens.tolist(), (start + self.lengths[tokens].cumsum()).tolist()))

    def _merge_long(self, piece: bytes) -> bytes:
        """As ``_merge``, in time that grows with the piece's length and not with its square."""
        done: list[tuple[int, int]] = []
        step, most = WINDOW // 2, WINDOW_BYTES_AT_ONCE // WINDOW
        starts = range(0, len(piece) - step, step)
        for at in range(0, len(starts), most):
            some = starts[at : at + most]
            for start, window in zip(some, self._tokens([piece[s : s + WINDOW] for s in some], some)):
                back = WINDOW
                while start and not self._joined(done, window, start):
                    # Out of step, as in a repeated pattern: start where a token of the part before does.
                    end, least = window[-1][1], start - back
                    start = next((e for _, e in reversed(done) if e <= least), 0)
                    window = next(self._tokens([piece[start:end]], [start]))
                    back *= 2
                if not start:
                    done = window
        return np.array([token for token, _ in done], "<u4").tobytes()

    @staticmethod
    def _joined(done: list[tuple[int, int]], window: list[tuple[int, int]], start: int) -> bool:
        """Go on from ``done`` with ``window``, which begins at ``start``, after the first token in common, if there is one."""
        places = {token: i for i, token in enumerate(window)}
        at = len(done)
        while at and done[at - 1][1] > start:
            at -= 1
            if done[at] in places:
                done[at:] = window[places[done[at]] :]
                return True
        return False

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        for at in range(0, len(pieces), PIECES_AT_ONCE):
            some = [piece.encode() for piece in pieces[at : at + PIECES_AT_ONCE]]
            parted = [piece for piece in some if piece not in self.ranks and len(piece) <= 2 * WINDOW]
            merged = iter(self._merge(parted) if parted else [])
            for piece in some:
                if piece in self.ranks:
                    yield self.ranks[piece].to_bytes(4, "little")
                else:
                    yield next(merged) if len(piece) <= 2 * WINDOW else self._merge_long(piece)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [self.split(text) for text in texts]
        known = self.known.fill(set().union(*split), self._encode_pieces)
        return [b"".join([known[piece] for piece in pieces]) for pieces in split]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        counts = np.array([len(ids) // 4 for ids in encoded])
        self.db.register("ids", pa.table({
            "text": np.repeat(np.arange(len(encoded), dtype="int32"), counts),
            "pos": np.arange(counts.sum(), dtype="int32"),
            "token": np.frombuffer(b"".join(encoded), "<u4").astype("int32"),
        }))
        rows = self.db.sql(DECODE_SQL).to_arrow_table()
        decoded = dict(zip(rows["text"].to_pylist(), rows["chars"].to_pylist()))
        return [decoded.get(i, "").encode("latin-1") for i in range(len(encoded))]


class BytePairEncoding:
    """A rank file as DataFrame operations. The driver reads the file; executors need no copy of it."""

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN) -> None:
        ranks = read_ranks(ranks_path)
        merges = merge_table(ranks)

        def through(convert: Callable[[Codec, list], list], kind: pa.DataType, empty: str | bytes):
            # A codec for each task: Python workers outlive tasks, and would keep what it holds.
            def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
                with contextlib.closing(Codec(ranks, merges, pattern)) as codec:
                    for values in batches:
                        portions = in_portions(value.as_py() or empty for value in values)
                        yield pa.array([found for some in portions for found in convert(codec, some)], kind)

            return run

        def both(codec: Codec, texts: list[str]) -> list[dict[str, bytes]]:
            ids = codec.encode(texts)
            return [{"ids": i, "decoded": d} for i, d in zip(ids, codec.decode(ids))]

        encode, decode = through(Codec.encode, pa.binary(), ""), through(Codec.decode, pa.binary(), b"")
        both_ways = through(both, pa.struct({"ids": pa.binary(), "decoded": pa.binary()}), "")
        self._encode, self._decode = F.arrow_udf(encode, "binary"), F.arrow_udf(decode, "binary")
        self._both = F.arrow_udf(both_ways, "struct<ids binary, decoded binary>")

    def encode(self, documents: DataFrame, text: str = "text", ids: str = "ids") -> DataFrame:
        """Add ``ids``: the whole text's token ids, four bytes each, lowest first. Null and empty texts have none.

        Strings that look like special tokens are ordinary text.
        """
        return documents.withColumn(ids, self._encode(F.col(f"`{text}`")))

    def decode(self, encoded: DataFrame, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
        """Add ``decoded``: the bytes that ``ids`` stand for; null ids stand for none."""
        return encoded.withColumn(decoded, self._decode(F.col(f"`{ids}`")))

    def round_trip(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``ids`` and ``decoded`` as the two steps above do, in one pass through Python.

        They replace columns of these names.
        """
        kept = [c for c in documents.columns if c not in ("ids", "decoded")]
        both = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("d"), self._both(F.col(f"`{text}`")).alias("coded"))
        return both.select(*(F.col(f"d.`{c}`") for c in kept), "coded.ids", "coded.decoded")


def token_digests(documents: DataFrame, bpe: BytePairEncoding) -> DataFrame:
    """Encode all documents, decode the ids again, and describe both by their hashes."""
    coded = bpe.round_trip(documents.select("doc_id", "text"))
    return coded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and hashes of all documents under the multilingual 50k vocabulary.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment's ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    bpe = BytePairEncoding(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    return token_digests(read_table(spark, tables_dir, "documents"), bpe)


# Ship the worker-side functions by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
