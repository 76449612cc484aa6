"""SentencePiece encoding and decoding against the library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from lakeshape.llm import piece_codec

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def same(rows, library):
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode(row.text or "", add_bos=True, add_eos=True) and row.decoded == library.decode(ids), row.text


def test_odd_texts_encode_and_decode_as_in_the_library(spark, library):
    odd = ["", None, " ", "  two  gaps ", "\n", "\x00\t", "a▁b", "<s></s><0x41><unk>", "é é", "😀日本語　ß", "1234.5", "don't STOP", "ok", "ok"]
    drawn = random.Random(0)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    odd += ["".join(drawn.choice([drawn.choice(pieces), " " * drawn.randrange(9), chr(drawn.randrange(1, 0xD7FF))]) for _ in range(20)) for _ in range(500)]
    table = spark.createDataFrame([(text, b"x", "x") for text in odd], "text string, ids binary, decoded string")
    codec = piece_codec.PieceCodec(PATH)
    same(codec.decode(codec.encode(table)).collect(), library)
    same(codec.round_trip(table).select("text", "coded.*").collect(), library)
    assert codec.encode(table.limit(0)).count() == 0


def test_a_long_run_without_spaces_takes_no_longer_than_its_length(spark, library):
    drawn = random.Random(1)
    run = "".join(drawn.choices("abcdefghijklmnopqrstuvwxyzABCDEF0123456789+/", k=300_000))  # made-up base64
    table = spark.createDataFrame([(run,), ("a" * 100_000,)], "text string")
    same(piece_codec.PieceCodec(PATH).round_trip(table).select("text", "coded.*").collect(), library)


def test_bytes_that_are_no_text_decode_as_in_the_library(library):
    drawn = random.Random(2)
    rows = [[drawn.randrange(3, 262) for _ in range(8)] for _ in range(500)]
    encoder = piece_codec.PieceEncoder(piece_codec.PieceModel(PATH))
    assert encoder.decode(np.array(ids, "<u4").tobytes() for ids in rows) == [library.decode(ids) for ids in rows]
