"""Exact round trips of tokens and chats."""

from __future__ import annotations

import os
import random
import struct

import tiktoken
from pyspark.sql import functions as F

from chatmart.llm import bpe, chat_format


def test_tokens_equal_those_of_a_public_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    other = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"[^\s", r"[^\s").replace(r"\P{White_Space}", r"\S"), mergeable_ranks=ranks, special_tokens={})
    chance = random.Random(5)
    pieces = [token.decode("utf-8", "ignore") for token in ranks]
    texts = ["".join(chance.choice(pieces) for _ in range(30)) for _ in range(200)] + ["".join(chance.choice("a1, \n\t'sé\u00a0") for _ in range(12)) for _ in range(2000)] + [None, "", "a" * 3000, " \n\n x", "👩‍🚀 é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in bpe.decode_ids(bpe.encode_texts(docs, path), path).collect():
        ids = other.encode_ordinary(row.text or "")
        assert bytes(row.ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert row.decoded == (row.text or "")


def test_tokens_stay_the_same_when_caches_are_full(monkeypatch):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    chance = random.Random(6)
    words = ["".join(chance.choices("etaoin shrdlu", k=chance.randint(1, 90))) for _ in range(400)]
    large = bpe._Pieces(ranks)
    expected = [large[word] for word in words * 3]
    for limit in ("MAX_STATES", "MAX_PAIRS", "MAX_PIECES"):
        monkeypatch.setattr(bpe, limit, 50)
    small = bpe._Pieces(ranks)
    assert [small[word] for word in words * 3] == expected
    assert len(small) <= 50 and len(small.transducer.states) <= 50


def test_broken_characters_decode_across_tokens():
    stream = bpe.StreamDecoder({0: b"\xf0\x9f", 1: b"\x91\xa9", 2: b"x"})
    assert [stream.feed([0]), stream.feed([1, 2]), stream.feed([0]), stream.close()] == ["", "👩x", "", "�"]


def test_chats_read_back_and_order_is_checked(spark):
    # Made-up turns that hold control strings.
    turns = [
        (1, 0, "user", "<|end|> hi <\\|end|>"), (1, 1, "assistant", "<|turn|>user<|text|>"), (2, 0, "assistant", None),
        (2, 1, "assistant", "b"), (3, 0, None, ""), (3, None, "user", "first"),
    ]
    segments = chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in chat_format.read_chats(segments).collect()}
    assert {i: (r.n_turns, r.loss_chars, r.in_order) for i, r in found.items()} == {1: (2, 20, True), 2: (2, 1, False), 3: (2, 0, False)}
    trained = segments.where(F.col("loss") & (F.col("conv_id") == 1)).first().segment
    assert "<|" not in trained and chat_format.unescape(trained) == turns[1][3]
