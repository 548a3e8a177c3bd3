"""Byte-level BPE as a finite-state transducer, and a streaming decoder.

The merges of a vocabulary are compiled into a transducer that reads a piece of text byte by
byte. A state holds, for each place where a longer token may still begin, the tokens up to
that place; whatever all of these agree on is emitted, so output lags by one longest token
at most. A state is determinised and kept once texts have reached it a few times; before that
the rest of the piece follows all open places side by side. Decoding runs tokens through a
UTF-8 state machine that carries an unfinished character from one token to the next.

Defined results: NULL and empty texts have no tokens and decode to an empty text. Byte
sequences that are not UTF-8 decode to U+FFFD. Special tokens are never produced.
"""

from __future__ import annotations

import base64
import codecs
import gc
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits text into the pieces that merges never cross.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""

#: States, pairs of tokens and encoded pieces that a worker keeps before it starts afresh. They
#: take about 800, 100 and 180 bytes each.
MAX_STATES = 100_000
MAX_PAIRS = 250_000
MAX_PIECES = 1_000_000
#: Longer pieces aren't kept.
PIECE_CHARS = 64
#: How often a move is wanted before it is kept, and places to count this.
KEPT_AFTER = 4
WANTED = 4_194_301


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their merge ranks, from lines of base64 and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class _State:
    """Where in a piece a longer token may still begin, and the tokens up to there.

    `open` pairs a node of the token trie with those tokens; `last` is the latest token that
    was emitted.
    """

    __slots__ = ("last", "number", "open")

    def __init__(self, open_: tuple[tuple[int, tuple[int, ...]], ...], last: int | None, number: int) -> None:
        self.open, self.last, self.number = open_, last, number


class Transducer:
    """Turns the bytes of one piece into the tokens that merging by rank would leave."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.never = max(ranks.values()) + 1
        self.tokens = {rank: token for token, rank in ranks.items()}
        # The trie: for each node and byte, the node below (0 where no token goes on) and the token that ends there.
        self.below: list[dict[int, tuple[int, int | None]]] = [{}]
        for token, rank in ranks.items():
            branches = self.below[0]
            for byte in token[:-1]:
                at, end = branches.get(byte, (0, None))
                if not at:
                    at = len(self.below)
                    self.below.append({})
                    branches[byte] = at, end
                branches = self.below[at]
            branches[token[-1]] = branches.get(token[-1], (0, None))[0], rank
        self.edges: dict[int, tuple[list[bytes], list[bytes]]] = {}
        self.apart: dict[int, bool] = {}
        self.states: dict[tuple, _State] = {}
        self._reset()

    def _reset(self) -> None:
        self.start = _State(((0, ()),), None, 0)
        self.states = {}
        # What a state's number plus a byte emits, and the state after it. Numbers are 256 apart.
        self.moves: dict[int, tuple[tuple[int, ...], _State]] = {}
        self.wanted = bytearray(WANTED)

    def _outer_parts(self, token: int) -> tuple[list[bytes], list[bytes]]:
        """How the first and the last part of a token grow while it is merged."""
        if token not in self.edges:
            parts = [bytes([x]) for x in self.tokens[token]]
            firsts, lasts = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, self.never), i) for i, (a, b) in enumerate(pairwise(parts)))
                if rank == self.never:
                    raise ValueError("a token can't be reached by merges")
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                if parts[0] != firsts[-1]:
                    firsts.append(parts[0])
                if parts[-1] != lasts[-1]:
                    lasts.append(parts[-1])
            self.edges[token] = firsts, lasts
        return self.edges[token]

    def _stay_apart(self, left: int | None, right: int) -> bool:
        """Whether no merge joins two tokens across the place where they meet."""
        if left is None:
            return True
        apart = self.apart.get(left * self.never + right)
        if apart is None:
            apart = self.apart[left * self.never + right] = self._never_join(left, right)
        return apart

    def _never_join(self, left: int, right: int) -> bool:
        ends, begins = self._outer_parts(left)[1], self._outer_parts(right)[0]
        i = j = 0
        while True:
            across = self.ranks.get(ends[i] + begins[j], self.never)
            next_left = self.ranks[ends[i + 1]] if i + 1 < len(ends) else self.never
            next_right = self.ranks[begins[j + 1]] if j + 1 < len(begins) else self.never
            if across < next_left and across <= next_right and across != self.never:
                return False
            if next_left == next_right == self.never:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _move(self, state: _State, byte: int) -> tuple[tuple[int, ...], _State]:
        still_open, path = [], None
        for node, before in state.open:
            found = self.below[node].get(byte)
            if found is None:
                continue
            at, token = found
            if path is None and token is not None:
                if self._stay_apart(before[-1] if before else state.last, token):
                    path = (*before, token)
            if at:
                still_open.append((at, before))
        if path is None:
            raise ValueError("the ranks are not those of a byte-level BPE vocabulary")
        still_open.append((0, path))
        sure, last = still_open[0][1], state.last
        if sure:
            for _, before in still_open:
                while before[: len(sure)] != sure:
                    sure = sure[:-1]
        if sure:
            last = sure[-1]
            still_open = [(node, before[len(sure) :]) for node, before in still_open]
        key = tuple(still_open), last
        following = self.states.get(key)
        if following is None:
            following = self.states[key] = _State(*key, 256 * len(self.states) + 256)
        move = self.moves[state.number + byte] = sure, following
        return move

    def _follow(self, state: _State, rest: bytes) -> list[int]:
        """The tokens that are still to come when `rest` is read from `state` to its end."""
        # For each place where a token may begin: the token before it, and where that one begins.
        lasts = [before[-1] if before else state.last for _, before in state.open]
        begins = list(range(-len(lasts), 0))
        open_ = [(node, place) for place, (node, _) in enumerate(state.open)]
        below, apart, never = self.below, self.apart, self.never
        for byte in rest:
            still_open, ended = [], False
            for node, place in open_:
                found = below[node].get(byte)
                if found is None:
                    continue
                at, token = found
                if not ended and token is not None:
                    last = lasts[place]
                    if last is None or apart.get(last * never + token) or self._stay_apart(last, token):
                        lasts.append(token)
                        begins.append(place)
                        ended = True
                if at:
                    still_open.append((at, place))
            if not ended:
                raise ValueError("the ranks are not those of a byte-level BPE vocabulary")
            still_open.append((0, len(lasts) - 1))
            open_ = still_open
        tokens, place = [], len(lasts) - 1
        while begins[place] >= 0:
            tokens.append(lasts[place])
            place = begins[place]
        return [*state.open[place][1], *reversed(tokens)]

    def encode(self, piece: bytes) -> list[int]:
        if len(self.states) >= MAX_STATES:
            self._reset()
        if len(self.apart) >= MAX_PAIRS:
            self.apart.clear()
        tokens: list[int] = []
        state, moves, wanted = self.start, self.moves, self.wanted
        for at, byte in enumerate(piece):
            move = moves.get(state.number + byte)
            if move is None:
                mark = (state.number + byte) % WANTED
                if wanted[mark] < KEPT_AFTER or len(self.states) >= MAX_STATES:
                    wanted[mark] = min(wanted[mark] + 1, KEPT_AFTER)
                    return tokens + self._follow(state, piece[at:])
                move = self._move(state, byte)
            sure, state = move
            if sure:
                tokens += sure
        return [*tokens, *state.open[-1][1]]


class _Pieces(dict):
    """Packed token ids of pieces, worked out when first asked for.

    When half of the room is full, its pieces become the earlier ones, and those before them
    go. A piece that comes up again moves over, so frequent pieces are never worked out twice.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.transducer = Transducer(ranks)
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.earlier.get(piece)
        if packed is None:
            ids = self.transducer.encode(piece.encode())
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= MAX_PIECES // 2:
            self.earlier = dict(self)
            self.clear()
        if len(piece) <= PIECE_CHARS:
            self[piece] = packed
        return packed


class StreamDecoder:
    """Decodes token ids as they arrive; `close` gives what an unfinished character leaves."""

    def __init__(self, tokens: dict[int, bytes]) -> None:
        self.tokens, self.machine = tokens, codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int]) -> str:
        return self.machine.decode(b"".join(map(self.tokens.__getitem__, ids)))

    def close(self) -> str:
        return self.machine.decode(b"", final=True)


@contextmanager
def _growing() -> Iterator[None]:
    """Keep Python from searching the many new states for garbage; they hold none."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


@lru_cache(maxsize=2)
def _encoder(ranks: tuple[tuple[bytes, int], ...], pattern: str) -> tuple[_Pieces, regex.Pattern]:
    return _Pieces(dict(ranks)), regex.compile(pattern)


@lru_cache(maxsize=2)
def _tokens(ranks: tuple[tuple[bytes, int], ...]) -> dict[int, bytes]:
    return {rank: token for token, rank in ranks}


def encode_texts(docs: DataFrame, ranks_path: str, column: str = "text", to: str = "ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of a text column, packed as little-endian unsigned 32-bit integers."""
    ranks = tuple(read_ranks(ranks_path).items())

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        pieces, split = _encoder(ranks, pattern)
        with _growing():
            return texts.map(lambda text: b"".join(map(pieces.__getitem__, split.findall(text))) if text else b"")

    return docs.withColumn(to, encode(column))


def decode_ids(docs: DataFrame, ranks_path: str, column: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the text that packed token ids stand for."""
    ranks = tuple(read_ranks(ranks_path).items())

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        tokens = _tokens(ranks)

        def text(ids: bytes | None) -> str:
            stream = StreamDecoder(tokens)
            return stream.feed(np.frombuffer(ids or b"", "<u4").tolist()) + stream.close()

        return packed.map(text)

    return docs.withColumn(to, decode(column))
