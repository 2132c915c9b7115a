"""Byte-level BPE encoding by backtracking over longest matches, and decoding by an offset table.

A token sequence is the one that merging by rank would give exactly when every two neighbours are compatible: merging
their joined bytes gives the same two tokens back. So the encoder takes the longest token at each position (found with
one Aho-Corasick pass), falls back to shorter ones where the pair is incompatible, and steps back when none is left.
Positions that led nowhere are marked, so each is tried once and the time stays linear in the text's length.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.frames import free_name
from vigil.llm.words import chunks

#: How byte-level vocabularies of this kind cut a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded pieces and checked pairs that a task keeps at hand. Others are encoded anew.
KEPT_PIECES, KEPT_PAIRS = 300_000, 200_000
#: Longest piece that is kept at hand, in characters.
KEPT_LENGTH = 40


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabulary files write for each byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _vocabulary(tokenizer: dict) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of ordinary tokens by their bytes, and of special tokens by their text."""
    to_byte, special = byte_characters(), {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    vocabulary = tokenizer["model"]["vocab"].items()
    return {bytes(map(to_byte.__getitem__, t)): i for t, i in vocabulary if t not in special}, special


class Encoder:
    """A vocabulary with its merges, as read from a tokenizer file."""

    def __init__(self, definition: str) -> None:
        tokenizer = json.loads(definition)
        model, (ids, special) = tokenizer["model"], _vocabulary(tokenizer)
        self.special = {content: i.to_bytes(4, "little") for content, i in special.items()}
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.merged = {(model["vocab"][a], model["vocab"][b]): rank for rank, (a, b) in enumerate(pairs)}
        self.parts = {model["vocab"][a + b]: (model["vocab"][a], model["vocab"][b], rank) for rank, (a, b) in reversed([*enumerate(pairs)])}
        usable = {t: (len(t), i) for t, i in ids.items() if len(t) == 1 or i in self.parts and self._compatible(*self.parts[i])}
        self.automaton = ahocorasick.Automaton()
        for token, value in usable.items():
            self.automaton.add_word(token.decode("latin-1"), value)
        self.automaton.make_automaton()
        #: For each token, the next shorter one that it begins with.
        self.shorter = {i: usable[next(t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in usable)] for t, (_, i) in usable.items() if len(t) > 1}
        self.length_of = {i: n for n, i in usable.values()}
        self.reach = max(self.length_of.values())
        self.packed = {i: i.to_bytes(4, "little") for i in self.length_of}
        self.compatible = lru_cache(KEPT_PAIRS)(self._compatible)
        self.split = regex.compile(PIECES).findall
        self.at_special = regex.compile("|".join(f"({regex.escape(s)})" for s in sorted(special, key=len, reverse=True)) or "(?!)")
        self.known: dict[str, bytes] = {}

    def _compatible(self, left: int, right: int, undone: float = float("inf")) -> bool:
        """Whether merging the two tokens' joined bytes leaves exactly these two, before any merge of rank `undone`.

        Merges are undone from the last to the first. A merge across the border that ranks before the one just undone
        (on a tie, the one further left goes first) would have come earlier and swallowed it.
        """
        on_left = True
        while True:
            rank = self.merged.get((left, right))
            if rank is not None and (rank < undone or rank == undone and not on_left):
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[2] > b[2]:
                left, undone, on_left = a[1], a[2], True
            else:
                right, undone, on_left = b[0], b[2], False

    def encode_piece(self, piece: str) -> list[int]:
        """Tokens of one piece of text."""
        data = piece.encode("utf-8").decode("latin-1")
        longest, compatible, ends = self.automaton.iter_long, self.compatible, len(data)
        tokens: list[int] = []
        at, dead = 0, set()
        length, token = next(longest(data[: self.reach]))[1]
        while True:
            if at + length not in dead and (not tokens or compatible(tokens[-1], token)):
                tokens.append(token)
                at += length
                if at == ends:
                    return tokens
                length, token = next(longest(data[at : at + self.reach]))[1]
                continue
            while token not in self.shorter:
                dead.add(at)
                token = tokens.pop()
                at -= self.length_of[token]
            length, token = self.shorter[token]

    def _piece_ids(self, piece: str) -> bytes:
        ids = b"".join([self.packed[token] for token in self.encode_piece(piece)])
        if len(piece) <= KEPT_LENGTH:
            if len(self.known) >= KEPT_PIECES:
                self.known.clear()
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers. Special tokens in it keep their own ids."""
        out: list[bytes] = []
        for part in self.at_special.split(text) if any(s in text for s in self.special) else [text]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                known = self.known
                out.extend([known.get(piece) or self._piece_ids(piece) for piece in self.split(part)])
        return b"".join(out)


class Decoder:
    """The bytes of all tokens in one row, and where each token's begin."""

    def __init__(self, definition: str) -> None:
        ids, special = _vocabulary(json.loads(definition))
        bytes_of = {i: token for token, i in ids.items()} | {i: content.encode() for content, i in special.items()}
        lengths = np.zeros(max(bytes_of) + 2, np.int64)
        for i, token in bytes_of.items():
            lengths[i + 1] = len(token)
        self.offsets = np.cumsum(lengths)
        self.data = np.frombuffer(b"".join(bytes_of[i] for i in sorted(bytes_of)), np.uint8)

    def decode(self, ids: bytes) -> bytes:
        """Bytes of packed token ids."""
        tokens = np.frombuffer(ids, "<u4")
        starts, lengths = self.offsets[tokens], self.offsets[tokens + 1] - self.offsets[tokens]
        ends = np.cumsum(lengths)
        return self.data[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


@lru_cache(1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


@lru_cache(1)
def _decoder(definition: str) -> Decoder:
    return Decoder(definition)


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file, from a path of the machine that starts the job or one that Spark reads."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Every row of docs with `token_ids` and `n_tokens` (underscores go before a name that docs has already).

    tokenizer: the content of a byte-level BPE tokenizer file. token_ids is binary, four little-endian bytes a token, so
    that long texts stay compact; `unpack_ids` turns it into an array. Null and empty texts have no tokens.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer)
        return pa.array([encoder.encode(t) for part in chunks(texts) for t in part.to_pylist()], pa.binary())

    ids, n = free_name(docs, "token_ids"), free_name(docs, "n_tokens")
    out = docs.withColumn(ids, encode.asNondeterministic()(F.col(text)))
    return out.withColumn(n, F.octet_length(ids).cast("long") / 4).withColumn(n, F.col(n).cast("long"))


def decode_ids(ids: Column, tokenizer: str) -> Column:
    """The text of packed token ids. Null counts as no tokens; bytes that form no character become U+FFFD."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        decoder = _decoder(tokenizer)
        return pa.array([decoder.decode(i.as_py() or b"").decode("utf-8", "replace") for i in packed], pa.string())

    return decode(ids)


def unpack_ids(ids: Column) -> Column:
    """Packed token ids as an array of integers."""

    @F.arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(i.as_py() or b"", "<i4") for i in packed], pa.list_(pa.int32()))

    return unpack(ids)
