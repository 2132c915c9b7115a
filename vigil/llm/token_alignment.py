"""Alignment of two tokenizers' tokens over the same text, and how often two tokens meet in a corpus.

Tokens of both sides are intervals of bytes. Sorted by their starts, they fall into groups: a new one begins where a
start reaches the furthest end so far, so that tokens of both sides end there. All tokens of one side in a group are
linked to all of the other side.

Neither tokenizer joins a space or a line feed to what stands before it, so a text is cut there. Each task keeps the
alignment of the cuts it has seen, and aligns all new ones of a chunk of texts at once.

Null and empty texts have no tokens, nor have texts that one of the tokenizers changes. Special tokens' names inside
texts are plain text. A repeated row counts as a document of its own.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from vigil.llm.bpe import PIECES, Encoder, byte_characters, read_tokenizer
from vigil.llm.frames import free_name
from vigil.llm.frequency_join import join_by_frequency
from vigil.llm.words import chunks, segment_sums
from vigil.session import materialize

#: How pieces write a space.
SPACE = "▁"
#: Cuts whose alignment a task keeps at hand.
KEPT_CUTS = 400_000
#: Cuts longer than this are encoded alone, by an encoder that takes white space of any length.
LONG_CUT = 1000
RESULT = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_LOW = (1 << 32) - 1


class ByteTokens:
    """A byte-level BPE in which special tokens' names are plain text."""

    def __init__(self, definition: str) -> None:
        tokenizer, to_byte = json.loads(definition), byte_characters()
        special = {t["content"] for t in tokenizer["added_tokens"]}
        ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in tokenizer["model"]["vocab"].items() if t not in special}
        self.short = Encoding("short", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.definition = json.dumps(tokenizer | {"added_tokens": []})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    @cached_property
    def long(self) -> Callable[[str], bytes]:
        """The encoder for long cuts. Most tasks never need it, and it takes much memory."""
        return Encoder(self.definition).encode

    def encode(self, text: str, long: bool) -> np.ndarray:
        return np.frombuffer(self.long(text), "<u4").astype(np.int64) if long else np.array(self.short(text), np.int64)


class PieceTokens:
    """A model of sentence pieces that falls back to bytes."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the model has pieces that go on after a space or line feed")
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]

    def encode(self, text: str) -> np.ndarray:
        """Tokens of a text that begins with a space or line feed. The model gets a letter before it, which is taken off."""
        ids = self.model.encode("x" + text, num_threads=1)
        put_before = 0
        while put_before < 2:
            put_before += len(self.bytes[ids.pop(0)])
        return np.array(ids, np.int64)


def coalesce(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, group): intervals by start and end, and the number of the group that each belongs to, in that order."""
    order = np.lexsort((ends, starts))
    furthest = np.maximum.accumulate(ends[order])
    return order, np.cumsum(np.concatenate(([0], starts[order][1:] >= furthest[:-1])))[: len(order)]


def cut_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(cuts, bounds): texts cut before each space or line feed that follows other text, and where each text's cuts begin.

    After a few characters of the same lead bytes as rare kinds of white space, no cut is made.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    at = np.flatnonzero((data == 32) | (data == 10))
    at = at[at > 2]
    last, second, third = data[at - 1], data[at - 2], data[at - 3]
    white = (last <= 32) & ((last >= 28) | (last >= 9) & (last <= 13))
    white |= (last >= 128) & ((second == 0xC2) | (third >= 0xE1) & (third <= 0xE3))
    cuts = np.union1d(at[~white], offsets[:-1][np.diff(offsets) > 0])
    ends = pa.py_buffer(np.append(cuts, len(data)).astype(np.int64))
    return pa.LargeStringArray.from_buffers(len(cuts), ends, pa.py_buffer(data)), np.searchsorted(cuts, offsets)


class Aligner:
    """Aligns texts' tokens of a byte-level BPE (a) with those of sentence pieces (b)."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.a, self.b = ByteTokens(byte_level), PieceTokens(pieces)
        self.lengths = [np.array([len(t) for t in side.bytes], np.int64) for side in (self.a, self.b)]
        self.names = pa.array([str(i) for i in range(max(map(len, self.lengths)))], pa.large_string())
        self.known: dict[str, int] = {}
        self.cuts = self._align_cuts([])

    def align(self, texts: pa.Array) -> pa.Array:
        """One row of RESULT for each text. Texts: large strings without nulls."""
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        cuts, bounds = cut_texts(pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, spaced))
        coded = cuts.dictionary_encode()
        codes = self._find(coded.dictionary.to_pylist())[coded.indices.to_numpy()]

        n = len(texts)
        text_of = np.repeat(np.arange(n), np.diff(bounds))
        changed = segment_sums(self.cuts.field("changed").to_numpy(zero_copy_only=False)[codes], bounds) > 0
        kept = ~changed[text_of]
        codes, text_of = codes[kept], text_of[kept]
        bounds = np.searchsorted(text_of, np.arange(n + 1))
        sums = [pa.array(segment_sums(self.cuts.field(c).to_numpy()[codes], bounds)) for c in _COUNTS]
        names = pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), self.cuts.field("groups").take(pa.array(codes)))
        names = pc.binary_join(names, pa.scalar(";", pa.large_string())).cast(pa.string())
        return pa.StructArray.from_arrays([*sums, names, *self._pairs_of_texts(codes, text_of, n)], [*_COUNTS, "groups", "pairs", "times"])

    def _find(self, cuts: list[str]) -> np.ndarray:
        """Where `self.cuts` holds each of these distinct cuts. New ones are aligned first."""
        new = [c for c in cuts if c not in self.known]
        if len(self.known) + len(new) > KEPT_CUTS:
            self.known, self.cuts, new = {}, self.cuts[:0], cuts
        # Cuts that the encoders take only alone come last.
        new = sorted(new, key=_is_odd)
        self.known |= {c: i for i, c in enumerate(new, len(self.known))}
        self.cuts = pa.concat_arrays([self.cuts, self._align_cuts(new)])
        return np.array([self.known[c] for c in cuts], np.int64)

    def _encode(self, cuts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], list[int]]:
        """Ids and ends of both sides' tokens over the cuts' joined bytes, and the cuts that side b changes.

        Ordinary cuts are joined into one text. Where b changes a text, it is halved until the changed cut is alone.
        """
        ordinary = next((i for i, c in enumerate(cuts) if _is_odd(c)), len(cuts))
        waiting = [(i, i + 1) for i in range(len(cuts) - 1, ordinary - 1, -1)] + [(0, ordinary)] * (ordinary > 0)
        ids, ends, changed, base = ([], []), ([], []), [], 0
        while waiting:
            start, stop = waiting.pop()
            text = "".join(cuts[start:stop])
            data, b = text.encode(), self.b.encode(text)
            if b"".join([self.b.bytes[i] for i in b.tolist()]) == data:
                for side, tokens in enumerate((self.a.encode(text, stop - start == 1 and len(text) > LONG_CUT), b)):
                    ids[side].append(tokens)
                    ends[side].append(base + np.cumsum(self.lengths[side][tokens]))
            elif stop - start > 1:
                waiting += [((start + stop) // 2, stop), (start, (start + stop) // 2)]
                continue
            else:
                changed.append(start)
            base += len(data)
        nothing = np.zeros(0, np.int64)
        return *([np.concatenate([nothing, *side]) for side in sides] for sides in (ids, ends)), changed

    def _align_cuts(self, cuts: list[str]) -> pa.StructArray:
        """For each cut: whether b changes it, its counts, its groups as text, and its distinct pairs with their links."""
        n = len(cuts)
        ids, ends, changed = self._encode(cuts)
        starts = [e - length[i] for e, length, i in zip(ends, self.lengths, ids, strict=True)]
        order, group = coalesce(np.concatenate(starts), np.concatenate(ends))
        on_b, ids = order >= len(ids[0]), np.concatenate(ids)[order]
        cut_ends = np.cumsum(pc.binary_length(pa.array(cuts, pa.large_string())).to_numpy())
        cut = np.searchsorted(cut_ends, np.concatenate(starts)[order], side="right")

        first = np.flatnonzero(np.diff(group, prepend=-1))
        group_bounds = np.searchsorted(cut[first], np.arange(n + 1))
        in_a, in_b = (np.bincount(group[side], minlength=len(first)) for side in (~on_b, on_b))
        counts = [np.bincount(cut[~on_b], minlength=n), np.bincount(cut[on_b], minlength=n), np.diff(group_bounds), segment_sums(in_a * in_b, group_bounds)]

        rows = np.lexsort((on_b, group))  # stable: tokens of one side keep the order of the text
        sided = on_b[rows].astype(np.int8)
        sign = np.where(np.diff(group, prepend=-1) > 0, 3, np.where(np.diff(sided, prepend=0) > 0, 2, 1))
        sign[np.flatnonzero(np.diff(cut, prepend=-1))] = 0
        signs = pa.array(["", ",", "|", ";"], pa.large_string()).take(pa.array(sign))
        none = pa.scalar("", pa.large_string())
        parts = pc.binary_join_element_wise(signs, self.names.take(pa.array(ids[rows])), none)
        names = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(np.searchsorted(cut, np.arange(n + 1)), pa.int64()), parts), none)

        pair_group, pairs, times = _pairs_of_groups(group, ids, on_b, len(first))
        pair_bounds = pa.array(np.searchsorted(pair_group, group_bounds), pa.int64())
        lists = [pa.LargeListArray.from_arrays(pair_bounds, pa.array(v, pa.int64())) for v in (pairs, times)]
        is_changed = np.zeros(n, bool)
        is_changed[changed] = True
        return pa.StructArray.from_arrays([pa.array(is_changed), *(pa.array(c, pa.int64()) for c in counts), names, *lists], ["changed", *_COUNTS, "groups", "pairs", "times"])

    def _pairs_of_texts(self, codes: np.ndarray, text_of: np.ndarray, n: int) -> list[pa.Array]:
        """Distinct pairs of each text, and how many links each has."""
        pairs, times = self.cuts.field("pairs"), self.cuts.field("times").values.to_numpy()
        bounds, pairs = pairs.offsets.to_numpy(), pairs.values.to_numpy()
        sizes = np.diff(bounds)[codes]
        entry = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - bounds[codes], sizes)
        width, found = len(self.lengths[1]), pairs[entry]
        every = len(self.lengths[0]) * width
        key = np.repeat(text_of, sizes) * every + (found >> 32) * width + (found & _LOW)
        order = np.argsort(key)
        key = key[order]
        new = np.flatnonzero(np.diff(key, prepend=-1))
        links = np.add.reduceat(times[entry][order], new) if len(new) else new
        text, pair = np.divmod(key[new], every)
        offsets = pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32())
        return [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int64())) for v in ((pair // width << 32) | pair % width, links)]


def _is_odd(cut: str) -> bool:
    return len(cut) > LONG_CUT or cut[-1].isspace() or SPACE in cut


def _pairs_of_groups(group: np.ndarray, ids: np.ndarray, on_b: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair, links) for each group's distinct pairs. A long group may repeat few tokens very often."""
    (a, a_times), (b, b_times) = (np.unique((group[s] << 32) | ids[s], return_counts=True) for s in (~on_b, on_b))
    b_bounds = np.searchsorted(b >> 32, np.arange(groups + 1))
    partners = np.diff(b_bounds)[a >> 32]
    at = np.repeat(np.arange(len(a)), partners)
    other = np.arange(len(at)) - (np.cumsum(partners) - partners)[at] + b_bounds[a[at] >> 32]
    return a[at] >> 32, ((a[at] & _LOW) << 32) | (b[other] & _LOW), a_times[at] * b_times[other]


@lru_cache(1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def read_tokenizers(spark: SparkSession, byte_level: str, pieces: str) -> tuple[str, bytes]:
    """The contents of a byte-level BPE tokenizer file and of a sentence-piece model, from local or shared paths."""
    if os.path.exists(pieces):
        with open(pieces, "rb") as file:
            return read_tokenizer(spark, byte_level), file.read()
    return read_tokenizer(spark, byte_level), bytes(spark.read.format("binaryFile").load(pieces).first()["content"])


def align(text: Column, tokenizers: tuple[str, bytes]) -> Column:
    """The alignment of a text, as a struct of RESULT.

    groups lists the token ids of each group in order, such as `5,7|3;8|4,9`. pairs holds each distinct pair of linked
    tokens as a * 2^32 + b, and times the number of its links.
    """

    @F.arrow_udf(RESULT)
    def run(texts: pa.Array) -> pa.Array:
        aligner = _aligner(*tokenizers)
        done = [aligner.align(part) for part in chunks(texts)]
        return pa.concat_arrays(done) if done else aligner.align(texts.cast(pa.large_string()))

    return run.asNondeterministic()(text)


def count_pairs(aligned: DataFrame, pairs: str = "pairs") -> DataFrame:
    """(pair, documents, best) for every pair of linked tokens.

    documents: how many rows of `aligned` hold the pair. best: whether no pair with the same a has more; ties are all
    best. One token has at most as many partners as the other vocabulary has tokens.
    """
    counts = aligned.select(F.explode(pairs).alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.withColumn("best", F.col("documents") == most)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Each row of `aligned`, whose columns pairs and times give way to two sums over its links.

    count_sum: the documents that hold the link's pair. n_best: links with the best pair of their a.
    """
    row, count_sum, n_best = (free_name(aligned, name) for name in ("row", "count_sum", "n_best"))
    rows = materialize(aligned.withColumn(row, F.monotonically_increasing_id()))
    links = rows.select(F.col(row).alias("row"), F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    rated = join_by_frequency(links, materialize(count_pairs(rows)), ["pair"], "documents").groupBy(F.col("row").alias(row)).agg(
        F.sum(F.col("times") * F.col("documents")).alias(count_sum), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias(n_best)
    )
    return rows.drop("pairs", "times").join(rated, row, "left").drop(row).fillna(0, [count_sum, n_best])
