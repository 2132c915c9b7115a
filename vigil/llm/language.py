"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts up to ORDER bytes long. A byte unseen after the longest context costs an
escape, and the next shorter context decides among the bytes that remain possible. So the probabilities of all bytes
after any context add up to 1, and a text's code length under a language is exact. The shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.frames import free_name, join_small
from vigil.llm.words import chunks, segment_sums
from vigil.session import materialize

#: Longest context in bytes. A context and its next byte fit in four bytes.
ORDER = 3
#: Contexts with their next byte that are rarer in their language are left to shorter contexts, which count them too. So
#: each level of a language's tree has at most 1 / LEAST_SHARE entries, however much text it was counted over.
LEAST_SHARE = 2e-6
UNKNOWN = "und"
#: A text is foreign to a language if its bits a byte lie above the upper quartile of the language's own texts by so many
#: times the distance between the quartiles, or that share of the upper quartile if the distance is smaller.
FAR_OUT, LEAST_SPREAD = 3.0, 0.1

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte (A-Z as a-z) with the three before it as one number, and the bounds of each text.

    Before the start of a text stand zeros.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = _FOLD[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]].astype(np.uint32)
    bounds, codes = offsets - offsets[0], data.copy()
    for back in range(1, ORDER + 1):
        codes[back:] |= data[:-back] << np.uint32(8 * back)
    for place in range(ORDER):
        first = bounds[:-1][np.diff(bounds) > place] + place
        codes[first] &= np.uint32(2 ** (8 * (place + 1)) - 1)
    return codes, bounds


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, index = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(index, np.concatenate([p[1] for p in parts]), len(codes)).astype(np.int64)


def count_windows(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, code, n): how often each byte follows each context, over all whole texts with a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list] = {}
        for batch in batches:
            coded = batch.column(1).dictionary_encode()
            for number, language in enumerate(coded.dictionary.to_pylist()):
                rows = np.flatnonzero(coded.indices.to_numpy() == number)
                for part in chunks(batch.column(0).take(pa.array(rows))):
                    found = pa.array(byte_windows(part)[0]).dictionary_encode()
                    n = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))
                    parts = seen.setdefault(language, [])
                    parts.append((found.dictionary.to_numpy(), n))
                    if len(parts) > 8:
                        seen[language] = [_merge(parts)]
        for language, parts in seen.items():
            codes, n = _merge(parts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(n)], ["lang", "code", "n"])

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    return rows.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


class ContextTree:
    """Frozen counts of one language: for each length of context, what follows it and what the longer one rules out."""

    def __init__(self, counted: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """counted: codes in rising order and their counts for each length of context, the longest first."""
        self.levels: list[dict[str, np.ndarray]] = []
        for length, (codes, n) in zip(range(ORDER, -1, -1), counted, strict=True):
            contexts, at = np.unique(codes >> 8, return_inverse=True)
            level = {"codes": codes, "n": n, "contexts": contexts, "total": np.bincount(at, n), "kinds": np.bincount(at)}
            if self.levels:  # how often bytes that the longer context knows follow this one
                longer = self.levels[-1]
                there = n[np.searchsorted(codes, longer["codes"] & (256 ** (length + 1) - 1))]
                longer["below"] = np.bincount(np.searchsorted(longer["contexts"], longer["codes"] >> 8), there)
            self.levels.append(level)

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Code length of each byte after its context."""
        codes = codes.astype(np.int64)
        bits, open_ = np.zeros(len(codes)), np.arange(len(codes))
        known, ruled_out = np.zeros(len(codes)), np.zeros(len(codes))  # bytes ruled out, and their count at this level
        for length, level in zip(range(ORDER, -1, -1), self.levels, strict=True):
            here = codes[open_] & (256 ** (length + 1) - 1)
            context = np.searchsorted(level["contexts"], here >> 8).clip(max=len(level["contexts"]) - 1)
            seen_context = level["contexts"][context] == here >> 8
            entry = np.searchsorted(level["codes"], here).clip(max=len(level["codes"]) - 1)
            hit = level["codes"][entry] == here
            new = np.where(seen_context, level["kinds"][context] - known[open_], 0)
            whole = np.where(seen_context, level["total"][context] - ruled_out[open_], 0) + new
            with np.errstate(divide="ignore", invalid="ignore"):
                cost = -np.log2(np.where(hit, level["n"][entry], new) / whole)
            bits[open_] += np.where(new > 0, cost, 0)
            missed = ~hit
            open_, context, seen_context = open_[missed], context[missed], seen_context[missed]
            known[open_] = np.where(seen_context, level["kinds"][context], 0)
            if length:
                ruled_out[open_] = np.where(seen_context, level["below"][context], 0)
        bits[open_] += np.log2(256 - known[open_])
        return bits


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, ContextTree]:
    """A context tree for each language tag in docs, from counts over all their whole texts."""
    windows = count_windows(docs, text, lang).select("lang", "n", "code", F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("length"))
    code = F.expr("code & (shiftleft(1L, 8 * (length + 1)) - 1)")
    counts = materialize(windows.groupBy("lang", "length", code.alias("code")).agg(F.sum("n").alias("n")))
    totals = counts.where("length = 0").groupBy("lang").agg(F.sum("n").alias("total"))
    common = join_small(counts, totals, lambda a, b: a["lang"] == b["lang"]).where(F.col("n") >= LEAST_SHARE * F.col("total"))
    trees = {}
    for name, rows in common.select("lang", "length", "code", "n").toPandas().sort_values("code").groupby("lang"):
        levels = [rows[rows["length"] == length] for length in range(ORDER, -1, -1)]
        trees[name] = ContextTree([(level["code"].to_numpy(), level["n"].to_numpy()) for level in levels])
    return trees


def identify_language(text: Column, trees: dict[str, ContextTree]) -> Column:
    """A struct of `lang`, the language under which the whole text has the shortest code, its `score`, and `bits` a byte.

    The score is the probability of that language if all are equally likely beforehand. A text that is null, empty or
    without any letter, and any text if no language was learned, is UNKNOWN with score 0. Ties go to the first tag.
    """
    names = sorted(trees)

    @F.arrow_udf("struct<lang:string, score:double, bits:double>")
    def identify(texts: pa.Array) -> pa.Array:
        best, score, needed = [], [], []
        for part in chunks(texts):
            codes, bounds = byte_windows(part)
            coded = pa.array(codes).dictionary_encode()
            index, distinct = coded.indices.to_numpy(), coded.dictionary.to_numpy()
            bits = np.array([segment_sums(trees[name].bits(distinct)[index], bounds, float) for name in names])
            best.append(bits.argmin(0))
            needed.append(bits.min(0) / np.maximum(np.diff(bounds), 1))
            score.append(1 / np.exp2(np.maximum(bits.min(0) - bits, -1000)).sum(0))
        tags = pa.array(names, pa.string()).take(pa.array(np.concatenate(best) if best else np.zeros(0, int)))
        numbers = [pa.array(np.concatenate(values) if values else np.zeros(0)) for values in (score, needed)]
        return pa.StructArray.from_arrays([tags, *numbers], ["lang", "score", "bits"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits"))
    if not names:
        return unknown
    return F.when(text.rlike(r"\p{L}"), identify.asNondeterministic()(text)).otherwise(unknown)


def with_language(docs: DataFrame, trees: dict[str, ContextTree], text: str = "text") -> DataFrame:
    """Every row of docs with a column `language` (or _language, if docs has one), as identify_language gives it."""
    return docs.withColumn(free_name(docs, "language"), identify_language(F.col(text), trees))


def code_lengths(text: Column, lang: Column, trees: dict[str, ContextTree]) -> Column:
    """Bits a byte of each whole text under the language named beside it; null for empty texts and unlearned languages."""

    @F.arrow_udf("double")
    def measure(texts: pa.Array, langs: pa.Array) -> pa.Array:
        out, start, names = np.full(len(texts), np.nan), 0, np.array(langs.to_pylist(), object)
        for part in chunks(texts):
            for name in set(names[start : start + len(part)]) & set(trees):
                rows = np.flatnonzero(names[start : start + len(part)] == name)
                codes, bounds = byte_windows(part.take(pa.array(rows)))
                coded = pa.array(codes).dictionary_encode()
                bits = segment_sums(trees[name].bits(coded.dictionary.to_numpy())[coded.indices.to_numpy()], bounds, float)
                size = np.diff(bounds)
                out[start + rows[size > 0]] = bits[size > 0] / size[size > 0]
            start += len(part)
        return pa.array(out, from_pandas=True)

    return measure.asNondeterministic()(text, lang)


def fit_limits(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, float]:
    """The most bits a byte that a text in each language may need, learned from all texts with its tag.

    Each half of the texts is measured by trees of the other half, since a tree knows the texts that it was counted over.
    Copies of a text are in the same half.
    """
    tagged = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    half, needed = F.xxhash64("text") % 2 == 0, []
    for own, other in ((half, ~half), (~half, half)):
        needed.append(tagged.where(own).select("lang", code_lengths(F.col("text"), F.col("lang"), fit_languages(tagged.where(other))).alias("bits")))
    quartiles = F.percentile_approx("bits", F.array(F.lit(0.25), F.lit(0.75)), F.lit(1000))
    rows = needed[0].union(needed[1]).where("bits is not null").groupBy("lang").agg(quartiles.alias("q")).collect()
    return {r["lang"]: r["q"][1] + FAR_OUT * max(r["q"][1] - r["q"][0], LEAST_SPREAD * r["q"][1]) for r in rows}
