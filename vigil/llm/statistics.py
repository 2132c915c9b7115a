"""Statistics of whole texts that quality rules and quality scores are built from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.llm.words import WHITE_SPACE, Words, chunks, segment_sums, split_words

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Words in a window that is looked up for repetition.
REPEAT_WINDOW = 5
#: Distinct words are counted in blocks of so many words, so that their share doesn't fall with a text's length.
DISTINCT_BLOCK = 100
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = (
    "mean_word_chars", "symbols_per_word", "repeat_share", "dup_lines_per_100_words", "distinct_share",
    "next_same_share", "upper_share", "digit_share", "mark_share", "shout_share", "words_per_line",
)
SCHEMA = ", ".join([f"{name} bigint" for name in COUNTS] + [f"{name} double" for name in RATIOS])

_CLASSES = {"space": WHITE_SPACE, "symbol": SYMBOLS, "mark": ".,;:!?\"'()-", "shout": "!?", "line": "\n"}
_UPPER, _DIGIT = (np.zeros(256, bool) for _ in range(2))
_UPPER[ord("A") : ord("Z") + 1] = True
_DIGIT[ord("0") : ord("9") + 1] = True


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


_TABLES = {name: _table(characters) for name, characters in _CLASSES.items()} | {"upper": _UPPER, "digit": _DIGIT}
_TABLES["more"] = (np.arange(256) & 0xC0) == 0x80  # continuation bytes, which start no character


def repeated_words(words: Words, width: int = REPEAT_WINDOW) -> np.ndarray:
    """Words of each text that lie in a window of `width` words found twice or more in that text."""
    n, texts = len(words.codes), words.texts
    if n < width:
        return np.zeros(len(words.bounds) - 1, np.int64)
    keys = texts[: n - width + 1].astype(np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):  # a 64-bit mix of the window's exact word codes
            keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
            keys += words.codes[k : n - width + 1 + k].astype(np.uint64) + np.uint64(1)
    inside = np.flatnonzero(texts[: n - width + 1] == texts[width - 1 :])
    coded = pa.array(keys[inside]).dictionary_encode().indices.to_numpy()
    again = inside[np.bincount(coded, minlength=1)[coded] > 1]
    steps = np.zeros(n + 1, np.int64)
    steps[again] += 1
    steps[again + width] -= 1
    return words.sums((np.cumsum(steps[:-1]) > 0).astype(np.int64))


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a / np.maximum(b, 1)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """All statistics of a column of texts without nulls."""
    words = split_words(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    n = {name: segment_sums(table[data], offsets - offsets[0]) for name, table in _TABLES.items()}
    n_words, chars = words.counts, np.diff(offsets) - n["more"]
    word_chars = chars - n["space"]
    within = np.arange(len(words.codes)) - np.repeat(words.bounds[:-1], n_words)
    blocks = np.concatenate(([0], np.cumsum(within % DISTINCT_BLOCK == 0)))[1:]
    coded = pa.array(blocks * max(len(words.distinct), 1) + words.codes).dictionary_encode().indices.to_numpy()
    first = np.concatenate(([True], coded[1:] > np.maximum.accumulate(coded)[:-1])) if len(coded) else np.zeros(0, bool)
    same = words.codes[1:] == words.codes[:-1]
    same = np.concatenate(([False], same & (within[1:] > 0))) if len(coded) else np.zeros(0, bool)
    dup_lines = np.fromiter(map(_repeated_lines, texts.to_pylist()), np.int64, len(texts))
    repeat = repeated_words(words)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": n["symbol"], "n_dup_lines": dup_lines, "n_repeat_words": repeat,
        "mean_word_chars": _ratio(word_chars, n_words), "symbols_per_word": _ratio(n["symbol"], n_words),
        "repeat_share": _ratio(repeat, n_words), "dup_lines_per_100_words": 100 * _ratio(dup_lines, n_words),
        "distinct_share": _ratio(words.sums(first), n_words),
        "next_same_share": _ratio(words.sums(same), n_words), "upper_share": _ratio(n["upper"], word_chars),
        "digit_share": _ratio(n["digit"], word_chars), "mark_share": _ratio(n["mark"], word_chars),
        "shout_share": _ratio(n["shout"], word_chars), "words_per_line": n_words / (n["line"] + 1),
    }


def text_statistics(text: Column) -> Column:
    """A struct of COUNTS and RATIOS of each whole text; null counts as empty. All are 0 for a text without words."""

    @F.arrow_udf(f"struct<{', '.join(f.replace(' ', ':', 1) for f in SCHEMA.split(', '))}>")
    def statistics(texts: pa.Array) -> pa.Array:
        parts = [measure(part) for part in chunks(texts)]
        names = COUNTS + RATIOS
        columns = [np.concatenate([part[name] for part in parts]) if parts else np.zeros(0) for name in names]
        kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(RATIOS)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return statistics.asNondeterministic()(text)
