"""Words of text columns as integer codes, in chunks of bounded size, for use inside Arrow functions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space, which separates words; every other character belongs to a word.
WHITE_SPACE = " \t\n\v\f\r"
#: Text handled at once. A longer single text forms a chunk of its own.
CHUNK_BYTES = 4 << 20


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into slices of about chunk_bytes, with nulls as empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + chunk_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """Words of several texts: codes into `distinct`, and where each text's words begin and end."""

    codes: np.ndarray
    bounds: np.ndarray
    distinct: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The position of the text that each word is from."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def sums(self, values: np.ndarray, kind: type = np.int64) -> np.ndarray:
        """Sum of one value per word, for each text."""
        return segment_sums(values, self.bounds, kind)


def segment_sums(values: np.ndarray, bounds: np.ndarray, kind: type = np.int64) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i + 1]], with 0 for empty segments."""
    out = np.zeros(len(bounds) - 1, kind)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], dtype=out.dtype)
    return out


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts without nulls at ASCII white space. lower: turn A-Z into a-z first."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    offsets = lists.offsets.to_numpy()
    values = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
    filled = pc.greater(pc.binary_length(values), 0)
    before = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))
    coded = values.filter(filled).dictionary_encode()
    return Words(coded.indices.to_numpy(), before[offsets - offsets[0]], coded.dictionary)
