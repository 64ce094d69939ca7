"""Vectorised word handling on Arrow text columns.

A word is a maximal run of characters other than ASCII white space.  All
functions work on whole texts; long inputs are cut into slices of whole
documents so that the memory a task needs does not grow with its input.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 8 << 20


@dataclass
class Words:
    """Words of a slice of documents, as codes into the distinct words.

    Document ``i`` holds the words ``codes[offsets[i]:offsets[i + 1]]``.
    """

    codes: np.ndarray
    offsets: np.ndarray
    distinct: list[str]


def text_slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into slices of about ``size`` bytes of its column ``text``; null texts become empty."""
    texts = pc.fill_null(batch.column(batch.schema.get_field_index("text")), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def code_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into words at ASCII white space: codes, offsets and distinct words as in ``Words``."""
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64))
    filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    kept = np.concatenate(([0], np.cumsum(filled)))
    offsets = kept[np.concatenate(([0], ends))]
    coded = flat.filter(pa.array(filled)).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return codes, offsets, coded.dictionary


def split_words(texts: pa.Array) -> Words:
    """Split texts into words at ASCII white space."""
    codes, offsets, distinct = code_words(texts)
    return Words(codes, offsets, distinct.to_pylist())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words, seed: int = 0) -> np.ndarray:
    """A 64-bit hash for each word of the slice, in text order."""
    digest = xxhash.xxh3_64_intdigest
    table = np.fromiter((digest(w, seed) for w in words.distinct), np.uint64, len(words.distinct))
    return table[words.codes] if len(table) else np.zeros(0, np.uint64)


def window_hashes(hashes: np.ndarray, size: int, base: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words, by a polynomial in ``base``.

    Doubling builds the window from runs whose lengths are powers of two, so
    the cost per position grows with the logarithm of ``size``.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    run, length, power = hashes, 1, np.uint64(base)
    out, covered = None, 0
    with np.errstate(over="ignore"):
        while True:
            if size & length:
                part = run[covered : covered + n]
                out = part.copy() if out is None else out * power + part
                covered += length
            if length * 2 > size:
                return out
            run = run[:-length] * power + run[length:]
            length, power = length * 2, power * power


def int64(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))
