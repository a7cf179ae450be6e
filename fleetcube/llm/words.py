"""Words, lines and word sequences of whole Arrow text columns as numpy arrays.

The operators of this package that look at every word of a corpus work on
batches of documents at once: the UTF-8 bytes of a block of texts lie in one
array, and words are spans of it with a 64-bit hash each. Blocks are bounded in
bytes, so memory does not depend on how many documents a batch holds; only a
single longer text makes a longer block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from .workers import kept

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

BLOCK_BYTES = 4_000_000
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)
# The lowest 0 to 8 bytes of a little-endian word.
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


@dataclass
class TextBlock:
    """Consecutive documents: their bytes (padded with 8 zero bytes) and where each begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole documents; null counts as empty text."""
    kept("plain text", dict)
    column = column.fill_null("").cast(pa.large_string())
    _, where, raw = column.buffers()
    offsets = np.frombuffer(where, np.int64, len(column) + 1, 8 * column.offset)
    raw = memoryview(raw) if raw is not None else memoryview(b"")
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        part = bytes(raw[offsets[first]:offsets[last]])
        part = (part.translate(LOWER) if lower else part) + bytes(8)
        yield TextBlock(first, np.frombuffer(part, np.uint8), offsets[first:last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and documents of the maximal runs of ``inside`` that stay within one document."""
    size = int(offsets[-1])
    inside = inside[:size]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    before = np.ones(size, bool)
    before[1:] = ~inside[:-1]
    after = np.ones(size, bool)
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def word_spans(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words are the longest runs without ASCII white space."""
    return spans(~SPACES[block.data], block.offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, eight bytes a step; ``data`` has 8 bytes of padding."""
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64) + _STEP)
    active, at = np.flatnonzero(left > 0), starts
    while len(active):
        rest = left[active]
        piece = eights[at[active]] & _LOW_BYTES[np.minimum(rest, 8)]
        hashes[active] = mix((hashes[active] ^ piece) * _STEP + np.uint64(1))
        at, left = at + 8, left - 8
        active = active[rest > 8]
    return hashes


def windows(hashes: np.ndarray, documents: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``width`` consecutive words of one document, and the index of its first word."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    whole = np.flatnonzero(documents[:count] == documents[width - 1:])
    joined = np.full(len(whole), np.uint64(width))
    for k in range(width):
        joined = mix((joined ^ hashes[whole + k]) * _STEP + np.uint64(1))
    return joined, whole


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each document's sorted distinct runs of ``width`` lower-cased words.

    Fewer words than ``width`` make one run of all of them; no word, no run.
    """
    for block in text_blocks(column, lower=True):
        starts, ends, documents = word_spans(block)
        hashes = hash_spans(block.data, starts, ends)
        runs, first = windows(hashes, documents, width)
        words = np.searchsorted(documents, np.arange(len(block) + 1))
        cuts = np.searchsorted(first, words)
        for k in range(len(block)):
            if cuts[k] < cuts[k + 1]:
                yield np.unique(runs[cuts[k]:cuts[k + 1]])
            else:
                few = hashes[words[k]:words[k + 1]]
                yield windows(few, np.zeros(len(few)), len(few))[0] if len(few) else few
