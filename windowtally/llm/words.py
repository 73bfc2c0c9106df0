"""Word hashes of text batches, computed on whole byte buffers with numpy.

The functions here run inside Arrow-batched tasks. A batch of texts becomes one
byte buffer; words, their 64-bit hashes and the hashes of word windows are
found with a few array passes and no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that end a word: ASCII white space.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes that end a word when only a-z, 0-9 and non-ASCII characters count, after lower-casing.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SLICE_BYTES = 1_000_000

_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_WORD_BASE_INVERSE = np.uint64(pow(int(_WORD_BASE), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of some texts in order: text ``i`` has words ``first[i]`` up to ``first[i + 1]``."""

    data: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def split_words(texts: list[str | None], delimiters: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """Words of ``texts`` with a hash for each; null texts have none."""
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    data = b"\n".join(encoded) + b"\n"
    if lower:
        data = data.translate(ASCII_LOWER)
    buffer = np.frombuffer(data, np.uint8)
    in_word = np.ones(256, bool)
    in_word[list(delimiters)] = False
    inside = in_word[buffer]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.concatenate([[0], np.cumsum([len(x) + 1 for x in encoded])])
    first = np.searchsorted(starts, text_starts)
    if not len(starts):
        return Words(data, np.empty(0, np.uint64), starts, ends, first)
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    powers = np.full(int(lengths.max()), _BYTE_BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    place = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
    hashes = np.add.reduceat(_BYTE_CODES[buffer[inside]] * powers[place], offsets)
    return Words(data, mix(hashes + lengths.astype(np.uint64)), starts, ends, first)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive entries, by doubling run lengths."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, covered, part, length, power = np.zeros(count, np.uint64), 0, hashes, 1, _WORD_BASE
    scale = np.uint64(1)
    with np.errstate(over="ignore"):
        while True:
            if size & length:
                total = total + scale * part[covered:covered + count]
                scale, covered = scale * power, covered + length
            if covered == size:
                return mix(total)
            part = part[:-length] + power * part[length:]
            length, power = length * 2, power * power


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, base)]), dtype=np.uint64)


class RunHashes:
    """Hashes of any runs of consecutive words, with or without one word left out, from prefix sums."""

    def __init__(self, hashes: np.ndarray):
        self._up, self._down = _powers(_WORD_BASE, len(hashes)), _powers(_WORD_BASE_INVERSE, len(hashes))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self._up[:-1], dtype=np.uint64)])

    def _plain(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._down[starts]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the words from each start up to its end."""
        return mix(self._plain(starts, ends) + (ends - starts).astype(np.uint64))

    def without(self, starts: np.ndarray, ends: np.ndarray, left_out: np.ndarray) -> np.ndarray:
        """The same, as if the word at ``left_out`` weren't there."""
        joined = self._plain(starts, left_out) + self._plain(left_out + 1, ends) * self._up[left_out - starts]
        return mix(joined + (ends - starts - 1).astype(np.uint64))


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every run of ``size`` consecutive entries."""
    length = 1
    while length * 2 <= size:
        values, length = np.minimum(values[:-length], values[length:]), length * 2
    return np.minimum(values[:len(values) - (size - length)], values[size - length:]) if size > length else values


def slices(batches: Iterator[pa.RecordBatch], *texts: str, size: str | None = None) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each piece stay near ``SLICE_BYTES``; one text is never cut.

    ``texts`` names the columns of texts, ``text`` if none is given. ``size`` names a column that holds the bytes of each text, if the texts themselves are packed.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = [batch.column(size)] if size else [pc.binary_length(batch.column(name)) for name in texts or ["text"]]
        piece = np.cumsum(sum(pc.fill_null(column, 0).to_numpy(zero_copy_only=False).astype(np.int64) for column in sizes)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
