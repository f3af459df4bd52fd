"""Vectorised word splitting and hashing over Arrow text columns.

Words are runs of bytes other than space and tab to carriage return
(``[^\\x20\\x09-\\x0D]+``). Each gets a 64-bit hash: a polynomial in its bytes,
summed per word by numpy, so no Python loop touches single words. Texts are
processed in blocks cut at document ends, which bounds the working memory by a
few times the longest text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
#: Words are hashed in pieces of about so many bytes, as each byte takes some 40 bytes of memory meanwhile.
_HASHED_BYTES = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PUNCTUATION = np.array([chr(i).isprintable() and not chr(i).isalnum() for i in range(128)] + [False] * 128)
_CONTROLS = np.array([i < 32 or i == 127 for i in range(256)])
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_to(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        _powers = np.concatenate([np.ones(1, np.uint64), np.full(2 * length, _STEP)]).cumprod(dtype=np.uint64)
    return _powers


@dataclass
class Words:
    """Words of several texts in a row; text ``i`` owns ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray  #: byte offsets in ``data``
    first: np.ndarray
    data: np.ndarray

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def runs(self, size: int, begin: int = 0, end: int | None = None) -> np.ndarray:
        """Hashes of the runs of ``size`` words that start from ``begin`` to ``end``, also of those that reach into the next text."""
        last = max(0, len(self.hashes) - size + 1)
        count = max(0, (last if end is None else min(end, last)) - begin)
        total = np.zeros(count, np.uint64)
        for i in range(begin, begin + size):
            total *= _STEP
            total += self.hashes[i : i + count]
        return mix(total)

    def inside(self, size: int) -> np.ndarray:
        """Where runs of ``size`` words inside one text start."""
        counts = np.diff(self.first)
        runs = np.maximum(counts - size + 1, 0)
        return np.flatnonzero(np.repeat(np.tile([True, False], len(counts)), np.column_stack([runs, counts - runs]).ravel()))


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its values; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def split_blocks(texts: pa.Array, limit: int = BLOCK_BYTES):
    """Slices ``(from, to)`` of the texts with about ``limit`` bytes each."""
    _, offsets = text_buffers(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
        yield begin, end
        begin = end


def split_words(texts: pa.Array, lower: bool = False, punctuation: bool = True, controls: bool = True) -> Words:
    """Split and hash the words of all ``texts``.

    ``lower`` folds A-Z first; without ``punctuation``, ASCII marks part words as spaces do,
    and without ``controls``, so do ASCII control characters.
    """
    gap = _SPACE if punctuation else _SPACE | _PUNCTUATION
    gap = gap if controls else gap | _CONTROLS
    table = np.where(gap, np.uint64(0), _CODES)
    if lower:
        table[65:91] = table[97:123]
    buffer, offsets = text_buffers(texts)
    data = buffer[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64), data)
    word = ~gap[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = word[edges]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, first, data)
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.append(np.unique(np.searchsorted(starts, np.arange(starts[0], starts[-1] + 1, _HASHED_BYTES))), len(starts))
    edges = np.append(starts, len(data))
    for some in map(slice, cuts[:-1], cuts[1:]):
        # A word's sum also runs over the white space behind it, whose codes are 0.
        own, begin, end = starts[some], edges[some.start], edges[some.stop]
        reach = np.diff(np.append(own, end))
        place = np.arange(begin, end) - np.repeat(own, reach)
        codes = table[data[begin:end]]
        codes *= _powers_to(int(reach.max()))[place]
        hashes[some] = np.add.reduceat(codes, own - begin)
    return Words(mix(hashes), starts, first, data)
