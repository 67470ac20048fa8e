"""Words and shingles of whole Arrow batches as numpy arrays.

A batch of texts is handled as one byte array, so a task never runs Python code
per word. Words get 64-bit hashes from prefix sums of a polynomial, taken block
by block: beside the text itself, memory follows the number of words, also for
a single very long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18  # positions hashed at a time
SLICE_BYTES = 1 << 20  # text handled at a time; one longer text stays whole
BASE = 0x9E3779B97F4A7C15 | 1
MASK = (1 << 64) - 1


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS = _powers(BASE)
INVERSE = pow(BASE, -1, 1 << 64)
INVERSES = _powers(INVERSE)

_seeded = np.random.default_rng(20)
BYTE_VALUES = _seeded.integers(1, 1 << 63, 256, np.uint64)
LOWERED_VALUES = BYTE_VALUES.copy()  # A-Z hash like a-z, other letters as they are
LOWERED_VALUES[65:91] = BYTE_VALUES[97:123]

# Bytes inside a word. UTF-8 bytes from 128 up belong to non-ASCII characters.
SPACED = np.ones(256, bool)  # words end at ASCII white space
SPACED[[9, 10, 11, 12, 13, 32]] = False
ALNUM = np.zeros(256, bool)  # words are ASCII letters and digits, and all else beyond ASCII
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, done + SLICE_BYTES, "right")))
            yield batch.slice(at, end - at)
            at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, each followed by a newline, and where each
    begins (with the total length last). A null text is empty."""
    text = lambda x: pa.scalar(x, pa.large_string())
    closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), text("")), text("\n"), text(""))
    _, offsets, data = closed.buffers()
    at = np.frombuffer(offsets, np.int64)[closed.offset : closed.offset + len(closed) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def span_hashes(data: np.ndarray, values: np.ndarray | None, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; spans are in order and
    don't overlap. ``values`` maps the elements to numbers."""
    edges = np.empty(2 * len(starts), np.int64)
    edges[::2], edges[1::2] = starts, ends
    sums = np.empty(len(edges), np.uint64)
    back = np.empty(len(edges), np.uint64)
    carry, scale, unscale, done = 0, 1, 1, 0
    for low in range(0, len(data) + 1, BLOCK):
        part = data[low : low + BLOCK]
        prefix = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((values[part] if values is not None else part.astype(np.uint64) + np.uint64(1)) * POWERS[: len(part)], out=prefix[1:])
        end = int(np.searchsorted(edges, low + BLOCK))
        inside = edges[done:end] - low
        sums[done:end] = prefix[inside] * np.uint64(scale) + np.uint64(carry)
        back[done:end] = INVERSES[inside] * np.uint64(unscale)
        carry = (carry + scale * int(prefix[-1])) & MASK
        scale = scale * int(POWERS[BLOCK]) & MASK
        unscale = unscale * int(INVERSES[BLOCK]) & MASK
        done = end
    return mix((sums[1::2] - sums[::2]) * back[::2])


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    padded = np.zeros(len(inside) + 2, np.int8)
    padded[1:-1] = inside
    change = np.diff(padded)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


class Words:
    """The words of a batch of texts: ``hashes``, byte ``starts`` and ``ends``,
    and ``first``, the index of each text's first word (with the count last).
    ``cuts`` finds further positions, given the bytes and the words so far, at which
    words are cut in two."""

    def __init__(self, texts: pa.Array, inside: np.ndarray, values: np.ndarray = BYTE_VALUES, cuts=None):
        self.data, self.offsets = text_bytes(texts)
        self.starts, self.ends = runs(inside[self.data])
        if cuts:
            between = cuts(self.data, self.starts)
            self.starts, self.ends = (np.sort(np.concatenate([x, between])) for x in (self.starts, self.ends))
        self.hashes = span_hashes(self.data, values, self.starts, self.ends)
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def strings(self, at: np.ndarray) -> pa.Array:
        """The words at the given indices, as text."""
        edges = np.empty(2 * len(self.starts), np.int64)
        edges[::2], edges[1::2] = self.starts, self.ends
        spans = pa.Array.from_buffers(pa.large_string(), max(0, len(edges) - 1), [None, pa.py_buffer(edges), pa.py_buffer(self.data)])
        return spans.take(pa.array(2 * at))

    def texts_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive words, one per start position; the
    caller drops those that run past the end of a text."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(BASE) + words[i : i + n]
    return mix(out)


def gram_starts(first: np.ndarray, size: int) -> np.ndarray:
    """True for each word at which ``size`` words of the same text begin."""
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(first[-1])
    return left >= size


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text's words."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of those aren't the first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[:-1]] = same
    return twice | later, later


def within(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Hashes that are equal only if the hash and the text are."""
    return mix(hashes ^ mix(texts.astype(np.uint64) + np.uint64(1)))


def covered(starts: np.ndarray, sizes: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``sizes`` words at ``starts``."""
    change = np.bincount(starts, minlength=n + 1).astype(np.int64)
    change -= np.bincount(starts + sizes, minlength=n + 1)
    return np.cumsum(change[:n]) > 0
