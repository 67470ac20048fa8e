"""Fast similarity sketches of shingle sets.

A sketch has one coordinate per bin. In each round every shingle is hashed to
one bin and takes it if no earlier round filled it, the smallest hash winning.
After as many rounds as bins, later rounds offer every shingle to one bin each,
so that every bin is filled at last, also for a single shingle. Two sets agree
in a coordinate with probability equal to their Jaccard similarity, and the
share of agreeing coordinates is concentrated around it.
"""

from __future__ import annotations

import numpy as np

from chronolog.llm.text_arrays import BASE, mix

EMPTY = np.uint64((1 << 64) - 1)


def sketches(shingles: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates per set. ``first`` has the index of each
    set's first shingle (with the count last); ``bins`` is a power of two.
    An empty set keeps every coordinate ``EMPTY``."""
    counts = np.diff(first)
    out = np.full((len(counts), bins), EMPTY, np.uint64)
    flat = out.reshape(-1)
    shift = np.uint64(65 - bins.bit_length())
    open_sets = counts > 0
    owner = np.repeat(np.arange(len(counts)), counts)
    for turn in range(2 * bins):
        hashed = mix(shingles ^ np.uint64((turn + 1) * BASE % (1 << 64)))
        at = owner * bins + ((hashed >> shift).astype(np.int64) if turn < bins else turn - bins)
        free = flat[at] == EMPTY
        np.minimum.at(flat, at[free], hashed[free])
        now_open = open_sets.copy()
        now_open[open_sets] = (out[open_sets] == EMPTY).any(axis=1)
        if not now_open.any():
            break
        if now_open.sum() < open_sets.sum():
            keep = now_open[owner]
            shingles, owner = shingles[keep], owner[keep]
        open_sets = now_open
    return out


def band_keys(coordinates: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A 64-bit key for each of the first ``bands`` groups of ``rows`` coordinates."""
    parts = coordinates[:, : bands * rows].reshape(len(coordinates), bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(rows):
        keys = mix(keys * np.uint64(BASE) + parts[:, :, i])
    return keys
