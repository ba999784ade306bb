"""Word shingles of texts as 64-bit hashes: the sets that near-duplicate detection compares."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: A random odd factor for each place of a byte in its word; grows with the longest word seen.
_PLACE = mix(np.arange(1, 4097, dtype=np.uint64)) | np.uint64(1)
#: A random value for each byte; white space counts nothing.
_BYTE = mix(np.arange(1 << 32, (1 << 32) + 256, dtype=np.uint64))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE[_SPACE] = 0
_SHINGLE = mix(np.arange(1 << 40, (1 << 40) + SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order.

    Words are runs of anything but space, tab, line feed, vertical tab, form feed and
    carriage return, with A-Z in lower case. Null counts as empty.
    """
    global _PLACE
    # bytes.lower knows A-Z only, which is the rule stated above.
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~_SPACE[raw]
    starts = np.flatnonzero(np.diff(inside) == 1)
    if not len(starts):
        return np.empty(0, np.uint64)
    spans = np.diff(starts, append=len(raw))
    if spans.max() > len(_PLACE):
        _PLACE = mix(np.arange(1, 2 * spans.max() + 1, dtype=np.uint64)) | np.uint64(1)
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, spans)
    return mix(np.add.reduceat(_BYTE[raw[starts[0]:]] * _PLACE[place], starts - starts[0]))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's 5-word shingles.

    A text of one to four words has one shingle, its whole sequence; a text without
    words, or null, has none.
    """
    h = word_hashes(text)
    if not len(h):
        return h
    width = min(SHINGLE_WORDS, len(h))
    n = len(h) - width + 1
    total = np.full(n, width, np.uint64) * _SHINGLE[-1]
    for i in range(width):
        total += h[i:i + n] * _SHINGLE[i]
    total = mix(total)
    total.sort()
    return total[np.concatenate([[True], total[1:] != total[:-1]])]
