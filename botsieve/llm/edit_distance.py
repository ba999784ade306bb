"""Bit-parallel edit distance: one step of whole-number arithmetic for each character of a text."""

from __future__ import annotations

from collections.abc import Sequence


def letter_masks(pattern: Sequence[str]) -> dict[str, int]:
    """For each letter (or word) of a pattern, a number with the bits of its places set."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def best_match(masks: dict[str, int], length: int, text: str, most: int) -> int:
    """Smallest edit distance between a pattern and any part of a text; ``most + 1`` if above ``most``.

    Myers' method: vertical differences of a column of the distance matrix are kept as two bit
    sets. ``masks`` and ``length`` describe the pattern, which has a letter at least.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    up, down, score, best = full, 0, length, most + 1
    get = masks.get
    for c in text:
        same = get(c, 0)
        x = same | down
        d = (((same & up) + up) ^ up) | same
        rise, fall = down | ~(d | up) & full, up & d
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
            if score < best:
                best = score
                if not best:
                    break
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(x | rise)) & full, rise & x & full
    return best


def _same_run(a: Sequence[str], i: int, b: Sequence[str], j: int) -> int:
    """For how many places ``a`` from i on and ``b`` from j on are the same."""
    most = min(len(a) - i, len(b) - j)
    if most <= 0 or a[i] != b[j]:
        return 0
    run, step, longer = 1, 16, True
    while step:
        if run + step <= most and a[i + run:i + run + step] == b[j + run:j + run + step]:
            run += step
        else:
            longer = False
        step = 2 * step if longer else step // 2
    return run


#: Edits up to which following the diagonals is quicker than going through the whole text.
FEW_EDITS = 8


def distance_within(a: Sequence[str], b: Sequence[str], most: int) -> int:
    """Edit distance between two texts, or lists of words; ``most + 1`` if above ``most``.

    Ukkonen's method: for each number of edits, how far along each diagonal of the distance
    matrix they lead. Stretches that are the same are passed over in a few comparisons.
    """
    if len(a) < len(b):
        a, b = b, a
    longer = len(a) - len(b)
    if longer > most:
        return most + 1
    # Diagonal d has a's place d + j beside b's place j; reach[d] is the j that was come to.
    reach = {0: _same_run(a, 0, b, 0)}
    for edits in range(min(most, FEW_EDITS) + 1):
        if edits:
            before, reach = reach, {}
            for d in range(-edits, edits + 1):
                j = max(before.get(d, -2) + 1, before.get(d - 1, -2), before.get(d + 1, -2) + 1)
                j = min(j, len(b), len(a) - d)
                if j >= max(0, -d):
                    reach[d] = j + _same_run(a, d + j, b, j)
        if reach.get(longer, -1) >= len(b):
            return edits
    return most + 1 if most <= FEW_EDITS else _distance_in_band(a, b, most)


def _distance_in_band(a: Sequence[str], b: Sequence[str], most: int) -> int:
    """The same for any number of edits; ``a`` is not the shorter one.

    The same steps as in ``best_match`` on a band of ``2 * most + 1`` rows around the diagonal, which moves
    down a row with each character of ``b``; so the numbers stay small however long the texts are.
    """
    masks, full = letter_masks(a), (1 << 2 * most + 1) - 1
    # Bit r of column j is row j - most + r of the matrix. The score is that of the band's lowest
    # cell which is in the matrix. Above the first row nothing rises.
    row = score = min(most, len(a))
    lowest, up, down = 1 << most + row, full >> most << most, 0
    for j, c in enumerate(b):
        mask = masks.get(c, 0)
        same = (mask >> (j - most) if j >= most else mask << (most - j)) & full
        d = ((((same & up) + up) ^ up) | same | down) & full
        rise, fall = down | ~(d | up) & full, d & up
        if row < len(a):  # down the band's lowest diagonal, then along the last row
            score += not d & lowest
            row += 1
        else:
            lowest >>= 1
            score += bool(rise & lowest) - bool(fall & lowest)
        up, down = (fall | ~(d >> 1 | rise)) & full, d >> 1 & rise
    return min(score, most + 1)
