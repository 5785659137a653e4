"""Banded alignment of two word sequences given as hashes."""

from __future__ import annotations

import numpy as np

from tracecarbon.llm.words import ngram_hashes

#: Words skipped in either list at an edit, the cheapest edits first.
_JUMPS = sorted(((x, y) for x in range(4) for y in range(4) if x or y), key=lambda e: (max(e), sum(e)))


def edit_distance(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Fewest insertions, deletions and replacements of words, or None if over ``most``.

    Fills only the diagonals that an alignment with ``most`` edits can reach.
    One column of that band is a few integers whose bits say where the cost
    rises or falls from cell to cell, so a column takes a handful of integer
    operations (Hyyro, 2003).  The distance is read off the diagonal that ends
    in the last cell, along which the cost never falls.
    """
    a, b = (a, b) if len(a) >= len(b) else (b, a)
    distance = len(a) - len(b)
    if distance > most:
        return None
    below = (most - distance) // 2
    above = distance + below
    top, full = 1 << (above + below), (1 << (above + below + 1)) - 1
    goal = 1 << len(a) - len(b) + below
    rises, falls = full >> below << below, 0
    places: dict[int, tuple[int, int]] = {}  # of each word of a inside the band, and the column they count from
    a, b = a.tolist(), b.tolist()
    for column in range(-above, len(b)):
        if column + above < len(a):
            word = a[column + above]
            bits, since = places.get(word, (0, column))
            places[word] = bits >> column - since | top, column
        if column < 0:
            continue
        bits, since = places.get(b[column], (0, column))
        same = bits >> column - since
        level = ((same & rises) + rises ^ rises | same | falls) & full  # cells that cost no more than the one before on their diagonal
        if not level & goal:
            distance += 1
            if distance > most:
                return None
        right_rises, right_falls = falls | full & ~(level | rises), level & rises
        level >>= 1
        rises, falls = right_falls | full & ~(level | right_rises), level & right_rises
    return distance


def follow_match(a: np.ndarray, b: np.ndarray, i: int, j: int) -> tuple[int, int, int]:
    """Follow equal words from ``a[i], b[j]`` on, across edits of up to three words.

    Three equal words must come after an edit.  Returns where the match ends in
    both lists and how many edits it crossed.
    """
    edits = 0
    while True:
        room = min(len(a) - i, len(b) - j)
        step = 32
        while room > 0:
            same = a[i: i + min(step, room)] == b[j: j + min(step, room)]
            run = len(same) if same.all() else int(np.argmin(same))
            i, j, room = i + run, j + run, room - run
            if run < len(same):
                break
            step *= 2
        p, q = a[i: i + 6].tolist(), b[j: j + 6].tolist()
        for x, y in _JUMPS:
            if len(p) >= x + 3 and p[x: x + 3] == q[y: y + 3]:
                i, j, edits = i + x, j + y, edits + max(x, y)
                break
        else:
            return i, j, edits


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many items two lists have in common, repeated ones counted."""
    both = np.sort(np.concatenate([a, b]))
    x, y = np.sort(a), np.sort(b)
    left = np.searchsorted(x, both, side="right") - np.searchsorted(x, both)
    right = np.searchsorted(y, both, side="right") - np.searchsorted(y, both)
    first = np.append(True, both[1:] != both[:-1]) if len(both) else np.zeros(0, bool)
    return int(np.minimum(left, right)[first].sum())


def edit_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float | None:
    """One minus the edit distance over the longer length, or None if below ``least``."""
    longer = max(len(a), len(b))
    most = int((1 - least) * longer + 1e-9)
    if not longer or abs(len(a) - len(b)) > most:
        return None
    # An edit changes one word and two neighbouring pairs at most; all others must be in both texts.
    fewest = longer - shared(a, b)
    if fewest > most or (fewest := max(fewest, (longer - shared(ngram_hashes(a, 2), ngram_hashes(b, 2))) // 2)) > most:
        return None
    i, j, edits = follow_match(a, b, 0, 0)
    edits += max(len(a) - i, len(b) - j)
    # The edits of one alignment are the distance if no alignment can have fewer.
    if edits == fewest:
        return 1 - edits / longer
    for _ in range(2):  # Equal words at either end never cost an edit.
        n = min(len(a), len(b))
        differs = a[:n] != b[:n]
        same = int(np.argmax(differs)) if differs.any() else n
        a, b = a[same:][::-1], b[same:][::-1]
    distance = edit_distance(a, b, min(most, edits))
    return None if distance is None else 1 - distance / longer
