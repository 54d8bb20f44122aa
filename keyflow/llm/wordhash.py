"""Hashes of words and of word windows, computed for many texts at once.

Words are runs of ASCII digits and letters and of all characters beyond ASCII; A-Z count as
a-z. Each word becomes one 64-bit hash, so windows of words can be hashed, joined and
compared without building strings.
"""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _letter_table() -> np.ndarray:
    """Byte to letter code: 0 for separators, upper case mapped to lower case."""
    table = np.arange(256, dtype=np.uint8)
    separators = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
    table[separators] = 0
    table[0x41:0x5B] += 32
    return table


_LETTERS = _letter_table()


_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the factor and of its inverse, kept for the next call."""
    if size not in _TABLES:
        _TABLES.clear()
        steps = np.full(size, _FACTOR, np.uint64), np.full(size, _INVERSE, np.uint64)
        for step in steps:
            step[0] = 1
        _TABLES[size] = np.cumprod(steps[0], dtype=np.uint64), np.cumprod(steps[1], dtype=np.uint64)
    return _TABLES[size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every input bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def hash_words(data: np.ndarray, bounds: np.ndarray, leads: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Hash every word of texts laid end to end in ``data`` and cut at ``bounds``.

    Returns the word hashes in order and, per text, the range of its words (one bound more
    than there are texts). Equal words have equal hashes in every batch. For each number in
    ``leads`` one more array has the hashes of the words cut to so many bytes."""
    letters = _LETTERS[data]
    inside = np.zeros(len(data) + 1, bool)
    np.not_equal(letters, 0, out=inside[:-1])
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    first = bounds[:-1][bounds[:-1] < len(data)]
    starts[first] = inside[first]
    begin = np.flatnonzero(starts)
    ends = inside[:-1] & ~inside[1:]
    cut = bounds[1:-1]
    cut = cut[cut > 0] - 1
    ends[cut] = inside[cut]
    end = np.flatnonzero(ends)
    size = 1 << max(20, int(len(data)).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters * power[: len(data)], dtype=np.uint64, out=total[1:])

    def hashed(last: np.ndarray) -> np.ndarray:
        return mix((total[last + 1] - total[begin]) * inverse[begin] + (last - begin).astype(np.uint64))

    cut_short = [hashed(np.minimum(end, begin + lead - 1)) for lead in leads]
    return hashed(end), np.searchsorted(begin, bounds), *cut_short


def window_hashes(words: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """One hash per window of ``max(places) + 1`` words, taking only the words at ``places``."""
    count = len(words) - max(places)
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, len(places), np.uint64)
    for place in places:
        total = total * np.uint64(_FACTOR) + words[place : place + count]
        total ^= total >> np.uint64(29)
    return mix(total)


def inside_one_text(word_bounds: np.ndarray, span: int) -> np.ndarray:
    """Which windows of ``span`` words lie wholly inside one text."""
    count = max(0, int(word_bounds[-1]) - span + 1)
    text_end = np.repeat(word_bounds[1:], np.diff(word_bounds))[:count]
    return np.arange(count) + span <= text_end
