"""Words of many texts at once, as positions and 64-bit hashes in numpy.

A batch of texts is one run of UTF-8 bytes, as an Arrow column holds it. Hashes of words are
differences of a running polynomial sum, so no Python string is made for any word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


def text_bytes(column: pa.Array, size: int = 1 << 21) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, their bytes and the end of each row in them; about ``size`` bytes at a time, never part of a text.

    A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield slice(first, last), whole[ends[first] : ends[last]], ends[first + 1 : last + 1] - ends[first]
        first = last


class Hasher:
    """Hashes of byte ranges; the tables of powers grow with the longest batch."""

    def __init__(self) -> None:
        self.up, self.down = powers(_BASE, 1), powers(_INVERSE, 1)

    def ranges(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of ``data[start:end]`` for each range, the same wherever the bytes stand."""
        if len(data) >= len(self.up):
            self.up, self.down = powers(_BASE, len(data) + 1), powers(_INVERSE, len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.up[: len(data)], out=total[1:])
        return (total[ends] - total[starts]) * self.down[starts]


_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
#: Bytes of words: digits, letters and everything outside ASCII; or all but ASCII white space.
LETTERS_AND_DIGITS, NOT_SPACE = np.zeros(256, bool), np.ones(256, bool)
LETTERS_AND_DIGITS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


#: Scripts written without spaces between words (Thai, Lao, Tibetan, Burmese, Khmer, Tai, kana, bopomofo, Chinese characters), and punctuation used with them.
UNSPACED = [(0x0E00, 0x0EFF), (0x0F00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x3005, 0x3007), (0x3021, 0x302F), (0x3031, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)]
UNSPACED_MARKS = [(0x200B, 0x200B), (0x3000, 0x3004), (0x3008, 0x3020), (0x3030, 0x3030), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)]


def unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each character of the scripts ``UNSPACED``, and the place of each byte of ``UNSPACED_MARKS``."""
    lead = np.flatnonzero(data >= 0xE0)  # all of them take three bytes or four
    size = np.where(data[lead] >= 0xF0, 4, 3)
    code = data[lead].astype(np.int64) & np.where(size == 4, 7, 15)
    for i in range(1, 4):
        code = np.where(i < size, code << 6 | data[np.minimum(lead + i, len(data) - 1)] & 63, code)
    within = lambda ranges: np.searchsorted(np.array(ranges).ravel() + [0, 1] * len(ranges), code, "right") % 2 == 1
    script, marks = within(UNSPACED), lead[within(UNSPACED_MARKS)]
    return lead[script], (lead + size)[script], np.concatenate([marks, marks + 1, marks + 2])


def word_spans(data: np.ndarray, text_ends: np.ndarray, in_word: np.ndarray, cut_unspaced: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Adjoining texts with A to Z in lower case, start and end of each word, and the number of words up to each text's end.

    Words are runs of the bytes that ``in_word`` marks. With ``cut_unspaced``, each character of a
    script without spaces is a word, and that script's punctuation is none.
    """
    folded = _FOLD[data]
    inside = np.concatenate([[False], in_word[folded], [False]])
    before, after = np.concatenate([[0], text_ends[:-1]]), text_ends
    if cut_unspaced:
        first, last, marks = unspaced(data)
        inside[marks + 1] = False
        before, after = np.concatenate([before, first, last]), np.concatenate([after, first, last])
    starts = inside[1:] & ~inside[:-1]
    starts[before[before < len(data)]] |= inside[1:][before[before < len(data)]]
    ends = inside[:-1] & ~inside[1:]
    ends[after] |= inside[after]
    first, last = np.flatnonzero(starts[:-1]), np.flatnonzero(ends)
    return folded, first, last, np.searchsorted(first, text_ends, "left")


def word_hashes(hasher: Hasher, data: np.ndarray, text_ends: np.ndarray, in_word: np.ndarray, cut_unspaced: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of :func:`word_spans`, and the number of words up to each text's end."""
    folded, first, last, word_ends = word_spans(data, text_ends, in_word, cut_unspaced)
    return hasher.ranges(folded, first, last), word_ends


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on every bit of the given ones."""
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    hashes = (hashes ^ hashes >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)
    return hashes ^ hashes >> np.uint64(33)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; much faster than ``np.unique`` for large integers."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered
