"""Re-Pair grammar compression of token ids.

Frequent neighbouring symbols are replaced by a new symbol, again and again, until no pair
is frequent enough. A rule names the two symbols it stands for; with the number of ids that
every symbol expands to, any range of a document can be decoded without its beginning.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

ROUNDS = 5
RULES_PER_ROUND = 2048
LEAST_COUNT = 12
SLOT_BITS = 18
_SPREAD = 0x9E3779B97F4A7C15


@dataclass
class Grammar:
    """``rules[k]`` are the two symbols behind symbol ``first + k``; ``lengths[k]`` the ids it expands to."""

    first: int
    rules: np.ndarray
    lengths: np.ndarray

    @cached_property
    def expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """Start of each rule's ids in one flat array, and that array."""
        starts = np.zeros(len(self.rules) + 1, np.int64)
        np.cumsum(self.lengths, out=starts[1:])
        flat = np.zeros(starts[-1], np.uint32)
        for k, pair in enumerate(self.rules.tolist()):
            at = starts[k]
            for symbol in pair:
                if symbol < self.first:
                    flat[at] = symbol
                    at += 1
                else:
                    n = self.lengths[symbol - self.first]
                    flat[at : at + n] = flat[starts[symbol - self.first] :][:n]
                    at += n
        return starts, flat

    def symbol_lengths(self, symbols: np.ndarray) -> np.ndarray:
        """Number of ids behind each symbol."""
        out = np.ones(len(symbols), np.int64)
        nested = symbols >= self.first
        out[nested] = self.lengths[symbols[nested].astype(np.int64) - self.first]
        return out

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """The ids behind a run of symbols."""
        starts, flat = self.expansions
        table = np.concatenate([np.arange(self.first, dtype=np.uint32), flat])
        places = symbols.astype(np.int64)
        nested = places >= self.first
        places[nested] = starts[places[nested] - self.first] + self.first
        lengths = self.symbol_lengths(symbols)
        ends = np.cumsum(lengths)
        return table[np.repeat(places - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


def compress(ids: np.ndarray, ends: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, Grammar]:
    """Symbols, their end per document, and the grammar of concatenated documents.

    ``ends`` holds the position behind each document's last id. No pair crosses a document's
    end, so every document starts at a symbol of its own. Each round replaces the most
    frequent pairs together; where two of them overlap, the left one is taken.
    """
    width, pair = (np.uint16, np.uint32) if vocabulary <= 60_000 else (np.uint32, np.uint64)
    bits = np.iinfo(pair).bits
    half, slot_shift, spread = pair(bits // 2), pair(bits - SLOT_BITS), pair(_SPREAD >> 64 - bits | 1)
    most = min(int(np.iinfo(width).max), vocabulary + ROUNDS * RULES_PER_ROUND) - vocabulary
    symbols = ids.astype(width)
    last = np.zeros(len(symbols), bool)
    last[ends[ends > 0] - 1] = True
    rules: list[np.ndarray] = []
    made = 0
    for _ in range(ROUNDS):
        if len(symbols) < 2 or made >= most:
            break
        codes = symbols[:-1].astype(pair) << half | symbols[1:]
        slots = (codes * spread >> slot_shift).astype(np.intp)
        slots[last[:-1]] = 1 << SLOT_BITS  # pairs across documents share a slot of their own, which is never chosen
        holder = np.zeros((1 << SLOT_BITS) + 1, pair)
        holder[slots] = codes
        own = np.flatnonzero(holder[slots] == codes)  # a pair whose slot another pair holds waits for a later round
        own_slots = slots[own]
        counts = np.bincount(own_slots, minlength=len(holder))[:-1]
        frequent = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(frequent):
            break
        chosen = frequent[np.argsort(-counts[frequent], kind="stable")[: min(RULES_PER_ROUND, most - made)]]
        rule = np.full(len(holder), -1, np.int32)
        rule[chosen] = np.arange(len(chosen))
        rank = rule[own_slots]
        replaced = np.flatnonzero(rank >= 0)
        hit, rank = own[replaced], rank[replaced]
        fresh = np.concatenate([[True], np.diff(hit) != 1])
        run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
        left = (np.arange(len(hit)) - run_start) % 2 == 0
        hit, rank = hit[left], rank[left]
        symbols[hit] = (vocabulary + made + rank).astype(width)
        last[hit] = last[hit + 1]
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(np.stack([holder[chosen] >> half, holder[chosen] & pair(np.iinfo(width).max)], 1).astype(width))
        made += len(chosen)
    pairs = np.concatenate(rules) if rules else np.zeros((0, 2), width)
    lengths = np.zeros(len(pairs), np.int64)
    at = 0
    for block in rules:  # a round's rules stand on symbols of earlier rounds only
        sides = block.astype(np.int64)
        lengths[at : at + len(block)] = np.where(sides < vocabulary, 1, lengths[np.maximum(sides - vocabulary, 0)]).sum(1)
        at += len(block)
    out_ends = np.zeros(len(ends), np.int64)
    out_ends[np.diff(ends, prepend=0) > 0] = np.flatnonzero(last) + 1
    return symbols, np.maximum.accumulate(out_ends), Grammar(vocabulary, pairs, lengths)
