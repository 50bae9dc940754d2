"""Token ids of whole texts, encoding each distinct chunk of text once per worker.

A byte-level vocabulary splits a text before it merges bytes, and never joins the end of a
word with the white space after it. White space plus the word behind it can therefore be
encoded by itself. Chunks are told apart by a 64-bit hash; only new ones reach the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from quayside.llm.words import Hasher, text_bytes

DEFAULT_FILE = "byte_bpe_50k.json"
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
# The last two bytes of white space outside ASCII: U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
_WIDE_SPACE_ENDS = np.array([0xC285, 0xC2A0, 0x9A80, *range(0x8080, 0x808B), 0x80A8, 0x80A9, 0x80AF, 0x819F], np.uint16)


def default_tokenizer() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def chunk_starts(data: np.ndarray, text_ends: np.ndarray, inside_words: bool = True) -> np.ndarray:
    """Where texts begin, where white space follows a word and, with ``inside_words``, where an ASCII letter's word ends.

    The tokenizer splits at each of these places, whatever stands around them.
    """
    space = _SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    wide = np.flatnonzero(cut[2:-1] & (data[1:-1] >= 0x80)) + 2
    tail = data[wide - 2].astype(np.uint16) << 8 | data[wide - 1]
    cut[wide[np.isin(tail, _WIDE_SPACE_ENDS)]] = False
    if inside_words:
        letter = _LETTER[data]
        cut[1:-1] |= letter[:-1] & ~letter[1:] & (data[1:] < 0x80)
    cut[0] = True
    cut[text_ends] = True
    return np.flatnonzero(cut[:-1])


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start .. start + size - 1`` of every run, one run behind the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])


class ChunkTokenizer:
    """Encodes texts with a byte-level vocabulary file of the ``tokenizers`` library.

    The cache holds sorted hashes and, for each, where its ids stand in one flat array: about 30
    bytes a chunk. ``cache_entries``, and 8 ids for each, bound its memory, never the result: a
    full cache keeps the latest batch and fills again.
    """

    def __init__(self, path: str, cache_entries: int = 1_500_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.id_bytes = np.zeros(self.size, np.int64)  # in a byte-level vocabulary one character stands for one byte
        for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items():
            self.id_bytes[i] = len(token)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache_entries = cache_entries
        self.keys, self.offsets, self.sizes, self.ids = (np.zeros(0, kind) for kind in (np.uint64, np.int32, np.int32, np.uint32))
        self.hasher = Hasher()

    def encode_column(self, column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Rows, their ids as unsigned 32-bit integers, and the end of each row's ids; nulls have none."""
        for rows, data, ends in text_bytes(column):
            ids, id_ends = self.encode_bytes(data, ends)
            yield rows, ids, id_ends

    def encode_bytes(self, data: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of adjoining texts and the end of each text's ids."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(text_ends), np.int64)
        text = data.tobytes()
        starts = chunk_starts(data, text_ends, not any(token in text for token in self.special))
        ends = np.append(starts[1:], len(data))
        distinct, first, place = np.unique(self.hasher.ranges(data, starts, ends), return_index=True, return_inverse=True)
        new = np.flatnonzero(~self._known(distinct))
        if len(new):
            at = first[new]
            alone = ~_SPACE[data[starts[at]]] | np.isin(ends[at], text_ends)
            self._learn(distinct[new], text, starts[at], ends[at], alone)
        found = np.searchsorted(self.keys, distinct)
        sizes = self.sizes[found].astype(np.int64)
        used = self.ids[_runs(self.offsets[found], sizes)]
        offsets = np.cumsum(sizes) - sizes
        if max(len(self.keys), len(self.ids) // 8) > self.cache_entries:
            self.keys, self.offsets, self.sizes, self.ids = distinct, offsets.astype(np.int32), sizes.astype(np.int32), used
        counts = sizes[place]
        last_chunk = np.searchsorted(starts, text_ends, "left")
        return used[_runs(offsets[place], counts)], np.append(0, np.cumsum(counts))[last_chunk]

    def _known(self, keys: np.ndarray) -> np.ndarray:
        """Which of the sorted ``keys`` the cache holds."""
        if not len(self.keys):
            return np.zeros(len(keys), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys

    def _learn(self, keys: np.ndarray, text: bytes, starts: np.ndarray, ends: np.ndarray, alone: np.ndarray) -> None:
        """Encode new chunks: those without leading white space or at a text's end alone, the others as one running text.

        The running text is cut again by the number of bytes that each id stands for.
        """
        chunks = [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        single, rest = np.flatnonzero(alone), np.flatnonzero(~alone)
        found = [e.ids for e in self.tokenizer.encode_batch_fast([chunks[k].decode() for k in single.tolist()], add_special_tokens=False)]
        sizes, ids = [np.array([len(x) for x in found], np.int64)], [np.array([i for x in found for i in x], np.uint32)]
        for part in np.array_split(rest, len(rest) // 4096 + 1):
            if len(part):
                joined = b"".join([chunks[k] for k in part.tolist()]).decode()
                ids.append(np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32))
                cuts = np.searchsorted(np.cumsum(self.id_bytes[ids[-1]]), np.cumsum(ends[part] - starts[part])) + 1
                sizes.append(np.diff(cuts, prepend=0))
        lengths = np.concatenate(sizes)
        offsets, order = len(self.ids) + np.cumsum(lengths) - lengths, np.argsort(np.concatenate([single, rest]))
        places = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, places, keys)
        self.offsets = np.insert(self.offsets, places, offsets[order])
        self.sizes = np.insert(self.sizes, places, lengths[order])
        self.ids = np.concatenate([self.ids, *ids])

    def ids_ending_with(self, characters: str) -> np.ndarray:
        """For each id of the vocabulary, whether its text ends with one of ``characters``."""
        return np.array([self.tokenizer.decode([i], skip_special_tokens=False).endswith(tuple(characters)) for i in range(self.size)])


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ChunkTokenizer:
    """One tokenizer per Python worker and file."""
    return ChunkTokenizer(path)
