"""Token ids of whole texts from a tokenizer file, with every distinct piece encoded once.

A byte-level tokenizer never merges across the start of a word, so a text is
cut before each single space, after each line break that a word follows, and
between a word and the punctuation after it.
Most pieces repeat, and the library encodes each distinct one once per task.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from delayscope.llm.words import ranges, segment_hashes, text_bytes

#: Distinct pieces kept by a task before it drops those that did not repeat, which bounds its memory.
CACHED_PIECES = 500_000
#: Distinct pieces handed to the library at once.
ENCODED_PIECES = 4096

# No cut before white space, or before a byte that may begin non-ASCII white space.
_SAFE = np.ones(256, bool)
_SAFE[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
# Punctuation never joins the letters or digits before it. The apostrophe and the signs
# of special tokens are left where they stand.
_PLAIN = np.zeros(256, bool)
_PLAIN[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
_MARKS = np.zeros(256, bool)
_MARKS[list(b'!"#$%&()*+,-./:;=?@[]^`{}~')] = True
# Bytes of ASCII letters and of the Latin, Greek and Cyrillic letters of two bytes.
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0xC0), *range(0xC3, 0xD4)]] = True


class PieceEncoder:
    """Encodes text columns with a byte-level tokenizer, remembering the ids of each piece."""

    #: The id of a line break, behind which words are encoded as lines of one text. None: one by one.
    line_break: int | None = None

    def __init__(self, tokenizer_json: str, cached: int = CACHED_PIECES):
        # Spark runs one task for each core already; the library's own threads cost memory and time.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.cached = cached
        alone = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.line_break = alone[0] if len(alone) == 1 else None
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.slot = np.zeros(0, np.int64)
        self.at = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.uses = np.zeros(0, np.int32)

    def _forget_rare(self) -> None:
        """Keeps the pieces that several calls met since the last clearing, or none if they fill half the cache."""
        kept = self.uses[self.slot] > 1
        known, slot = self.known[kept], self.slot[kept]
        at, ids = self.at, self.ids
        self._forget()
        if 2 * len(known) <= self.cached:
            counts = at[slot + 1] - at[slot]
            self.known, self.slot = known, np.arange(len(known))
            self.at, self.ids = np.concatenate([[0], np.cumsum(counts)]), ids[ranges(at[slot], counts)]
            self.uses = np.zeros(len(known), np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(at, ids)``: text ``i`` has the ids ``at[i]`` to ``at[i + 1]``."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint32)
        cut = np.zeros(len(data) + 1, bool)
        safe = _SAFE[data]
        cut[: len(data) - 1] = (data[:-1] == 0x20) & safe[1:]
        # A line break is a piece end only when it is not part of a longer run of white space.
        cut[2 : len(data)] |= (data[1:-1] == 0x0A) & _VISIBLE[data[:-2]] & safe[2:]
        cut[1 : len(data)] |= _PLAIN[data[:-1]] & _MARKS[data[1:]]
        cut[bounds] = True
        cut[len(data)] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        names = segment_hashes(data, starts, ends)
        distinct, first, which = np.unique(names, return_index=True, return_inverse=True)
        if len(self.known) > self.cached:
            self._forget_rare()
        where = np.minimum(np.searchsorted(self.known, distinct), max(0, len(self.known) - 1))
        fresh = self.known[where] != distinct if len(self.known) else np.ones(len(distinct), bool)
        if fresh.any():
            self._learn(distinct[fresh], data, starts[first[fresh]], ends[first[fresh]])
        slot = self.slot[np.searchsorted(self.known, distinct)]
        self.uses[slot] += 1
        slot = slot[which]
        counts = self.at[slot + 1] - self.at[slot]
        ids = self.ids[ranges(self.at[slot], counts)]
        piece_at = np.concatenate([[0], np.cumsum(counts)])
        return piece_at[np.searchsorted(starts, bounds)], ids

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(counts, ids)`` of texts encoded one by one."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(map(len, encoded), np.int64), np.fromiter(chain.from_iterable(encoded), np.uint32)

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(counts, ids)`` of words, encoded as the lines of one text, which takes a third less time."""
        lengths = ends - starts + 1
        lines = data[np.minimum(ranges(starts, lengths), len(data) - 1)]
        lines[np.cumsum(lengths) - 1] = 0x0A
        text = lines.tobytes().decode("utf-8", "replace")
        ids = self._encode_each([text])[1]
        breaks = np.flatnonzero(ids == self.line_break)
        if len(breaks) != len(starts):
            return self._encode_each(text.split("\n")[:-1])
        return np.diff(breaks, prepend=-1) - 1, np.delete(ids, breaks)

    def _learn(self, names: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        others = np.concatenate([[0], np.cumsum(~_LETTER[data])])
        word = others[ends] - others[starts] == (data[starts] == 0x20)
        word &= (ends - starts > 1) & (self.line_break is not None)
        words, rest = np.flatnonzero(word), np.flatnonzero(~word)
        counts, found = [], [self.ids]
        # The library returns far more than the ids of a piece, so only some pieces are held at once.
        for first in range(0, len(words), ENCODED_PIECES):
            some = words[first : first + ENCODED_PIECES]
            n, ids = self._encode_words(data, starts[some], ends[some])
            counts.append(n)
            found.append(ids)
        for first in range(0, len(rest), ENCODED_PIECES):
            some = rest[first : first + ENCODED_PIECES]
            n, ids = self._encode_each([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[some].tolist(), ends[some].tolist())])
            counts.append(n)
            found.append(ids)
        slots = np.empty(len(names), np.int64)
        slots[np.concatenate([words, rest])] = np.arange(len(names)) + len(self.at) - 1
        self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(np.concatenate(counts))])
        self.ids = np.concatenate(found)
        self.uses = np.append(self.uses, np.zeros(len(names), np.int32))
        place = np.searchsorted(self.known, names)
        self.known, self.slot = np.insert(self.known, place, names), np.insert(self.slot, place, slots)
