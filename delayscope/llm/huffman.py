"""Canonical length-limited Huffman codes for token ids, written and read many ids at a time.

Every document starts at a byte, and every ``CHECKPOINT`` ids its bit offset is
noted, so a block decodes from all noted offsets at once with one table lookup
per id.
"""

from __future__ import annotations

import numpy as np

#: Longest code in bits, and thus the size of the decoding table.
LIMIT = 18
CHECKPOINT = 256


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for positive counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    limit = max(limit, int(n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    merged, levels = leaves, [np.ones(n, bool)]
    for _ in range(limit - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        levels.append(rank < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        used = int(is_leaf[:take].sum())
        lengths[:used] += 1
        take = 2 * (take - used)
    out = np.zeros(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """The canonical code of ``ids`` with the given lengths: shorter codes first, equal ones by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.width = int(lengths[-1]) if len(ids) else 1
        # Each code follows the one before it, widened to its own length.
        spans = np.int64(1) << (self.width - lengths)
        firsts = np.cumsum(spans) - spans
        size = int(ids.max(initial=0)) + 1
        self.value, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.value[ids], self.length[ids] = (firsts >> (self.width - lengths)).astype(np.uint64), lengths
        self.table = np.zeros(1 << self.width, np.int64)
        self.table[: int(spans.sum())] = np.repeat(ids << 5 | lengths, spans)

    def encode(self, at: np.ndarray, ids: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
        """``(data, byte_at, mark_at, marks)`` of documents that own the ids ``at[i]`` to ``at[i + 1]``.

        Document ``i`` has the bytes ``byte_at[i]`` to ``byte_at[i + 1]``;
        ``marks`` are bit offsets from its first byte, one per ``CHECKPOINT`` ids.
        """
        lengths = self.length[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        bits = ends[at[1:]] - ends[at[:-1]]
        byte_at = np.concatenate([[0], np.cumsum((bits + 7) >> 3)])
        inside = ends[:-1] - np.repeat(ends[at[:-1]], np.diff(at))
        place = inside + np.repeat(8 * byte_at[:-1], np.diff(at))
        words = np.zeros((int(byte_at[-1]) >> 2) + 3, np.uint64)
        if len(ids):
            value = self.value[ids] << (64 - (place & 31) - lengths).astype(np.uint64)
            word = place >> 5
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            # The bits of different codes never overlap, so sums set them.
            words[word[first]] += np.add.reduceat(value >> np.uint64(32), first)
            words[word[first] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
        order = np.arange(len(ids)) - np.repeat(at[:-1], np.diff(at))
        noted = np.flatnonzero(order % CHECKPOINT == 0)
        data = words.astype(">u4").tobytes()[: int(byte_at[-1])]
        return data, byte_at, np.searchsorted(noted, at), inside[noted]

    def decode(self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of runs that begin at the bit offsets ``starts`` and hold ``counts`` ids, one run after the other."""
        data = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        out = np.zeros(int(counts.sum()), np.uint32)
        order = np.argsort(-counts, kind="stable")
        place, slot = starts[order].astype(np.int64), (np.cumsum(counts) - counts)[order]
        live = np.searchsorted(-counts[order], -np.arange(int(counts.max(initial=0))), side="left")
        for step, n in enumerate(live.tolist()):
            p = place[:n]
            code = (window[p >> 3] << (p & 7).astype(np.uint32)) >> np.uint32(32 - self.width)
            found = self.table[code]
            out[slot[:n] + step] = found >> 5
            p += found & 31
        return out
