"""A linear-chain conditional random field over hashed word features, for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from delayscope.llm.words import fold_table, mix, owners, pieces, ranges, segment_hashes, split_words

#: Words are runs of ASCII letters and non-ASCII characters.
LETTERS = fold_table(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
FEATURES = 1 << 16
SEGMENT = 64
#: Words whose messages are held at once in training, about.
SLICE_WORDS = 1 << 14


def word_features(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(at, features)``: hashed features of each word: itself, affixes of up to 3 bytes, and all 3-byte grams."""
    kinds = [(starts, ends)]
    for k in (1, 2, 3):
        kinds += [(starts, np.minimum(starts + k, ends)), (np.maximum(ends - k, starts), ends)]
    grams = np.maximum(ends - starts - 2, 0)
    gram_start = ranges(starts, grams)
    owner = np.concatenate([np.tile(np.arange(len(starts)), len(kinds)), np.repeat(np.arange(len(starts)), grams)])
    kind = np.concatenate([np.repeat(np.arange(len(kinds)), len(starts)), np.full(len(gram_start), len(kinds))])
    begin = np.concatenate([*[a for a, _ in kinds], gram_start])
    end = np.concatenate([*[b for _, b in kinds], gram_start + 3])
    hashed = mix(segment_hashes(folded, begin, end) + kind.astype(np.uint64)) % np.uint64(FEATURES)
    order = np.argsort(owner, kind="stable")
    return np.searchsorted(owner[order], np.arange(len(starts) + 1)), hashed[order].astype(np.int64)


class WordTable:
    """The words of a text column, with features computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        self.at, words, folded, starts, ends = split_words(texts, LETTERS)
        self.distinct, first, self.which = np.unique(words, return_index=True, return_inverse=True)
        self.feature_at, self.features = word_features(folded, starts[first], ends[first])

    @classmethod
    def in_pieces(cls, texts: pa.Array) -> WordTable:
        """The table of many texts, made from a piece of them at a time: splitting takes many times their memory."""
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        parts = [cls(piece.column("text")) for piece in pieces(iter([batch]), "text")]
        table = cls(texts.slice(0, 0))
        if not parts:
            return table
        table.at = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(part.at) for part in parts]))])
        table.distinct, first = np.unique(np.concatenate([part.distinct for part in parts]), return_index=True)
        table.which = np.concatenate([np.searchsorted(table.distinct, part.distinct)[part.which] for part in parts])
        counts = np.concatenate([np.diff(part.feature_at) for part in parts])
        begin = (np.cumsum(counts) - counts)[first]
        table.features = np.concatenate([part.features for part in parts])[ranges(begin, counts[first])]
        table.feature_at = np.concatenate([[0], np.cumsum(counts[first])])
        return table

    def distinct_scores(self, weights: np.ndarray) -> np.ndarray:
        """One row of label scores per distinct word, summed for a slice of the words at a time."""
        scores = np.zeros((len(self.distinct), weights.shape[1]))
        for first in range(0, len(scores), SLICE_WORDS):
            at = self.feature_at[first : first + SLICE_WORDS + 1]
            scores[first : first + SLICE_WORDS] = np.add.reduceat(weights[self.features[at[0] : at[-1]]], at[:-1] - at[0])
        return scores

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """One row of label scores per word."""
        return self.distinct_scores(weights)[self.which]


def forward_backward(emission: np.ndarray, at: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward and backward messages of every word; text ``i`` owns rows ``at[i]`` to ``at[i + 1]``.

    Texts are cut into segments. Each segment's transfer matrix carries the
    messages across it, so all segments of all texts advance together.
    """
    n_labels, counts = transition.shape[0], np.diff(at)
    n_segments = -(-counts // SEGMENT)
    first = np.cumsum(n_segments) - n_segments
    text = np.repeat(np.arange(len(counts)), n_segments)
    begin = at[text] + SEGMENT * (np.arange(len(text)) - first[text])
    index = begin[:, None] + np.arange(SEGMENT)
    inside = index < at[text + 1][:, None]
    padded = np.ones((len(text), SEGMENT, n_labels))
    padded[inside] = emission

    product = np.broadcast_to(np.eye(n_labels), (len(text), n_labels, n_labels)).copy()
    for t in range(SEGMENT):
        step = (product @ transition) * padded[:, t, None, :]
        step /= step.max(axis=(1, 2), keepdims=True)
        product = np.where(inside[:, t, None, None], step, product)

    enter, leave = np.full((len(text), n_labels), 1 / n_labels), np.ones((len(text), n_labels))
    for k in range(1, int(n_segments.max(initial=0))):
        s = first[n_segments > k] + k
        message = np.einsum("ni,nij->nj", enter[s - 1], product[s - 1])
        enter[s] = message / message.sum(axis=1, keepdims=True)
        s = (first + n_segments)[n_segments > k] - k
        message = np.einsum("nij,nj->ni", product[s], leave[s])
        leave[s - 1] = message / message.sum(axis=1, keepdims=True)

    alpha, beta = np.empty_like(padded), np.empty_like(padded)
    for t in range(SEGMENT):
        step = (enter @ transition) * padded[:, t]
        alpha[:, t] = enter = step / step.sum(axis=1, keepdims=True)
    for t in reversed(range(SEGMENT)):
        beta[:, t] = leave
        step = (leave * padded[:, t]) @ transition.T
        leave = np.where(inside[:, t, None], step / step.sum(axis=1, keepdims=True), leave)
    return alpha[inside], beta[inside]


def _exponentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30.0)) if len(scores) else scores


class Model:
    """Feature weights per label and transition scores between labels."""

    def __init__(self, labels: list[str], weights: np.ndarray, transition: np.ndarray):
        self.labels, self.weights, self.transition = labels, weights, transition

    def posteriors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(at, p)``: the probability of each label for every word of every text."""
        table = WordTable(texts)
        alpha, beta = forward_backward(_exponentials(table.scores(self.weights)), table.at, np.exp(self.transition))
        p = alpha * beta
        return table.at, p / p.sum(axis=1, keepdims=True) if len(p) else p


def train(texts: list[str], labels: list[str], rounds: int = 30, span: int = 40, spans: int = 8, seed: int = 1) -> Model:
    """Fits the field to texts of one label each.

    The texts' words are cut into spans of ``span`` words. Spans of random
    texts are joined, ``spans`` at a time, so that the transitions learn from text that
    switches between labels.
    """
    names = sorted(set(labels))
    table = WordTable.in_pieces(pa.array(texts, pa.string()))
    truth = np.array([names.index(x) for x in labels], np.int64)[owners(table.at)]
    # Spans in random order; each sequence takes the next few.
    owner = owners(table.at)
    piece = owner * (int(np.diff(table.at).max(initial=0)) // span + 1) + (np.arange(len(owner)) - table.at[owner]) // span
    _, starts, counts = np.unique(piece, return_index=True, return_counts=True)
    shuffled = np.random.default_rng(seed).permutation(len(starts))
    words = ranges(starts[shuffled], counts[shuffled])
    bounds = np.concatenate([[0], np.cumsum(counts[shuffled])])
    at = np.append(bounds[:-1:spans], bounds[-1])
    truth, which = truth[words], table.which[words]
    n_features = np.diff(table.feature_at)

    n_labels = len(names)
    weights, transition = np.zeros((FEATURES, n_labels)), np.zeros((n_labels, n_labels))
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(transition), np.zeros_like(transition)]
    starts_text = np.zeros(len(words), bool)
    starts_text[at[:-1][at[:-1] < len(words)]] = True
    follows = np.flatnonzero(~starts_text)
    pairs = np.bincount(truth[follows - 1] * n_labels + truth[follows], minlength=n_labels**2).reshape(n_labels, n_labels)
    # Sequences are taken a slice at a time, so the memory needed does not grow with the texts' length.
    slices = np.unique(np.searchsorted(at, np.append(np.arange(0, at[-1], SLICE_WORDS), at[-1])))
    for step in range(1, rounds + 1 if n_labels > 1 and len(words) else 1):
        per_word, moves = table.distinct_scores(weights), np.exp(transition)
        error, joined = np.zeros_like(per_word), np.zeros((n_labels, n_labels))
        for first, last in zip(slices[:-1], slices[1:]):
            own = slice(at[first], at[last])
            emission = _exponentials(per_word[which[own]])
            alpha, beta = forward_backward(emission, at[first : last + 1] - at[first], moves)
            p = alpha * beta
            p /= p.sum(axis=1, keepdims=True)
            follow = np.flatnonzero(~starts_text[own])
            joint = alpha[follow - 1][:, :, None] * moves * (emission * beta)[follow][:, None, :]
            joined += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            p[np.arange(len(p)), truth[own]] -= 1
            for k in range(n_labels):
                error[:, k] += np.bincount(which[own], p[:, k], minlength=len(error))
        slope = np.stack([np.bincount(table.features, np.repeat(e, n_features), minlength=FEATURES) for e in error.T], axis=1)
        for value, grad, m, v in (
            (weights, slope / len(words) + 1e-6 * weights, moments[0], moments[1]),
            (transition, (joined - pairs) / len(words) + 1e-4 * transition, moments[2], moments[3]),
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            value -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Model(names, weights, transition)
