"""A linear-chain conditional random field that labels the words of a text with languages.

A word's score for a language adds the weights of its character trigrams, which with the word's
borders include its prefixes and suffixes, and the weight of the word itself (a learned
lexicon). Learned transition weights say how likely the language is to stay or switch from word
to word. Forward-backward gives each word's probability for every language. Chains are at most
``CHAIN_WORDS`` words long; a longer text is several chains, and all its words count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulage.llm import words

CHAIN_WORDS = 64
TABLE_BITS = 17

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class Features:
    """Hashed features of the words of several texts; text i owns words first[i]:first[i + 1]."""

    first: np.ndarray
    lexicon: np.ndarray
    trigrams: np.ndarray
    trigram_start: np.ndarray

    @property
    def words(self) -> int:
        return self.lexicon.size


def features(texts: pa.Array) -> Features:
    texts = pc.binary_join_element_wise(pc.utf8_lower(texts.fill_null("")), "", " ")
    found = words.hash_words(texts, _LETTERS)
    data, _ = words.text_bytes(texts)
    inside = _LETTERS[data]
    spaced = np.concatenate(([32], np.where(inside, data, 32), [32])).astype(np.uint32)
    at = np.flatnonzero(inside)
    codes = spaced[at] << 16 | spaced[at + 1] << 8 | spaced[at + 2]
    starts = np.flatnonzero(~inside[at - 1] | (at == 0)) if at.size else at
    table = np.uint64(64 - TABLE_BITS)
    return Features(found.first, (found.hashes >> table).astype(np.int64),
                    (codes.astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(32 - TABLE_BITS))
                    .astype(np.int64), starts)


def _chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every chain of the texts' words."""
    sizes = np.diff(first)
    count = -(-sizes // CHAIN_WORDS)
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(first[:-1], count) + number * CHAIN_WORDS
    return start, np.minimum(CHAIN_WORDS, np.repeat(first[1:], count) - start)


class LanguageField:
    """The trained field: languages, feature weights and transition weights."""

    def __init__(self, languages: list[str]):
        self.languages, size = languages, len(languages)
        self.lexicon = np.zeros((1 << TABLE_BITS, size), np.float32)
        self.trigrams = np.zeros((1 << TABLE_BITS, size), np.float32)
        self.transitions = np.eye(size, dtype=np.float32)

    def scores(self, found: Features) -> np.ndarray:
        total = self.lexicon[found.lexicon]
        if found.words:
            total += np.add.reduceat(self.trigrams[found.trigrams], found.trigram_start, axis=0)
        return total

    def marginals(self, found: Features, expected: np.ndarray | None = None) -> np.ndarray:
        """Each word's probability for every language; adds expected transitions if asked to."""
        start, length = _chains(found.first)
        out = np.empty((found.words, len(self.languages)), np.float32)
        if not found.words:
            return out
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        scores = self.scores(found)
        emit = np.exp(scores - scores.max(axis=1, keepdims=True))
        move = np.exp(self.transitions - self.transitions.max())
        #: Chains that are long enough to have a word at each step; longest chains come first.
        alive = np.searchsorted(-length, -np.arange(length[0]), side="left")
        forward = [emit[start]]
        forward[0] /= forward[0].sum(axis=1, keepdims=True)
        for t in range(1, length[0]):
            n = alive[t]
            step = forward[-1][:n] @ move * emit[start[:n] + t]
            forward.append(step / step.sum(axis=1, keepdims=True))
        backward = np.ones_like(emit[start])
        for t in range(length[0] - 1, -1, -1):
            n = alive[t]
            if t + 1 < length[0]:
                m = alive[t + 1]
                ahead = emit[start[:m] + t + 1] * backward[:m]
                if expected is not None:
                    pair = forward[t][:m, :, None] * move * ahead[:, None, :]
                    expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
                ahead = ahead @ move.T
                backward[:m] = ahead / ahead.sum(axis=1, keepdims=True)
            both = forward[t] * backward[:n]
            out[start[:n] + t] = both / both.sum(axis=1, keepdims=True)
        return out


def train(texts: list[str], labels: list[str], passes: int = 12, rate: float = 0.5) -> LanguageField:
    """Fit the field by gradient ascent on the likelihood of word labels.

    A text's words carry its label. Neighbouring texts of the shuffled sample are joined, half
    of one with half of the next, so that chains with a switch of language occur.
    """
    field = LanguageField(sorted(set(labels)))
    if not texts:
        return field
    code = {language: i for i, language in enumerate(field.languages)}
    order = np.random.default_rng(5).permutation(len(texts))
    parts, owners = [], []
    for i in order:
        half = len(texts[i]) // 2
        parts += [texts[i][:half], texts[i][half:]]
        owners += [code[labels[i]]] * 2
    found = features(pa.array(parts, pa.string()))
    truth = np.repeat(owners, np.diff(found.first))
    #: The second half of each text and the first half of the next one share their chains.
    found.first = np.concatenate((found.first[:1], found.first[1:-1:2], found.first[-1:]))
    size = len(field.languages)
    start, length = _chains(found.first)
    inner = np.ones(found.words, bool)
    inner[start] = False
    after = np.flatnonzero(inner)
    observed = np.bincount(truth[after - 1] * size + truth[after], minlength=size * size)
    grown = [np.full_like(w, 1e-3) for w in (field.lexicon, field.trigrams, field.transitions)]
    owner = np.repeat(np.arange(found.words), np.diff([*found.trigram_start, found.trigrams.size]))
    for _ in range(passes):
        expected = np.zeros((size, size))
        gap = -field.marginals(found, expected)
        gap[np.arange(found.words), truth] += 1
        slopes = [np.stack([np.bincount(index, gap[word, i], 1 << TABLE_BITS) for i in range(size)], axis=1)
                  for index, word in ((found.lexicon, slice(None)), (found.trigrams, owner))]
        slopes.append(observed.reshape(size, size) - expected)
        for weight, slope, total in zip((field.lexicon, field.trigrams, field.transitions), slopes, grown):
            slope = slope - 1e-2 * weight
            total += slope**2
            weight += (rate * slope / np.sqrt(total)).astype(np.float32)
    return field
