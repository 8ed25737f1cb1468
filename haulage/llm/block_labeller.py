"""A bidirectional LSTM in numpy that labels every block of a page as main text or not.

A block's input is the hashed vector of its tag path, that of its words and a few counts. The
two directions read the whole page, so each decision uses the context of all blocks.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa

from haulage.llm import words
from haulage.llm.html_blocks import Block

PATH_SIZE, WORD_SIZE, COUNTS = 64, 16, 4
INPUT = PATH_SIZE + WORD_SIZE + COUNTS
HIDDEN = 24


@lru_cache(maxsize=50_000)
def _hashed(token: str, size: int) -> np.ndarray:
    return np.random.default_rng(zlib.crc32(token.encode())).choice((-1.0, 1.0), size) / np.sqrt(size)


@lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    tokens = [t for element in path for t in element.split()]
    own = [f"own {t}" for element in path[-1:] for t in element.split()]
    return sum((_hashed(t, PATH_SIZE) for t in dict.fromkeys(tokens + own)), np.zeros(PATH_SIZE))


def _word_vectors(texts: list[str]) -> np.ndarray:
    """The mean vector of all words of each text. A word's coordinates are the bits of its hash, as signs."""
    found = words.hash_words(pa.array(texts, pa.string()), words.NON_SPACE)
    out = np.empty((len(texts), WORD_SIZE), np.float32)
    for bit in range(WORD_SIZE):
        ones = np.concatenate(([0], np.cumsum(found.hashes >> np.uint64(bit) & np.uint64(1), dtype=np.int64)))
        out[:, bit] = 2 * np.diff(ones[found.first]) / np.maximum(np.diff(found.first), 1) - 1
    return out


def inputs(pages: list[list[Block]]) -> list[np.ndarray]:
    """The input vectors of every block of each page."""
    out = [np.zeros((len(page), INPUT), np.float32) for page in pages]
    vectors = np.split(_word_vectors([b.text for page in pages for b in page]), np.cumsum([*map(len, pages)])[:-1])
    for page, rows, own in zip(pages, out, vectors):
        rows[:, PATH_SIZE: -COUNTS] = own / 4
        for row, (path, text, linked) in zip(rows, page):
            row[:PATH_SIZE] = _path_vector(path)
            row[-COUNTS:] = (np.log1p(len(text)) / 5, min(1, linked / len(text)),
                             text[-1] in ".!?", len(page) < 3)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    def __init__(self) -> None:
        random = np.random.default_rng(3)

        def start(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = [start(INPUT, 4 * HIDDEN), start(HIDDEN, 4 * HIDDEN), np.zeros(4 * HIDDEN, np.float32),
                        start(INPUT, 4 * HIDDEN), start(HIDDEN, 4 * HIDDEN), np.zeros(4 * HIDDEN, np.float32),
                        start(2 * HIDDEN, 1), np.zeros(1, np.float32)]

    def _run(self, x: np.ndarray, mask: np.ndarray, side: int, trace: list | None) -> np.ndarray:
        w, u, b = self.weights[3 * side: 3 * side + 3]
        drive = x @ w + b
        hidden = np.zeros((x.shape[1], HIDDEN), np.float32)
        cell, out = hidden, np.zeros((*x.shape[:2], HIDDEN), np.float32)
        for t in range(x.shape[0])[:: -1 if side else 1]:
            gates = drive[t] + hidden @ u
            i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN:])
            fresh = f * cell + i * g
            squashed = np.tanh(fresh)
            if trace is not None:
                trace.append((t, i, f, o, g, cell, squashed, hidden))
            live = mask[t][:, None]
            cell = fresh * live
            hidden = out[t] = o * squashed * live
        return out

    def scores(self, x: np.ndarray, mask: np.ndarray, traces: list | None = None) -> np.ndarray:
        """The probability of main text per block; arrays are (blocks, pages, ...)."""
        sides = [self._run(x, mask, side, traces[side] if traces else None) for side in (0, 1)]
        both = np.concatenate(sides, axis=2)
        if traces:
            traces.append(both)
        return _sigmoid(both @ self.weights[6] + self.weights[7])[..., 0]

    def slopes(self, x: np.ndarray, mask: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, by backpropagation through time."""
        traces: list = [[], []]
        gap = ((self.scores(x, mask, traces) - truth) * mask / mask.sum())[..., None]
        both = traces[2]
        grads = [np.zeros_like(w) for w in self.weights]
        grads[6], grads[7] = np.einsum("tph,tpo->ho", both, gap), gap.sum(axis=(0, 1))
        back = gap @ self.weights[6].T
        for side in (0, 1):
            u = self.weights[3 * side + 1]
            d_hidden = d_cell = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, i, f, o, g, cell, squashed, hidden in reversed(traces[side]):
                live = mask[t][:, None]
                d_hidden = (d_hidden + back[t, :, side * HIDDEN: (side + 1) * HIDDEN]) * live
                d_cell = d_cell * live + d_hidden * o * (1 - squashed**2)
                gates = np.concatenate((d_cell * g * i * (1 - i), d_cell * cell * f * (1 - f),
                                        d_hidden * squashed * o * (1 - o), d_cell * i * (1 - g**2)), axis=1)
                grads[3 * side] += x[t].T @ gates
                grads[3 * side + 1] += hidden.T @ gates
                grads[3 * side + 2] += gates.sum(axis=0)
                d_hidden, d_cell = gates @ u.T, d_cell * f
        return grads

    def label(self, pages: list[list[Block]], together: int = 64) -> list[np.ndarray]:
        """Which blocks of each page are main text. Pages of similar length are read together."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
        for start in range(0, len(order), together):
            part = order[start: start + together]
            x, mask = padded(inputs([pages[i] for i in part]))
            found = self.scores(x, mask) > 0.5
            for column, i in enumerate(part):
                out[i] = found[: len(pages[i]), column]
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), INPUT), np.float32)
    mask = np.zeros((longest, len(pages)), np.float32)
    for column, page in enumerate(pages):
        x[: len(page), column], mask[: len(page), column] = page, 1
    return x, mask


def train(pages: list[tuple[list[Block], list[bool]]], passes: int = 8, rate: float = 0.01) -> BlockLabeller:
    """Fit a labeller to pages with known labels, by Adam on batches of pages."""
    model, random = BlockLabeller(), np.random.default_rng(9)
    read = [(page, np.array(truth, np.float32))
            for page, (_, truth) in zip(inputs([page for page, _ in pages]), pages)]
    first, second = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    step = 0
    for _ in range(passes):
        order = random.permutation(len(read))
        for start in range(0, len(order), 32):
            part = [read[i] for i in order[start: start + 32]]
            x, mask = padded([page for page, _ in part])
            truth = np.zeros_like(mask)
            for column, (_, labels) in enumerate(part):
                truth[: len(labels), column] = labels
            step += 1
            for w, g, m, v in zip(model.weights, model.slopes(x, mask, truth), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model
