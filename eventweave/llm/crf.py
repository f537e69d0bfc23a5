"""A linear-chain conditional random field over words, in numpy.

A word's features (parts of its bytes, hashed) are looked up once per distinct word.
Forward and backward messages run over many texts side by side, one word position at
a time; texts are ordered by length, so no step works on padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from zlib import crc32

import numpy as np

from eventweave.llm.words import batches_by_size

FEATURE_BITS = 18
BATCH_WORDS = 200_000
MAX_VOCABULARY = 400_000


def hashed(parts: Sequence[bytes]) -> list[int]:
    """Feature numbers of a word's parts."""
    mask = (1 << FEATURE_BITS) - 1
    return [crc32(part) & mask for part in parts]


class Vocabulary(dict):
    """Numbers words in order of first sight and keeps each one's features."""

    def __init__(self, features: Callable[[bytes], list[int]]):
        self.features, self.flat, self.ends = features, [], []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.flat.extend(self.features(word))
        self.ends.append(len(self.flat))
        return number

    def numbers(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def emissions(self, weights: np.ndarray, start: int = 0) -> np.ndarray:
        """Summed feature weights per state of each word from number ``start`` on."""
        first = self.ends[start - 1] if start else 0
        ends = np.array(self.ends[start:], np.int64) - first
        owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        flat = np.array(self.flat[first:], np.int64)
        return np.stack([np.bincount(owner, weights[flat, state], len(ends)) for state in range(weights.shape[1])], axis=1)


class Layout:
    """Places of many word sequences laid out by position: all first words, all second words, and so on."""

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        ordered = lengths[self.order]
        steps = int(ordered[0]) if len(ordered) else 0
        self.active = np.searchsorted(-ordered, -np.arange(1, steps + 1), side="right")
        self.starts = np.concatenate([[0], np.cumsum(self.active)])
        begins = np.concatenate([[0], np.cumsum(lengths)])[:-1][self.order]
        position = np.repeat(np.arange(steps), self.active)
        rank = np.arange(self.starts[-1]) - self.starts[position]
        self.source = begins[rank] + position  # place in the plain concatenation


def marginals(potentials: np.ndarray, transition: np.ndarray, initial: np.ndarray, layout: Layout) -> tuple[np.ndarray, np.ndarray]:
    """Posterior state chances of each word, and summed chances of neighbouring state pairs.

    ``potentials`` (positive) and the result are laid out by position; ``transition`` and
    ``initial`` are positive too.
    """
    starts, active = layout.starts, layout.active
    forward = np.empty_like(potentials)
    for step, count in enumerate(active):
        here = slice(starts[step], starts[step] + count)
        before = forward[starts[step - 1] : starts[step - 1] + count] @ transition if step else initial
        message = before * potentials[here]
        message /= message.sum(axis=1, keepdims=True)
        forward[here] = message
    pairs = np.zeros_like(transition)
    backward = np.ones((active[0] if len(active) else 0, potentials.shape[1]))
    for step in range(len(active) - 2, -1, -1):
        count = active[step + 1]
        later = backward[:count] * potentials[starts[step + 1] : starts[step + 1] + count]
        message = later @ transition.T
        here = forward[starts[step] : starts[step] + active[step]]
        norm = (here[:count] * message).sum(axis=1, keepdims=True)
        pairs += transition * ((here[:count] / norm).T @ later)
        backward[:count] = message / norm
        here[:count] *= backward[:count]
    return forward, pairs


class ChainModel:
    """Feature weights per state with the chances of moving between states (as logarithms)."""

    def __init__(self, states: list, features: Callable[[bytes], list[int]], weights=None, transition=None, initial=None):
        count = len(states)
        self.states, self.features = states, features
        self.weights = np.zeros((1 << FEATURE_BITS, count)) if weights is None else weights
        self.transition = np.zeros((count, count)) if transition is None else transition
        self.initial = np.zeros(count) if initial is None else initial

    def fit(self, sequences: list[tuple[list[bytes], np.ndarray]], rounds: int = 30, rate: float = 0.3, penalty: float = 1e-6) -> ChainModel:
        """Maximises the likelihood of labelled word sequences by adaptive gradient steps over all of them."""
        sequences = [pair for pair in sequences if pair[0]]
        if not sequences:
            return self
        vocabulary = Vocabulary(self.features)
        lengths = np.array([len(words) for words, _ in sequences])
        layout = Layout(lengths)
        numbers = np.concatenate([vocabulary.numbers(words) for words, _ in sequences])[layout.source]
        labels = np.concatenate([tags for _, tags in sequences])[layout.source]
        states, total = len(self.states), len(numbers)
        flat, ends = np.array(vocabulary.flat, np.int64), np.array(vocabulary.ends, np.int64)
        owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        truth = np.eye(states)[labels]
        seen = np.zeros((states, states))
        for step in range(1, len(layout.active)):
            now = slice(layout.starts[step], layout.starts[step] + layout.active[step])
            was = slice(layout.starts[step - 1], layout.starts[step - 1] + layout.active[step])
            np.add.at(seen, (labels[was], labels[now]), 1)
        heads = truth[: len(lengths)].sum(axis=0)
        memory = [np.full_like(part, 1e-12) for part in (self.weights, self.transition, self.initial)]
        for _ in range(rounds):
            emission = vocabulary.emissions(self.weights)
            emission -= emission.max(axis=1, keepdims=True)
            chance, pairs = marginals(np.exp(np.maximum(emission, -50))[numbers], np.exp(self.transition), np.exp(self.initial), layout)
            lack = truth - chance
            word_lack = np.stack([np.bincount(numbers, lack[:, state], len(ends)) for state in range(states)], axis=1)
            gradient = np.stack([np.bincount(flat, word_lack[owner, state], len(self.weights)) for state in range(states)], axis=1)
            steps = (gradient / total - penalty * self.weights, (seen - pairs) / total, (heads - chance[: len(lengths)].sum(axis=0)) / total)
            for part, slope, past in zip((self.weights, self.transition, self.initial), steps, memory):
                past += slope * slope
                part += rate * slope / np.sqrt(past)
        return self

    def tagger(self) -> Tagger:
        return Tagger(self)


class Tagger:
    """Applies a model to texts, remembering the potentials of words already met."""

    def __init__(self, model: ChainModel):
        self.model = model
        self.transition, self.initial = np.exp(model.transition), np.exp(model.initial)
        self._forget()

    def _forget(self) -> None:
        self.vocabulary = Vocabulary(self.model.features)
        self.table = np.empty((0, len(self.model.states)))

    def _potentials(self, numbers: np.ndarray) -> np.ndarray:
        known = len(self.table)
        if known < len(self.vocabulary):
            fresh = self.vocabulary.emissions(self.model.weights, known)
            fresh = np.exp(np.maximum(fresh - fresh.max(axis=1, keepdims=True), -50))
            self.table = np.concatenate([self.table, fresh])
        return self.table[numbers]

    def tag(self, texts: Sequence[list[bytes]]) -> Iterator[np.ndarray]:
        """State chances of every word, one (words, states) array per text, in order."""
        for part in batches_by_size([len(words) for words in texts], BATCH_WORDS):
            if len(self.vocabulary) > MAX_VOCABULARY:
                self._forget()
            lengths = np.array([len(words) for words in texts[part]], np.int64)
            numbers = self.vocabulary.numbers([word for words in texts[part] for word in words])
            layout = Layout(lengths)
            chance = np.empty((len(numbers), len(self.model.states)))
            if len(numbers):
                chance[layout.source], _ = marginals(self._potentials(numbers[layout.source]), self.transition, self.initial, layout)
            yield from np.split(chance, np.cumsum(lengths)[:-1])
