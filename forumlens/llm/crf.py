"""A linear-chain conditional random field over the words of a text.

A word's score for each label is the sum of learned weights of its letter
pairs and triples (those at its ends are its affixes) and of the word itself
(the lexicon).  Learned transitions tie neighbouring words together, and
forward-backward gives each word's label probabilities.  Chains of up to
``CHAIN`` words are worked on together, one step of all chains at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from forumlens.llm.textbytes import LOWER, find_words

CHAIN = 64

# Words are runs of ASCII letters and non-ASCII characters.
_NOT_LETTER = np.ones(256, bool)
_NOT_LETTER[65:91] = _NOT_LETTER[97:123] = _NOT_LETTER[128:] = False

_PAIRS, _HASHED = 1 << 16, 1 << 18
FEATURES = _PAIRS + 2 * _HASHED


@dataclass
class TextWords:
    """Features of the words of several texts."""

    pairs: np.ndarray  # by byte of a word
    triples: np.ndarray
    begin: np.ndarray  # by word: its first entry above
    lexicon: np.ndarray  # by word
    first: np.ndarray  # by text: its first word


def text_words(data: np.ndarray, offsets: np.ndarray) -> TextWords:
    data = LOWER[data]
    found = find_words(data, offsets, _NOT_LETTER)
    left, right = np.full(len(data), 32, np.uint32), np.full(len(data), 32, np.uint32)
    left[1:], right[:-1] = data[:-1], data[1:]
    left[found.start], right[found.end - 1] = 32, 32
    inside = np.zeros(len(data) + 1, np.int8)
    inside[found.start] += 1
    inside[found.end] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    if len(found.start) and (found.end[:-1] == found.start[1:]).any():  # texts that meet without a delimiter
        inside[found.start] = True
    middle = data[inside].astype(np.uint32)
    left, right = left[inside], right[inside]
    triples = ((left << 16 | middle << 8 | right) * np.uint32(2654435761)) >> np.uint32(14)
    lengths = found.end - found.start
    return TextWords(
        (middle << 8 | right).astype(np.int64), triples.astype(np.int64) + _PAIRS, np.cumsum(lengths) - lengths,
        (found.hashes() >> np.uint64(46)).astype(np.int64) + _PAIRS + _HASHED, found.first)


def _chains(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word index by (step, chain), and which places are real, longest chains first."""
    steps = np.arange(CHAIN)[:, None]
    real = steps < lengths
    return np.where(real, starts + steps, 0), real


def forward_backward(scores: np.ndarray, real: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities by (step, chain), and expected label pairs in all chains."""
    steps = len(scores)
    fit = np.exp(scores - scores.max(axis=2, keepdims=True))
    fit[~real] = 1
    move = np.exp(transitions)
    forward, backward = fit.copy(), np.ones_like(fit)
    forward[0] /= forward[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        forward[t] *= forward[t - 1] @ move
        forward[t] /= forward[t].sum(axis=1, keepdims=True)
    pairs = np.zeros_like(move)
    for t in range(steps - 2, -1, -1):
        ahead = fit[t + 1] * backward[t + 1]
        back = ahead @ move.T
        live = real[t + 1]
        total = np.maximum((forward[t] * back).sum(axis=1), 1e-300)
        pairs += (forward[t] * (live / total)[:, None]).T @ ahead * move
        backward[t] = np.where(live[:, None], back / back.sum(axis=1, keepdims=True), 1)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), pairs


@dataclass
class ChainModel:
    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, words: TextWords) -> np.ndarray:
        if not len(words.lexicon):
            return np.zeros((0, len(self.labels)))
        letters = self.weights[words.pairs] + self.weights[words.triples]
        return np.add.reduceat(letters, words.begin) + self.weights[words.lexicon]

    def label_words(self, words: TextWords) -> np.ndarray:
        """The probability of each label for each word; chains never cross texts."""
        counts = np.diff(words.first)
        per_text = -(-counts // CHAIN)
        within = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        starts = np.repeat(words.first[:-1], per_text) + within * CHAIN
        lengths = np.minimum(np.repeat(counts, per_text) - within * CHAIN, CHAIN)
        scores = self.word_scores(words)
        if not len(scores):
            return scores
        at, real = _chains(starts, lengths)
        chances, _ = forward_backward(scores[at], real, self.transitions)
        out = np.empty_like(scores)
        out[at[real]] = chances[real]
        return out


def fit_chain_model(words: TextWords, labels: np.ndarray, names: list[str], rounds: int = 40, run: int = 16,
                    rate: float = 0.3, seed: int = 0) -> ChainModel:
    """Fit to texts that have one label each.

    Runs of ``run`` words from all texts are shuffled and joined into chains,
    so the model sees text that switches between labels and learns how often
    neighbours differ.
    """
    model = ChainModel(names, np.zeros((FEATURES, len(names)), np.float32), np.zeros((len(names), len(names))))
    counts = np.diff(words.first)
    whole = counts // run
    within = np.arange(whole.sum()) - np.repeat(np.cumsum(whole) - whole, whole)
    starts = np.repeat(words.first[:-1], whole) + within * run
    per_chain = CHAIN // run
    order = np.random.default_rng(seed).permutation(len(starts))
    order = order[:len(order) // per_chain * per_chain]
    if not len(order) or len(names) < 2:
        return model
    at = (starts[order].reshape(-1, per_chain, 1) + np.arange(run)).reshape(-1, CHAIN).T
    truth = np.repeat(labels, counts)[at]
    real = np.ones(at.shape, bool)
    seen = np.zeros_like(model.transitions)
    np.add.at(seen, (truth[:-1].ravel(), truth[1:].ravel()), 1)
    letters = np.diff(np.append(words.begin, len(words.pairs)))
    square, square_moves = np.full(model.weights.shape, 1e-8, np.float32), np.full(seen.shape, 1e-8)
    for _ in range(rounds):
        chances, pairs = forward_backward(model.word_scores(words)[at], real, model.transitions)
        error = np.zeros((len(words.lexicon), len(names)))
        error[at.ravel()] = np.eye(len(names))[truth.ravel()] - chances.reshape(-1, len(names))
        for k in range(len(names)):
            by_letter = np.repeat(error[:, k], letters)
            slope = (np.bincount(words.pairs, by_letter, FEATURES) + np.bincount(words.triples, by_letter, FEATURES)
                     + np.bincount(words.lexicon, error[:, k], FEATURES)) / at.size
            square[:, k] += slope**2
            model.weights[:, k] += rate * slope / np.sqrt(square[:, k])
        slope = (seen - pairs) / at.size
        square_moves += slope**2
        model.transitions += rate * slope / np.sqrt(square_moves)
    return model
