"""A linear-chain conditional random field (CRF) for word-level language identification.

See King and Abney, "Labeling the Languages of Words in Mixed-Language Documents" (NAACL 2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from casetally.llm.batches import lengths_to_offsets, parent_indices
from casetally.llm.word_features import Words, split_words

_MAX_WEIGHTS = 2**24
_MAX_BUCKETS = 2**18
_PASSAGES_PER_CHAIN = 3
_CHAINS_PER_STEP = 32
_STEPS = 160
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class LanguageCrf:
    """Trained CRF parameters. Feature hashing caps the feature weights at 64 MB."""

    languages: Sequence[str]
    spelling_weights: np.ndarray  # Indexed by (feature bucket, language)
    lexicon_words: np.ndarray  # Sorted word hashes
    lexicon_entries: np.ndarray  # Lexicon membership mask, indexed by (word, language)
    lexicon_weights: np.ndarray  # Indexed by (lexicon, language)
    transitions: np.ndarray  # Indexed by (language, next word's language)

    def word_posteriors(self, words: Words) -> np.ndarray:
        """Return each word's posterior language probabilities, conditioned on its full text."""
        scores = self._scores(*self._features(words))
        return forward_backward(
            scores, words.spelling, words.offsets, self.transitions
        )[0]

    def _features(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = words.spelling_hashes()
        idx = np.searchsorted(self.lexicon_words[:-1], hashes)
        in_lexicon = (
            self.lexicon_entries[idx] & (self.lexicon_words[idx] == hashes)[:, None]
        )
        return *words.spelling_features(len(self.spelling_weights)), in_lexicon.astype(
            np.float32
        )

    def _scores(
        self, features: np.ndarray, offsets: np.ndarray, in_lexicon: np.ndarray
    ) -> np.ndarray:
        spelling_scores = np.add.reduceat(
            self.spelling_weights.take(features, axis=0), offsets[:-1]
        )
        return spelling_scores + in_lexicon @ self.lexicon_weights


def fit(passages: Sequence[str], labels: Sequence[str], seed: int = 0) -> LanguageCrf:
    """Train the CRF on monolingual passages, maximising conditional likelihood with AdaGrad.

    Randomly sampled passages are concatenated into code-switched text with known word labels.
    """
    languages, labels = np.unique(np.array(labels, object), return_inverse=True)
    n = len(languages)
    model = LanguageCrf(
        languages.tolist(),
        np.zeros((min(_MAX_BUCKETS, _MAX_WEIGHTS // max(n, 1)), n), np.float32),
        *_build_lexicon(split_words(passages), labels, n),
        lexicon_weights=np.zeros((n, n), np.float32),
        transitions=np.zeros((n, n), np.float32),
    )
    spelling_optimizer = _AdaGrad(model.spelling_weights, _LEARNING_RATE)
    lexicon_optimizer = _AdaGrad(model.lexicon_weights, _LEARNING_RATE)
    transition_optimizer = _AdaGrad(model.transitions, 20 * _LEARNING_RATE)
    rng = np.random.default_rng(seed)
    for _ in range(_STEPS if n > 1 else 0):
        batch_idx = rng.integers(
            len(passages), size=_CHAINS_PER_STEP * _PASSAGES_PER_CHAIN
        )
        words = split_words([passages[i] for i in batch_idx])
        targets = labels[batch_idx][parent_indices(words.offsets)]
        chain_offsets = words.offsets[::_PASSAGES_PER_CHAIN]
        features, offsets, in_lexicon = model._features(words)
        scores = model._scores(features, offsets, in_lexicon)
        emission_grad, transition_grad = forward_backward(
            scores, words.spelling, chain_offsets, model.transitions, True
        )

        emission_grad[np.arange(len(targets)), targets] -= 1
        same_chain = np.diff(parent_indices(chain_offsets)) == 0
        np.subtract.at(
            transition_grad, (targets[:-1][same_chain], targets[1:][same_chain]), 1
        )
        score_grad = _sum_rows_by_group(emission_grad, words.spelling, len(in_lexicon))
        buckets, inverse = np.unique(features, return_inverse=True)
        spelling_optimizer.step(
            _sum_rows_by_group(
                score_grad[parent_indices(offsets)], inverse, len(buckets)
            ),
            buckets,
        )
        lexicon_optimizer.step(in_lexicon.T @ score_grad)
        transition_optimizer.step(transition_grad)
    return model


def forward_backward(
    scores: np.ndarray,
    tokens: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    count_moves: bool = False,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Compute label posteriors for chains of ``tokens``, which are row indices into ``scores``.

    Also returns expected transition counts if ``count_moves`` is set. To vectorise across chains,
    tokens are packed in time-major order, longest chain first, so the chains still active at each
    step form a contiguous slice.
    """
    chain_idx = parent_indices(offsets)
    timestep = np.arange(len(chain_idx)) - offsets[chain_idx]
    step_offsets = lengths_to_offsets(np.bincount(timestep))
    packed_idx = (
        step_offsets[timestep] + np.argsort(np.argsort(-np.diff(offsets)))[chain_idx]
    )
    packed_tokens = np.empty_like(tokens)
    packed_tokens[packed_idx] = tokens
    # Clip the scores to prevent float32 products from underflowing.
    emissions = np.exp((scores - scores.max(axis=1, keepdims=True)).clip(-30)).take(
        packed_tokens, axis=0
    )
    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones_like(exp_transitions)

    bounds = step_offsets.tolist()
    step_slices = [
        (slice(p, p + b - a), slice(a, b))
        for p, a, b in zip(bounds, bounds[1:], bounds[2:])
    ]
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for prev, curr in step_slices:
        message = forward[prev].dot(exp_transitions) * emissions[curr]
        forward[curr] = message / message.dot(ones)
    for prev, curr in reversed(step_slices):
        message = (emissions[curr] * backward[curr]).dot(exp_transitions.T)
        backward[prev] = message / message.dot(ones)

    transition_counts = None
    if count_moves:
        successor_idx = np.flatnonzero(timestep)
        left = forward[packed_idx[successor_idx - 1]]
        right = (emissions * backward)[packed_idx[successor_idx]]
        transition_counts = (
            (left / (left @ exp_transitions * right).dot(ones)).T
            @ right
            * exp_transitions
        )
    forward *= backward
    return (forward / forward.dot(ones)).take(packed_idx, axis=0), transition_counts


class _AdaGrad:
    def __init__(self, weights: np.ndarray, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._squares = np.full_like(weights, 1e-3)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        self._squares[rows] += gradient**2
        self._weights[rows] -= self._rate * gradient / np.sqrt(self._squares[rows])


def _sum_rows_by_group(
    values: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(groups, weights, n_groups) for weights in values.T], axis=1
    )


def _build_lexicon(
    words: Words, labels: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted word hashes and their per-language lexicon membership mask.

    To filter out noise, a word must appear in at least three of a language's passages.
    """
    spelling_idx, passage_idx = np.unique(
        np.c_[words.spelling, parent_indices(words.offsets)], axis=0
    ).T
    pairs, counts = np.unique(
        np.c_[spelling_idx, labels[passage_idx]], axis=0, return_counts=True
    )
    spelling_idx, language_idx = pairs[counts >= 3].T
    hashes = words.spelling_hashes()[spelling_idx]
    lexicon_hashes = np.union1d(hashes, np.zeros(1, np.uint64))
    entries = np.zeros((len(lexicon_hashes), n_languages), bool)
    entries[np.searchsorted(lexicon_hashes, hashes), language_idx] = True
    return lexicon_hashes, entries
