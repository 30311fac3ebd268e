"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.batches import hash_strings
from adtally.llm.words import Words

OUTSIDE, INSIDE, TEXT_START = 0, 1, 2
PREFIX_LENGTHS = (4, 5, 6)

_NUM_HASH_BUCKETS = 1 << 20
_MAX_SCORE = 30.0


def hash_word_features(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word and its prefixes, returning one row per feature type."""
    features = [hash_strings(vocabulary)]
    for length in PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        hashes = hash_strings(prefixes.dictionary) + np.uint64(length)
        features.append(hashes[prefixes.indices.to_numpy()])
    return np.array(features)


@dataclass(frozen=True)
class Chain:
    """Concatenated texts, with each word's feature hash buckets (``slots``) and text-start flag."""

    slots: np.ndarray
    starts_text: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Chain":
        buckets = (
            hash_word_features(words.vocabulary) % np.uint64(_NUM_HASH_BUCKETS)
        ).astype(np.int32)
        starts_text = np.zeros(len(words.codes) + 1, bool)
        starts_text[words.bounds] = True
        return cls(buckets.take(words.codes, axis=1), starts_text[:-1])


@dataclass
class Tagger:
    """A CRF with an ``INSIDE`` emission weight per hashed feature and tag transition scores.

    The last row of ``transitions`` scores a text's first tag. An untrained model predicts no spans.
    """

    weights: np.ndarray = field(
        default_factory=lambda: np.zeros(_NUM_HASH_BUCKETS, np.float32)
    )
    transitions: np.ndarray = field(default_factory=lambda: np.array([[0.0, -7.0]] * 3))

    def step_marginals(self, chain: Chain) -> np.ndarray:
        """Return pairwise marginals, where ``[a, b, i]`` is ``P(tag[i - 1] = a, tag[i] = b)``.

        The tag before the first word of each text is treated as ``OUTSIDE``.
        """
        if not len(chain.starts_text):
            return np.zeros((2, 2, 0))
        scores = self.weights.take(chain.slots).sum(axis=0, dtype=np.float64)
        exp_emissions = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        exp_transitions = np.exp(self.transitions)
        text_starts = np.flatnonzero(chain.starts_text)
        potentials = np.repeat(
            exp_transitions[:TEXT_START, :, None], len(exp_emissions), axis=2
        )
        # Identical rows remove the dependence on the previous tag, keeping the texts independent.
        potentials[:, :, text_starts] = exp_transitions[TEXT_START, :, None]
        potentials[:, INSIDE] *= exp_emissions
        forward, backward = _forward_backward(potentials)
        potentials *= forward[:, None]
        potentials *= backward
        potentials /= potentials.sum(axis=(0, 1))
        potentials[OUTSIDE][:, text_starts] += potentials[INSIDE][:, text_starts]
        potentials[INSIDE][:, text_starts] = 0
        return potentials


def fit_tagger(
    batches: Sequence[tuple[Chain, np.ndarray]],
    epochs: int = 2,
    min_steps: int = 200,
    learning_rate: float = 1.0,
) -> Tagger:
    """Train a tagger on labelled chains by maximising the conditional likelihood with AdaGrad."""
    tagger = Tagger()
    weight_accum = np.full(_NUM_HASH_BUCKETS, 0.01)
    transition_accum = np.ones((3, 2))
    for chain, tags in islice(cycle(batches), max(min_steps, epochs * len(batches))):
        residuals = -tagger.step_marginals(chain)
        prev_tags = np.where(chain.starts_text, OUTSIDE, np.roll(tags, 1))
        residuals[prev_tags, tags.astype(int), np.arange(len(tags))] += 1

        emission_grad = np.tile(residuals[:, INSIDE].sum(axis=0), len(chain.slots))
        weight_grad = np.bincount(chain.slots.ravel(), emission_grad)
        buckets = np.flatnonzero(weight_grad != 0)
        weight_accum[buckets] += weight_grad[buckets] ** 2
        tagger.weights[buckets] += (
            learning_rate * weight_grad[buckets] / np.sqrt(weight_accum[buckets])
        )

        start_grad = residuals[OUTSIDE][:, chain.starts_text].sum(axis=1)
        transition_grad = np.vstack([residuals.sum(axis=2), start_grad])
        transition_grad[OUTSIDE] -= start_grad
        transition_accum += transition_grad**2
        tagger.transitions += (
            learning_rate * transition_grad / np.sqrt(transition_accum)
        )
    return tagger


def _forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward and backward messages for each 2x2 potential matrix, up to scale.

    Adjacent matrices are multiplied in pairs and the half-length chain is solved recursively. This
    is exact and takes a few vectorized operations per level instead of a loop over the words.
    """
    length = potentials.shape[2]
    if length == 1:
        return np.ones((2, 1)), np.ones((2, 1))
    if length % 2:
        potentials = np.concatenate([potentials, np.eye(2)[:, :, None]], axis=2)
    even, odd = (np.ascontiguousarray(potentials[:, :, offset::2]) for offset in (0, 1))
    products = even[:, :1] * odd[:1] + even[:, 1:] * odd[1:]
    forward_even, backward_odd = _forward_backward(products / products.sum(axis=(0, 1)))
    forward_odd = forward_even[0] * even[0] + forward_even[1] * even[1]
    backward_even = odd[:, 0] * backward_odd[0] + odd[:, 1] * backward_odd[1]

    forward, backward = np.empty((2, 2, potentials.shape[2]))
    forward[:, 0::2], forward[:, 1::2] = forward_even, forward_odd / forward_odd.sum(
        axis=0
    )
    backward[:, 0::2], backward[:, 1::2] = (
        backward_even / backward_even.sum(axis=0),
        backward_odd,
    )
    return forward[:, :length], backward[:, :length]
