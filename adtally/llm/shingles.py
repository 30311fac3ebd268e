"""Word shingle sets, bottom-k sketches and batched pairwise Jaccard comparison."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from adtally.llm.batches import (
    sizes_to_bounds,
    hash_strings,
    to_list_array,
    bounds_to_parent_indices,
    run_start_mask,
    to_struct_array,
)
from adtally.llm.words import split_at_spaces

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and sketch settings for near-duplicate detection.

    Texts are similar if the Jaccard index of their sets of ``width``-word shingles is at least
    ``threshold``. A sketch is a set's ``sketch_size`` smallest hashes. The sketch prefilter has a
    false negative rate of at most ``miss_rate``.
    """

    width: int = 5
    threshold: float = 0.75
    sketch_size: int = 128
    miss_rate: float = 1e-9

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if (1 - self.threshold) ** self.sketch_size > self.miss_rate:
            raise ValueError("The sketch is too small for this threshold and miss rate")

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def least_overlap(self) -> int:
        """Minimum overlap a candidate pair needs in a union sketch of ``sketch_size`` values.

        By the Chernoff bound, a similar pair falls below it with probability under ``miss_rate``.
        """
        size, threshold = self.sketch_size, self.threshold
        if threshold == 1:
            return size
        for overlap in range(int(size * threshold), 0, -1):
            mismatches = size - overlap
            exponent = overlap * log(overlap / size / threshold) + mismatches * log(
                mismatches / size / (1 - threshold)
            )
            if exponent >= -log(self.miss_rate):
                return overlap
        return 0

    def is_plausible(self, intersection, union):
        """Check whether union sketch counts (scalars, arrays or columns) pass the prefilter."""
        return intersection * self.sketch_size >= union * self.least_overlap

    def is_met(self, intersection, union):
        """Check whether full set counts (scalars, arrays or columns) meet the Jaccard threshold."""
        return intersection * self.ratio.denominator >= union * self.ratio.numerator


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the distinct 64-bit shingle hashes of each text in ascending order.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``width`` words yields one shingle, and a text without words yields none.
    """
    words = split_at_spaces(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    text_idx = bounds_to_parent_indices(words.bounds)
    words_left = words.bounds[text_idx + 1] - np.arange(len(text_idx))
    hashes = word_hashes
    for offset in range(1, width):
        combined = (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER + np.roll(
            word_hashes, -offset
        )
        hashes = np.where(words_left > offset, combined, hashes)
    starts_shingle = (words_left >= width) | run_start_mask(text_idx)
    hashes = hashes[starts_shingle].view(np.int64)
    text_idx = text_idx[starts_shingle]
    text_range = np.arange(len(texts) + 1)
    for start, stop in pairwise(np.searchsorted(text_idx, text_range).tolist()):
        hashes[start:stop].sort()
    is_first = run_start_mask(hashes) | run_start_mask(text_idx)
    return to_list_array(
        hashes[is_first], np.searchsorted(text_idx[is_first], text_range)
    )


def sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    """Return the ``size``, 128-bit ``digest`` and ``sketch`` of each text's full shingle set."""
    sets = shingle_sets(texts, similarity.width)
    bounds = sets.offsets.to_numpy()
    sizes = np.diff(bounds).astype(np.int64)
    in_sketch = (
        np.arange(bounds[-1]) - bounds[bounds_to_parent_indices(bounds)]
        < similarity.sketch_size
    )
    sketch_values = sets.values.filter(in_sketch)
    return to_struct_array(
        size=sizes,
        digest=pa.array(map(xxhash.xxh3_128_digest, as_arrays(sets)), pa.binary()),
        sketch=to_list_array(
            sketch_values, sizes_to_bounds(np.minimum(sizes, similarity.sketch_size))
        ),
    )


def as_arrays(sets: pa.ListArray) -> list[np.ndarray]:
    values = sets.values.to_numpy()
    return [values[start:stop] for start, stop in pairwise(sets.offsets.to_pylist())]


def filter_similar_pairs(
    sets: Sequence[np.ndarray], pair_mask: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs selected by the square matrix ``pair_mask`` whose sets are similar."""
    sizes = np.array([len(values) for values in sets])
    set_sketches = [values[: similarity.sketch_size] for values in sets]
    # Both sketches are complete up to the lower cutoff, so they sample the union without bias.
    cutoffs = np.array([values[-1] for values in set_sketches])
    cutoffs[sizes <= similarity.sketch_size] = np.iinfo(np.int64).max
    sample_sizes = np.array(
        [np.searchsorted(values, cutoffs, "right") for values in set_sketches]
    )
    intersection = _pairwise_intersection_sizes(set_sketches)
    is_candidate = pair_mask & similarity.is_plausible(
        intersection, sample_sizes + sample_sizes.T - intersection
    )

    candidates = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
    if not len(candidates):
        return candidates, candidates
    intersection = _pairwise_intersection_sizes([sets[i] for i in candidates])
    union = np.add.outer(sizes[candidates], sizes[candidates]) - intersection
    is_similar = is_candidate[np.ix_(candidates, candidates)] & similarity.is_met(
        intersection, union
    )
    left, right = np.nonzero(is_similar)
    return candidates[left], candidates[right]


def _pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as a matrix product over an inverted index.

    Only the off-diagonal entries are meaningful.
    """
    values = np.concatenate(sets)
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_idx = bounds_to_parent_indices(
        sizes_to_bounds([len(hashes) for hashes in sets])
    )[order][is_shared]
    column_idx = np.cumsum(is_run_start[is_shared]) - 1

    counts = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = column_idx.max(initial=-1) + 1
    chunk_size = _MATRIX_CELLS // len(sets)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(column_idx, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[set_idx[chunk], column_idx[chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
