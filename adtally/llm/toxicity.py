"""Detect toxic spans and score documents with a trained model (see ``toxicity_training``)."""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.batches import (
    to_list_array,
    apply_text_udf,
    bounds_to_parent_indices,
    to_struct_array,
)
from adtally.llm.crf import INSIDE, OUTSIDE, Chain, Tagger
from adtally.llm.frames import text_or_empty
from adtally.llm.words import split_terms

THRESHOLD = 0.3

# Word probabilities below this are noise that would accumulate over a long clean text.
_MIN_EVIDENCE = 0.05

# Digits beyond this precision vary with a text's position in its batch.
_DECIMAL_PLACES = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the probability that a text with exactly one tagged word is toxic."""

    tagger: Tagger = field(default_factory=Tagger)
    lone_word_weight: float = 1.0

    def apply(
        self, texts: pa.Array, span_threshold: float = THRESHOLD
    ) -> pa.StructArray:
        """Return the ``score`` and ``spans`` for each text in a batch."""
        words = split_terms(texts)
        chain = Chain.of(words)
        text_idx = bounds_to_parent_indices(words.bounds)
        marginals = self.tagger.step_marginals(chain)
        word_prob = np.minimum(marginals[:, INSIDE].sum(axis=0), 1)

        no_span_prob, single_word_prob = span_probabilities(marginals, words.bounds)
        max_word_prob = np.zeros(len(texts))
        np.maximum.at(max_word_prob, text_idx, word_prob)
        weight = self.lone_word_weight
        scores = np.maximum(
            1 - no_span_prob - (1 - weight) * single_word_prob, weight * max_word_prob
        )

        flagged = np.flatnonzero(word_prob >= span_threshold)
        is_span_start = (np.diff(flagged, prepend=-2) > 1) | chain.starts_text[flagged]
        first = flagged[is_span_start]
        last = flagged[np.roll(is_span_start, -1)]
        start, end = words.offsets(first, last)
        span_prob = np.maximum.reduceat(
            word_prob[flagged], np.flatnonzero(is_span_start)
        )
        spans = to_struct_array(
            start=start, end=end, probability=span_prob.round(_DECIMAL_PLACES)
        )
        spans_by_text = to_list_array(spans, np.searchsorted(first, words.bounds))
        return to_struct_array(score=scores.round(_DECIMAL_PLACES), spans=spans_by_text)


def span_probabilities(
    marginals: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's probability of having no span and of having just one single-word span.

    Words with a probability below ``_MIN_EVIDENCE`` are not counted as span starts.
    """
    word_prob = marginals[:, INSIDE].sum(axis=0)
    candidates = np.flatnonzero(word_prob >= _MIN_EVIDENCE)
    text_idx = bounds_to_parent_indices(bounds)[candidates]
    n_texts = len(bounds) - 1
    start_prob = np.minimum(marginals[OUTSIDE, INSIDE, candidates], 1 - 1e-9)
    continue_prob = (
        np.append(marginals[INSIDE, INSIDE], 0)[candidates + 1] / word_prob[candidates]
    )
    no_span_prob = np.exp(np.bincount(text_idx, np.log1p(-start_prob), n_texts))
    return no_span_prob, no_span_prob * np.bincount(
        text_idx, start_prob * (1 - continue_prob) / (1 - start_prob), n_texts
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    span_threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a ``toxicity`` struct with the full text's ``score`` (0 to 1) and its ``spans``.

    The marginals give the probability that a toxic span starts or continues at each word. The score
    is the probability of multiple toxic words, adjacent or not, plus the probability of a single
    one scaled by the model's ``lone_word_weight``. A reported span is a run of words with
    probability at least ``span_threshold``. It has a ``start`` and an exclusive ``end`` in code
    points, and its maximum word ``probability``. Only the text is used, and no shuffle is needed.

    Null texts and texts without words score 0 and have no spans. Identical texts score the same.
    """
    return docs.withColumn(
        "toxicity", _toxicity_column(docs, model, text_col, span_threshold)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, unchanged."""
    return docs.filter(
        _toxicity_column(docs, model, text_col, threshold)["score"] < F.lit(threshold)
    )


def _toxicity_column(
    docs: DataFrame, model: ToxicityModel, text_col: str, threshold: float
) -> Column:
    # The model has a fixed size of about 4 MB, so it is safe to broadcast.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        lambda texts: broadcast_model.value.apply(texts, threshold),
        "score double, spans array<struct<start long, end long, probability double>>",
        text_or_empty(text_col),
    )
