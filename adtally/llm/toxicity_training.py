"""Train the toxic-span tagger on a bounded sample of labelled documents.

The tagger is trained on binary word-level labels. These come from annotated spans or, when only
document-level labels exist, from cue words that distinguish toxic documents from clean ones.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.batches import slice_by_bytes, bounds_to_parent_indices, run_start_mask
from adtally.llm.crf import Chain, fit_tagger, hash_word_features
from adtally.llm.frames import text_or_empty
from adtally.llm.toxicity import ToxicityModel, span_probabilities
from adtally.llm.words import Words, split_terms

_STEP_BYTES = 1 << 16
_TOXIC_SHARE = 0.25

# A cue is a word or prefix at least this many times as frequent in toxic as in clean documents.
_CUE_RATIO = 20
# Minimum number of toxic documents for a cue word. Also caps a word's count towards its prefix.
_MIN_CUE_SUPPORT = 3


@dataclass(frozen=True)
class SampleLimits:
    """Maximum documents and text bytes collected for training; 25% is reserved for toxic ones."""

    documents: int = 20_000
    text_bytes: int = 16 << 20


def train_on_documents(
    docs: DataFrame,
    labels_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    bound: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train a model on the document-level labels in ``labels_df``, where 1 or true means toxic.

    Rows missing an id, a label or text are ignored, and ids are deduplicated. Both classes need
    examples; otherwise the resulting tagger detects nothing.
    """
    labelled_df = labels_df.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("boolean").alias("is_toxic")
    )
    sample = _sample(docs, F.col(id_col), text_or_empty(text_col), labelled_df, bound)
    texts = sample["text"].combine_chunks()
    is_toxic = sample["is_toxic"].to_numpy()
    words = split_terms(texts)
    return _fit(texts, is_toxic, words, tag_cues(words, is_toxic))


def train_on_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    spans_col: str = "spans",
    bound: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train a model on span-annotated documents, ignoring those with null spans.

    A span has a ``start`` and an exclusive ``end`` in code points. Words that overlap a span are
    labelled toxic.
    """
    labelled_df = docs.select(
        F.col(id_col).alias("id"),
        (F.array_size(spans_col) > 0).alias("is_toxic"),
        F.col(spans_col).alias("spans"),
    )
    sample = _sample(docs, F.col(id_col), text_or_empty(text_col), labelled_df, bound)
    texts = sample["text"].combine_chunks()
    is_toxic = sample["is_toxic"].to_numpy()
    words = split_terms(texts)
    word_idx = np.arange(len(words.codes))
    starts, ends = words.offsets(word_idx, word_idx)
    tags = np.zeros(len(word_idx), bool)
    for i, spans in enumerate(sample["spans"].to_pylist()):
        word_slice = slice(*words.bounds[i : i + 2])
        for span in spans:
            tags[word_slice] |= (starts[word_slice] < span["end"]) & (
                ends[word_slice] > span["start"]
            )
    return _fit(texts, is_toxic, words, tags)


def tag_cues(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Flag words in toxic texts that are cues, or that meet the cue ratio and have a cue prefix.

    A cue's association with toxic texts must be significant after correcting for the number of word
    forms tested. Occurrences are deduplicated by their two neighbouring words, so copies of a toxic
    text do not turn its harmless words into cues. Likewise, one word alone cannot make its prefix
    a cue.
    """
    text_idx = bounds_to_parent_indices(words.bounds)
    in_toxic = is_toxic[text_idx]
    features = hash_word_features(words.vocabulary)
    vocab_size = len(words.vocabulary)
    distinct_idx = _distinct_trigram_indices(features[0][words.codes] + in_toxic)
    toxic_idx = distinct_idx[in_toxic[distinct_idx]]
    clean_idx = distinct_idx[~in_toxic[distinct_idx]]
    if not len(toxic_idx) or not len(clean_idx):
        return np.zeros(len(text_idx), bool)
    toxic_rate = len(toxic_idx) / len(distinct_idx)

    def meets_cue_ratio(n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
        return n_toxic * len(clean_idx) >= _CUE_RATIO * n_clean * len(toxic_idx)

    def is_significant(n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
        log_likelihood_ratio = sum(
            count
            * np.log(
                np.maximum(count, 1) / (np.maximum(n_toxic + n_clean, 1) * base_rate)
            )
            for count, base_rate in ((n_toxic, toxic_rate), (n_clean, 1 - toxic_rate))
        )
        return meets_cue_ratio(n_toxic, n_clean) & (
            log_likelihood_ratio > log(features.size)
        )

    counts = [
        np.bincount(words.codes[idx], minlength=vocab_size)
        for idx in (toxic_idx, clean_idx)
    ]
    doc_counts = np.bincount(
        np.unique(text_idx[toxic_idx] * vocab_size + words.codes[toxic_idx])
        % vocab_size,
        None,
        vocab_size,
    )
    is_cue = is_significant(*counts) & (doc_counts >= _MIN_CUE_SUPPORT)
    for prefixes in features[1:]:
        prefix_idx = np.unique(prefixes, return_inverse=True)[1]
        prefix_counts = (
            np.bincount(prefix_idx, np.minimum(count, _MIN_CUE_SUPPORT))
            for count in counts
        )
        is_cue |= is_significant(*prefix_counts)[prefix_idx] & meets_cue_ratio(*counts)
    return is_cue[words.codes] & in_toxic


def _distinct_trigram_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each distinct word trigram."""
    trigram_hashes = (
        np.roll(hashes, 1) * np.uint64(3) + hashes + np.roll(hashes, -1) * np.uint64(7)
    )
    order = np.argsort(trigram_hashes)
    return order[run_start_mask(trigram_hashes[order])]


def _fit(
    texts: pa.Array, is_toxic: np.ndarray, words: Words, tags: np.ndarray
) -> ToxicityModel:
    """Fit the tagger, calibrating ``lone_word_weight`` on a 50/50 train/validation split."""
    if not tags.any():
        return ToxicityModel()
    chain = Chain.of(words)
    text_slices = list(slice_by_bytes(texts, _STEP_BYTES))
    word_slices = (slice(*words.bounds[[s.start, s.stop]]) for s in text_slices)
    batches = [
        (Chain(chain.slots[:, s], chain.starts_text[s]), tags[s]) for s in word_slices
    ]

    calibration_tagger = fit_tagger(batches[::2])
    true_positives = predicted_positives = 1.0
    for text_slice, (validation_chain, _) in zip(text_slices[1::2], batches[1::2]):
        bounds = words.bounds[text_slice.start : text_slice.stop + 1]
        _, single_word_prob = span_probabilities(
            calibration_tagger.step_marginals(validation_chain), bounds
        )
        true_positives = true_positives + single_word_prob @ is_toxic[text_slice]
        predicted_positives = predicted_positives + single_word_prob.sum()
    return ToxicityModel(
        fit_tagger(batches), float(true_positives / predicted_positives)
    )


def _sample(
    docs: DataFrame,
    doc_id: Column,
    text: Column,
    labelled_df: DataFrame,
    bound: SampleLimits,
) -> pa.Table:
    """Collect full labelled texts in random order, selecting by size before moving any text."""
    texts_df = docs.select(doc_id.alias("id"), F.make_valid_utf8(text).alias("text"))
    sizes_df = (
        texts_df.groupBy("id")
        .agg(F.max(F.octet_length("text")).alias("size"))
        .filter("size > 0")
    )
    label_struct = F.max(F.struct(*labelled_df.columns[1:])).alias("details")
    labelled_df = labelled_df.groupBy("id").agg(label_struct).select("id", "details.*")
    candidates_df = sizes_df.join(labelled_df.select("id", "is_toxic"), "id")

    class_shares = {True: _TOXIC_SHARE, False: 1 - _TOXIC_SHARE}
    toxic_df, clean_df = (
        candidates_df.filter(F.col("is_toxic") == label)
        .orderBy(F.xxhash64("id"), "id")
        .limit(int(share * bound.documents))
        for label, share in class_shares.items()
    )
    remaining_bytes = {
        label: share * bound.text_bytes for label, share in class_shares.items()
    }
    sampled_ids = []
    for key, size, label in toxic_df.collect() + clean_df.collect():
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            sampled_ids.append((key,))

    ids_df = F.broadcast(
        docs.sparkSession.createDataFrame(
            sampled_ids, candidates_df.select("id").schema
        )
    )
    sample_df = (
        texts_df.join(ids_df, "id").groupBy("id").agg(F.max("text").alias("text"))
    )
    sample_df = sample_df.join(labelled_df.join(ids_df, "id"), "id")
    return (
        sample_df.withColumn("lot", F.xxhash64("id", F.lit("order")))
        .toArrow()
        .sort_by("lot")
    )
