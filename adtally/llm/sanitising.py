"""Mask PII and the terms that could be used to re-identify it.

An entity c mentioned in a fraction p(c) of documents has information content -log p(c). A term t
discloses log(p(c, t) / (p(c) p(t))) of it, which is its pointwise mutual information (PMI) with the
entity (Sánchez and Batet, 2016). Masking an address is of little use if a name that only
co-occurs with that address stays in the text. All probabilities are estimated on the whole corpus.

There is no minimum frequency for entities or terms. Since a rare term may co-occur with an entity
by chance, p(c, t) / p(t) is smoothed: each term gets a fractional pseudo-document that mentions the
entity at the corpus base rate. If the term is part of the entity itself, such as the local part of
an email address, the co-occurrence is not random, so the pseudo-document always mentions it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.batches import (
    slice_by_bytes,
    hash_strings,
    to_list_array,
    apply_text_udf,
    bounds_to_parent_indices,
    run_start_mask,
)
from adtally.llm.frames import (
    StageFn,
    join_annotations,
    unused_column_prefix,
    staging,
    text_or_empty,
)
from adtally.llm.personal_data import FINDERS, PREFILTER_PATTERN
from adtally.llm.words import Words, split_terms
from adtally.operators.joins import join_group_columns
from adtally.scratch import stage

GENERALISED, REMOVED = "generalised", "removed"

# A term is generalised to its prefix plus an asterisk, e.g. "902*" for a postal code.
_STEM_CHARS = 3
_COUNTING_BYTES = 2 << 20

_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_SPANS = "array<struct<kind string, start long, end long>>"
_MENTIONS = "array<struct<kind string, start long, end long, entity string>>"


def sanitise(
    docs: DataFrame,
    text_col: str = "text",
    max_disclosure: float = 0.9,
    smoothing: float = 0.5,
) -> DataFrame:
    """Add the ``spans`` to mask in each full text and the resulting ``sanitised_text``.

    Protected entities are the values detected by ``personal_data.FINDERS``; each is replaced with a
    tag such as ``[EMAIL]``. In a document that mentions an entity, a term is also masked if it
    discloses more than the fraction ``max_disclosure`` of the entity's information content, even if
    neither appears in any other document. The term is generalised to its prefix if the prefix is
    safe, and removed otherwise. ``smoothing`` is the document pseudo-count added for each term; 0
    disables smoothing. Documents without PII are never changed or shuffled.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are ordered by
    kind (finder kinds, then ``generalised`` and ``removed``) and start. Spans from different
    finders may overlap. A null text has no spans and stays null. Every row counts as a document,
    including duplicates, and no other column is read.
    """
    prefix = unused_column_prefix(docs)
    row_id_col, mentions_col, risky_terms_col, result_col = (
        f"{prefix}{i}" for i in range(4)
    )
    text = text_or_empty(text_col)
    scanned_df = docs.withColumn(
        mentions_col, apply_text_udf(_find_mentions, _MENTIONS, text)
    )

    with staging(docs.sparkSession) as stage_fn:
        pii_df = scanned_df.filter(F.size(mentions_col) > 0)
        pii_df = stage(pii_df.withColumn(row_id_col, F.monotonically_increasing_id()))
        doc_entities_df = pii_df.select(row_id_col, text, F.col(mentions_col)["entity"])
        terms_df = _find_disclosing_terms(
            docs.select(F.make_valid_utf8(text).alias("text")),
            doc_entities_df.toDF("serial", "text", "entities"),
            max_disclosure,
            smoothing,
            stage_fn,
        )
        terms_df = stage(terms_df.toDF("serial", risky_terms_col))

    masked = apply_text_udf(
        _mask,
        f"spans {_SPANS}, text string",
        text,
        F.col(mentions_col),
        F.col(risky_terms_col),
    )
    masked_df = (
        join_annotations(pii_df, terms_df, {"serial": F.col(row_id_col)})
        .withColumn(result_col, masked)
        .withColumns(
            {
                "spans": F.col(result_col)["spans"],
                "sanitised_text": F.col(result_col)["text"],
            }
        )
        .drop(row_id_col, risky_terms_col, result_col)
    )
    unchanged_df = scanned_df.filter(F.size(mentions_col) == 0).withColumns(
        {"spans": F.array().cast(_SPANS), "sanitised_text": F.col(text_col)}
    )
    return unchanged_df.union(masked_df).drop(mentions_col)


def _find_disclosing_terms(
    corpus_df: DataFrame,
    pii_df: DataFrame,
    max_disclosure: float,
    smoothing: float,
    stage_fn: StageFn,
) -> DataFrame:
    """Return the hashes of the terms to mask for each ``serial`` in ``pii_df`` that has any.

    Entities that occur in exactly the same documents form a cohort and are scored once, so a
    directory of addresses costs no more than a single address.
    """
    mentions_df = pii_df.select(
        "serial", F.explode(F.array_distinct("entities")).alias("entity")
    )
    entities_df = stage_fn(
        mentions_df.groupBy("entity").agg(
            F.count("*").alias("with_entity"),
            F.bit_xor(F.xxhash64("serial")).alias("cohort"),
        )
    )
    doc_cohorts_df = stage_fn(
        join_group_columns(mentions_df, entities_df, "entity").drop("entity").distinct()
    )
    entity_terms_df = (
        _explode_terms(entities_df, "cohort", "entity")
        .distinct()
        .withColumn("tied", F.lit(True))
    )

    doc_frequencies_df = (
        corpus_df.mapInArrow(_count_terms, "term long, documents long")
        .groupBy("term")
        .agg(F.sum("documents").alias("with_term"))
    )
    doc_terms_df = _explode_terms(pii_df, "serial", "text")
    n_docs = float(corpus_df.count())

    def exceeds_max_disclosure(joint_count: Column, is_entity_term: Column) -> Column:
        inverse_frequency = n_docs / F.col("with_entity")
        prior = F.when(is_entity_term, 1.0).otherwise(1 / inverse_frequency)
        posterior = (joint_count + smoothing * prior) / (F.col("with_term") + smoothing)
        return F.log(posterior * inverse_frequency) > max_disclosure * F.log(
            inverse_frequency
        )

    candidates_df = stage_fn(
        join_group_columns(doc_terms_df, doc_frequencies_df, "term")
        .join(doc_cohorts_df, "serial")
        .filter(
            exceeds_max_disclosure(F.least("with_entity", "with_term"), F.lit(True))
        )
    )
    disclosing_df = (
        candidates_df.groupBy("cohort", "term", "with_entity", "with_term")
        .count()
        .join(entity_terms_df, ["cohort", "term"], "left")
        .filter(exceeds_max_disclosure(F.col("count"), F.col("tied")))
        .select("cohort", "term")
    )
    terms_to_mask_df = join_group_columns(
        candidates_df, disclosing_df, "cohort", "term"
    )
    return terms_to_mask_df.groupBy("serial").agg(F.collect_set("term"))


def _explode_terms(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Explode each row into one (``key_col``, ``term``) row per distinct term in its text."""
    terms = apply_text_udf(_distinct_terms, "array<long>", F.col(text_col))
    return df.select(key_col, terms.alias("terms")).select(
        key_col, F.explode("terms").alias("term")
    )


@dataclass(frozen=True)
class _Terms:
    """A batch's terms, with indices into ``hashes`` for each word and its generalised form.

    A word that is too short to truncate is its own generalised form.
    """

    words: Words
    hashes: np.ndarray
    general: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Terms":
        words = split_terms(texts)
        stems = pc.utf8_replace_slice(words.vocabulary, _STEM_CHARS, 2**31, "*")
        is_long = pc.greater(pc.utf8_length(words.vocabulary), _STEM_CHARS)
        all_forms = pa.concat_arrays(
            [words.vocabulary, pc.if_else(is_long, stems, words.vocabulary)]
        )
        encoded = all_forms.dictionary_encode()
        general_codes = encoded.indices.to_numpy()[len(words.vocabulary) :]
        return cls(
            words,
            hash_strings(encoded.dictionary).view(np.int64),
            general_codes[words.codes],
        )

    def by_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, term index) pairs, sorted by text index."""
        text_bits = bounds_to_parent_indices(self.words.bounds) << 32
        pairs = np.sort(
            np.concatenate([text_bits | self.words.codes, text_bits | self.general])
        )
        pairs = pairs[run_start_mask(pairs)]
        return pairs >> 32, pairs & 0xFFFFFFFF


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _COUNTING_BYTES):
            terms = _Terms.of(batch["text"][chunk])
            doc_counts = np.bincount(terms.by_text()[1], minlength=len(terms.hashes))
            yield pa.record_batch({"term": terms.hashes, "documents": doc_counts})


def _distinct_terms(texts: pa.Array) -> pa.Array:
    terms = _Terms.of(texts)
    text_idx, term_idx = terms.by_text()
    return to_list_array(
        terms.hashes[term_idx], np.searchsorted(text_idx, np.arange(len(texts) + 1))
    )


def _find_mentions(texts: pa.Array) -> pa.Array:
    mentions = [[]] * len(texts)
    for i in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
        text = texts[i].as_py()
        mentions[i] = [
            (kind, start, end, _normalise_entity(kind, text[start:end]))
            for kind, finder in FINDERS.items()
            for start, end in finder(text)
        ]
    return pa.array(
        mentions, pa.list_(pa.struct([*_SPAN_FIELDS, ("entity", pa.string())]))
    )


def _normalise_entity(kind: str, value: str) -> str:
    """Return the canonical form: digits only for card and phone numbers, lowercase otherwise."""
    return (
        "".join(filter(str.isdigit, value))
        if kind in ("card", "phone")
        else value.lower()
    )


def _mask(texts: pa.Array, mentions: pa.Array, risky_terms: pa.Array) -> pa.Array:
    results = []
    for i, (text, text_mentions) in enumerate(
        zip(texts.to_pylist(), mentions.to_pylist())
    ):
        spans = [
            (mention["kind"], mention["start"], mention["end"])
            for mention in text_mentions
        ]
        if risky_terms[i].is_valid:
            spans += _find_term_spans(text, risky_terms[i].values.to_numpy(), spans)
        results.append((spans, _redact_spans(text, spans)))
    fields = [("spans", pa.list_(pa.struct(_SPAN_FIELDS))), ("text", pa.string())]
    return pa.array(results, pa.struct(fields))


def _find_term_spans(
    text: str, risky_terms: np.ndarray, mentions: list[tuple]
) -> list[tuple]:
    """Return the spans of ``risky_terms``, excluding those fully covered by ``mentions``."""
    terms = _Terms.of(pa.array([text]))
    is_risky = np.isin(terms.hashes, risky_terms)
    word_idx = np.flatnonzero(is_risky[terms.words.codes])
    starts, ends = terms.words.offsets(word_idx, word_idx)
    is_unmasked = np.ones(len(text) + 1, bool)
    for _, start, end in mentions:
        is_unmasked[start + 1 : end + 1] = False
    unmasked_before = np.cumsum(is_unmasked)
    is_visible = unmasked_before[ends] > unmasked_before[starts]
    kinds = np.where(is_risky[terms.general[word_idx]], REMOVED, GENERALISED)
    return sorted(
        zip(*(values[is_visible].tolist() for values in (kinds, starts, ends)))
    )


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            stem = text[start : start + _STEM_CHARS]
            parts += [
                text[cursor:start],
                f"{stem}*" if kind == GENERALISED else f"[{kind.upper()}]",
            ]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
