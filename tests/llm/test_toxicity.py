"""The insults in these tests are synthetic test data."""

import random
import zlib
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adtally.llm import queries
from adtally.llm.crf import TEXT_START, Chain, Tagger
from adtally.llm.toxicity import drop_toxic, score_toxicity
from adtally.llm.toxicity_training import (
    SampleLimits,
    tag_cues,
    train_on_documents,
    train_on_spans,
)
from adtally.llm.words import split_terms
from tests.llm import corpus


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(8), []
    for doc_id in range(120):
        prefix = " ".join(corpus.random_words(rng, 20)) + " "
        is_toxic = doc_id % 4 == 0
        spans = [(len(prefix), len(prefix) + 12)] if is_toxic else []
        rows.append(
            (doc_id, prefix + ("utter nitwit" if is_toxic else "you") + " today", spans)
        )
    schema = "doc_id long, text string, spans array<struct<start int, end int>>"
    return train_on_spans(spark.createDataFrame([*rows, (None, None, None)], schema))


def test_marginals_match_brute_force_over_all_tag_sequences():
    rng = np.random.default_rng(2)
    model = Tagger(rng.normal(size=7) * 2, rng.normal(size=(3, 2)))
    chain = Chain(np.arange(7)[None], np.array([1, 0, 0, 1, 1, 0, 0], bool))
    expected = np.zeros((2, 2, 7))
    for tags in map(np.array, product([0, 1], repeat=7)):
        prev_tags = np.where(chain.starts_text, TEXT_START, np.roll(tags, 1))
        score = model.transitions[prev_tags, tags].sum() + model.weights @ tags
        expected[prev_tags % TEXT_START, tags, np.arange(7)] += np.exp(score)
    assert np.allclose(
        model.step_marginals(chain), expected / expected.sum(axis=(0, 1))
    )


def test_neutral_words_in_duplicated_toxic_text_are_not_tagged():
    rng = random.Random(9)
    texts = [corpus.random_words(rng, 30) for _ in range(300)]
    for words in texts[:30]:
        words[rng.randrange(30)] = "nitwit"
    words = split_terms(pa.array(map(" ".join, [texts[0]] * 50 + texts)))
    tags = tag_cues(words, np.arange(350) < 80)
    assert set(words.vocabulary.take(words.codes[tags]).to_pylist()) == {"nitwit"}


def test_adjacent_toxic_words_are_counted_separately(spark):
    rng, texts = random.Random(5), []
    for doc_id in range(200):
        words = corpus.random_words(rng, 20)
        words[7] = "nitwit" if doc_id % 4 == 0 else "you"
        texts.append(" ".join(words))
    labels = spark.range(200).selectExpr("id AS doc_id", "id % 4 = 0 AS toxic")
    trained_model = train_on_documents(corpus.documents(spark, texts), labels)
    lenient_model = replace(trained_model, lone_word_weight=0.1)
    test_texts = [
        "you nitwit",
        "nitwit you",
        "nitwit you nitwit",
        "nitwit nitwit",
        "nitwit " * 40,
    ]
    scores = lenient_model.apply(pa.array(test_texts)).field("score").to_pylist()
    assert [round(score) for score in scores] == [0, 0, 1, 1, 1]


def test_handles_edge_case_rows_and_span_offsets(spark, model):
    clean_text = " ".join(corpus.random_words(random.Random(1), 200_000))
    texts = [None, "", "?", "é😀 “UTTER nitwit”, you"]
    texts += [clean_text, clean_text + " utter nitwit", *["you"] * 3]
    docs = corpus.documents(spark, texts, [0, 1, 2, 3, 4, 5, 6, 6, None])
    docs = corpus.add_colliding_columns(docs, "toxicity")
    rows = corpus.collect_sorted_rows(score_toxicity(docs, model))
    results = [row["toxicity"] for row in rows]
    assert [result["score"] for result in results[:3]] == [0, 0, 0]
    assert [round(result["score"]) for result in results[3:]] == [1, 0, 1, 0, 0, 0]
    spans = [
        (span["start"], span["end"]) for result in results for span in result["spans"]
    ]
    assert spans == [(4, 16), (len(clean_text) + 1, len(clean_text) + 13)]
    corpus.assert_colliding_columns_preserved(rows)
    non_toxic_rows = corpus.collect_sorted_rows(drop_toxic(docs, model))
    assert [row["doc_id"] for row in non_toxic_rows] == [0, 1, 2, 4, 6, 6, None]
    assert score_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, None)], [(0, 0), (0, 0), (None, 1)]]
)
def test_model_trained_without_both_classes_drops_nothing(spark, labels):
    docs = corpus.documents(spark, ["some words", None])
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = train_on_documents(
        docs, labels, bound=SampleLimits(documents=10, text_bytes=100)
    )
    assert drop_toxic(docs, model).count() == 2


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample, tmp_path
):
    def is_held_out(row):
        return zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2

    labels = [
        row for row in corpus.read_rows(sample, "labels") if row["toxic"] is not None
    ]
    rows = corpus.collect_sorted_rows(queries.toxicity_scores(spark, sample))
    assert all(
        row["held_out"] == is_held_out(row) and 0 <= row["score"] <= 1 for row in rows
    )
    predicted = {row["doc_id"]: row["predicted"] for row in rows}
    for label, min_recall in ((1, 0.8), (0, 0.98)):
        test_ids = [
            row["doc_id"]
            for row in labels
            if is_held_out(row) and row["toxic"] == label
        ]
        assert (
            np.mean([predicted[doc_id] == label for doc_id in test_ids]) >= min_recall
        )

    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ is_held_out(row)} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert (
        corpus.collect_sorted_rows(queries.toxicity_scores(spark, str(tmp_path)))
        == rows
    )
