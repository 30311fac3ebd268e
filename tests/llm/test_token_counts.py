from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adtally.llm import queries
from adtally.llm.batches import slice_by_bytes
from adtally.llm.encoding import load_encoder, resolve_tokenizer_path
from adtally.llm.token_counts import count_tokens
from tests.llm import corpus

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [
    *"aZ9 ,.;'\n\t\r\x0b\x1c\x85\xa0  　́éİΣß中😀▁<|",
    *["'s", "'ll", "  ", " the", "<|endoftext|>", "<|startoftext|>", "<s>", "\x00"],
]


@cache
def library_encoder(name):
    path = resolve_tokenizer_path(name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
    )
)
def test_splitting_text_does_not_change_tokens(name, texts):
    encoder = load_encoder(resolve_tokenizer_path(name))
    expected = [library_encoder(name)(text or "") for text in texts]
    batch = pa.array(["ignored", *texts], pa.string())[1:]
    assert b" " in encoder.cuts_before
    assert encoder.encode(batch).to_pylist() == expected
    assert encoder.count(batch).tolist() == list(map(len, expected))


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["x" * 10] * 20 + ["y" * 500] + ["z"] * 150)
    assert [batch.stop - batch.start for batch in slice_by_bytes(texts, 100)] == [
        10,
        10,
        1,
        100,
        50,
    ]


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "word é, " * 60_000,
        "中" * 30_000,
        "a<|endoftext|>b",
    ]
    docs = corpus.documents(spark, texts, [0, 1, 2, 3, 3, 4, 5, None])
    path = resolve_tokenizer_path(TOKENIZERS[0])
    rows = corpus.collect_sorted_rows(
        count_tokens(corpus.add_colliding_columns(docs, "n_tokens"), path)
    )
    encode = library_encoder(TOKENIZERS[0])
    assert [row["n_tokens"] for row in rows] == [
        len(encode(text or "")) for text in texts
    ]
    corpus.assert_colliding_columns_preserved(rows)
    assert count_tokens(docs.limit(0), path).collect() == []


def test_query_counts_every_document_without_a_shuffle(spark, sample):
    result = queries.token_counts(spark, sample)
    encode = library_encoder(queries.COUNTING_TOKENIZER)
    expected = [
        (doc["doc_id"], len(text.encode()), len(encode(text)), len(encode(text)) > 512)
        for doc in corpus.read_rows(sample)
        for text in [doc["text"] or ""]
    ]
    assert sorted(map(tuple, result.collect())) == expected
    assert "Exchange" not in corpus.get_physical_plan(result)
