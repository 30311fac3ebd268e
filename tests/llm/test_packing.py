import random
import struct
import zlib
from itertools import groupby
from math import ceil

import pytest
from tokenizers import Tokenizer

from adtally.llm import queries
from adtally.llm.encoding import resolve_tokenizer_path
from adtally.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack_pieces,
)
from tests.llm import corpus


def expected_pieces(texts, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TRAINING_TOKENIZER))
    for text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        chunks = [
            ids[start : start + capacity] for start in range(0, len(ids), capacity)
        ]
        yield [struct.pack(f"<{len(chunk)}I", *chunk) for chunk in chunks]


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sorted_rows = sorted(rows, key=lambda row: (row["sequence_id"], row["offset"]))
    for _, pieces in groupby(sorted_rows, lambda row: row["sequence_id"]):
        sequence_length = 0
        for piece in pieces:
            assert piece["offset"] == sequence_length
            sequence_length += piece["length"]
        assert sequence_length <= capacity
    return len({row["sequence_id"] for row in rows})


def test_item_swap_uses_fewer_bins_than_greedy_packing():
    lengths = [5, 4, 4, 3, 2, 2]
    bins = [[lengths[item] for item in items] for items in best_two_fit(lengths, 10)]
    assert bins == [[5, 3, 2], [4, 4, 2]]


@pytest.mark.parametrize("seed", range(20))
def test_every_item_is_packed_once(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1 + seed, 50) for _ in range(rng.randrange(200))]
    bins = list(best_two_fit(lengths, 50 + seed))
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(sum(lengths[item] for item in items) <= 50 + seed for items in bins)


def test_tokens_round_trip_for_edge_case_rows(spark):
    texts = [
        None,
        "",
        "a " * 15,
        "a " * 16,
        "Long É text. " * 3000,
        *["again"] * 40,
        "no id",
    ]
    docs = corpus.documents(spark, texts, [0, 1, 2, 3, 4, *[5] * 40, None])
    path = resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
    pieces_df = split_into_pieces(
        corpus.add_colliding_columns(docs, "length", "offset"), path, 1, 16
    )
    packed_df = pack_pieces(pieces_df, 16, shard_pieces=100)
    rows = corpus.collect_sorted_rows(packed_df, "doc_id", "piece")
    corpus.assert_colliding_columns_preserved(rows)
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(rows, 16)
    actual = [
        sequences[r["sequence_id"]][4 * r["offset"] :][: 4 * r["length"]] for r in rows
    ]
    assert actual == [
        chunk for chunks in expected_pieces(texts, 16) for chunk in chunks
    ]
    assert (
        pack_pieces(split_into_pieces(docs.limit(0), path, 1, 16), 16).collect() == []
    )


def test_pieces_with_invalid_length_have_null_offset(spark):
    pieces_df = spark.createDataFrame([(None,), (0,), (17,), (16,)], "length long")
    offset_by_length = {
        row.length: row.offset for row in pack_pieces(pieces_df, 16).collect()
    }
    assert offset_by_length == {None: None, 0: None, 17: None, 16: 0}


def test_query_packs_sample_near_optimally(spark, sample):
    rows = corpus.collect_sorted_rows(
        queries.packed_pieces(spark, sample), "doc_id", "piece"
    )
    docs = corpus.read_rows(sample)
    assert [tuple(row.values())[:5] for row in rows] == [
        (doc["doc_id"], chunk_idx, chunk_idx * 4096, len(chunk) // 4, zlib.crc32(chunk))
        for doc, chunks in zip(
            docs, expected_pieces([doc["text"] for doc in docs], 4096)
        )
        for chunk_idx, chunk in enumerate(chunks)
    ]
    min_sequences = ceil(sum(row["length"] for row in rows) / 4096)
    assert count_sequences(rows, 4096) <= min_sequences + 1
