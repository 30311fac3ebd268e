"""Pack documents into training sequences using best-two-fit bin packing.

Call :func:`split_into_pieces`, :func:`pack_pieces` and :func:`assemble_sequences` in that order.
Token ids are serialized as binary values of little-endian unsigned 32-bit integers.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.batches import (
    sizes_to_bounds,
    to_list_array,
    apply_text_udf,
    bounds_to_parent_indices,
    to_struct_array,
)
from adtally.llm.encoding import load_encoder
from adtally.llm.frames import (
    join_annotations,
    unused_column_prefix,
    staging_settings,
    text_or_empty,
)
from adtally.scratch import stage
from adtally.workers import ship_library

# Each batch is looked up against the entire word cache, so large batches amortize the cost.
_ENCODING_BYTES = 2 << 20
_PIECE_FIELDS = {
    "piece": "int",
    "start": "long",
    "length": "long",
    "token_ids": "binary",
}


def packed_length(tokenizer_path: str, text_col: str = "text") -> Column:
    """Return a document's length in training sequences: its token count plus the end token."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(load_encoder(tokenizer_path).count(texts) + 1)

    return apply_text_udf(
        count_tokens, "long", text_or_empty(text_col), batch_bytes=_ENCODING_BYTES
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and split documents, returning one row per piece.

    The text column is replaced by ``piece``, ``start``, ``length`` and ``token_ids``. ``end_id`` is
    appended to every document, so a null or empty text yields one piece of length 1. Only documents
    longer than ``capacity`` tokens are split, into full pieces followed by any remainder.
    """

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        encoded = load_encoder(tokenizer_path).encode(texts)
        bounds = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(encoded.values.to_numpy(), bounds[1:], end_id).astype(
            "<u4", copy=False
        )
        doc_lengths = np.diff(bounds) + 1
        piece_bounds = sizes_to_bounds(-(-doc_lengths // capacity))
        doc_indices = bounds_to_parent_indices(piece_bounds)
        piece_indices = np.arange(len(doc_indices)) - piece_bounds[doc_indices]
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        buffers = [
            None,
            pa.py_buffer(4 * sizes_to_bounds(piece_lengths)),
            pa.py_buffer(ids),
        ]
        token_ids = pa.Array.from_buffers(
            pa.large_binary(), len(piece_lengths), buffers
        )
        pieces = to_struct_array(
            piece=piece_indices.astype(np.int32),
            start=piece_indices * capacity,
            length=piece_lengths,
            token_ids=token_ids.cast(pa.binary()),
        )
        return to_list_array(pieces, piece_bounds)

    return_type = f"array<struct<{', '.join(map(' '.join, _PIECE_FIELDS.items()))}>>"
    piece_array = apply_text_udf(
        tokenize_and_split,
        return_type,
        text_or_empty(text_col),
        batch_bytes=_ENCODING_BYTES,
    )
    temp_col = unused_column_prefix(docs)
    return (
        docs.withColumn(temp_col, piece_array)
        .withColumn(temp_col, F.explode(temp_col))
        .withColumns({name: F.col(temp_col)[name] for name in _PIECE_FIELDS})
        .drop(temp_col, text_col)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 20_000
) -> DataFrame:
    """Bin-pack rows by ``length``, adding ``sequence_id`` and ``offset``.

    Each sequence holds at most ``capacity`` tokens and is filled contiguously from offset 0. Pieces
    are hash-partitioned into shards of about ``shard_pieces``, so every shard follows the corpus's
    length distribution regardless of sources or duplicates. Shards are packed independently using
    only the lengths, at a cost of about one partially filled sequence per shard.

    Duplicate rows are treated as separate pieces. Pieces of equal length are packed in input order.
    Both columns are null for rows whose length is null, not positive or above ``capacity``.
    """
    spark = pieces.sparkSession
    ship_library(spark)
    row_id_col = unused_column_prefix(pieces)
    with staging_settings(spark):
        pieces_with_ids = stage(
            pieces.withColumn(row_id_col, F.monotonically_increasing_id())
        )
    num_shards = max(1, ceil(pieces_with_ids.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("serial")
        lengths = shard["length"].to_numpy()
        bins = list(best_two_fit(lengths.tolist(), capacity))
        order = np.concatenate(bins)
        bounds = sizes_to_bounds([len(items) for items in bins])
        bin_indices = bounds_to_parent_indices(bounds)
        token_offsets = sizes_to_bounds(lengths[order])
        return pa.table(
            {
                "serial": shard["serial"].take(order),
                "sequence_id": bin_indices * num_shards + shard["shard"][0].as_py(),
                "offset": token_offsets[:-1] - token_offsets[bounds[bin_indices]],
            }
        )

    assignments = (
        pieces_with_ids.filter(F.col("length").between(1, capacity))
        .select(F.col(row_id_col).alias("serial"), "length")
        .withColumn("shard", F.pmod(F.xxhash64("serial"), num_shards))
        .groupBy("shard")
        .applyInArrow(pack_shard, "serial long, sequence_id long, offset long")
    )
    return join_annotations(
        pieces_with_ids, assignments, {"serial": F.col(row_id_col)}
    ).drop(row_id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, ``length`` and piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            "length",
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indices into ``lengths``, using Friesen and Langston's best-two-fit.

    Each bin is filled greedily with the largest item that fits. Its smallest item is then swapped
    for the two unpacked items that best fill the available space, repeating while this makes the bin
    fuller. A bin's only item is never swapped out, since it would need its own bin later.
    """
    unpacked = _UnpackedItems(lengths)
    while unpacked.sizes:
        items, free_space = [], capacity
        while size := unpacked.largest_within(free_space):
            items.append(unpacked.take(size))
            free_space -= size
        while free_space and len(items) > 1:
            smallest = min(items, key=lengths.__getitem__)
            space_after_removal = free_space + lengths[smallest]
            pair = unpacked.best_pair_within(space_after_removal)
            if sum(pair) <= lengths[smallest]:
                break
            items.remove(smallest)
            items += [unpacked.take(size) for size in pair]
            unpacked.put_back(smallest, lengths[smallest])
            free_space = space_after_removal - sum(pair)
        yield items


class _UnpackedItems:
    """Items not yet in a bin, grouped by size. ``sizes`` lists the available sizes in ascending order."""

    def __init__(self, lengths: Sequence[int]):
        self._items: dict[int, list[int]] = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self._items[lengths[item]].append(item)
        self.sizes = sorted(self._items)

    def largest_within(self, free_space: int) -> int:
        index = bisect_right(self.sizes, free_space)
        return self.sizes[index - 1] if index else 0

    def best_pair_within(self, free_space: int) -> tuple[int, ...]:
        """Return the sizes of the two items that best fill ``free_space``, or ``()`` if no pair fits."""
        best: tuple[int, ...] = ()
        for small in self.sizes[: bisect_right(self.sizes, free_space // 2)]:
            large = self.largest_within(free_space - small)
            if small + large > sum(best) and (
                large > small or len(self._items[small]) > 1
            ):
                best = (large, small)
                if small + large == free_space:
                    break
        return best

    def take(self, size: int) -> int:
        if len(self._items[size]) == 1:
            del self.sizes[bisect_left(self.sizes, size)]
        return self._items[size].pop()

    def put_back(self, item: int, size: int) -> None:
        if not self._items[size]:
            insort(self.sizes, size)
        self._items[size].append(item)
