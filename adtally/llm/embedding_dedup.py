"""Embedding deduplication by exact cosine similarity, with an int8-quantised prefilter."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.components import connected_components, find_component_roots
from adtally.llm.frames import join_annotations, staging
from adtally.llm.tiles import map_tiles
from adtally.operators.joins import join_group_columns
from adtally.scratch import stage

_MAX_BLOCK_ELEMENTS = 1 << 21
_CHUNK_ROWS = 256
_INT8_MAX = 127
# Well above the rounding error of the few single-precision operations that compute a bound.
_ROUNDING_TOLERANCE = 1e-5


def mark_similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
    threshold: float = 0.98,
    block_rows: int = 8192,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept``.

    Two rows are linked if they are in the same group and their double-precision cosine similarity
    is at least ``threshold``. There are no false negatives. Identical vectors are deduplicated
    first, then compared in tiles of up to ``block_rows`` by ``block_rows``. Each tile emits one row
    per vector rather than per pair. The cost is quadratic in the number of distinct vectors per
    group, so a very large table needs a ``group_col``, such as a topic or cluster.

    A row has no links if its id or group is null, or if its vector is null, empty, zero or has a
    null or non-finite element. Vectors of different dimensions are never linked. Rows with the same
    id and vector count as one; an id with several vectors gets the links of all of them.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    vector = F.col(vector_col)
    group = F.col(group_col) if group_col else F.lit(0)
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_valid_vector = (
        (max_abs > 0)
        & (max_abs < float("inf"))
        & ~F.exists(vector, lambda x: x.isNull())
    )
    valid_df = vectors.filter(
        is_valid_vector & group.isNotNull() & F.col(id_col).isNotNull()
    ).select(
        F.col(id_col).cast("long").alias("member"),
        F.struct(group.alias("group"), F.size(vector).alias("size")).alias("shelf"),
        vector.alias("vector"),
    )
    with staging(vectors.sparkSession) as stage_fn:
        valid_df = stage_fn(valid_df.distinct())
        distinct_df = stage_fn(
            valid_df.groupBy("shelf", "vector").agg(
                F.min("member").alias("id"), F.count("*").alias("copies")
            )
        )
        members_df = stage_fn(
            join_group_columns(valid_df, distinct_df, "shelf", "vector").drop(
                "shelf", "vector"
            )
        )
        find_edges = partial(_find_tile_edges, threshold=threshold)
        row_weight = F.greatest(
            F.col("shelf.size") / _MAX_BLOCK_ELEMENTS, F.lit(1 / block_rows)
        )
        tile_input_df = distinct_df.withColumn("other", F.col("shelf"))
        edges_df = stage_fn(
            map_tiles(
                tile_input_df, row_weight, find_edges, "id long, root long, links long"
            )
        )
        duplicates_df = members_df.filter("member != id").select("member", "id")
        components_df = connected_components(
            edges_df.select("id", "root").union(duplicates_df), stage_fn
        )
        link_counts_df = edges_df.groupBy("id").agg(F.sum("links").alias("links"))
        annotations_df = stage(
            join_group_columns(members_df, link_counts_df, "id", how="left")
            .groupBy(F.col("member").alias("id"))
            .agg(
                F.sum(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias(
                    "n_links"
                )
            )
            .join(components_df.toDF("id", "component_id"), "id", "left")
        )
    row_id = F.col(id_col).cast("long")
    return (
        join_annotations(vectors, annotations_df, {"id": row_id})
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)))
        .withColumn("component_id", F.coalesce("component_id", row_id))
        .withColumn("kept", F.equal_null(row_id, "component_id"))
    )


def quantise(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the int8 codes, scale and quantisation error norm of each unit vector."""
    scales = np.abs(unit_vectors).max(axis=1) / _INT8_MAX
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)


def cosine_upper_bounds(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return upper bounds on the pairwise cosine similarities of two :func:`quantise` results.

    If unit vectors u and v have quantisation errors e and f, the approximate dot product differs
    from u·v by at most |e| + |f| + |e||f|, by the Cauchy-Schwarz inequality.
    """
    # Floating-point products of small integers are exact, and far faster than NumPy's integer ones.
    dtype = np.float32 if left[0].shape[1] * _INT8_MAX**2 < 2**24 else np.float64
    left_codes, left_scales, left_errors = (array.astype(dtype) for array in left)
    right_codes, right_scales, right_errors = (array.astype(dtype) for array in right)
    dot_products = (left_codes @ right_codes.T) * np.outer(left_scales, right_scales)
    return dot_products + (
        np.outer(1 + left_errors, 1 + right_errors) - dtype(1 - _ROUNDING_TOLERANCE)
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the local component root and linked row count of each linked vector in the tile."""
    ids = tile["id"].to_numpy()
    row_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left, right in _find_similar_pairs(tile, threshold):
        np.add.at(link_counts, left, row_counts[right])
        np.add.at(link_counts, right, row_counts[left])
        roots = find_component_roots(len(ids), roots[left], roots[right])[roots]
    return pa.table({"id": ids, "root": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _find_similar_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    values = tile["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    vectors = values.reshape(len(tile), -1)
    # Scaling by a power of two preserves cosine similarity and keeps the squared norms in range.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    quantised = quantise(vectors / np.sqrt(sq_norms)[:, None])

    left_indices, right_indices = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
    )
    right_quantised = tuple(array[right_indices] for array in quantised)
    for start in range(0, len(left_indices), _CHUNK_ROWS):
        chunk = left_indices[start : start + _CHUNK_ROWS]
        pair_mask = (
            cosine_upper_bounds(
                tuple(array[chunk] for array in quantised), right_quantised
            )
            >= threshold
        )
        if len(left_indices) == len(right_indices) == len(tile):
            pair_mask &= chunk[:, None] < right_indices
        for row in np.flatnonzero(pair_mask.any(axis=1)):
            columns = np.flatnonzero(pair_mask[row])
            query = chunk[row]
            candidates = right_indices[columns]
            cosines = (
                vectors[candidates]
                @ vectors[query]
                / np.sqrt(sq_norms[candidates] * sq_norms[query])
            )
            pair_mask[row, columns] = cosines >= threshold
        rows, columns = np.nonzero(pair_mask)
        yield chunk[rows], right_indices[columns]
