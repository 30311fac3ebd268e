"""Helpers for splitting Arrow text batches by size and converting between Arrow and NumPy."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from adtally.workers import ship_library

BATCH_BYTES = 1 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``text`` and any ``extra_cols``.

    ``func`` receives about ``batch_bytes`` of text per call, so its memory usage depends on the
    longest text rather than the row count. Invalid UTF-8 bytes are replaced with U+FFFD.

    If the session has no Arrow batch byte limit, this sets one suited to whole documents. The
    setting is not restored afterwards because the column is evaluated lazily.
    """
    spark = SparkSession.active()
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        slices = slice_by_bytes(columns[0], batch_bytes)
        results = [
            func(*(column[batch_slice] for column in columns)) for batch_slice in slices
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # Mark as nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    udf = F.arrow_udf(apply_in_batches, return_type).asNondeterministic()
    return udf(F.make_valid_utf8(text), *extra_cols)


def slice_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Return one or more consecutive slices of ``texts``, each of about ``batch_bytes``."""
    _, bounds = utf8_bytes(texts)
    splits = np.flatnonzero(np.diff(bounds[:-1] // batch_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *splits.tolist(), len(texts)])
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of ``texts``; text i spans ``bounds[i]:bounds[i + 1]``."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from bytes and offsets; the zero-copy inverse of :func:`utf8_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at the offsets in ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment of ``bounds`` that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))
