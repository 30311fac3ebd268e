"""Near-duplicate document detection using bottom-k sketches of word shingles.

1. Sketch every text and choose one representative for each distinct shingle set.
2. Build posting lists from the sketch values. Prefix filtering indexes a document only by its rarer
   values, retaining enough that it shares a list with every similar document. This keeps most
   documents out of the long lists caused by boilerplate.
3. Compare the members of each list with two representatives. This connects nearly all of a
   near-duplicate cluster in linear time, regardless of its size.
4. From long lists that still span several components, prune documents with too many unique shingles
   to be similar to any member. This handles pages that mostly consist of the same boilerplate.
5. Compare, in tiles, all remaining pairs that share a list but are not yet connected.

Each comparison first estimates the similarity from the union of two sketches, then verifies it on
the full sets. No list is capped or skipped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.numbers import integer_divide
from adtally.llm.batches import (
    to_list_array,
    apply_text_udf,
    bounds_to_parent_indices,
    run_start_mask,
)
from adtally.llm.components import connected_components, build_star_edges
from adtally.llm.frames import StageFn, join_annotations, staging, text_or_empty
from adtally.llm.shingles import (
    SimilarityConfig,
    as_arrays,
    shingle_sets,
    filter_similar_pairs,
    sketches,
)
from adtally.llm.tiles import map_tiles
from adtally.operators.joins import join_group_columns
from adtally.scratch import stage

_BLOCK_SHINGLES = 1 << 19
_SHINGLES_PER_TASK = 1 << 19


def mark_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = 512,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``.

    Ids must be integers. A task compares two blocks of up to about ``block_docs`` documents at once.

    A row with a null, empty or blank text has no shingles and matches nothing. The same applies to
    a row with a null id, which is kept. Rows that share an id are treated as one document, which can
    match through any of their texts and takes the largest shingle count.
    """
    components = _find_duplicate_components(
        docs, id_col, text_col, similarity, block_docs
    )
    doc_id = F.col(id_col).cast("long")
    return (
        join_annotations(docs, components, {"id": doc_id})
        .withColumn("n_shingles", F.coalesce("n_shingles", F.lit(0)))
        .withColumn("kept", F.equal_null(doc_id, "component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = 512,
) -> DataFrame:
    """Return the input rows that :func:`mark_near_duplicates` marks as ``kept``, unchanged."""
    components = _find_duplicate_components(
        docs, id_col, text_col, similarity, block_docs
    )
    duplicate_ids = components.filter("id != component_id").select("id")
    return join_annotations(
        docs, duplicate_ids, {"id": F.col(id_col).cast("long")}, "anti"
    )


def _find_duplicate_components(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    similarity: SimilarityConfig,
    block_docs: int,
) -> DataFrame:
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    texts = texts.filter(F.col("id").isNotNull())
    shingle_set = apply_text_udf(
        partial(shingle_sets, width=similarity.width), "array<long>", F.col("text")
    )

    with staging(docs.sparkSession) as keep:
        doc_sizes, postings = _build_index(texts, similarity, keep)
        exact_edges = doc_sizes.filter(F.col("original").isNotNull()).select(
            "id", "original"
        )

        indexed_texts = texts.join(
            postings.select("id").distinct(), "id", "semi"
        ).distinct()
        shingles = keep(indexed_texts.select("id", shingle_set.alias("set")))
        initial_components = connected_components(
            _link_to_representatives(postings, shingles, similarity), keep
        )
        members = postings.join(initial_components, "id", "left")
        members = members.withColumn("family", F.coalesce("root", "id"))
        unresolved = keep(_filter_multi_component_lists(members))
        oversized = unresolved.filter(F.col("members") > block_docs)
        if not oversized.isEmpty():
            pruned = _filter_multi_component_lists(
                keep(_prune_unmatchable_docs(oversized, shingles, similarity, keep))
            )
            unresolved = unresolved.filter(F.col("members") <= block_docs).union(
                keep(pruned)
            )
        cross_edges = _find_cross_component_edges(
            unresolved, shingles, similarity, block_docs, keep
        )
        components = connected_components(
            initial_components.union(cross_edges).union(exact_edges), keep
        )
        return stage(
            doc_sizes.groupBy("id")
            .agg(F.max("size").alias("n_shingles"))
            .join(components, "id", "left")
            .select("id", "n_shingles", F.coalesce("root", "id").alias("component_id"))
        )


def _build_index(
    texts: DataFrame, similarity: SimilarityConfig, keep: StageFn
) -> tuple[DataFrame, DataFrame]:
    """Return a table of each text's shingle set ``size``, and the posting lists.

    Texts with identical sets also get their representative's id in ``original``. A sketch can be
    larger than its text, so each staged sketch table is deleted after its last read, and none
    remain when texts and full sets are shuffled.
    """
    sketch = apply_text_udf(
        partial(sketches, similarity=similarity),
        "size long, digest binary, sketch array<long>",
        F.col("text"),
    )
    with staging(texts.sparkSession) as stage_until_indexed:
        with staging(texts.sparkSession) as stage_until_grouped:
            doc_sketches = stage_until_grouped(
                texts.select("id", sketch.alias("of_text")).select("id", "of_text.*")
            )
            unique_docs = stage_until_indexed(
                doc_sketches.filter("size > 0")
                .groupBy("digest", "size", "sketch")
                .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
            )
            duplicate_sets = unique_docs.filter("copies > 1").select(
                "digest", F.col("id").alias("original")
            )
            doc_sizes = join_group_columns(
                doc_sketches.drop("sketch"), duplicate_sets, "digest", how="left"
            )
            doc_sizes = keep(doc_sizes.drop("digest"))
        return doc_sizes, keep(
            _build_posting_lists(unique_docs, similarity, stage_until_indexed)
        )


def _build_posting_lists(
    unique_docs: DataFrame, similarity: SimilarityConfig, keep: StageFn
) -> DataFrame:
    """Build posting lists with one row per ``value`` and ``id``, plus the value's ``frequency``.

    Prefix filtering: two sketches that share m values must share one outside the m - 1 most frequent
    values of each, so those are dropped, as are values that occur in only one sketch.
    ``typicality`` is the mean frequency of the values in the document's sketch.
    """
    postings = unique_docs.select("id", "size", F.explode("sketch").alias("value"))
    frequencies = postings.groupBy("value").agg(F.count("*").alias("frequency"))
    # The count and the join each shuffle all postings. Stage between them to limit peak disk usage.
    shared_values = keep(frequencies.filter("frequency > 1"))
    sketch_length = F.least("size", F.lit(similarity.sketch_size))
    prefix_length = (
        F.size("by_rarity") - _min_sketch_overlap(F.col("size"), similarity) + 1
    )
    return (
        join_group_columns(postings, shared_values, "value")
        .groupBy("id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "value"))).alias(
                "by_rarity"
            ),
            (F.sum("frequency") / sketch_length).alias("typicality"),
        )
        .filter(prefix_length > 0)
        .select(
            "id",
            "size",
            "typicality",
            F.inline(F.slice("by_rarity", 1, prefix_length.cast("int"))),
        )
    )


def _min_sketch_overlap(size: Column, similarity: SimilarityConfig) -> Column:
    """Return the minimum sketch overlap between a set of ``size`` and any similar set.

    Small sets get a guaranteed bound instead of the probabilistic one, because their symmetric
    difference with a similar set contains only a few values.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    max_unshared = integer_divide(size * (denominator - numerator), numerator)
    sketch_bound = F.greatest(
        similarity.sketch_size - max_unshared, F.lit(similarity.least_overlap)
    )
    return F.least(
        integer_divide(size * numerator + denominator - 1, denominator), sketch_bound
    )


def _link_to_representatives(
    postings: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges from each list's members to its most typical member and a random one."""
    most_typical_id = F.max_by("id", F.struct("typicality", "id"))
    representatives = postings.groupBy("value").agg(
        F.array(most_typical_id, F.min_by("id", F.xxhash64("id"))).alias("leaders")
    )
    pairs = (
        join_group_columns(postings.select("value", "id"), representatives, "value")
        .select("id", F.explode("leaders").alias("leader"))
        .filter("id != leader")
        .select(
            F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")
        )
        .distinct()
    )

    def with_values(pairs: DataFrame, values: Column) -> DataFrame:
        lookup = shingles.select("id", values)
        return join_group_columns(
            join_group_columns(pairs, lookup.toDF("a", "of_a"), "a"),
            lookup.toDF("b", "of_b"),
            "b",
        )

    size = similarity.sketch_size
    intersection_size = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    hash_cutoff = F.least(
        F.get("of_a", size - 1), F.get("of_b", size - 1), F.lit(2**63 - 1)
    )
    union_sketch = F.filter(
        F.array_union("of_a", "of_b"), lambda value: value <= hash_cutoff
    )
    candidates = with_values(pairs, F.slice("set", 1, size)).filter(
        similarity.is_plausible(intersection_size, F.size(union_sketch))
    )
    union_size = F.size("of_a") + F.size("of_b") - intersection_size
    candidate_sets = with_values(candidates.select("a", "b"), F.col("set"))
    return candidate_sets.filter(
        similarity.is_met(intersection_size, union_size)
    ).select("a", "b")


def _filter_multi_component_lists(postings: DataFrame) -> DataFrame:
    """Return the postings of lists that span multiple components, with the list size as ``members``."""
    is_mixed = (F.min("family") != F.max("family")).alias("is_mixed")
    list_stats = postings.groupBy("value").agg(is_mixed, F.count("*").alias("members"))
    mixed_lists = list_stats.filter("is_mixed").drop("is_mixed")
    return join_group_columns(
        postings.select("value", "id", "family", "size"), mixed_lists, "value"
    )


def _prune_unmatchable_docs(
    oversized: DataFrame,
    shingles: DataFrame,
    similarity: SimilarityConfig,
    keep: StageFn,
) -> DataFrame:
    """Filter ``oversized`` posting lists to documents that could match another in the same list.

    A shingle unique to one of these documents contributes to unions but never to intersections.
    """
    sizes = oversized.select("id", "size").distinct()
    range_bits = (
        sizes.agg(F.sum("size")).first()[0] // _SHINGLES_PER_TASK
    ).bit_length()

    def split_by_hash_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["set"].values.to_numpy()
            row_indices = bounds_to_parent_indices(batch["set"].offsets.to_numpy())
            ranges = values >> (63 - range_bits)
            starts = np.flatnonzero(
                run_start_mask(row_indices) | run_start_mask(ranges)
            )
            parts = to_list_array(values, np.append(starts, len(values)))
            ids = batch["id"].take(row_indices[starts])
            yield pa.record_batch({"id": ids, "range": ranges[starts], "part": parts})

    def count_unique_shingles(parts: pa.Table) -> pa.Table:
        shingle_lists = parts["part"].combine_chunks()
        _, inverse, frequencies = np.unique(
            shingle_lists.values, return_inverse=True, return_counts=True
        )
        unique_counts = np.add.reduceat(
            frequencies[inverse] == 1, shingle_lists.offsets.to_numpy()[:-1]
        )
        return pa.table(
            {
                "id": parts["id"],
                "own": unique_counts,
                "counted": shingle_lists.value_lengths(),
            }
        )

    counts = (
        shingles.join(sizes, "id", "semi")
        .mapInArrow(split_by_hash_range, "id long, range long, part array<long>")
        .groupBy("range")
        .applyInArrow(count_unique_shingles, "id long, own long, counted int")
        .groupBy("id")
        .agg(F.sum("own").alias("own"), F.sum("counted").alias("counted"))
    )
    # Counts are per id, so they do not apply to an individual text when an id has several.
    unique_count = F.when(F.col("counted") == F.col("size"), F.col("own")).otherwise(0)
    postings = join_group_columns(oversized, keep(counts), "id").withColumn(
        "own", unique_count
    )
    min_unique_counts = postings.groupBy("value").agg(F.min("own").alias("fewest_own"))
    can_match = similarity.is_met(
        F.col("size") - F.col("own"), F.col("size") + F.col("fewest_own")
    )
    return join_group_columns(postings, min_unique_counts, "value").filter(can_match)


def _find_cross_component_edges(
    unresolved: DataFrame,
    shingles: DataFrame,
    similarity: SimilarityConfig,
    block_docs: int,
    keep: StageFn,
) -> DataFrame:
    """Find edges by comparing all pairs that share an ``unresolved`` list but not a component.

    Each document is assigned to a bucket (``shelf``) by its longest posting list and compared with
    the buckets it shares a list with, so each pair is compared once however many lists it shares.
    A component larger than one block gets dedicated buckets, which are never compared to each other.
    """
    docs = unresolved.groupBy("id", "family").agg(
        F.greatest(F.max("size") / _BLOCK_SHINGLES, F.lit(1 / block_docs)).alias(
            "load"
        ),
        F.collect_list(F.struct("members", "value")).alias("lists"),
    )
    large_components = (
        docs.groupBy("family").agg(F.sum("load").alias("blocks")).filter("blocks > 1")
    )
    large_component_id = F.when(F.col("blocks").isNotNull(), F.col("family"))
    bucketed_docs = keep(
        join_group_columns(docs, large_components, "family", how="left").withColumns(
            {
                "owner": large_component_id,
                "shelf": F.xxhash64(F.array_max("lists")["value"], large_component_id),
            }
        )
    )
    postings = bucketed_docs.withColumn("value", F.explode("lists.value"))
    list_buckets = postings.select("value", "shelf", "owner").distinct()
    comparisons = (
        join_group_columns(
            postings.drop("lists"),
            list_buckets.toDF("value", "other", "other_owner"),
            "value",
        )
        .filter("(owner = other_owner) IS NOT TRUE")
        .select("id", "family", "load", "shelf", "other")
        .distinct()
    )
    find_edges = partial(_find_tile_edges, similarity=similarity)
    return map_tiles(
        keep(comparisons).join(shingles, "id"),
        F.col("load"),
        find_edges,
        "id long, root long",
    )


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    component_ids = tile["family"].to_numpy()
    pair_mask = np.outer(tile["on_left"].to_numpy(), tile["on_right"].to_numpy())
    shingles = as_arrays(tile["set"].combine_chunks())
    left, right = filter_similar_pairs(
        shingles, pair_mask & (component_ids[:, None] != component_ids), similarity
    )
    return build_star_edges(component_ids[left], component_ids[right])
