"""Exact and fuzzy line-level deduplication by edit distance.

If two lines are within k edits, at least one of any k + 1 disjoint segments of the shorter line
appears in the other at nearly the same position (Li et al., Pass-Join, 2011). Each distinct line is
therefore indexed by k + 1 segments, whose width depends on its length. It probes the indexes for
its own and slightly shorter lengths with the few substrings that could match a segment, and the
resulting candidate pairs are verified.

Only hashes are shuffled until candidates are found. Lines in oversized buckets, typically caused by
templates or clusters of near-duplicates, are reindexed by their k + 1 rarest short segments.
Buckets that are still oversized are split into tiles. No bucket is capped, and only built-in Spark
functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.numbers import integer_divide
from adtally.llm.edit_distance import (
    banded_edit_distance,
    let,
    may_be_within_distance,
    bigram_parity_mask,
)
from adtally.llm.frames import StageFn, join_annotations, staging
from adtally.operators.joins import join_group_columns
from adtally.scratch import stage

_LINE_KEYS = ["doc", "line"]
_SHORT_SEGMENTS_PER_SEGMENT = 8
_SHORT_SEGMENT_CHARS = 6


def drop_duplicate_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_edits: int = 2,
    min_chars: int = 12,
    bucket_lines: int = 32,
) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus.

    Texts are split on line feeds, and lines are ordered by id, then by zero-based line number. A
    line is a duplicate if it equals an earlier line or, when both have at least ``min_chars``
    characters, is within ``max_edits`` edits of it, even if that line is also removed. No two
    remaining lines therefore match. Blank lines are always retained.

    Adds ``n_lines`` (the count before removal) and ``removed``, with one entry per removed ``line``:
    the ``earlier_doc`` and ``earlier_line`` it duplicates (the first exact match, otherwise the
    first fuzzy match), the ``edits`` between them and, for a text's first occurrence, the number of
    ``links`` to distinct earlier texts. ``bucket_lines`` affects only the query plan.

    A null text stays null and has no lines. Rows with a null id pass through without being compared.
    Rows that share an id are treated as one document and have the same line numbers removed.
    """
    lines = _explode_lines(docs, id_col, text_col)
    with staging(docs.sparkSession) as stage_fn:
        unique_lines = stage_fn(_distinct_lines(lines, max_edits, min_chars))
        pairs = _find_similar_pairs(
            docs, id_col, text_col, unique_lines, max_edits, bucket_lines, stage_fn
        )
        first_match = F.min(F.struct("earlier_doc", "earlier_line", "edits")).alias(
            "first"
        )
        near_duplicates = pairs.groupBy(*_LINE_KEYS).agg(
            first_match, F.count("*").alias("links")
        )

        first_occurrences = unique_lines.filter("copies > 1").select(
            "digest", *_LINE_KEYS
        )
        exact_duplicates = join_group_columns(
            lines.select(*_LINE_KEYS, _line_digest().alias("digest")),
            first_occurrences.toDF("digest", "earlier_doc", "earlier_line"),
            "digest",
        ).filter("doc != earlier_doc OR line != earlier_line")
        duplicates = near_duplicates.select(*_LINE_KEYS, "first.*", "links").union(
            exact_duplicates.drop("digest").withColumns(
                {"edits": F.lit(0), "links": F.lit(0)}
            )
        )
        entries = F.sort_array(F.collect_set(F.struct(*duplicates.columns[1:])))
        removals = stage(duplicates.groupBy("doc").agg(entries.alias("removed")))

    def join_remaining_lines(all_lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("removed.line")
        )
        return F.array_join(F.transform(line_numbers, lambda n: all_lines[n]), "\n")

    text = F.col(text_col)
    newline_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    deduplicated_text = let(F.split(text, "\n"), join_remaining_lines)
    docs_with_counts = docs.withColumn(
        "n_lines", F.when(text != "", newline_count + 1).otherwise(0)
    )
    return join_annotations(
        docs_with_counts, removals, {"doc": F.col(id_col)}
    ).withColumns(
        {
            text_col: F.when(F.col("removed").isNull(), text).otherwise(
                deduplicated_text
            ),
            "removed": F.coalesce("removed", F.array()),
        }
    )


def find_similar_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_edits: int = 2,
    min_chars: int = 12,
    bucket_lines: int = 32,
) -> DataFrame:
    """Return the near-duplicate line pairs that :func:`drop_duplicate_lines` counts as ``links``.

    Each distinct line is represented by its first occurrence. The columns are ``doc``, ``line``,
    ``earlier_doc``, ``earlier_line`` and ``edits``.
    """
    with staging(docs.sparkSession) as stage_fn:
        unique_lines = stage_fn(
            _distinct_lines(
                _explode_lines(docs, id_col, text_col), max_edits, min_chars
            )
        )
        return stage(
            _find_similar_pairs(
                docs, id_col, text_col, unique_lines, max_edits, bucket_lines, stage_fn
            )
        )


def _explode_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    numbered_lines = F.posexplode(F.split(text_col, "\n")).alias("line", "text")
    lines = docs.select(F.col(id_col).alias("doc"), numbered_lines)
    return lines.filter(
        F.col("doc").isNotNull() & (F.ltrim("text", F.lit(" \t\r")) != "")
    )


def _line_digest() -> Column:
    """Return a 128-bit hash of a line's text."""
    return F.substring(F.unhex(F.sha2("text", 256)), 1, 16)


def _distinct_lines(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return the first occurrence, number of ``copies`` and ``probes`` of each distinct line."""
    num_segments = max_edits + 1

    def segment_width(length: Column) -> Column:
        # Neighbouring lengths share a width, so that most lines probe only one index.
        return 2 * integer_divide(length, 2 * num_segments)

    def build_keys(width: Column) -> Column:
        # If segment i is the first to be followed by few enough edits, at most i edits precede it.
        shifted_keys = [
            _segment_key(width, F.lit(i), shift)
            for i in range(max_edits)
            for shift in range(-min(i, max_edits - i), i + 1)
            if shift
        ]
        index_keys = [_segment_key(width, F.lit(i), 0) for i in range(max_edits)]
        return F.array(
            *index_keys, F.xxhash64(width, F.right("text", width)), *shifted_keys
        )

    probes = F.when(F.col("length") >= min_chars, _probe_keys(build_keys))
    return (
        _with_segment_widths(lines, segment_width, max_edits)
        .groupBy(_line_digest().alias("digest"), probes.alias("probes"))
        .agg(F.min(F.struct(*_LINE_KEYS)).alias("first"), F.count("*").alias("copies"))
        .select("first.*", "digest", "copies", "probes")
    )


def _with_segment_widths(
    lines: DataFrame, width_fn: Callable[[Column], Column], max_edits: int
) -> DataFrame:
    """Add the segment ``width`` of each line and that of the shortest line it can match."""
    min_match_length = F.greatest(F.col("length") - max_edits, F.lit(0))
    return lines.withColumn("length", F.length("text")).withColumns(
        {
            "width": width_fn(F.col("length")).cast("int"),
            "shorter_width": width_fn(min_match_length).cast("int"),
        }
    )


def _segment_key(width: Column, segment_index: Column, shift: int) -> Column:
    return F.xxhash64(
        width,
        segment_index,
        F.substring("text", segment_index * width + (shift + 1), width),
    )


def _probe_keys(keys_fn: Callable[[Column], Column]) -> Column:
    width = F.col("width")
    shorter_width = F.col("shorter_width")
    return F.concat(
        keys_fn(width),
        F.when(shorter_width < width, keys_fn(shorter_width)).otherwise(F.array()),
    )


def _explode_probes(lines: DataFrame) -> DataFrame:
    is_indexed = F.array_contains("segments", F.col("key")).alias("indexed")
    return lines.withColumn("key", F.explode("probes")).select(
        "key", *_LINE_KEYS, is_indexed
    )


def _find_candidate_buckets(lines: DataFrame) -> DataFrame:
    """Find the buckets where one line's ``probes`` match another line's ``segments``.

    Returns one row per line and bucket ``key``; ``size`` is the number of ``indexed`` lines in the
    bucket. A line's segments are a subset of its probes.
    """
    buckets = (
        lines.select(*_LINE_KEYS, F.explode("segments").alias("key"))
        .groupBy("key")
        .agg(
            F.count("*").alias("size"),
            *(F.min(name).alias(f"only_{name}") for name in _LINE_KEYS),
        )
    )
    probe_line = F.struct(*_LINE_KEYS, "indexed")
    indexed_line = F.expr(
        "named_struct('doc', only_doc, 'line', only_line, 'indexed', true)"
    )
    members = F.when(F.col("size") > 1, F.array(probe_line)).otherwise(
        F.array(probe_line, indexed_line)
    )
    candidates = join_group_columns(_explode_probes(lines), buckets, "key").filter(
        "size > 1 OR NOT indexed"
    )
    return candidates.select("key", "size", F.inline(members)).distinct()


def _index_by_rarest_segments(
    lines: DataFrame, max_edits: int, stage_fn: StageFn
) -> DataFrame:
    """Reindex highly overlapping ``lines`` with shorter ``probes`` and their least-probed ``segments``."""
    num_segments = max_edits + 1

    def segment_width(length: Column) -> Column:
        short_width = integer_divide(length, _SHORT_SEGMENTS_PER_SEGMENT * num_segments)
        max_width = 2 * integer_divide(length, 2 * num_segments)
        return F.least(F.greatest(short_width, F.lit(_SHORT_SEGMENT_CHARS)), max_width)

    def build_keys(width: Column, shifts: range) -> Column:
        count = F.coalesce(
            F.floor(F.try_divide("length", width)).cast("int"), F.lit(num_segments)
        )
        indices = F.sequence(F.lit(0), count - 1)
        return F.flatten(
            F.transform(
                indices,
                lambda i: F.array(*(_segment_key(width, i, shift) for shift in shifts)),
            )
        )

    probes = _probe_keys(
        lambda width: build_keys(width, range(-(max_edits // 2), max_edits + 1))
    )
    keyed_lines = stage_fn(
        _with_segment_widths(lines, segment_width, max_edits).select(
            *_LINE_KEYS,
            build_keys(F.col("width"), range(1)).alias("segments"),
            probes.alias("probes"),
        )
    )
    probe_rows = stage_fn(_explode_probes(keyed_lines))
    key_counts = probe_rows.groupBy("key").count()
    keys_by_frequency = F.sort_array(F.collect_set(F.struct("count", "key")))
    rarest_segments = (
        join_group_columns(probe_rows.filter("indexed"), key_counts, "key")
        .groupBy(*_LINE_KEYS)
        .agg(F.slice(keys_by_frequency["key"], 1, num_segments).alias("segments"))
    )
    return keyed_lines.drop("segments").join(rarest_segments, _LINE_KEYS)


def _find_similar_pairs(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    unique_lines: DataFrame,
    max_edits: int,
    bucket_lines: int,
    stage_fn: StageFn,
) -> DataFrame:
    candidates = stage_fn(
        _find_candidate_buckets(
            unique_lines.withColumn("segments", F.slice("probes", 1, max_edits + 1))
        )
    )
    line_numbers = candidates.groupBy("doc").agg(F.collect_set("line").alias("wanted"))

    def select_candidate_lines(all_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda n: F.struct(n.alias("line"), F.get(all_lines, n).alias("text")),
        )

    texts = stage_fn(
        docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("whole"))
        .join(line_numbers, "doc")
        .select("doc", F.inline(let(F.split("whole", "\n"), select_candidate_lines)))
        .distinct()
        .withColumn("parities", bigram_parity_mask(F.col("text")))
    )
    oversized = candidates.filter(F.col("size") > bucket_lines)
    if not oversized.isEmpty():
        reindexed = _index_by_rarest_segments(
            texts.join(oversized, _LINE_KEYS, "semi"), max_edits, stage_fn
        )
        candidates = candidates.filter(F.col("size") <= bucket_lines).union(
            stage_fn(_find_candidate_buckets(reindexed))
        )
    return _verify_candidates(
        candidates.join(texts, _LINE_KEYS), max_edits, bucket_lines
    )


def _verify_candidates(
    candidates: DataFrame, max_edits: int, bucket_lines: int
) -> DataFrame:
    """Compare each line with the indexed lines in its bucket, in tiles of about ``bucket_lines``."""
    num_tiles = F.ceil(F.col("size") / bucket_lines)
    line_cols = (F.struct(*_LINE_KEYS), F.length("text"), "text", "parities")
    index_side = candidates.filter("indexed").select(
        "key", F.pmod(F.xxhash64(*_LINE_KEYS), num_tiles), *line_cols
    )
    probe_side = candidates.select(
        "key", F.explode(F.sequence(F.lit(0), num_tiles - 1)), *line_cols
    )
    distance = banded_edit_distance(F.col("short"), F.col("long"), max_edits)
    is_ordered = F.expr(
        "short_length < long_length OR short_length = long_length AND host < visitor"
    )
    passes_prefilter = may_be_within_distance(
        F.col("short_parities"), F.col("long_parities"), max_edits
    )
    earlier = F.least("host", "visitor")
    later = F.greatest("host", "visitor")
    return (
        join_group_columns(
            probe_side.toDF(
                "key", "tile", "visitor", "long_length", "long", "long_parities"
            ),
            index_side.toDF(
                "key", "tile", "host", "short_length", "short", "short_parities"
            ),
            "key",
            "tile",
        )
        .select(
            *(later[name].alias(name) for name in _LINE_KEYS),
            *(earlier[name].alias(f"earlier_{name}") for name in _LINE_KEYS),
            F.when(is_ordered & passes_prefilter, distance).alias("edits"),
        )
        .filter(F.col("edits").isNotNull())
        .distinct()
    )
