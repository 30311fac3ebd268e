"""Detect license statements in documents using ordered signature rules and built-in Spark functions."""

import json
from collections import defaultdict
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adtally.llm.frames import lower_ascii, text_or_empty
from adtally.llm.license_rules import RULES, Rule

# All ASCII characters except digits and lowercase letters are word separators.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOCUMENT_KEYS = ["id", "version"]


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each document's id, ``n_words``, ``detections``, ``labels`` and ``score``.

    A rule is evaluated only on texts that contain one of its keywords. Each match produces a
    detection with its zero-based word offsets ``start`` and ``end`` (exclusive), its ``rule`` index,
    its ``label``, and the ``pinned`` and ``suppressed`` flags. A detection is suppressed if it
    overlaps one of higher priority or is contained in one of the same priority; for identical spans,
    the earlier rule takes precedence. ``labels`` are the sorted labels of the detections that are
    pinned or not suppressed, and ``score`` is their highest confidence, or 0. No text is shuffled.

    A null or empty text has no words and no detections. Rows with the same id (including null) and
    text are deduplicated. Other columns are ignored.
    """
    matches = _find_matches(_prefilter_by_keyword(docs, id_col, text_col, rules))
    prior_matches = _preceding_rows(
        Window.partitionBy(*_DOCUMENT_KEYS, "rule").orderBy("match")
    )
    previous_end = F.coalesce(
        F.sum(F.col("skipped") + F.col("words")).over(prior_matches), F.lit(0)
    )
    detections = (
        matches.repartition(*_DOCUMENT_KEYS)
        .distinct()
        .withColumn("start", previous_end + F.col("skipped"))
        .withColumns(
            {
                "end": F.col("start") + F.col("words"),
                "label": _lookup_by_rule([rule.label for rule in rules], "string"),
                "priority": _lookup_by_rule([rule.priority for rule in rules], "int"),
                "confidence": _lookup_by_rule(
                    [rule.confidence for rule in rules], "double"
                ),
                "pinned": _lookup_by_rule([rule.pinned for rule in rules], "boolean"),
            }
        )
        .withColumn(
            "suppressed", _is_suppressed(sorted({rule.priority for rule in rules}))
        )
    )
    detection = F.struct("start", "end", "rule", "label", "pinned", "suppressed")
    is_match = F.col("rule").isNotNull()
    is_scored = F.col("label").isNotNull() & (F.col("pinned") | ~F.col("suppressed"))
    return (
        detections.groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.sort_array(F.collect_list(F.when(is_match, detection))).alias(
                "detections"
            ),
            F.sort_array(F.collect_set(F.when(is_scored, F.col("label")))).alias(
                "labels"
            ),
            F.max(F.when(is_scored, F.col("confidence")).otherwise(0.0)).alias("score"),
        )
        .drop("version")
        .withColumnRenamed("id", id_col)
    )


def _nested_literal(value: Any, data_type: str) -> Column:
    """Encode a nested value as a single JSON literal, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _lookup_by_rule(values: list, data_type: str) -> Column:
    return F.get(_nested_literal(values, f"array<{data_type}>"), F.col("rule"))


def _prefilter_by_keyword(
    docs: DataFrame, id_col: str, text_col: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per document and ``rule`` with a keyword match, or a null rule if none match."""
    rules_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        if not rule.keywords:
            raise ValueError(
                f"The signature {rule.signature!r} has no keyword in capitals"
            )
        for keyword in rule.keywords:
            rules_by_keyword[keyword].append(rule_index)
    rule_lookup = _nested_literal(rules_by_keyword, "map<string, array<int>>")
    candidate_rules = F.array_distinct(
        F.flatten(F.transform("keywords", lambda word: rule_lookup[word]))
    )

    text = text_or_empty(text_col)
    padded_text = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    return (
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text).alias("version"),
            F.array_remove(F.split(lower_ascii(text), _SEPARATORS), "").alias("words"),
        )
        .withColumn("keywords", F.array_intersect("words", F.map_keys(rule_lookup)))
        .select(
            *_DOCUMENT_KEYS,
            "keywords",
            F.size("words").alias("n_words"),
            F.when(F.size("keywords") > 0, padded_text).alias("spaced"),
        )
        .withColumn("rule", F.explode_outer(candidate_rules))
        .withColumn(
            "pattern",
            _lookup_by_rule([f" (?:{rule.pattern})(?= )" for rule in rules], "string"),
        )
    )


def _find_matches(candidates: DataFrame) -> DataFrame:
    """Return one row per match, counting its ``words`` and those ``skipped`` since the previous match."""

    def count_words(span: Column) -> Column:
        return F.octet_length(span) - F.octet_length(F.replace(span, F.lit(" ")))

    padded_text = F.col("spaced")
    pattern = F.col("pattern")
    spans = F.arrays_zip(
        F.split(padded_text, pattern).alias("gap"),
        F.regexp_extract_all(padded_text, pattern, 0).alias("hit"),
    )
    exploded = F.posexplode_outer(F.when(F.regexp_like(padded_text, pattern), spans))
    is_match = F.col("stretch.hit").isNotNull()
    return candidates.select(
        *_DOCUMENT_KEYS, "n_words", "rule", exploded.alias("match", "stretch")
    ).select(
        *_DOCUMENT_KEYS,
        "n_words",
        F.when(is_match, F.col("rule")).alias("rule"),
        "match",
        count_words(F.col("stretch.gap")).alias("skipped"),
        count_words(F.col("stretch.hit")).alias("words"),
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _is_suppressed(priorities: Sequence[int]) -> Column:
    """Flag suppressed detections with a forward and a backward window scan, avoiding pairwise checks."""
    start = F.col("start")
    end = F.col("end")
    priority = F.col("priority")
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS)
    preceding = _preceding_rows(doc_window.orderBy(start, end.desc(), "rule"))
    following = _preceding_rows(doc_window.orderBy(start.desc(), end, F.desc("rule")))
    suppressed = F.lit(False)
    for level in priorities:
        contained = F.max(F.when(priority == level, end)).over(preceding) >= end
        overlapped = (F.max(F.when(priority > level, end)).over(preceding) > start) | (
            F.min(F.when(priority > level, start)).over(following) < end
        )
        suppressed = F.when(
            (priority == level) & (contained | overlapped), True
        ).otherwise(suppressed)
    return suppressed
