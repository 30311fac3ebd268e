import random
import re

from adtally.llm import queries
from adtally.llm.license_rules import RULES, Rule
from adtally.llm.licenses import scan_licenses
from tests.llm import corpus

STATEMENTS = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by", "cc-by-nc-sa"],
    "under the GNU Lesser General Public License, version 2.1": ["gpl", "lgpl-2.1"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "see https://www.gnu.org/licenses/agpl-3.0.html": ["agpl-3.0"],
    "This is not licensed under the GPL; use the ISC licence.": ["isc"],
    "Copyright © 2020. Tous droits réservés.": ["copyright", "reserved"],
    "Er kam mit dem General, a license to drive": [],
    "éall rights reserved, accc by": [],
}


def split_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_detections(text, rules):
    """Run every rule on the full text with no keyword prefilter and compare detections pairwise."""
    normalized = f" {' '.join(split_words(text))} "
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_idx,
        )
        for rule_idx, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def suppresses(a, b):
        priority_diff = rules[a[2]].priority - rules[b[2]].priority
        if priority_diff:
            return priority_diff > 0 and a[0] < b[1] and b[0] < a[1]
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a < b)

    return sorted(
        (*match, any(suppresses(other, match) for other in matches))
        for match in matches
    )


def get_detections(row):
    return [
        (d["start"], d["end"], d["rule"], d["suppressed"]) for d in row["detections"]
    ]


def test_assigns_most_specific_license_labels(spark):
    rows = corpus.collect_sorted_rows(
        scan_licenses(corpus.documents(spark, STATEMENTS))
    )
    assert [row["labels"] for row in rows] == list(STATEMENTS.values())
    assert [get_detections(row) for row in rows] == [
        brute_force_detections(text, RULES) for text in STATEMENTS
    ]
    assert all((0 < row["score"] <= 1) == bool(row["labels"]) for row in rows)


def test_every_rule_requires_a_keyword():
    assert len(RULES) > 200
    for rule in RULES:
        keyword_regex = re.sub(r"\[[^]]*\](\{\d\})?", "x", rule.signature).replace(
            "(?:", "("
        )
        keyword_regex = re.sub(
            r"[^K()|?]", "()", re.sub(r"[A-Z][A-Z0-9]*", "K", keyword_regex)
        )
        assert not re.fullmatch(keyword_regex, ""), rule.signature


def test_suppression_matches_brute_force(spark):
    rng = random.Random(4)
    signatures = {" ".join(rng.choices("ABC", k=rng.randint(1, 4))) for _ in range(25)}
    rules = [
        Rule(s, s, rng.randrange(3), 0.5) for s in sorted(signatures) for _ in range(2)
    ]
    texts = [", ".join(rng.choices("abcd", k=30)) for _ in range(40)]
    rows = corpus.collect_sorted_rows(
        scan_licenses(corpus.documents(spark, texts), rules=rules)
    )
    assert [get_detections(row) for row in rows] == [
        brute_force_detections(text, rules) for text in texts
    ]


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "?!",
        "CC-BY",
        "CC-BY",
        "word " * 200_000 + "cc by " * 20_000,
        "GPL",
    ]
    docs = corpus.add_colliding_columns(
        corpus.documents(spark, texts, [0, 1, 2, 3, 3, 4, None]), "score"
    )
    rows = corpus.collect_sorted_rows(scan_licenses(docs))
    assert [row["n_words"] for row in rows] == [0, 0, 0, 2, 240_000, 1]
    assert [len(row["detections"]) for row in rows] == [0, 0, 0, 1, 20_000, 1]
    assert rows[4]["detections"][-1]["start"] == 239_998
    assert scan_licenses(docs.limit(0)).collect() == []


def test_query_finds_all_base_phrases_with_one_shuffle_and_no_python_udfs(
    spark, sample
):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    result_df = queries.license_labels(spark, sample)
    assert corpus.get_physical_plan(result_df).count("Exchange") == 1
    assert "Python" not in corpus.get_physical_plan(result_df)
    rows = corpus.collect_sorted_rows(result_df)
    for doc, row in zip(corpus.read_rows(sample), rows, strict=True):
        words = split_words(doc["text"])
        matches = {
            start: label
            for phrase, label in phrases.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        first = min(matches, default=None)
        last = max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        assert list(row.values())[1:6] == [
            len(words),
            len(matches),
            first,
            last,
            labels,
        ]
        assert set(matches.values()) <= set(row["labels"].split(","))
    assert any(row["n_base"] for row in rows)
