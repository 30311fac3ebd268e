"""All addresses, numbers and names in these tests are fictitious."""

import hashlib
import random
import re
from collections import Counter
from math import log

import pytest

from adtally.llm import queries
from adtally.llm.personal_data import FINDERS, PREFILTER_PATTERN
from adtally.llm.sanitising import sanitise
from tests.llm import corpus


def is_card(text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)][::-1]
    luhn_sum = sum(
        d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(re.findall("[0-9]", text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_finders_match_reference_patterns():
    rng = random.Random(5)
    parts = [
        *"a@.+-_ (é😀٣19",
        "b.c",
        "@d.e",
        "0255",
        "256.",
        "1.2.",
        "4" + "1" * 15,
        "+12345",
    ]
    kind_counts = Counter()
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        spans = [(kind, *span) for kind, find in FINDERS.items() for span in find(text)]
        assert spans == find_reference_spans(text), text
        assert not spans or re.search(PREFILTER_PATTERN, text)
        kind_counts.update(kind for kind, _, _ in spans)
    assert kind_counts.keys() == FINDERS.keys()


def test_terms_disclosing_an_email_are_generalised_or_removed(spark):
    texts = [
        "😀 Write to Zyxwell at Quarryside: zyxwell@example.org",
        "zyxwell of Quarryside, once, ZYXWELL@example.org",
        *["write to us at the quay of stone"] * 30,
    ]
    rows = corpus.collect_sorted_rows(sanitise(corpus.documents(spark, texts)))
    assert [row["sanitised_text"] for row in rows] == [
        "😀 Write to [REMOVED] at Qua*: [EMAIL]",
        "[REMOVED] of Qua*, once, [EMAIL]",
        *texts[2:],
    ]
    spans = [tuple(span.values()) for span in rows[0]["spans"]]
    assert spans == [("email", 34, 53), ("generalised", 22, 32), ("removed", 11, 18)]


def test_removes_term_matching_local_part_of_single_occurrence_email(spark):
    texts = ["Write to Zyxwell: zyxwell@example.org", *["write to us"] * 3]
    rows = corpus.collect_sorted_rows(sanitise(corpus.documents(spark, texts)))
    assert [row["sanitised_text"] for row in rows] == [
        "Write to [REMOVED]: [EMAIL]",
        *texts[1:],
    ]


def test_removes_only_rare_terms_near_single_occurrence_phone_number(spark):
    texts = [
        "Call Zyxwell at noon: +1 202 555 0100",
        *["at noon"] * 3,
        *["call us"] * 96,
    ]
    rows = corpus.collect_sorted_rows(sanitise(corpus.documents(spark, texts)))
    assert [r["sanitised_text"] for r in rows] == [
        "Call [REMOVED] at noon: [PHONE]",
        *texts[1:],
    ]


@pytest.mark.parametrize("smoothing", [0, 0.5])
def test_disclosure_matches_brute_force(spark, smoothing):
    rng = random.Random(6)
    vocabulary = corpus.random_words(rng, 150)
    addresses = [f"9.9.9.{octet}" for octet in range(25)]
    docs = [
        (set(rng.sample(vocabulary, 12)), set(rng.sample(addresses, i % 3)))
        for i in range(150)
    ]

    def probability(*terms):
        return sum(set(terms) <= words | entities for words, entities in docs) / len(
            docs
        )

    def discloses(word, entity):
        smoothing_mass = smoothing / len(docs)
        joint = probability(word, entity) + smoothing_mass * probability(entity)
        pmi = log(joint / (probability(word) + smoothing_mass) / probability(entity))
        return pmi > 0.55 * -log(probability(entity))

    texts = [", ".join([*sorted(words), *sorted(entities)]) for words, entities in docs]
    result = sanitise(
        corpus.documents(spark, texts), max_disclosure=0.55, smoothing=smoothing
    )
    rows = corpus.collect_sorted_rows(result)
    masked = [
        {r["text"][s["start"] : s["end"]] for s in r["spans"]} - {*addresses}
        for r in rows
    ]
    assert any(masked)
    assert masked == [
        {word for word in words for entity in entities if discloses(word, entity)}
        for words, entities in docs
    ]


def test_handles_edge_case_rows(spark):
    long_text = "a" * 500_000 + " " + "7" * 100_000 + " x@y.z"
    texts = [None, "", "+1.2.3.45678 9", long_text, "1.2.3.4@a.b", "1.2.3.4@a.b"]
    docs = corpus.add_colliding_columns(
        corpus.documents(spark, texts, [0, 1, 2, 3, None, None]), "spans"
    )
    rows = corpus.collect_sorted_rows(sanitise(docs))
    masked = [None, "", "[PHONE]", long_text[:-5] + "[EMAIL]", "[EMAIL]", "[EMAIL]"]
    assert [row["sanitised_text"] for row in rows] == masked
    assert [len(row["spans"]) for row in rows] == [0, 0, 1, 1, 2, 2]
    corpus.assert_colliding_columns_preserved(rows)
    assert sanitise(docs.limit(0)).collect() == []


def test_query_reports_reference_spans_and_none_for_clean_documents(spark, sample):
    rows = corpus.collect_sorted_rows(queries.personal_data_spans(spark, sample))
    for doc, row in zip(corpus.read_rows(sample), rows, strict=True):
        spans = find_reference_spans(doc["text"])
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert all(row[f"n_{kind}"] == kind_counts[kind] for kind in REFERENCE_PATTERNS)
        assert row["base_sha256"] == hashlib.sha256(serialised.encode()).hexdigest()
        assert row["spans"].startswith(serialised) and bool(row["spans"]) == bool(spans)
    assert any(row["spans"] for row in rows)
