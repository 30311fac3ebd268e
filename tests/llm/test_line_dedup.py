import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adtally.llm import queries
from adtally.llm.edit_distance import banded_edit_distance
from adtally.llm.line_dedup import drop_duplicate_lines, find_similar_lines
from tests.llm import corpus


def apply_random_edits(rng, text, num_edits, alphabet="abé😀"):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def find_first_occurrences(texts):
    first_seen = {}
    for doc_id, text in enumerate(texts):
        for line_idx, line in enumerate((text or "").split("\n")):
            first_seen.setdefault(line, (doc_id, line_idx))
    return first_seen


def brute_force_links(texts, max_edits, min_chars):
    first_seen = find_first_occurrences(texts)
    lines = [line for line in first_seen if len(line) >= min_chars and line.strip()]
    with duckdb.connect() as conn:
        conn.register("lines", pa.table({"turn": range(len(lines)), "line": lines}))
        pairs = conn.sql(f"""
            SELECT x.line, y.line,
                   levenshtein(translate(x.line, 'é😀', '12'), translate(y.line, 'é😀', '12')) AS n
            FROM lines x JOIN lines y
              ON y.turn < x.turn AND abs(length(x.line) - length(y.line)) <= {max_edits}
        """).fetchall()
    return sorted(
        (*first_seen[a], *first_seen[b], n) for a, b, n in pairs if n <= max_edits
    )


def make_near_duplicate_texts(seed):
    rng = random.Random(seed)
    bases = [
        "".join(rng.choices("abé", k=size))
        for size in (3, 12, 13, 18, 25, 47, 167, 193)
    ]
    lines = [
        apply_random_edits(rng, base, rng.randrange(4))
        for base in bases
        for _ in range(45)
    ]
    lines += [
        "the same opening of every line " + apply_random_edits(rng, "a" * 9, 6)
        for _ in range(90)
    ]
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 6])
def test_banded_edit_distance_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = ["".join(rng.choices("abé", k=size)) for size in [0, 1, 4, 9, 90] * 300]
    pairs = [
        sorted([text, apply_random_edits(rng, text, rng.randrange(9))], key=len)
        for text in texts
    ]
    pairs_df = spark.createDataFrame(
        pa.table(list(zip(*pairs)), names=["short", "long"])
    )
    banded = banded_edit_distance(F.col("short"), F.col("long"), max_edits)
    for actual, expected in pairs_df.select(
        banded, F.levenshtein("short", "long")
    ).collect():
        assert actual == (expected if expected <= max_edits else None)


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "bucket_lines"), [(1, 1, 4), (3, 1, 4), (3, 5, 999)]
)
def test_similar_lines_match_brute_force(spark, max_edits, min_chars, bucket_lines):
    texts = make_near_duplicate_texts(max_edits)
    docs = corpus.documents(spark, texts)
    links_df = find_similar_lines(
        docs, max_edits=max_edits, min_chars=min_chars, bucket_lines=bucket_lines
    )
    assert sorted(map(tuple, links_df.collect())) == brute_force_links(
        texts, max_edits, min_chars
    )


def test_removal_matches_brute_force(spark):
    texts = make_near_duplicate_texts(7)
    first_seen = find_first_occurrences(texts)
    links = brute_force_links(texts, 2, 12)
    rows = corpus.collect_sorted_rows(
        drop_duplicate_lines(corpus.documents(spark, texts), bucket_lines=8)
    )
    for doc_id, (text, row) in enumerate(zip(texts, rows, strict=True)):
        removed, retained = [], []
        for line_idx, line in enumerate(text.split("\n")):
            earlier_matches = [
                link[2:] for link in links if link[:2] == (doc_id, line_idx)
            ]
            if line and first_seen[line] != (doc_id, line_idx):
                removed.append((line_idx, *first_seen[line], 0, 0))
            elif earlier_matches:
                removed.append((line_idx, *earlier_matches[0], len(earlier_matches)))
            else:
                retained.append(line)
        assert [tuple(entry.values()) for entry in row["removed"]] == removed
        assert row["text"] == "\n".join(retained)


def test_handles_edge_case_rows(spark):
    long_line = "".join(random.Random(0).choices("abcé", k=200_000))
    texts = [
        None,
        "",
        "\n \n\n \n",
        "Yes\nYet\nYes",
        long_line,
        f"x{long_line}y",
        "ha\n" * 30_000,
        "twice",
    ]
    docs = corpus.documents(spark, [*texts, "twice", "Yes"], [*range(8), 7, None])
    rows = corpus.collect_sorted_rows(
        drop_duplicate_lines(corpus.add_colliding_columns(docs, "removed", "n_lines"))
    )
    expected = [
        None,
        "",
        "\n \n\n \n",
        "Yes\nYet",
        long_line,
        "",
        "ha\n",
        "twice",
        "twice",
        "Yes",
    ]
    assert [row["text"] for row in rows] == expected
    assert [row["n_lines"] for row in rows] == [0, 0, 5, 3, 1, 1, 30_001, 1, 1, 1]
    corpus.assert_colliding_columns_preserved(rows)
    assert drop_duplicate_lines(docs.limit(0)).collect() == []


def test_query_returns_unique_lines_and_removes_only_duplicates(spark, sample):
    rows = corpus.collect_sorted_rows(queries.deduplicated_lines(spark, sample))
    lines = {
        doc["doc_id"]: (doc["text"] or "").split("\n")
        for doc in corpus.read_rows(sample)
    }
    assert [row["doc_id"] for row in rows] == list(lines)
    retained = [
        line for row in rows for line in (row["text"] or "").split("\n") if line.strip()
    ]
    assert len(retained) == len(set(retained))
    duplicate_pairs = [
        (
            lines[row["doc_id"]][e["line"]],
            lines[e["earlier_doc"]][e["earlier_line"]],
            e["edits"],
        )
        for row in rows
        for e in row["removed"]
    ]
    link_count = find_similar_lines(queries.read_documents(spark, sample)).count()
    assert sum(row["n_links"] for row in rows) == link_count
    pairs_df = spark.createDataFrame(
        duplicate_pairs, "line string, earlier string, edits int"
    )
    assert (
        duplicate_pairs
        and pairs_df.filter("levenshtein(line, earlier, 2) != edits").isEmpty()
    )
