import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from adtally import scratch
from adtally.llm import expected_sql, near_dedup, queries
from adtally.llm.components import connected_components
from adtally.llm.frames import staging
from adtally.llm.near_dedup import mark_near_duplicates
from adtally.llm.shingles import SimilarityConfig
from adtally.llm.tiles import map_tiles
from adtally.sources.parquet import write_parquet
from tests.llm import corpus


def shingles_of(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(texts):
    shingle_sets = list(map(shingles_of, texts))
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    roots = corpus.find_connected_components(range(len(shingle_sets)), edges)
    return [
        (len(shingles), roots[doc_id]) for doc_id, shingles in enumerate(shingle_sets)
    ]


def test_clusters_chains_and_boilerplate_match_brute_force(spark):
    rng = random.Random(1)
    base, chain_words, boilerplate = (
        corpus.random_words(rng, count) for count in (300, 900, 120)
    )
    texts = []
    for _ in range(120):
        edited = list(base)
        for pos in rng.sample(range(300), rng.randrange(12)):
            edited[pos] = rng.choice(["x", "y"])
        texts.append(edited)
    texts += [chain_words[start : start + 200] for start in range(0, 700, 27)]
    texts += [
        boilerplate + corpus.random_words(rng, rng.randint(10, 90)) for _ in range(80)
    ]
    # Add pairs exactly at and just below the Jaccard similarity threshold.
    for length in (7, 34, 604):
        words = corpus.random_words(rng, (length - 4) * 4 // 3 + 4)
        texts += [words, words[:length], words[1 - length :]]
    texts = [" ".join(words) for words in texts]
    rng.shuffle(texts)
    rows = corpus.collect_sorted_rows(
        mark_near_duplicates(corpus.documents(spark, texts), block_docs=16)
    )
    assert [
        (row["n_shingles"], row["component_id"]) for row in rows
    ] == brute_force_clusters(texts)


def test_large_cluster_and_boilerplate_produce_few_candidates(spark, monkeypatch):
    rng, candidate_counts = random.Random(4), []

    def spy_map_tiles(df, *args):
        candidate_counts.append(df.count())
        return map_tiles(df, *args)

    base = corpus.random_words(rng, 200)
    boilerplate = corpus.random_words(rng, 300)
    texts = [[*base, f"copy{i}"] for i in range(1000)]
    texts += [
        boilerplate + corpus.random_words(rng, rng.randint(60, 200))
        for _ in range(1000)
    ]
    monkeypatch.setattr(near_dedup, "map_tiles", spy_map_tiles)
    marked_df = mark_near_duplicates(
        corpus.documents(spark, map(" ".join, texts)), block_docs=16
    )
    roots = [
        row["component_id"]
        for row in corpus.collect_sorted_rows(marked_df.drop("text"))
    ]
    assert roots == [0] * 1000 + list(range(1000, 2000))
    assert candidate_counts[0] < 200


def test_staged_sketch_tables_are_deleted_after_use(spark, monkeypatch, tmp_path):
    rng, sketch_table_counts = random.Random(5), {}

    def spy_write_parquet(df, path):
        files = tmp_path.rglob("*.parquet")
        tables = {
            file.parent for file in files if "sketch" in pq.read_schema(file).names
        }
        sketch_table_counts[" ".join(df.columns)] = len(tables)
        write_parquet(df, path)

    # Generate ten synthetic texts, each with one exact duplicate and one near duplicate.
    texts = [" ".join(corpus.random_words(rng, 200)) for _ in range(10)]
    texts += [text + suffix for text in texts for suffix in ("", " end")]
    monkeypatch.setattr(scratch, "write_parquet", spy_write_parquet)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    rows = corpus.collect_sorted_rows(
        mark_near_duplicates(corpus.documents(spark, texts))
    )
    assert [
        (row["n_shingles"], row["component_id"]) for row in rows
    ] == brute_force_clusters(texts)
    assert sketch_table_counts["id set"] == 0
    assert sketch_table_counts["id size typicality frequency value"] == 1
    assert sketch_table_counts["value frequency"] == 1


def test_handles_edge_case_rows(spark):
    long_text = " ".join(corpus.random_words(random.Random(2), 150_000))
    texts = [None, "", " \n", "A b", "a\tB\x0b", "É b", "é b", "a\xa0b"]
    texts += [long_text, long_text + " end", "a " * 9]
    ids = [*range(len(texts)), 3, None]
    docs = corpus.add_colliding_columns(
        corpus.documents(spark, [*texts, "A b", "a b"], ids), "kept"
    )
    rows = corpus.collect_sorted_rows(mark_near_duplicates(docs))
    actual = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in rows}
    assert actual == {**dict(enumerate(brute_force_clusters(texts))), None: (0, None)}
    assert len(rows) == len(ids)
    assert [row["doc_id"] for row in rows if not row["kept"]] == [4, 9]
    corpus.assert_colliding_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(corpus.documents(spark, [])).collect() == []


def test_rejects_sketch_size_too_small_for_false_negative_rate():
    with pytest.raises(ValueError):
        SimilarityConfig(sketch_size=8)


def test_finds_connected_components_across_partitions(spark):
    rng = random.Random(3)
    path = rng.sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (7000, 7000),
    ]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(4)
    with staging(spark) as materialize:
        actual = sorted(
            map(
                tuple,
                connected_components(
                    edges_df, materialize, links_per_task=25
                ).collect(),
            )
        )
    roots = corpus.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_query_matches_reference_sql(spark, sample):
    expected = corpus.query_rows(sample, "documents", expected_sql.NEAR_DUPLICATES)
    assert not all(row["kept"] for row in expected)
    assert (
        corpus.collect_sorted_rows(queries.near_duplicates(spark, sample)) == expected
    )
