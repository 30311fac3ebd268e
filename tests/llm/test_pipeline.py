from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from adtally.llm import expected_sql, queries
from tests.llm import corpus


def test_each_stage_transforms_previous_stage_output(spark, sample, tmp_path):
    edge_cases = [(-1, None, None, None, None), (-2, "", "en", None, 0)]
    edge_cases += [(-3, "a", "en", "b", 1)] * 2
    docs = queries.read_documents(spark, sample)
    docs = corpus.add_colliding_columns(
        docs.union(spark.createDataFrame(edge_cases, docs.schema)), "epoch"
    )
    columns, outputs = docs.columns, {}
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        run_stage(spark, docs, sample).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs[name] = corpus.collect_sorted_rows(docs)
    ids = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in outputs.items()
    }

    labels = corpus.read_rows(sample, "labels")
    for label, min_rate, max_rate in ((0, 0.99, 1), (1, 0, 0.1)):
        is_retained = [
            row["doc_id"] in ids["toxicity"] for row in labels if row["toxic"] == label
        ]
        assert min_rate <= sum(is_retained) / len(is_retained) <= max_rate

    min_id_by_text = {
        (r["text"] or "").encode().lower(): r["doc_id"]
        for r in reversed(outputs["toxicity"])
    }
    assert ids["exact_dedup"] == Counter(min_id_by_text.values())

    texts = pa.Table.from_pylist(outputs["exact_dedup"]).select(["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    expected = corpus.query_rows(tmp_path, "documents", expected_sql.NEAR_DUPLICATES)
    assert ids["near_dedup"] == Counter(
        row["component_id"] for row in expected if row["kept"]
    )
    assert ids["near_dedup"] < ids["exact_dedup"]

    assert (
        ids["mixing"].keys() < ids["near_dedup"].keys()
        and max(ids["mixing"].values()) == 2
    )
    assert {row["epoch"] for row in outputs["mixing"]} == {"mine"}
    assert (
        Counter(row["doc_id"] for row in outputs["packing"] if row["piece"] == 0)
        == ids["mixing"]
    )


def test_run_handles_single_document_and_empty_input(spark, sample, tmp_path):
    for count in (1, 0):
        input_dir = tmp_path / str(count)
        input_dir.mkdir()
        for table in ("documents.parquet", "labels.parquet"):
            pq.write_table(
                pq.read_table(f"{sample}/{table}").slice(0, count), input_dir / table
            )
        pieces = (
            corpus_pipeline.run(spark, str(input_dir)).filter("piece = 0").collect()
        )
        assert [piece.offset for piece in pieces] == [0] * count
