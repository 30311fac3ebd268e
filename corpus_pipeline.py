"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Null, empty and duplicate rows are handled
as documented by the operators in :mod:`adtally.llm`. Empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from adtally.llm import queries
from adtally.llm.exact_dedup import drop_exact_duplicates
from adtally.llm.frames import staging
from adtally.llm.near_dedup import drop_near_duplicates
from adtally.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir`` labels. Keep null and empty text."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per text, with the smallest ID. Ignore ASCII case and treat null as empty."""
    return drop_exact_duplicates(docs, ignore_case=True)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Texts with no words are retained."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones; a document sampled twice appears twice."""
    nested_df = docs.selectExpr("doc_id", "source", "text", "struct(*) AS document")
    return queries.build_mixture(nested_df).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document pieces into sequences; a repeated document is packed once per occurrence."""
    return queries.build_packing_layout(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = queries.read_documents(spark, sf_dir)
    *selection_stages, (_, final_stage) = STAGES
    with staging(spark) as materialize:
        for _, run_stage in selection_stages:
            docs = materialize(run_stage(spark, docs, sf_dir))
        # Packing materializes its own pieces, so its result stays valid after staging cleanup.
        return final_stage(spark, docs, sf_dir)
