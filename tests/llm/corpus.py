"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "id",
    "_id",
    "_",
    "__id",
    "size",
    "count",
    "line",
    "doc",
    "tokens",
    "value",
    "a.b",
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], ids: Sequence | None = None
):
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(2)


def add_colliding_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns to ``df`` whose names collide with internal columns and ``output_cols``."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*COLLIDING_COLUMNS, *output_cols]}
    )


def assert_colliding_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS
    )


def collect_sorted_rows(df: DataFrame, *sort_cols: str) -> list[dict]:
    table = df.toArrow()
    return table.sort_by(
        [(name, "ascending") for name in sort_cols or ["doc_id"]]
    ).to_pylist()


def read_rows(folder: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").sort_by("doc_id").to_pylist()


def query_rows(folder: str, table: str, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return pa.table(conn.sql(f"FROM ({sql}) ORDER BY 1")).to_pylist()


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdeéfgh", k=rng.randint(2, 7))) for _ in range(count)
    ]


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
