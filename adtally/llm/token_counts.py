"""Exact token counts for full texts."""

import pyarrow as pa
from pyspark.sql import DataFrame

from adtally.llm.batches import BATCH_BYTES, apply_text_udf
from adtally.llm.encoding import load_encoder
from adtally.llm.frames import text_or_empty


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, the token count the tokenizer library would return for each full text.

    Texts are processed in batches of about ``batch_bytes`` and split at boundaries that cannot
    affect the count, so long texts avoid long encoder calls and repeated words are encoded once.
    Only the counts leave the Python worker, and no shuffle is needed. ``tokenizer_path`` must exist
    on every executor.

    Null and empty texts have 0 tokens. A segment with no safe split point is encoded whole. Rows
    are counted independently, so duplicates get equal counts and other columns have no effect.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(load_encoder(tokenizer_path).count(texts))

    counts = apply_text_udf(
        count_batch, "long", text_or_empty(text_col), batch_bytes=batch_bytes
    )
    return docs.withColumn("n_tokens", counts)
