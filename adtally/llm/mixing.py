"""Mix sources by temperature sampling within a token budget.

A source with a fraction p of the corpus's tokens gets a weight proportional to ``p ** exponent``.
An exponent of 1 preserves the corpus distribution; 0 weights all sources equally.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adtally.llm.frames import StageFn, join_annotations, staging
from adtally.operators.joins import join_group_columns
from adtally.scratch import stage

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class SourceSizes:
    """Histogram of source sizes: the distinct token totals and the number of ``sources`` with each.

    A corpus of T tokens has fewer than sqrt(2T) distinct totals, regardless of the source count.
    """

    tokens: np.ndarray
    sources: np.ndarray

    def scale(self, exponent: float) -> float:
        """Return the normalization constant: the sum of ``tokens ** exponent`` over all sources."""
        return float(self.sources @ self.tokens**exponent)

    def weights(self, exponent: float) -> np.ndarray:
        return self.tokens**exponent / self.scale(exponent)

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights in bits."""
        weights = self.weights(exponent)
        return float(-self.sources @ (weights * np.log2(weights)))

    def most_epochs(self, exponent: float, budget: float) -> float:
        """Return the maximum number of epochs over all sources."""
        return float(np.max(budget * self.weights(exponent) / self.tokens, initial=0))


def choose_exponent(
    sizes: SourceSizes, budget: float, target_entropy: float, max_epochs: float
) -> float:
    """Find the smallest exponent in [0, 1] that stays within ``target_entropy`` and ``max_epochs``.

    Entropy and epoch count both increase monotonically as the exponent falls, so bisection applies.
    """
    if sizes.most_epochs(1.0, budget) > max_epochs * (1 + 1e-9):
        raise ValueError(
            f"A budget of {budget:.0f} tokens needs over {max_epochs} epochs"
        )
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        if (
            sizes.entropy(mid) > target_entropy
            or sizes.most_epochs(mid, budget) > max_epochs
        ):
            low = mid
        else:
            high = mid
    return high


def mix_sources(
    docs: DataFrame,
    tokens: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    budget: int | None = None,
    target_entropy: float | None = None,
    evenness: float = 0.75,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Sample a mixture of sources, returning each document once per ``epoch`` that includes it.

    ``tokens`` is a document's token count, and ``budget`` is the mixture's, defaulting to the corpus
    total. If ``target_entropy`` (in bits) is not set, ``evenness`` interpolates it between the
    entropy of the corpus and that of uniformly weighted sources. No source is read more than
    ``max_epochs`` times, and a budget that requires more raises ``ValueError``.

    A source's n documents are hashed into about sqrt(n) blocks. Each epoch reads the blocks in a new
    random order, and sampling stops within half a document of the source's budget. No step holds
    more than one block, or the block totals of one source. Each row also gets ``n_tokens``,
    ``block``, ``source_weight`` and ``progress``, the fraction of the source's budget consumed
    before that row. Sorting by ``progress`` interleaves the sources according to their weights.

    Null is treated as a regular source. A null or negative token count is treated as 0: such
    documents are sampled with their neighbours, and sources with no tokens are excluded. Rows with
    the same id (including null) and source form one document, with their token counts summed. The
    result depends only on the input rows and ``seed``.
    """
    row_tokens = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        tokens.alias("tokens"),
    )
    token_sum = F.sum(F.greatest(F.col("tokens").cast("long"), F.lit(0)))
    with staging(docs.sparkSession) as stage_fn:
        doc_tokens = stage_fn(
            row_tokens.groupBy("id", "source").agg(token_sum.alias("tokens"))
        )
        sources = stage_fn(
            doc_tokens.groupBy("source")
            .agg(
                token_sum.alias("source_tokens"),
                F.ceil(F.sqrt(F.count("*"))).alias("blocks"),
            )
            .filter("source_tokens > 0")
        )
        histogram = (
            sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
        )
        sizes = SourceSizes(
            *(column.to_numpy().astype(float) for column in histogram.columns)
        )
        if budget is None:
            budget = round(sizes.scale(1.0))
        if target_entropy is None:
            target_entropy = (1 - evenness) * sizes.entropy(
                1.0
            ) + evenness * sizes.entropy(0.0)
        exponent = choose_exponent(sizes, budget, target_entropy, max_epochs)
        weight = F.try_divide(
            F.pow("source_tokens", exponent), F.lit(sizes.scale(exponent))
        )
        quotas = sources.withColumns(
            {"source_weight": weight, "quota": F.round(weight * budget)}
        )
        samples = stage(_sample_to_quota(doc_tokens, quotas, seed, stage_fn))
    return join_annotations(
        docs, samples, {"id": F.col(id_col), "source": F.col(source_col)}, "inner"
    )


def _sample_to_quota(
    doc_tokens: DataFrame, quotas: DataFrame, seed: int, stage_fn: StageFn
) -> DataFrame:
    """Sample each source up to its token quota, permuting the block order in every epoch."""
    doc_hash = F.xxhash64("id", F.lit(seed))
    block_window = Window.partitionBy("source", "block").orderBy(doc_hash, "id")
    doc_offsets = stage_fn(
        join_group_columns(doc_tokens, quotas.select("source", "blocks"), "source")
        .withColumn("block", F.pmod(doc_hash, "blocks"))
        .select(
            "id",
            "source",
            "block",
            "tokens",
            _tokens_before(block_window).alias("place"),
        )
    )

    last_epoch = F.greatest(
        F.ceil(F.col("quota") / F.col("source_tokens")) - 1, F.lit(0)
    )
    block_hash = F.xxhash64("source", "epoch", "block", F.lit(seed))
    epoch_window = Window.partitionBy("source", "epoch").orderBy(block_hash, "block")
    block_tokens = doc_offsets.groupBy("source", "block").agg(
        F.sum("tokens").alias("tokens")
    )
    sampled_blocks = (
        join_group_columns(block_tokens, quotas, "source")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch.cast("int"))))
        .withColumn(
            "spent",
            F.col("epoch") * F.col("source_tokens") + _tokens_before(epoch_window),
        )
        .filter("spent <= quota AND quota > 0")
        .select("source", "block", "epoch", "spent", "quota", "source_weight")
    )

    consumed_tokens = F.col("spent") + F.col("place")
    return (
        join_group_columns(doc_offsets, sampled_blocks, "source", "block")
        .filter(consumed_tokens + F.col("tokens") / 2 <= F.col("quota"))
        .withColumns(
            {"progress": consumed_tokens / F.col("quota"), "n_tokens": F.col("tokens")}
        )
        .select(
            "id", "source", "n_tokens", "epoch", "block", "progress", "source_weight"
        )
    )


def _tokens_before(window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("tokens").over(cumulative_window) - F.col("tokens")
