"""Click model training on the full event log.

Events are aggregated into weighted cells, and boosting iterates over those cells. Every event
contributes to the model, but the cost per tree does not grow with the log. Every category in the
layout is a candidate split feature, however rare it is.
"""

import math
import re
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.ml import features
from adtally.ml.model import MAX_LOG_ODDS, ClickModel, TrainingStats, Tree
from adtally.scratch import checkpoint

_CELLS_PER_TASK = 10_000
# MLlib stores a value for every cell and feature, including the zeros of a sparse vector.
_VALUES_PER_TASK = 10_000_000

# Matches a split or a leaf in MLlib's debug string, which lists nodes depth first, left to right.
_NODE = re.compile(r"If \(feature (\d+) (?:<= |in \{)([^)}]+)|Predict: (\S+)")


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters."""

    trees: int = 8
    depth: int = 3
    step: float = 0.3
    seed: int = 7


def train_click_model(
    events: DataFrame, params: BoostingParams = BoostingParams()
) -> ClickModel:
    """Train a model that predicts an event's click probability from its five features."""
    borders = features.price_borders(events)
    return train_on_cells(features.count_cells(events, borders), borders, params)


def train_on_cells(
    cells: DataFrame, borders: list[float], params: BoostingParams = BoostingParams()
) -> ClickModel:
    """Train on events that are pre-aggregated into cells, for example per day.

    Clicks are rare, and boosting needs many trees just to fit a low base rate. The classes are
    therefore weighted equally, and an intercept recalibrates scores to the observed click share.
    """
    cells = checkpoint(features.merge_cells(cells, borders))
    num_cells, *totals = cells.agg(
        F.count("*"),
        F.zeroifnull(F.sum("events")),
        F.zeroifnull(F.sum(F.col("events") * F.col("label"))),
        F.zeroifnull(F.sum("impressions")),
        F.unix_micros(F.max("newest")),
    ).first()
    stats = TrainingStats(*totals)
    layout = features.feature_layout(cells)
    clicks = stats.clicks
    non_clicks = stats.events - stats.clicks
    if clicks == 0 or non_clicks == 0:
        return ClickModel(
            [], MAX_LOG_ODDS if clicks else -MAX_LOG_ODDS, borders, [], layout, stats
        )

    # Partition and sort deterministically so the trees don't depend on file layout or the cluster.
    num_features = layout.count()
    keys = ["label", *features.CELL_COLUMNS]
    num_partitions = math.ceil(
        num_cells / min(_CELLS_PER_TASK, _VALUES_PER_TASK / num_features)
    )
    weight = F.col("events") / F.when(F.col("label") == 1, clicks).otherwise(non_clicks)
    examples = (
        features.with_slots(cells, layout)
        .repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .select(
            "label",
            weight.alias("weight"),
            features.feature_vector(num_features, borders),
        )
    )
    gbt = GBTClassifier(
        weightCol="weight",
        maxIter=params.trees,
        maxDepth=params.depth,
        maxBins=features.PRICE_BINS,
        stepSize=params.step,
        seed=params.seed,
    ).fit(checkpoint(examples))

    importances = gbt.featureImportances.toArray()
    gains = [(int(slot), float(importances[slot])) for slot in importances.nonzero()[0]]
    model = ClickModel(_trees(gbt, layout, borders), 0.0, borders, gains, layout, stats)
    [intercept] = model.matching_intercepts(cells, [params.trees]).values()
    return replace(model, intercept=intercept)


def _trees(
    gbt: GBTClassificationModel, layout: DataFrame, borders: list[float]
) -> list[Tree]:
    """Parse MLlib's trees, mapping slots and price bins back to categories and prices."""
    matches = _NODE.findall(gbt.toDebugString)
    used_features = layout.filter(
        F.col("slot").isin([int(slot) for slot, _, _ in matches if slot])
    )
    by_slot = {row.slot: row for row in used_features.collect()}
    nodes = iter(matches)

    def parse_tree(scale: float) -> Tree:
        slot, left_value, leaf = next(nodes)
        if leaf:
            return scale * float(leaf)
        feature = by_slot[int(slot)]
        value = float(left_value)
        yes, no = parse_tree(scale), parse_tree(scale)
        if feature.category is not None:
            value, yes, no = (
                (feature.category, yes, no) if value else (feature.category, no, yes)
            )
        elif feature.source_column == "bid_price":
            value = borders[math.floor(value)]
        return {"column": feature.source_column, "value": value, "yes": yes, "no": no}

    # Scale by 2 because MLlib's boosted trees sum to half the log odds.
    return [parse_tree(2 * weight) for weight in gbt.treeWeights]
