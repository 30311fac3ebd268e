"""The trained click model and its scoring logic."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypedDict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log odds used to represent certainty when the training data contains only one label.
MAX_LOG_ODDS = 20.0


class Split(TypedDict):
    """A tree split: ``column = value`` if categorical, or ``column <= value`` if numeric."""

    column: str
    value: str | float
    yes: "Tree"
    no: "Tree"


# A leaf is represented by its contribution to the log odds.
Tree = Split | float


def vote(tree: Tree) -> str:
    """Compile a tree to a SQL expression, so that scoring needs neither vectors nor a join."""
    if not isinstance(tree, dict):
        return f"{tree!r}D"
    value = tree["value"]
    cond = (
        f"= string(X'{value.encode().hex()}')"
        if isinstance(value, str)
        else f"<= {value!r}D"
    )
    return f"if({tree['column']} {cond}, {vote(tree['yes'])}, {vote(tree['no'])})"


def probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class TrainingStats:
    """Summary statistics of the training data. ``newest_micros`` is the latest ``created_at``."""

    events: int
    clicks: int
    impressions: int
    newest_micros: int | None


@dataclass(frozen=True)
class ClickModel:
    """Gradient-boosted trees whose outputs plus ``intercept`` sum to the log odds of a click.

    ``trees`` is empty unless the training data contained both labels. Prices are split only at
    ``price_borders``. ``gains`` pairs slots of ``layout`` with their share of the total split gain.
    """

    trees: list[Tree]
    intercept: float
    price_borders: list[float]
    gains: list[tuple[int, float]]
    layout: DataFrame
    trained_on: TrainingStats
    version: str | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds`` and ``click_probability`` to a batch or stream of the five features."""
        scored = df.withColumn(
            "log_odds", self._votes(len(self.trees)) + self.intercept
        )
        return scored.withColumn("click_probability", probability(F.col("log_odds")))

    def score_stages(self, df: DataFrame, intercepts: dict[int, float]) -> DataFrame:
        """Score each row once per stage, giving the ``log_odds`` of the first ``rounds`` trees."""
        scores = [
            self._votes(rounds) + intercept for rounds, intercept in intercepts.items()
        ]
        by_stage = F.map_from_arrays(F.lit(list(intercepts)), F.array(*scores))
        return df.select("*", F.explode(by_stage).alias("rounds", "log_odds"))

    def matching_intercepts(
        self, cells: DataFrame, stages: Sequence[int]
    ) -> dict[int, float]:
        """Fit an intercept per tree count so expected and actual clicks match on training cells.

        Uses bisection on a histogram of the scores with a bin width of 0.01.
        """
        if not self.trees:
            return dict.fromkeys(stages, self.intercept)
        raw_scores = self.score_stages(cells, dict.fromkeys(stages, 0.0))
        counts = raw_scores.groupBy("rounds", F.round("log_odds", 2)).agg(
            F.sum("events")
        )
        hist = np.array(sorted(counts.collect()), dtype=float)

        def fit_intercept(log_odds: np.ndarray, event_counts: np.ndarray) -> float:
            low, high = -2 * MAX_LOG_ODDS, 2 * MAX_LOG_ODDS
            while high - low > 1e-9:
                mid = (low + high) / 2
                expected = np.sum(event_counts / (1 + np.exp(-log_odds - mid)))
                low, high = (
                    (mid, high) if expected < self.trained_on.clicks else (low, mid)
                )
            return low

        return {
            stage: fit_intercept(*hist[hist[:, 0] == stage, 1:].T) for stage in stages
        }

    def feature_importance(self) -> DataFrame:
        """Return each feature's share of the total split gain, or 0 if no split uses it."""
        by_slot = F.create_map(
            *(F.lit(item) for pair in [(-1, 0.0), *self.gains] for item in pair)
        )
        importance = F.coalesce(F.try_element_at(by_slot, "slot"), F.lit(0.0))
        return self.layout.select(
            "feature", "source_column", importance.alias("importance")
        )

    def _votes(self, rounds: int) -> Column:
        return F.expr(" + ".join(["0D", *map(vote, self.trees[:rounds])]))
