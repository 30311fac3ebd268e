"""Click model evaluation. Events are aggregated into cells first, and each cell is scored once."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import sum_where
from adtally.ml.features import count_cells
from adtally.ml.model import ClickModel
from adtally.scratch import checkpoint


def _clicks() -> Column:
    return sum_where(F.col("label") == 1, "events")


def _expected_clicks() -> Column:
    return F.sum(F.col("events") * F.col("click_probability"))


def _log_loss() -> Column:
    """Compute the mean natural log loss of scored cells, using log odds to keep it finite."""
    neg_margin = F.when(F.col("label") == 1, -F.col("log_odds")).otherwise(
        F.col("log_odds")
    )
    return F.sum(F.col("events") * F.log1p(F.exp(neg_margin))) / F.sum("events")


def _score_cells(model: ClickModel, events: DataFrame, *keys: str) -> DataFrame:
    return model.score(count_cells(events, model.price_borders, *keys))


def log_loss(model: ClickModel, events: DataFrame) -> DataFrame:
    """Return a single row with the model's ``log_loss`` on ``events``."""
    return _score_cells(model, events).agg(_log_loss().alias("log_loss"))


def evaluate_model(model: ClickModel, events: DataFrame) -> DataFrame:
    """Return a single row of ranking and calibration metrics for the model on ``events``.

    ``roc_auc`` gives ties half credit, and is null unless both labels are present.
    """
    scored = checkpoint(_score_cells(model, events))
    roc_auc = None
    if scored.select("label").distinct().count() == 2:
        roc_auc = BinaryClassificationEvaluator(
            rawPredictionCol="log_odds", weightCol="events", numBins=0
        ).evaluate(scored)
    return scored.agg(
        F.zeroifnull(F.sum("events")).alias("total_events"),
        _clicks().alias("clicks"),
        _expected_clicks().alias("expected_clicks"),
        _log_loss().alias("log_loss"),
        F.lit(roc_auc).cast("double").alias("roc_auc"),
    )


def calibration(
    model: ClickModel, events: DataFrame, num_bands: int = 100
) -> DataFrame:
    """Compare predicted and observed click shares for each non-empty probability band.

    Band ``n`` starts at ``n / num_bands``. Where the two shares agree, the model is calibrated:
    its scores can be used as probabilities and not only for ranking.
    """
    band = F.floor(F.col("click_probability") * num_bands).cast("int").alias("band")
    return (
        _score_cells(model, events)
        .groupBy(band)
        .agg(
            F.sum("events").alias("total_events"),
            _clicks().alias("clicks"),
            (_expected_clicks() / F.sum("events")).alias("predicted_share"),
            (_clicks() / F.sum("events")).alias("observed_share"),
        )
    )


def learning_curve(model: ClickModel, cells: DataFrame, stages: list[int]) -> DataFrame:
    """Compute training and holdout loss using the first n trees, for each n in ``stages``.

    ``cells`` must be grouped by a ``held_out`` flag. The intercept is refitted for each stage.
    ``is_best`` marks the lowest holdout loss, with ties broken by fewest trees. The result is
    empty if either split has no events.
    """
    intercepts = model.matching_intercepts(cells.filter(~F.col("held_out")), stages)
    split_losses = checkpoint(
        model.score_stages(cells, intercepts)
        .groupBy("rounds", "held_out")
        .agg(F.sum("events").alias("events"), _log_loss().alias("log_loss"))
    )
    training, holdout = (
        split_losses.filter(F.col("held_out") == is_holdout)
        .drop("held_out")
        .toDF("rounds", f"{split}_events", f"{split}_log_loss")
        for split, is_holdout in (("training", False), ("holdout", True))
    )
    best_rounds = holdout.agg(
        F.min_by("rounds", F.struct("holdout_log_loss", "rounds"))
    ).first()[0]
    return training.join(holdout, "rounds").select(
        "rounds",
        "training_events",
        "holdout_events",
        "training_log_loss",
        "holdout_log_loss",
        (F.col("rounds") == best_rounds).alias("is_best"),
    )


def expected_clicks(model: ClickModel, events: DataFrame) -> DataFrame:
    """Compare each campaign's actual clicks with the clicks predicted from its event features.

    A ``click_index`` above 1 means that the campaign outperforms the prediction for its inventory.
    """
    by_campaign = _score_cells(model, events, "campaign_id").groupBy("campaign_id")
    return by_campaign.agg(
        F.sum("events").alias("total_events"),
        _clicks().alias("clicks"),
        _expected_clicks().alias("expected_clicks"),
        F.try_divide(_clicks(), _expected_clicks()).alias("click_index"),
    )
