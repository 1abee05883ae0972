"""Forecasting jobs: train and score persisted models, and run backtests that store their results."""

import logging

from pyspark.sql import DataFrame

from tallycast.forecasting import additive, evaluation, fitting
from tallycast.operators.series import HORIZON, CONFIDENCE_LEVEL
from tallycast.sources.lake import Lake

log = logging.getLogger(__name__)


def train_models(lake: Lake, series: DataFrame) -> int:
    """Fit one model per product and overwrite the stored models. Returns the model count."""
    count = lake.models.overwrite(fitting.fit(series))
    log.info("models: stored %d in %s", count, lake.models.path)
    return count


def score_models(
    lake: Lake, horizon: int = HORIZON, level: float = CONFIDENCE_LEVEL
) -> DataFrame:
    """Generate forecasts using only the stored models."""
    return additive.score(lake.models.read(), horizon=horizon, level=level)


def backtest(
    lake: Lake,
    series: DataFrame,
    holdout: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
) -> None:
    """Store each product's holdout forecasts, along with per-product and overall accuracy metrics."""
    lake.holdout_trials.overwrite(
        evaluation.holdout_forecast(series, holdout=holdout, level=level)
    )
    lake.holdout_accuracy.overwrite(
        evaluation.holdout_accuracy(lake.holdout_trials.read())
    )
    log.info("backtest: accuracy stored in %s", lake.holdout_accuracy.path)
