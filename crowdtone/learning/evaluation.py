"""Helpers for time-based train/test splits and model metric reporting."""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from crowdtone.sinks.outputs import save_table

logger = logging.getLogger(__name__)


def is_before(timestamp_col: str, day: date) -> Column:
    """Return whether the timestamp is before the start of `day` in UTC."""
    return expr(f"{timestamp_col} < TIMESTAMP'{day} 00:00:00Z'")


def constant_model(prediction: float) -> PipelineModel:
    """Log a warning and return a constant fallback model for an empty training set."""
    logger.warning(
        "there are no training examples, so the model always predicts %s", prediction
    )
    statement = f"SELECT *, {prediction}D AS prediction FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])


def report_metrics(metrics: DataFrame, folder: str) -> None:
    """Save a single row of metrics as the `metrics` table and log it."""
    saved_metrics = save_table(metrics, folder, "metrics")
    if logger.isEnabledFor(logging.INFO):
        logger.info("metrics in %s: %s", folder, saved_metrics.first().asDict())
