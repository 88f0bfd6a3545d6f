"""Store price estimates and their holdout error."""

import logging

from pyspark.sql import DataFrame

from forecourt.models.estimation import (
    ESTIMATE_COLUMNS,
    estimate_prices,
    compute_holdout_error,
)
from forecourt.sinks.tables import overwrite_table

ESTIMATES_TABLE = "estimates"
ERROR_TABLE = "holdout_error"

log = logging.getLogger(__name__)


def store_estimates(records: DataFrame, output: str) -> DataFrame:
    """Write the estimates and their holdout error to two tables under ``output``, and return the estimates."""
    estimates = overwrite_table(estimate_prices(records), f"{output}/{ESTIMATES_TABLE}")
    error_metrics = overwrite_table(
        compute_holdout_error(estimates), f"{output}/{ERROR_TABLE}"
    ).first()
    log.info(
        "Mean absolute error over %d held-out prices: model %s, monthly median %s",
        *error_metrics,
    )
    return estimates.select(*ESTIMATE_COLUMNS)
