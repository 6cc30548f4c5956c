"""Logging helpers for job diagnostics: counts, shapes and formatted metrics.

Reports are logged to `latentframe.report` at INFO level and printed by the CLI.
"""

import logging

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


def log_value(label: str, value: object) -> None:
    """Log a labelled value."""
    logger.info("%s: %s", label, value)


def shape(label: str, *dims: int) -> None:
    """Log the shape of a vector or matrix."""
    log_value(f"shape of {label}", " x ".join(str(dim) for dim in dims))


def log_table(label: str, df: DataFrame) -> None:
    """Log each row of a DataFrame on its own line, fetching one partition at a time."""
    for row in df.toLocalIterator() if is_enabled() else ():
        log_value(
            label, ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        )


def is_enabled() -> bool:
    """Return whether report logging is enabled, so callers can skip report-only computations."""
    return logger.isEnabledFor(logging.INFO)
