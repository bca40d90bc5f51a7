"""Reporting of job metrics, such as the number of rows written."""

import logging
import sys

log = logging.getLogger(__name__)
log.setLevel(logging.INFO)


def log_metric(message: str) -> None:
    """Log a metric regardless of the application's log level, or print it to stderr if no handler is configured."""
    if log.hasHandlers():
        log.info(message)
    else:
        print(message, file=sys.stderr)
