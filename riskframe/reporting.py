"""Log job metrics to the ``riskframe`` logger."""

from __future__ import annotations

import logging

_LOG = logging.getLogger("riskframe")


def log_metrics(subject: str, **figures: object) -> None:
    """Log metrics on one line. Handlers can read the raw values from ``record.subject`` and ``record.figures``."""
    message = ", ".join(f"{name}={value}" for name, value in figures.items())
    _LOG.info(
        "%s: %s", subject, message, extra={"subject": subject, "figures": figures}
    )
