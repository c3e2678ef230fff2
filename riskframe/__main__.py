"""Entry point for running a job with ``python -m riskframe`` or ``spark-submit``."""

from riskframe.cli import main

main()
