"""Credit-risk classification on Spark: from raw applicant files to monitored decisions."""

__version__ = "0.1.0"
