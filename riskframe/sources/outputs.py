"""Output directory for a job's named outputs."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from riskframe.reporting import log_metrics
from riskframe.sources.csv_files import read_csv, write_csv
from riskframe.sources.files import replace_folder
from riskframe.workspace import new_temp_path


class OutputFolder:
    """Writes each output to a named subdirectory, overwriting it on a rerun.

    The root directory and its other contents are not modified. If ``path`` is omitted, outputs are
    written to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self._spark = spark
        self.root = path or new_temp_path(spark, "output")
        log_metrics("output folder", path=self.root)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return posixpath.join(self.root, name)

    def write_table(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table."""
        replace_folder(
            self._spark, self.path(name), df.write.partitionBy(*partition_by).parquet
        )
        return self._spark.read.schema(df.schema).parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV with headers and return the data read back from the files."""
        write_csv(df, self.path(name))
        return read_csv(self._spark, self.path(name), df.schema)
