"""An append-only log of numbered batches, each committed atomically."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.sources.files import Files, hidden_sibling_path
from riskframe.sources.records import from_records

BATCH_COL = "batch"

_TAG_PREFIX = "_tag-"


class BatchLog:
    """A plain Parquet table partitioned by ``batch``. Supports one writer at a time.

    Each batch is written to a hidden staging directory and then renamed, so an interrupted write never
    commits a partial batch. Committed files are never modified or deleted. Like Spark's streaming
    checkpoints, this requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._files = Files(spark, root)

    def path(self, batch_id: int | str) -> str:
        """Return the partition directory of a batch."""
        return posixpath.join(self._root, f"{BATCH_COL}={batch_id}")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._files.exists(self.path(batch_id))

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            int(path.rpartition("=")[2])
            for path in self._files.matching(self.path("*"))
        )

    def next_number(self) -> int:
        """Return the last committed batch ID plus one, or 0 if the log is empty."""
        return max(self.numbers(), default=-1) + 1

    def tags(self) -> set[str]:
        """Return the tags of all committed batches."""
        marker_paths = self._files.matching(
            posixpath.join(self.path("*"), f"{_TAG_PREFIX}*")
        )
        return {
            posixpath.basename(path).removeprefix(_TAG_PREFIX) for path in marker_paths
        }

    def commit(
        self, batch_id: int, write_fn: Callable[[str], None], tag: str | None = None
    ) -> None:
        """Call ``write_fn`` with a staging path, then commit the batch by renaming that directory."""
        staging_path = hidden_sibling_path(self.path(batch_id), "draft")
        write_fn(staging_path)
        if tag:
            self._files.touch(posixpath.join(staging_path, _TAG_PREFIX + tag))
        self._files.rename(staging_path, self.path(batch_id))

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        tag: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Commit ``df`` as a batch. If the batch is already committed, treat it as a replay and write nothing."""
        if self.has(batch_id):
            # A replayed micro-batch must still be computed, or its stream's state is not rebuilt.
            df.write.format("noop").mode("append").save()
        else:
            self.commit(batch_id, df.write.partitionBy(*partition_by).parquet, tag)

    def read(
        self, schema: StructType, batch_ids: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the given batches (all by default), with the batch ID in ``BATCH_COL``."""
        schema = schema.toNullable().add(BATCH_COL, "long")
        paths = [
            self.path(batch_id)
            for batch_id in (self.numbers() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return from_records(self._spark, [], schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._root)
            .parquet(*paths)
            .select(*schema.names)
        )
