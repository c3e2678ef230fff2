"""Start a streaming query and await its termination."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskframe.workspace import is_local_session

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Queries start one at a time because the defaults are temporarily set on the shared session.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limit and trigger interval for a streaming query.

    Without an ``interval``, the query stops after processing all available input. With one, such as
    ``"1 minute"``, it polls for new files at that interval until stopped.
    """

    max_batch_bytes: int = 64 * 1024**3
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str, pace: Pace
) -> None:
    """Run a streaming query, resuming from its checkpoint and propagating any failure."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    with _START_LOCK, _use_state_defaults(spark):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local_session(spark):
        # Stateful partitions are never coalesced, and Spark's default of 200 is excessive on one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_configs = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_configs.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_configs:
            spark.conf.unset(name)
