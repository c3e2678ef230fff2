"""Join two streams whose matching rows may arrive months apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod

from riskframe.streaming.deliveries import deduplicate_stream

# Determines the state layout, so it must not change for the lifetime of a checkpoint.
_N_SALTS = 4


def join_streams(
    left: DataFrame, right: DataFrame, join_key: str, id_cols: tuple[str, str]
) -> DataFrame:
    """Inner-join two streams on ``join_key``, emitting each matching pair once.

    ``id_cols`` names the column on each side that identifies a row within a key, for deduplication.

    Rows are buffered in Spark's stream-stream join state, which is looked up by key, so a micro-batch's
    cost scales with its input. To reduce skew, left rows are salted and right rows are replicated
    across all salt values.
    """
    left_id, right_id = id_cols
    left = deduplicate_stream(left, [join_key, left_id]).withColumn(
        "_salt", pmod(F.hash(left_id), lit(_N_SALTS))
    )
    right = deduplicate_stream(right, [join_key, right_id]).withColumn(
        "_salt", explode(lit(list(range(_N_SALTS))))
    )
    return left.join(right, [join_key, "_salt"]).drop("_salt")
