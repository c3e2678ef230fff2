"""Exact top-k inner product search, implemented as a Voronoi-partitioned kNN join (after Lu et al. 2012).

Vectors are mapped onto a sphere on which a higher inner product is a shorter distance, and assigned
to the cell of their nearest pivot. The data rows closest to each pivot serve as landmarks. They give
an upper bound on the distance to a query's k-th neighbour, and hence a search radius (``reach``) around
each query cell's pivot. Neighbouring query cells are grouped, each data row is replicated only to the
groups whose radii cover it, and each group is scored by matrix multiplication, one bounded slice at a time.

The choice of pivots never affects the result, only the amount of replication: it is low for
clustered vectors, and becomes full replication for uniformly distributed high-dimensional vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from riskframe.llm.arrays import sizes_to_offsets, from_list_array, to_list_array
from riskframe.llm.sampling import bounded_sample
from riskframe.llm.staging import working_space
from riskframe.operators.lookup import lookup_join
from riskframe.workspace import materialize

_SAMPLE_ROWS_PER_PIVOT = 16
_PIVOT_ITERATIONS = 5
_MAX_GROUP_QUERIES = 8192
_CELLS_PER_PRODUCT = 1 << 20
# Well above the floating-point error of a distance on the unit sphere.
_DISTANCE_TOLERANCE = 1e-5

_SCORES_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x) in double precision. Non-finite components become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    max_pivots: int = 256,
    values_per_slice: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` data rows with the highest inner product for each query, excluding its own id.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The result has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by ascending ``vec_id``.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. Shorter vectors are zero-padded, and scores are clamped to the
    int64 range. At most ``max_pivots`` pivots are fitted on a sample of 16 rows per pivot, and each
    task holds about ``values_per_slice`` data vector components.
    """
    with working_space(data.sparkSession) as persist:
        queries, data = materialize(_prepare_vectors(queries)), materialize(
            _prepare_vectors(data)
        )
        n_rows, width, max_squared_norm = data.agg(
            count("*"), F.max(F.size("vector")), F.max("square")
        ).first()
        sphere = _Sphere(width or 1, max_squared_norm or 1.0)
        pivots = _fit_pivots(data, sphere, min(max_pivots, math.isqrt(n_rows) + 1))

        assigned = materialize(
            _assign_query_cells(
                queries,
                sphere,
                pivots,
                _select_landmarks(data, sphere, pivots, k + 1),
                k + 1,
            )
        )
        radii = np.full(len(pivots), -np.inf)
        sizes = np.zeros(len(pivots), np.int64)
        for cell, radius, size in (
            assigned.groupBy("cell").agg(F.max("reach"), count("*")).collect()
        ):
            radii[cell], sizes[cell] = radius + _DISTANCE_TOLERANCE, size

        # Split the ordered cells into equal-sized groups, so a skewed cell spans several groups.
        offsets = sizes_to_offsets(sizes)
        group_size = min(8 * math.isqrt(offsets[-1]) + 1, _MAX_GROUP_QUERIES)
        start, size = (lit(values.tolist())[col("cell")] for values in (offsets, sizes))
        grouped = assigned.withColumn(
            "group", floor((start + pmod(xxhash64("vec_id"), size)) / group_size)
        )
        routed = materialize(_route(data, sphere, pivots, radii, offsets, group_size))
        replicas = routed.select("vec_id", "vector", explode("groups").alias("group"))

        n_slices = ceil(count("*") * sphere.width / values_per_slice).alias("n_slices")
        slice_counts = materialize(replicas.groupBy("group").agg(n_slices))
        all_slices = explode(sequence(lit(0).cast("long"), col("n_slices") - 1))
        hashed_slice = pmod(xxhash64("vec_id"), "n_slices")
        sliced_queries, sliced_data = (
            lookup_join(df, slice_counts, ["group"]).select(
                "group", slice_id.alias("slice"), "vec_id", "vector"
            )
            for df, slice_id in ((grouped, all_slices), (replicas, hashed_slice))
        )
        cogrouped = sliced_queries.groupBy("group", "slice").cogroup(
            sliced_data.groupBy("group", "slice")
        )
        scores = cogrouped.applyInArrow(
            lambda left, right: _local_top_k(left, right, sphere, k), _SCORES_SCHEMA
        )

        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return persist(
            scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                col("rank") <= k
            )
        )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    """Drop rows with nulls, deduplicate by id, and add each vector's squared norm as ``square``."""
    typed = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = typed.filter(isnotnull("vec_id") & squared_norm.isNotNull())
    return (
        valid.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("square", squared_norm)
    )


@dataclass(frozen=True)
class _Sphere:
    """Maps vectors onto a unit sphere with one extra dimension, reducing inner product search to kNN."""

    width: int
    longest_square: float

    def matrix(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        values, offsets = from_list_array(rows["vector"])
        sizes = np.diff(offsets)
        padded = np.zeros((len(rows), max(self.width, sizes.max(initial=0))), np.int64)
        padded[np.arange(padded.shape[1]) < sizes[:, None]] = values
        return padded[:, : self.width]

    def data_points(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        scaled = self.matrix(rows) / math.sqrt(self.longest_square)
        return np.column_stack(
            (scaled, np.sqrt(np.maximum(1 - _squared_norms(scaled), 0)))
        )

    def query_points(self, rows: pa.RecordBatch) -> np.ndarray:
        """Normalise queries onto the sphere. A zero vector, for which all rows tie, maps to the origin."""
        vectors = self.matrix(rows).astype(float)
        return np.column_stack(
            (
                vectors / np.sqrt(np.maximum(_squared_norms(vectors), 1))[:, None],
                np.zeros(len(rows)),
            )
        )


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(left)[:, None] + _squared_norms(right) - 2 * left @ right.T,
            0,
        )
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], cells_per_row: int
) -> Iterator[pa.RecordBatch]:
    n_rows = max(_CELLS_PER_PRODUCT // max(cells_per_row, 1), 1)
    for batch in batches:
        yield from (
            batch.slice(start, n_rows) for start in range(0, len(batch), n_rows)
        )


def _fit_pivots(data: DataFrame, sphere: _Sphere, n_pivots: int) -> np.ndarray:
    """Fit k-means on a bounded sample and return the centroids in greedy nearest-neighbour order."""
    sample = bounded_sample(data, n_pivots * _SAMPLE_ROWS_PER_PIVOT, "vec_id").toArrow()
    if not len(sample):
        return np.zeros((1, sphere.width + 1))
    points = sphere.data_points(sample)
    pivots = points[:n_pivots]
    for _ in range(_PIVOT_ITERATIONS):
        cells = _pairwise_distances(points, pivots).argmin(axis=1)
        pivots = np.stack(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )

    distances = _pairwise_distances(pivots, pivots)
    order = [0]
    while len(order) < len(pivots):
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return pivots[order]


def _select_landmarks(
    data: DataFrame, sphere: _Sphere, pivots: np.ndarray, n_per_cell: int
) -> np.ndarray:
    """Return the ``n_per_cell`` data points closest to the pivot in each cell."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, len(pivots) + sphere.width):
            distances = _pairwise_distances(sphere.data_points(batch), pivots)
            cols = [distances.argmin(axis=1), distances.min(axis=1)]
            yield pa.record_batch(
                [batch["vec_id"], batch["vector"], *cols],
                ["vec_id", "vector", "cell", "distance"],
            )

    assigned = data.mapInArrow(
        assign_cells, "vec_id long, vector array<long>, cell long, distance double"
    )
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    return sphere.data_points(
        assigned.withColumn("rank", rank).filter(col("rank") <= n_per_cell).toArrow()
    )


def _assign_query_cells(
    queries: DataFrame,
    sphere: _Sphere,
    pivots: np.ndarray,
    landmarks: np.ndarray,
    n_nearest: int,
) -> DataFrame:
    """Assign each query a ``cell`` and a ``reach``, a radius around the pivot that covers its nearest neighbours."""
    landmarks_bc = queries.sparkSession.sparkContext.broadcast(landmarks)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, len(landmarks_bc.value) + sphere.width):
            points = sphere.query_points(batch)
            radius = np.inf
            if len(landmarks_bc.value) >= n_nearest:
                radius = np.partition(
                    _pairwise_distances(points, landmarks_bc.value), n_nearest - 1
                )[:, n_nearest - 1]
            distances = _pairwise_distances(points, pivots)
            cols = [distances.argmin(axis=1), distances.min(axis=1) + radius]
            yield pa.record_batch(
                [batch["vec_id"], batch["vector"], *cols],
                ["vec_id", "vector", "cell", "reach"],
            )

    return queries.mapInArrow(
        assign_cells, "vec_id long, vector array<long>, cell long, reach double"
    )


def _route(
    data: DataFrame,
    sphere: _Sphere,
    pivots: np.ndarray,
    reaches: np.ndarray,
    places: np.ndarray,
    group_size: int,
) -> DataFrame:
    """Add the query ``groups`` that each data row must be replicated to, dropping rows with none.

    A group needs every row within the search radius of any of its cells. ``reaches`` holds the
    cells' radii, and ``places`` their offsets in the query order.
    """

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_starts = np.arange(0, places[-1], group_size)
        start_cells = np.searchsorted(places, group_starts, "right") - 1
        end_cells = np.searchsorted(
            places, np.minimum(group_starts + group_size, places[-1])
        )
        for batch in _slice_batches(
            batches, len(pivots) + len(group_starts) + sphere.width
        ):
            in_radius = (
                _pairwise_distances(sphere.data_points(batch), pivots) <= reaches
            )
            prefix_counts = np.pad(np.cumsum(in_radius, axis=1), ((0, 0), (1, 0)))
            is_needed = prefix_counts[:, end_cells] > prefix_counts[:, start_cells]
            groups = to_list_array(
                np.nonzero(is_needed)[1], sizes_to_offsets(is_needed.sum(axis=1))
            )
            yield batch.select(["vec_id", "vector"]).append_column("groups", groups)

    return data.mapInArrow(
        assign_groups, "vec_id long, vector array<long>, groups array<long>"
    ).filter(F.size("groups") > 0)


def _local_top_k(
    queries: pa.Table, data: pa.Table, sphere: _Sphere, k: int
) -> pa.Table:
    """Select each query's top ``k + 1`` rows in one data slice, then drop self-matches."""
    data = data.sort_by("vec_id")
    data_ids, data_matrix, query_matrix = (
        data["vec_id"].to_numpy(),
        sphere.matrix(data),
        sphere.matrix(queries),
    )
    # Use the fastest dtype that represents every partial sum exactly.
    bound = math.prod(
        math.sqrt(_squared_norms(m.astype(float)).max(initial=0))
        for m in (query_matrix, data_matrix)
    )
    dtype = float if bound < 2**52 else np.int64 if bound < 2**62 else object
    data_matrix, query_matrix = data_matrix.astype(dtype), query_matrix.astype(dtype)

    top_n = min(k + 1, len(data_ids))
    batch_size = _CELLS_PER_PRODUCT // max(len(data_ids), 1) + 1
    query_ids = queries["vec_id"].to_numpy()
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(query_matrix) if top_n else 0, batch_size):
        scores = query_matrix[start : start + batch_size] @ data_matrix.T
        if dtype is object:
            scores = scores.clip(-(2**63), 2**63 - 1).astype(np.int64)
        cutoff = np.partition(scores, -top_n)[:, [-top_n]]
        is_above = scores > cutoff
        is_tied = scores == cutoff
        max_ties = top_n - is_above.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            is_above
            | (is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= max_ties))
        )
        results.append(
            np.stack(
                (
                    query_ids[start + rows],
                    data_ids[columns],
                    scores[rows, columns].astype(np.int64),
                )
            )
        )
    matches = np.hstack(results)
    return pa.table(
        list(matches[:, matches[0] != matches[1]]), ["query_id", "vec_id", "score"]
    )
