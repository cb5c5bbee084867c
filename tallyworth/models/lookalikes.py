"""Exact k-nearest-neighbour search over customers, without an all-pairs comparison.

The feature space is partitioned into cells with roughly equal customer counts, each searched by one task.
Customers who may have a closer neighbour across a cell boundary are then queried against those other cells.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrays_zip, col, explode, posexplode, row_number, size

from tallyworth.functions.numbers import uniform_hash
from tallyworth.models.profiles import (
    COORDINATES,
    as_matrix,
    build_customer_points,
    sample_points,
)
from tallyworth.models.space import Cells, nearest
from tallyworth.sources.scratch import materialize

CELL_CUSTOMERS = 8000
SAMPLE_PER_CELL = 24

# Caps the sample used to build the k-d tree, and so the size of the tree sent to every task (about 12 MB).
# Beyond a billion customers the cells grow instead.
MAX_SAMPLE = 4_000_000

# A fourth coordinate, far too small to affect distances, lets customers on the same point be split across cells.
_AXES = (*COORDINATES, "tie_break")
_TIE_BREAK_LENGTH = 1e-18


def _distances(queries: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each query to each of its neighbours, ignoring the tie-break axis."""
    return np.linalg.norm(
        (neighbours - queries[:, None])[..., : len(COORDINATES)], axis=2
    )


def _group_into_lists(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into one list per row. ``row_indices`` gives each value's row and must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def _assign_cells(points: DataFrame, cells: Cells) -> DataFrame:
    def add_cell_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(cells.locate(as_matrix(batch, _AXES)))
            )

    return points.mapInArrow(add_cell_column, f"{points.schema.toDDL()}, cell long")


def _search_own_cell(assigned_points: DataFrame, cells: Cells, k: int) -> DataFrame:
    """Find each customer's nearest neighbours in their own cell, and the ``other_cells`` that may hold closer ones."""

    def search(cell: pa.Table) -> pa.Table:
        points = as_matrix(cell, _AXES)
        num_rows = len(cell)
        row_indices = np.arange(num_rows)
        num_neighbours = min(k, num_rows - 1)
        indices_with_self = nearest(points, points, num_neighbours + 1)
        self_last_order = np.argsort(
            indices_with_self == row_indices[:, None], kind="stable"
        )
        neighbour_indices = np.take_along_axis(indices_with_self, self_last_order, 1)[
            :, :num_neighbours
        ]
        distances = _distances(points, points[neighbour_indices])

        radii = (
            distances.max(axis=1) if num_neighbours == k else np.full(num_rows, np.inf)
        )
        query_indices, candidate_cells = cells.reached(points, radii)
        crosses_boundary = (candidate_cells != cell["cell"][0].as_py()) & (
            radii[query_indices] > 0
        )
        ids = cell["customer_id"].combine_chunks()
        return pa.table(
            {
                **{name: cell[name] for name in ("customer_id", *_AXES)},
                "neighbour_id": _group_into_lists(
                    row_indices.repeat(num_neighbours),
                    ids.take(neighbour_indices.ravel()),
                    num_rows,
                ),
                "distance": _group_into_lists(
                    row_indices.repeat(num_neighbours), distances.ravel(), num_rows
                ),
                "other_cells": _group_into_lists(
                    query_indices[crosses_boundary],
                    candidate_cells[crosses_boundary],
                    num_rows,
                ),
            }
        )

    result_fields = (
        "neighbour_id array<string>, distance array<double>, other_cells array<long>"
    )
    return assigned_points.groupBy("cell").applyInArrow(
        search, f"{assigned_points.drop('cell').schema.toDDL()}, {result_fields}"
    )


def _search_other_cells(
    own_cell_results: DataFrame, assigned_points: DataFrame, k: int
) -> DataFrame:
    """Find the nearest neighbours in each of a customer's ``other_cells``. All hold sample points, so none is empty."""

    def search(query_table: pa.Table, cell: pa.Table) -> pa.Table:
        queries = as_matrix(query_table, _AXES)
        points = as_matrix(cell, _AXES)
        num_neighbours = min(k, len(cell))
        neighbour_indices = (
            nearest(queries, points, num_neighbours)
            if len(queries)
            else np.empty((0, num_neighbours), dtype=np.int64)
        )
        return pa.table(
            {
                "customer_id": query_table["customer_id"].take(
                    np.arange(len(queries)).repeat(num_neighbours)
                ),
                "neighbour_id": cell["customer_id"].take(neighbour_indices.ravel()),
                "distance": _distances(queries, points[neighbour_indices]).ravel(),
            }
        )

    queries_df = own_cell_results.select(
        "customer_id", *_AXES, explode("other_cells").alias("cell")
    )
    cogrouped = queries_df.groupBy("cell").cogroup(assigned_points.groupBy("cell"))
    return cogrouped.applyInArrow(
        search, "customer_id string, neighbour_id string, distance double"
    )


def find_lookalikes(
    orders: DataFrame, k: int = 5, cell_customers: int = CELL_CUSTOMERS
) -> DataFrame:
    """Return each customer's ``k`` nearest neighbours by purchase behaviour, ranked nearest first."""
    points, num_customers = build_customer_points(orders)
    points = points.withColumn(
        "tie_break", uniform_hash("customer_id") * _TIE_BREAK_LENGTH
    )
    sample = sample_points(
        points,
        min(SAMPLE_PER_CELL / cell_customers, MAX_SAMPLE / max(num_customers, 1)),
        _AXES,
    )
    cells = Cells.around(sample, SAMPLE_PER_CELL)

    assigned_points = _assign_cells(points, cells)
    own_cell_results = materialize(_search_own_cell(assigned_points, cells, k))
    candidates_df = own_cell_results.select(
        "customer_id",
        (size("other_cells") == 0).alias("is_final"),
        posexplode(arrays_zip("neighbour_id", "distance")).alias("place", "pair"),
    )
    resolved_df = candidates_df.filter("is_final").select(
        "customer_id", (col("place") + 1).alias("neighbour_rank"), "pair.*"
    )
    distance_window = Window.partitionBy("customer_id").orderBy(
        "distance", "neighbour_id"
    )
    reranked_df = (
        candidates_df.filter(~col("is_final"))
        .select("customer_id", "pair.*")
        .unionByName(_search_other_cells(own_cell_results, assigned_points, k))
        .withColumn("neighbour_rank", row_number().over(distance_window))
        .filter(col("neighbour_rank") <= k)
    )
    return resolved_df.unionByName(reranked_df)
