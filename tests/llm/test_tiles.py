"""Searches give the same rows however small the tiles are that they compare."""

from __future__ import annotations

import numpy as np
import pytest

from fleetlens.llm import neighbours, passages, queries, simhash, vectors

SMALL = [
    (queries.near_duplicate_documents, simhash, {"TILE_ROWS": 2}),
    (queries.near_duplicate_vectors, vectors, {"TILE_ROWS": 30}),
    (queries.nearest_vectors, neighbours, {"INDEX_TILE": 3, "QUERY_TILE": 1, "BLOCK_TILES": 2}),
    (queries.repeated_passages, passages, {"TILE_ROWS": 1}),
]


@pytest.mark.parametrize("query, module, sizes", SMALL, ids=lambda x: getattr(x, "__name__", ""))
def test_tile_sizes_change_nothing(spark, data_dir, monkeypatch, query, module, sizes):
    usual = sorted(query(spark, f"{data_dir}/sf0.001").collect())
    for name, rows in sizes.items():
        monkeypatch.setattr(module, name, rows)
    assert usual and sorted(query(spark, f"{data_dir}/sf0.001").collect()) == usual


def test_neighbours_of_vectors_with_huge_and_tiny_components(spark):
    """Squares of these components are beyond double precision."""
    rows = [(1, [1e200, 0.0]), (2, [3e200, 4e200]), (3, [3e-200, 4e-200]), (4, [0.0, -1.7e308])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id): r.score for r in neighbours.nearest(table, table.where("vec_id = 1"), k=3).collect()}
    assert list(found) == [(1, 2), (1, 3), (1, 4)]
    assert np.allclose(list(found.values()), [0.6, 0.6, 0.0])
