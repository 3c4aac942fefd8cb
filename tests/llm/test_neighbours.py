import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import values
from tillcast.llm import neighbours
from tillcast.llm.neighbours import Quantised, nearest_neighbours
from tillcast.sources.tables import create_small_dataframe


def embeddings(spark, rows):
    df = create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    return df.withColumns({name: F.lit(name) for name in ("rank", "row", "distance")})


def brute_force(rows, queries, k):
    for query_id, query in sorted(queries):
        candidates = [
            row for row in rows if row[0] != query_id and len(row[1]) == len(query)
        ]
        nearest = sorted(
            (math.dist(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        for rank, (distance, vec_id) in enumerate(nearest, 1):
            yield query_id, rank, vec_id, pytest.approx(distance, rel=1e-12)


@pytest.mark.parametrize("width", [1, 64, 2000])
def test_distance_bounds_are_valid_and_tight(width):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(60, width)) * 10.0 ** rng.integers(-3, 4, (60, 1))
    lower, upper = Quantised.of(vectors).distance_bounds(Quantised.of(vectors))
    exact = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (lower <= exact).all() and (exact <= upper).all()
    assert np.median((upper - lower) / upper) < 0.03


def test_matches_brute_force_across_blocks_with_ties_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 500)
    monkeypatch.setattr(neighbours, "TILE_PAIRS", 500)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(600, 8))
    matrix[::3] = matrix[0]
    matrix[1::6] = matrix[1] + rng.normal(size=(100, 8)) * 1e-5
    rows = [
        *enumerate(matrix.tolist()),
        (700, [1.0, 2.0]),
        (701, [2.0, 2.0]),
        (701, [2.0, 2.0]),
    ]
    invalid = [
        None,
        [],
        [0.0] * 8,
        *([bad] + [1.0] * 7 for bad in (None, math.nan, -math.inf)),
    ]
    vectors_df = embeddings(
        spark, [*rows, *zip(range(770, 900, 7), invalid), (None, [1.0] * 8)]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 7 = 0 OR vec_id = 701"), k=5
    )
    queries = {
        vec_id: vector for vec_id, vector in rows if vec_id % 7 == 0 or vec_id == 701
    }
    assert values(result_df) == list(brute_force(rows, queries.items(), 5))


def test_returns_no_rows_when_either_input_is_empty(spark):
    df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    assert (
        nearest_neighbours(df, empty_df).count()
        == nearest_neighbours(empty_df, df).count()
        == 0
    )
