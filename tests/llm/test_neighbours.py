import math
from collections import defaultdict

import numpy as np
import pytest

from flowcast.llm import neighbours, queries
from flowcast.llm.neighbours import SearchSettings, measure_recall, nearest_neighbours
from tests.llm.support import collect_records, table, add_conflicting_columns
from tests.support import assert_rows

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def compute_recall(result_df, vectors, k):
    """Validate ranks and scores, then return recall@k with every 20th vector as a query."""
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(collect_records(result_df), key=lambda row: row["rank"]):
        rows_by_query[row["query_id"]].append(row)
    assert sorted(rows_by_query) == list(range(0, len(vectors), 20))
    for query_id, rows in rows_by_query.items():
        scores = (vectors.astype(float) * vectors[query_id]).cumsum(axis=1)[:, -1]
        scores[query_id] = -np.inf
        ids = [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert [row["score"] for row in rows] == scores[ids].tolist()
        assert ids == sorted(set(ids), key=lambda vec_id: (-scores[vec_id], vec_id))
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / (k * len(rows_by_query))


def generate_vectors(distribution):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((4_000, 48))
    if distribution == "clustered":
        vectors += 2 * rng.standard_normal((30, 48))[rng.integers(30, size=4_000)]
    elif distribution == "unequal norms":
        vectors *= rng.lognormal(size=(4_000, 1))
    elif distribution == "a third copies":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32)


@pytest.mark.parametrize("shape", ["clustered", "unequal norms", "a third copies"])
def test_recall_across_multiple_cells_and_query_blocks(spark, shape):
    vectors = generate_vectors(shape)
    vectors_df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    settings = SearchSettings(sample_rows=2_000, cell_rows=500, block_queries=64)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), 10, settings
    )
    assert compute_recall(result_df, vectors, 10) >= 0.9


def test_query_meets_recall_target(spark, medium_dir):
    rows = collect_records(
        queries.load(spark, medium_dir, "embeddings").orderBy("vec_id")
    )
    vectors = np.array([row["embedding"] for row in rows], np.float32)
    assert (
        compute_recall(queries.nearest_vectors(spark, medium_dir), vectors, 20) >= 0.9
    )


def test_measure_recall_matches_brute_force(spark):
    vectors = generate_vectors("unequal norms")
    vectors_df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    low_recall_df = nearest_neighbours(
        vectors_df, queries_df, 10, SearchSettings(target_recall=0.5, confidence=1.0)
    )
    expected = compute_recall(low_recall_df, vectors, 10)
    assert expected < 0.9
    assert measure_recall(low_recall_df, vectors_df, queries_df, 10) == pytest.approx(
        expected
    )


def test_prunes_most_candidates_before_last_block():
    values = generate_vectors("clustered").astype(float)
    vectors = neighbours._Vectors(
        np.arange(len(values)), values, np.linalg.norm(values, axis=1)
    )
    quantizer = neighbours._IvfQuantizer(None, np.eye(48, dtype=np.float32), 1)
    scanner = neighbours._CellScanner(vectors, vectors, quantizer, 10, SearchSettings())
    query_indices = np.arange(20)
    candidate_indices = np.arange(2_000, 4_000)
    scanner.scan_list(query_indices, np.arange(2_000))
    scanner.plausible_shares = scanner.plausible_shares[:1]
    assert len(scanner.survivors(query_indices, candidate_indices)[0]) < 0.3 * len(
        query_indices
    ) * len(candidate_indices)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (3, [2.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
    ]
    rows += [(4, [-1.0, -1.0]), (None, [9.0, 9.0])]
    rows += [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    vectors_df = add_conflicting_columns(
        table(spark, rows, SCHEMA), "list", "cell", "score"
    )
    queries_df = vectors_df.where("vec_id % 20 = 0")
    expected = [(0, 1, 2, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 4, -3.0)]
    assert_rows(nearest_neighbours(vectors_df, queries_df, 20), expected)
    assert_rows(nearest_neighbours(vectors_df, queries_df.limit(0), 20), [])
    assert_rows(nearest_neighbours(vectors_df.limit(0), queries_df, 20), [])
