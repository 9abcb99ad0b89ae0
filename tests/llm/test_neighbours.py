"""The prefix forest has high recall against brute force, exact scores and far fewer comparisons."""

import math

import numpy as np
import pytest

from airtally.llm.neighbours import PrefixForest, find_nearest_neighbours
from airtally.llm.queries import embedding_neighbours
from airtally.llm.tables import read_corpus_table
from tests.llm.corpus import table, with_conflicting_columns


def compute_recall(neighbours, vectors, query_ids):
    """Return recall@5, also asserting that scores are exact and ranked in descending order."""
    ids = np.array(list(vectors))
    unit_vectors = np.array(
        [v / np.linalg.norm(v) for v in map(np.array, vectors.values())]
    )
    hits = 0
    for query_id in query_ids:
        cosines = dict(zip(ids, unit_vectors @ unit_vectors[ids == query_id][0]))
        del cosines[query_id]
        rows = sorted(row for row in neighbours if row.query_id == query_id)
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5]
        expected_scores = sorted((cosines[row.vec_id] for row in rows), reverse=True)
        assert [row.score for row in rows] == pytest.approx(expected_scores, abs=1e-14)
        hits += len(
            {row.vec_id for row in rows} & set(sorted(cosines, key=cosines.get)[-5:])
        )
    return hits / (5 * len(query_ids))


def test_recall_on_sample_embeddings(spark, sample_data):
    vectors = dict(read_corpus_table(spark, sample_data, "embeddings").collect())
    neighbours = embedding_neighbours(spark, sample_data).collect()
    assert (
        compute_recall(neighbours, vectors, [n for n in vectors if n % 50 == 0]) >= 0.9
    )


def test_recall_over_many_shards_and_blocks(spark):
    vectors = dict(
        enumerate(np.random.default_rng(0).standard_normal((1500, 24)).tolist())
    )
    df = table(spark, "embeddings", list(vectors.items()))
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id < 200"), trees=16, task_bytes=50_000
    )
    assert compute_recall(neighbours.collect(), vectors, range(200)) >= 0.95


@pytest.fixture(scope="module")
def clustered():
    """Return vectors in 200 clusters of 20 consecutive rows each."""
    rng = np.random.default_rng(1)
    centroids = np.repeat(rng.standard_normal((200, 64)), 20, axis=0)
    return centroids + 0.3 * rng.standard_normal(centroids.shape)


def test_clustered_vectors_need_few_comparisons(clustered):
    forest = PrefixForest(np.arange(4000), clustered, trees=32, seed=0)
    for query_id in range(0, 4000, 200):
        result = forest.search(query_id, clustered[query_id], count=5, recall=0.95)
        assert set(result.ids // 20) == {query_id // 20}
        assert result.compared < 80


def test_similarity_threshold_stops_search_early_in_shard_without_neighbours(clustered):
    forest = PrefixForest(np.arange(20, 4000), clustered[20:], trees=32, seed=0)
    assert forest.search(0, clustered[0], count=5, recall=0.95).compared > 1000
    result = forest.search(0, clustered[0], count=5, recall=0.95, floor=0.9)
    assert len(result.ids) == 0 and result.compared < 80


def test_clustered_and_outlier_queries_meet_recall_target(spark, clustered):
    outliers = np.random.default_rng(2).standard_normal((400, 64))
    vectors = dict(enumerate(np.concatenate([clustered, outliers]).tolist()))
    df = table(spark, "embeddings", list(vectors.items()))
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), task_bytes=500_000
    ).collect()
    assert compute_recall(neighbours, vectors, range(0, 4000, 20)) >= 0.95
    assert compute_recall(neighbours, vectors, range(4000, 4400, 20)) >= 0.95


def test_cosines_too_close_for_single_precision_are_ranked_exactly():
    vectors = 1 + 1e-5 * np.random.default_rng(3).standard_normal((300, 64))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors[0]
    nearest = np.argsort(-cosines)[1:7]
    forest = PrefixForest(np.arange(300), vectors, trees=8, seed=0)
    result = forest.search(
        0, vectors[0], count=5, recall=0.95, floor=cosines[nearest[-1]]
    )
    assert list(result.ids) == list(nearest[:5])


def test_handles_edge_cases_ties_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [(100 + n, vector) for n, vector in enumerate(invalid_vectors)] + [
        (None, [1.0, 0.0])
    ]
    rows += [(0, [1.0, 0.0])] * 2 + [
        (3, [2e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [0.0, 1.0]),
    ]
    rows += [
        (4, [-1.0, 0.0]),
        (5, [1.0]),
        *((n, [1.0, 2.0, 3.0]) for n in range(200, 900)),
    ]
    vectors = with_conflicting_columns(table(spark, "embeddings", rows))
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter("vec_id IN (0, 5, 102, 104, 202)")
    )
    assert sorted(neighbours.collect()) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, -1.0),
        *(
            (202, n + 1, vec_id, pytest.approx(1))
            for n, vec_id in enumerate([200, 201, 203, 204, 205])
        ),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, "embeddings", [])
    assert find_nearest_neighbours(empty_df, empty_df).collect() == []
