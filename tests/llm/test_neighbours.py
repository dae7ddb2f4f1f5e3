"""Tests for LSH forest nearest-neighbour search against brute-force ranking."""

import numpy as np
import pyarrow as pa
import pytest

from rowmend.llm.jobs import find_similar_embeddings
from rowmend.llm.neighbours import nearest_neighbours
from tests.support import create_df, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result, vectors, n_queries):
    """Return recall@5, asserting that the scores are exact cosine similarities in descending order."""
    table = vectors.orderBy("vec_id").toArrow()
    ids = table["vec_id"].to_numpy()
    embeddings = np.array(table["embedding"].to_pylist())
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    result = result.toPandas().sort_values(["query_id", "rank"])
    hits = 0
    assert result["rank"].tolist() == [1, 2, 3, 4, 5] * n_queries
    for query_id, neighbours in result.groupby("query_id"):
        cosines = np.where(
            ids == query_id, -2, embeddings @ embeddings[ids.searchsorted(query_id)]
        )
        assert neighbours.score.tolist() == pytest.approx(
            cosines[ids.searchsorted(neighbours.vec_id)], abs=1e-12
        )
        assert neighbours.score.is_monotonic_decreasing
        hits += np.count_nonzero(neighbours.score >= np.sort(cosines)[-5] - 1e-12)
    return hits / len(result)


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_recall_on_sample_data(spark, data_root, sample):
    vectors = spark.read.parquet(f"{data_root}/{sample}/embeddings.parquet")
    assert (
        compute_recall(
            find_similar_embeddings(spark, str(data_root / sample)),
            vectors,
            vectors.count() // 50,
        )
        >= 0.9
    )


def test_recall_on_skewed_data_across_shards_and_blocks(spark):
    embeddings = np.random.default_rng(0).standard_normal((12_000, 48))
    embeddings[::3] = embeddings[0] + 0.05 * embeddings[::3]
    vectors = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(embeddings)), "embedding": list(embeddings)})
    )
    result = nearest_neighbours(
        vectors, vectors.where("vec_id % 50 = 0"), shard_rows=4_000, block_queries=150
    )
    assert compute_recall(result, vectors, 240) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_embeddings = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [1e300, 0]),
        (2, [1e-300, 0]),
        (2, [0, 1]),
        (1, [-3, 4]),
    ]
    rows += [(4, [1, 0, 0]), (None, [1, 0])]
    vectors = create_df(
        spark, VECTOR_SCHEMA, *rows, *enumerate(invalid_embeddings, 10)
    ).selectExpr("*", "1 AS shard", "2 AS score")
    result = nearest_neighbours(vectors, vectors.where("vec_id = 0 OR vec_id > 3"))
    assert collect_sorted_rows(result) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, -0.6),
    ]


def test_equal_vectors_rank_by_id_across_shards(spark):
    vectors = spark.range(900).selectExpr(
        "id AS vec_id", "array(0.1F, 0.7F, -0.3F) AS embedding"
    )
    result = nearest_neighbours(vectors, vectors.where("vec_id = 2"), shard_rows=300)
    assert collect_sorted_rows(result.select("rank", "vec_id")) == list(
        enumerate([0, 1, 3, 4, 5], 1)
    )


def test_empty_tables(spark):
    single_df = create_df(spark, VECTOR_SCHEMA, (0, [1]))
    empty_df = create_df(spark, VECTOR_SCHEMA)
    assert all(
        nearest_neighbours(*inputs).isEmpty()
        for inputs in [
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
        ]
    )
