"""Approximate nearest neighbour search by cosine similarity, using LSH forests.

Each tree hashes a vector to a long signature of random-hyperplane bits and keeps the signatures sorted, so
those with a common prefix are adjacent. A query finds its longest matching prefix in every tree. The prefix is
then shortened one bit at a time across all trees until there are enough candidates to rank exactly. See Bawa,
Condie and Ganesan (2005), "LSH Forest: self-tuning indexes for similarity search".

Rows are hash-partitioned evenly into shards, each with its own forest, and every query block is searched against
every shard. Duplicate vectors therefore cause no skew, and recall does not degrade as rows are added.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rowmend.llm.arrays import concat_ranges

HASH_BITS = 56
MAX_TREES = 2 ** (64 - HASH_BITS)
MIN_CANDIDATES = 1_024
_HASH_BATCH_ROWS = 512

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 5,
    num_trees: int = 128,
    candidate_fraction: float = 1 / 3,
    shard_rows: int = 8_192,
    block_queries: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Return the ``count`` nearest ``vectors`` found per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``. The score is the exact cosine similarity in double
    precision, and ties go to the smaller id. A query never matches its own id or vectors of another dimension.
    Rows are skipped if their id is null or their vector is null, zero, or has a null or non-finite component.
    Ids with multiple vectors are deduplicated, keeping the best score.

    Each query scores at least ``candidate_fraction`` of each shard, and at least `MIN_CANDIDATES`. The default
    achieves recall above 0.9 even on unstructured vectors; clustered embeddings need a much smaller fraction.
    """
    if count < 1 or not 1 <= num_trees <= MAX_TREES:
        raise ValueError(f"count must be positive, and trees between 1 and {MAX_TREES}")
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_queries))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        batches = []
        for dim in pc.list_value_length(block["embedding"]).unique().to_pylist():
            ids, embeddings = _extract_scaled_vectors(shard, dim)
            if len(ids):
                hyperplanes = np.random.default_rng(seed).standard_normal(
                    (dim, num_trees * HASH_BITS), np.float32
                )
                min_candidates = max(
                    MIN_CANDIDATES, 2 * count, math.ceil(candidate_fraction * len(ids))
                )
                batches += _LshForest(ids, embeddings, hyperplanes).nearest(
                    *_extract_scaled_vectors(block, dim), count, min_candidates
                )
        return pa.Table.from_batches(batches, _RESULT_SCHEMA).combine_chunks()

    grouped_vectors = _partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    )
    grouped_queries = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    )
    matches_df = grouped_vectors.cogroup(grouped_queries).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    return (
        matches_df.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
            ),
        )
        .filter(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


class _LshForest:
    """LSH forest stored as a single sorted array. The most significant byte of each signature is its tree index."""

    def __init__(
        self, ids: np.ndarray, embeddings: np.ndarray, hyperplanes: np.ndarray
    ):
        self._ids = ids
        self._points = embeddings
        self._planes = hyperplanes
        self._norms = _norms(embeddings)
        signatures = np.concatenate(
            [
                self._strings(embeddings[batch])
                for batch in _batch_slices(len(embeddings))
            ]
        ).T
        order = np.argsort(signatures, axis=1)
        self._sorted = np.take_along_axis(signatures, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def nearest(
        self, ids: np.ndarray, embeddings: np.ndarray, count: int, min_candidates: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in _batch_slices(len(ids)):
            queries = embeddings[batch]
            for query_id, query, norm, signatures in zip(
                ids[batch], queries, _norms(queries), self._strings(queries)
            ):
                rows = self._candidates(signatures, min_candidates)
                rows = rows[self._ids[rows] != query_id]
                scores = np.einsum("ij,j->i", self._points[rows], query) / (
                    self._norms[rows] * norm
                )
                top_k = _top_k_distinct_indices(self._ids[rows], scores, count)
                yield pa.record_batch(
                    [
                        np.full(len(top_k), query_id),
                        self._ids[rows[top_k]],
                        scores[top_k],
                    ],
                    _RESULT_SCHEMA,
                )

    def _strings(self, embeddings: np.ndarray) -> np.ndarray:
        bits = np.packbits(embeddings.astype(np.float32) @ self._planes > 0, axis=1)
        bits = bits.reshape(len(embeddings), -1, HASH_BITS // 8)
        tree_indices = np.broadcast_to(
            np.arange(bits.shape[1], dtype=np.uint8)[:, None], (*bits.shape[:2], 1)
        )
        return (
            np.ascontiguousarray(np.concatenate([tree_indices, bits], axis=2))
            .view(">u8")[:, :, 0]
            .astype(np.uint64)
        )

    def _candidates(self, signatures: np.ndarray, min_candidates: int) -> np.ndarray:
        low = high = np.searchsorted(self._sorted, signatures)
        min_xor_distance = min(
            (self._sorted.take(low - side, mode="clip") ^ signatures).min()
            for side in (0, 1)
        )
        is_candidate = np.zeros(len(self._ids), bool)
        for dropped_bits in range(int(min_xor_distance).bit_length(), HASH_BITS + 1):
            suffix_mask = np.uint64(2**dropped_bits - 1)
            next_low = np.searchsorted(self._sorted, signatures & ~suffix_mask)
            next_high = np.searchsorted(
                self._sorted, signatures | suffix_mask, side="right"
            )
            new_positions = concat_ranges(
                np.append(next_low, high), np.append(low - next_low, next_high - high)
            )
            is_candidate[self._rows[new_positions]] = True
            if np.count_nonzero(is_candidate) >= min(min_candidates, len(self._ids)):
                break
            low, high = next_low, next_high
        return np.flatnonzero(is_candidate)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
    df = df.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Deduplicate and hash-partition the rows, replicate each ``num_replicas`` times, and group by shard and block."""
    return (
        df.distinct()
        .withColumn(
            partition_col, F.pmod(F.hash("vec_id", "embedding"), F.lit(num_partitions))
        )
        .withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        .groupBy("shard", "block")
    )


def _extract_scaled_vectors(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scaled vectors of dimension ``dim``.

    Scaling each vector by a power of two preserves cosine similarity and keeps its squared norm in floating-point range.
    """
    table = table.filter(pc.equal(pc.list_value_length(table["embedding"]), dim))
    embeddings = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dim)
    )
    return table["vec_id"].to_numpy(), np.ldexp(
        embeddings, -np.frexp(np.abs(embeddings).max(axis=1, keepdims=True))[1]
    )


def _top_k_distinct_indices(
    ids: np.ndarray, scores: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the top ``count`` scores, deduplicated by id."""
    num_candidates = count
    while True:
        num_candidates = min(2 * num_candidates, len(scores))
        best = (
            np.flatnonzero(
                scores >= np.partition(scores, -num_candidates)[-num_candidates]
            )
            if num_candidates
            else ids[:0]
        )
        best = best[np.lexsort([ids[best], -scores[best]])]
        best = best[np.sort(np.unique(ids[best], return_index=True)[1])]
        if len(best) >= count or num_candidates == len(scores):
            return best[:count]


def _norms(embeddings: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", embeddings, embeddings))


def _batch_slices(num_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _HASH_BATCH_ROWS)
        for start in range(0, num_rows, _HASH_BATCH_ROWS)
    )
