"""Find duplicate fingerprints in a corpus and map them back to their source rows.

A document has hundreds of fingerprints, so both shuffles pack them into one row per bucket.
The number of buckets scales with the corpus. This bounds the bucket size, and therefore the probability of a
fingerprint collision within a bucket: 1 in 8,000 for 32 bits, and 1 in 3e13 for 64.

A fingerprint that a task sees twice is flagged as a duplicate locally. One occurrence goes to its hash bucket to match
those from other tasks, and the rest are partitioned by row key, so a passage in every document causes no skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowmend.functions.names import unique_column_name
from rowmend.llm.arrays import (
    mix64,
    pack,
    run_offsets,
    hashes_to_slots,
    is_run_start,
    to_list_array,
    unpack,
)
from rowmend.llm.batches import configure_arrow_batch_size, iter_slices
from rowmend.operators.lookup import look_up

BUCKET_MARKS = 2**19

ROW_KEY = {"row": np.int64, "checksum": np.int32}
"""Identifies documents even when ids are null or duplicated. Rows with the same id and text share a key."""

Occurrences = dict[str, np.ndarray]
"""Equal-length columns: the 64-bit ``route`` hash whose upper half selects the bucket, a ``fingerprint`` that is
independent of that half, and the location, given by the owner key columns and a position (``place``)."""


def row_key() -> list[Column]:
    """Return the column expressions for `ROW_KEY`."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row"),
        F.hash("text").alias("checksum"),
    ]


def join_by_row_key(docs: DataFrame, lookup_df: DataFrame, into: str) -> DataFrame:
    """Add the struct column ``into`` with the ``lookup_df`` row matching the document's `ROW_KEY`, or null."""
    join_keys = [unique_column_name(docs, f"_{name}") for name in ROW_KEY]
    keyed_df = docs.withColumns(dict(zip(join_keys, row_key())))
    return look_up(keyed_df, lookup_df, dict(zip(join_keys, ROW_KEY)), into).drop(
        *join_keys
    )


def estimate_word_count(docs: DataFrame) -> int:
    """Estimate the total word count from the text size. The true count is at most three times the estimate."""
    return (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6


def find_repeated_positions(
    docs: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Occurrences],
    expected_count: float,
    fingerprint: type,
    owner: Mapping[str, type] = ROW_KEY,
) -> DataFrame:
    """Return each owner's positions (``places``) whose fingerprint recurs anywhere. Owners with none are omitted."""
    configure_arrow_batch_size(docs.sparkSession)
    num_buckets = max(
        math.ceil(expected_count / BUCKET_MARKS),
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    position_dtypes = {**owner, "place": np.int32}
    occurrence_dtypes = {
        **position_dtypes,
        "fingerprint": fingerprint,
        "is_settled": np.bool_,
    }
    owner_types = {name: pa.from_numpy_dtype(dtype) for name, dtype in owner.items()}
    output_schema = pa.schema({**owner_types, "places": pa.list_(pa.int32())})

    def partition_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for occurrences in _rebatch_occurrences(
            extract_occurrences(batch[chunk])
            for batch in batches
            for chunk in iter_slices(batch["text"])
        ):
            yield _pack_occurrences(
                _assign_buckets(occurrences, num_buckets, list(owner)),
                occurrence_dtypes,
            )

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        occurrences = _unpack_occurrences(bucket, occurrence_dtypes)
        order = np.argsort(occurrences["fingerprint"])
        is_duplicate = occurrences["is_settled"].copy()
        is_duplicate[order] |= _has_adjacent_duplicate(
            is_run_start(occurrences["fingerprint"][order])
        )
        occurrences = _take_occurrences(occurrences, is_duplicate)
        return pa.table(
            _pack_occurrences(
                {**occurrences, "bucket": _row_key_buckets(occurrences, num_buckets)},
                position_dtypes,
            )
        )

    def collect_positions(bucket: pa.Table) -> pa.Table:
        occurrences = _unpack_occurrences(bucket, position_dtypes)
        occurrences = _take_occurrences(
            occurrences,
            _distinct_position_indices(
                occurrences, np.arange(len(occurrences["place"])), list(owner)
            ),
        )
        offsets = run_offsets(*[occurrences[name] for name in owner])
        return pa.table(
            [
                *(occurrences[name][offsets[:-1]] for name in owner),
                to_list_array(occurrences["place"], offsets),
            ],
            schema=output_schema,
        )

    # Bucket assignment depends on which occurrences are batched together. Sort so that task retries are deterministic.
    return (
        docs.sortWithinPartitions(*ROW_KEY)
        .mapInArrow(partition_occurrences, _packed_schema(occurrence_dtypes))
        .groupBy("bucket")
        .applyInArrow(find_duplicates, _packed_schema(position_dtypes))
        .groupBy("bucket")
        .applyInArrow(collect_positions, from_arrow_schema(output_schema))
    )


def _rebatch_occurrences(chunks: Iterable[Occurrences]) -> Iterator[Occurrences]:
    """Combine chunks into batches of about `BUCKET_MARKS` occurrences."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk["route"])
        if size >= BUCKET_MARKS:
            yield _concat_occurrences(buffer)
            buffer, size = [], 0
    if size:
        yield _concat_occurrences(buffer)


def _assign_buckets(
    occurrences: Occurrences, num_buckets: int, owner: list[str]
) -> Occurrences:
    """Add ``bucket`` and the local duplicate flag ``is_settled``. Duplicate rows emit each occurrence at most twice."""
    order = np.argsort(occurrences["route"])
    is_first = is_run_start(
        occurrences["route"][order], occurrences["fingerprint"][order]
    )
    is_local_duplicate, should_emit = np.zeros((2, len(order)), bool)
    is_local_duplicate[order] = _has_adjacent_duplicate(is_first)
    should_emit[np.minimum.reduceat(order, np.flatnonzero(is_first))] = True
    duplicate_indices = _distinct_position_indices(
        occurrences, np.flatnonzero(~should_emit), owner
    )
    should_emit[duplicate_indices] = True

    bucket = hashes_to_slots(occurrences["route"], num_buckets)
    bucket[duplicate_indices] = _row_key_buckets(
        _take_occurrences(occurrences, duplicate_indices), num_buckets
    )
    occurrences["fingerprint"][duplicate_indices] = 0
    return _take_occurrences(
        {**occurrences, "is_settled": is_local_duplicate, "bucket": bucket}, should_emit
    )


def _row_key_buckets(occurrences: Occurrences, num_buckets: int) -> np.ndarray:
    return hashes_to_slots(
        mix64((occurrences["row"] + occurrences["checksum"]).view(np.uint64)),
        num_buckets,
    )


def _pack_occurrences(
    occurrences: Occurrences, dtypes: Mapping[str, type]
) -> pa.RecordBatch:
    """Pack into one row per ``bucket``. A document's occurrences stay contiguous so the owner columns compress well."""
    order = np.argsort(occurrences["bucket"], kind="stable")
    offsets = run_offsets(occurrences["bucket"][order])
    columns = {
        name: pack(occurrences[name][order].astype(dtype, copy=False), offsets)
        for name, dtype in dtypes.items()
    }
    return pa.record_batch(
        {"bucket": occurrences["bucket"][order[offsets[:-1]]], **columns}
    )


def _packed_schema(dtypes: Mapping[str, type]) -> str:
    return ", ".join(["bucket long", *(f"{name} binary" for name in dtypes)])


def _unpack_occurrences(bucket: pa.Table, dtypes: Mapping[str, type]) -> Occurrences:
    return {name: unpack(bucket[name], dtype)[0] for name, dtype in dtypes.items()}


def _distinct_position_indices(
    occurrences: Occurrences, indices: np.ndarray, owner: list[str]
) -> np.ndarray:
    """Return ``indices`` deduplicated and sorted by owner and position."""
    columns = [occurrences[name][indices] for name in [*owner, "place"]]
    order = np.lexsort(columns[::-1])
    return indices[order[is_run_start(*[column[order] for column in columns])]]


def _has_adjacent_duplicate(is_first: np.ndarray) -> np.ndarray:
    return ~(is_first & np.append(is_first[1:], True))


def _concat_occurrences(chunks: list[Occurrences]) -> Occurrences:
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }


def _take_occurrences(occurrences: Occurrences, rows: np.ndarray) -> Occurrences:
    return {name: column[rows] for name, column in occurrences.items()}
