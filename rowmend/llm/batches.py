"""Helpers for running vectorized Python UDFs over a text column with bounded memory."""

from collections.abc import Callable, Hashable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rowmend.functions.names import column, unique_column_name
from rowmend.operators.evaluation import with_pushdown_barrier

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

SLICE_BYTES = 2**20
"""Target size of a batch slice. Text processing uses several times the input size in memory."""

BatchFunction = Callable[..., Sequence[np.ndarray | pa.Array]]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the Arrow batch size, unless it is already set on the session.

    A task holds several off-heap copies of a batch, which takes hundreds of megabytes at Spark's default size.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 * SLICE_BYTES)


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary column into row slices that exceed ``slice_bytes`` by at most one value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(values)])
    )


def sanitized_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def apply_text_udf(
    docs: DataFrame,
    schema: str,
    make_batch_fn: Callable[[], BatchFunction],
    *extra_cols: Column,
    into: str | None = None,
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``text`` and ``extra_cols``, optionally as a struct named ``into``.

    Each task calls ``make_batch_fn`` once. The returned function takes slices of the inputs and returns one array
    per output column. No other columns leave the JVM, and downstream filters do not re-evaluate the UDF.
    """
    configure_arrow_batch_size(docs.sparkSession)
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    @F.arrow_udf(result_schema)
    def text_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for row_slice in iter_slices(batch.field("text")):
                columns = zip(
                    batch_fn(*batch[row_slice].flatten()), fields, strict=True
                )
                yield pa.StructArray.from_arrays(
                    [pa.array(data).cast(field.type) for data, field in columns],
                    fields=fields,
                )

    result_col = into or unique_column_name(docs, "_results")
    result_df = with_pushdown_barrier(
        docs, **{result_col: text_results(F.struct(sanitized_text(), *extra_cols))}
    )
    return result_df if into else flatten_struct(result_df, result_col)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any existing columns of the same name."""
    return df.withColumns(
        {
            field: column(struct_col, field)
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


class BatchCache:
    """Memoizes a batch function per word, so a task does not recompute results for repeated words.

    The cache is cleared when the total length of the cached words exceeds ``capacity`` characters.
    """

    def __init__(self, batch_fn: Callable[[list], Sequence], capacity: int = 2**22):
        self._compute, self._capacity = batch_fn, capacity
        self._known: dict = {}
        self._size = 0

    def __call__(self, distinct_words: list[Hashable]) -> list:
        if self._size > self._capacity:
            self._known, self._size = {}, 0
        if cache_misses := [word for word in distinct_words if word not in self._known]:
            self._known.update(
                zip(cache_misses, self._compute(cache_misses), strict=True)
            )
            self._size += sum(map(len, cache_misses))
        return list(map(self._known.__getitem__, distinct_words))
