"""Size-limited sampling of labelled texts, and the sigmoid function that converts logits to scores."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmend.llm.batches import sanitized_text
from rowmend.llm.repeats import ROW_KEY, row_key, join_by_row_key
from rowmend.operators.lookup import look_up


def is_held_out() -> Column:
    """Return true for the third of ``doc_id`` values held out from training. A null id is not held out."""
    return F.expr("coalesce(crc32(CAST(doc_id AS string)) % 3 = 1, false)")


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` ids that are labelled 0 or 1 in ``labels``.

    Ids are sampled by hash, so the sample does not depend on partitioning. Null labels, null ids and ids
    with conflicting labels are excluded. Texts are not shuffled.
    """
    consistent_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .filter("label = greatest")
    )
    matched = look_up(
        docs.select("doc_id").distinct(), consistent_labels, ["doc_id"], "known"
    ).filter("known IS NOT NULL")
    sampled = (
        matched.select("doc_id", "known.label")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", sanitized_text()).join(F.broadcast(sampled), "doc_id")


def bounded_sample(labelled_df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample distinct ``doc_id``, ``text`` and ``label`` rows in hash order until either limit is reached.

    Rows without a label or text are excluded, as are texts larger than a tenth of ``max_bytes``.
    """
    eligible = labelled_df.filter(
        F.col("label").isin(0, 1) & (F.octet_length("text") <= max_bytes // 10)
    )
    sort_keys = [F.xxhash64(*ROW_KEY), *ROW_KEY]
    sampled = (
        eligible.groupBy(*row_key())
        .agg(
            F.max(F.octet_length("text")).alias("bytes"),
            F.max("label").cast("int").alias("label"),
        )
        .orderBy(*sort_keys)
        .limit(max_rows)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy(*sort_keys)))
        .filter(F.col("bytes") <= max_bytes)
    )
    texts = join_by_row_key(
        eligible.select("doc_id", "text"), F.broadcast(sampled), "chosen"
    ).filter("chosen IS NOT NULL")
    return texts.select(
        "chosen.row", "chosen.checksum", sanitized_text(), "chosen.label"
    ).distinct()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
