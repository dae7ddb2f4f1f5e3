"""Substring deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences take every value. Wherever two
copies of a window start, some common offset within one period therefore lands on a cover position in both.
This makes it sufficient to hash short *anchors* at cover positions, a quarter of all positions for a 35-word
window. Only duplicate anchors are expanded to their enclosing windows, which are compared to confirm a match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.names import column, unique_column_name
from rowmend.llm.arrays import (
    sizes_to_offsets,
    interval_mask,
    list_sums,
    pack,
    concat_ranges,
    rolling_hashes,
)
from rowmend.llm.batches import flatten_struct, sanitized_text, apply_text_udf
from rowmend.llm.repeats import (
    ROW_KEY,
    Occurrences,
    estimate_word_count,
    find_repeated_positions,
    row_key,
    join_by_row_key,
)
from rowmend.llm.scratch import ScratchSpace, save
from rowmend.llm.words import SPANS_TYPE, Words

# Perfect difference sets of small-order projective planes, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

MIN_ANCHOR_WORDS = 8
"""Shorter anchors would match by chance and waste work on false positives."""


def with_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Flag every word in a sequence of ``window`` consecutive words that also occurs elsewhere in the input.

    Words are split on ASCII whitespace and compared without normalisation. All copies are removed, including the
    first and those within the same text. Each row is a document: duplicate rows count as copies, and ids may be null
    or duplicated. Windows are compared by fingerprint, with about one false positive per 3e13 candidate windows.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (character ranges of ``text``) and ``kept_text``, which
    omits the removed words and their trailing whitespace. Texts without duplicates, including empty and null
    texts, are left unchanged.
    """
    result_col = unique_column_name(docs, "_cut")
    return flatten_struct(_with_dedup_result(docs, window, result_col), result_col)


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` of `with_repeated_passages`, and drop rows that lose all their words."""
    result_col = unique_column_name(docs, "_cut")
    deduped_df = _with_dedup_result(docs, window, result_col).filter(
        f"{result_col}.n_removed = 0 OR {result_col}.n_removed < {result_col}.n_words"
    )
    return deduped_df.withColumn("text", column(result_col, "kept_text")).drop(
        result_col
    )


def _with_dedup_result(docs: DataFrame, window: int, into: str) -> DataFrame:
    """Add the deduplication result as the struct column ``into``.

    Position lists are never broadcast: they grow with the corpus and compress so well that Spark underestimates them.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    cover = _Cover.for_window(window)
    texts_df = docs.select("doc_id", "text")
    with ScratchSpace() as scratch:
        anchor_count = estimate_word_count(docs) * cover.density
        anchors = find_repeated_positions(
            texts_df.select(*row_key(), sanitized_text()),
            cover.anchors,
            anchor_count,
            np.uint32,
        )
        anchors = scratch.save(anchors, total=F.size("places"))
        candidates_df = join_by_row_key(
            texts_df, anchors.rows.hint("merge"), "anchors"
        ).filter("anchors IS NOT NULL")
        candidates_df = candidates_df.select("anchors.*", sanitized_text())
        windows = save(
            find_repeated_positions(
                candidates_df, cover.extended, anchors.total / cover.density, np.uint64
            )
        )
    windows_col = unique_column_name(docs, "_windows")
    schema = (
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
    )
    joined_df = join_by_row_key(docs, windows.rows.hint("merge"), windows_col)
    return apply_text_udf(
        joined_df, schema, lambda: cover.cut, column(windows_col, "places"), into=into
    ).drop(windows_col)


@dataclass(frozen=True)
class _Cover:
    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "_Cover":
        valid_periods = [
            period
            for period in DIFFERENCE_COVERS
            if window - period + 1 >= MIN_ANCHOR_WORDS
        ]
        return cls(window, max(valid_periods, default=1))

    @property
    def density(self) -> float:
        return len(DIFFERENCE_COVERS[self.period]) / self.period

    def anchors(self, batch: pa.RecordBatch) -> Occurrences:
        """Hash an anchor at each cover position, sized to fit in a window from any of its first ``period`` words."""
        words = Words(batch["text"])
        anchor_length = self.window - self.period + 1
        text_indices, positions = words.places()
        is_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        last_position = np.where(
            words.counts >= self.window, words.counts - anchor_length, -1
        )
        starts = np.flatnonzero(
            is_cover[positions % self.period]
            & (positions <= last_position[text_indices])
        )
        hashes = rolling_hashes(words.hashes(), anchor_length)[starts]
        return _build_occurrences(
            batch,
            text_indices[starts],
            positions[starts],
            hashes,
            hashes.astype(np.uint32),
        )

    def extended(self, batch: pa.RecordBatch) -> Occurrences:
        """Hash every window that contains one of the duplicate anchors listed in ``places``."""
        words = Words(batch["text"])
        text_indices, positions = words.places()
        anchors = words.numbers(batch["places"])
        earliest_starts = anchors - np.minimum(positions[anchors], self.period - 1)
        in_bounds = positions + self.window <= words.counts[text_indices]
        starts = np.flatnonzero(
            interval_mask(earliest_starts, anchors + 1, len(words)) & in_bounds
        )
        hashes = words.hashes()
        partition_hash, fingerprint = (
            rolling_hashes(hashes, self.window, seed)[starts] for seed in (1, 2)
        )
        return _build_occurrences(
            batch, text_indices[starts], positions[starts], partition_hash, fingerprint
        )

    def cut(self, texts: pa.Array, window_positions: pa.ListArray) -> list:
        words = Words(texts)
        starts = words.numbers(window_positions)
        is_removed = interval_mask(starts, starts + self.window, len(words))
        deduped_texts = pc.if_else(
            texts.is_valid(), _remove_words(words, is_removed), None
        )
        return [
            words.counts,
            list_sums(is_removed, words.bounds),
            words.spans(is_removed),
            deduped_texts,
        ]


def _build_occurrences(
    batch: pa.RecordBatch,
    text_indices: np.ndarray,
    positions: np.ndarray,
    partition_hash: np.ndarray,
    fingerprint: np.ndarray,
) -> Occurrences:
    row_keys = {name: batch[name].to_numpy()[text_indices] for name in ROW_KEY}
    return {
        "route": partition_hash,
        "fingerprint": fingerprint,
        "place": positions.astype(np.int32),
        **row_keys,
    }


def _remove_words(words: Words, is_removed: np.ndarray) -> pa.StringArray:
    """Return the texts without the flagged words and their trailing whitespace."""
    first, last = words.runs(is_removed)
    span_offsets = np.searchsorted(first, words.bounds)
    separators = words.text_bounds[1:] - 1
    next_starts = np.append(words.starts, len(words.data))[last + 1]
    span_sizes = (
        np.minimum(next_starts, np.repeat(separators, np.diff(span_offsets)))
        - words.starts[first]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[separators] = keep_mask[
        concat_ranges(words.starts[first], span_sizes)
    ] = False
    output_sizes = np.diff(words.text_bounds) - 1 - list_sums(span_sizes, span_offsets)
    return pack(
        np.frombuffer(words.data, np.uint8)[keep_mask],
        sizes_to_offsets(output_sizes),
        pa.string(),
    )
