"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and
store one bit per language in each slot, so the AND of an n-gram's slots is the bitmask of all languages
that contain it. The predicted language is the one with the most hits, after correcting for each filter's
false positive rate.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmend.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    mix64,
    list_parent_indices,
)
from rowmend.llm.batches import (
    BatchFunction,
    configure_arrow_batch_size,
    iter_slices,
    sanitized_text,
    apply_text_udf,
)
from rowmend.llm.scratch import ScratchSpace

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 3, 5)
NUM_HASHES = 3
SLOTS_PER_NGRAM = 10
MAX_LANGUAGES = 2_048

MIN_RELATIVE_FREQUENCY = 0.2
"""Minimum frequency for an n-gram to enter a language's filter, relative to its highest frequency in any language.
Without this threshold, quotations and mislabelled documents would add every n-gram to the largest language."""

_COUNTS_PER_FLUSH = 2**21
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Bit-sliced Bloom filters. ``masks`` has one row per eight ``languages`` and a power-of-two number of slot columns."""

    languages: tuple[str, ...]
    masks: np.ndarray

    @property
    def false_positive_rates(self) -> np.ndarray:
        set_bit_counts = [
            np.count_nonzero(self.masks[bit // 8] & (1 << bit % 8))
            for bit in range(len(self.languages))
        ]
        return (np.array(set_bit_counts) / self.masks.shape[1]) ** NUM_HASHES

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, its n-gram hit rate over the full text, corrected for false positives.

        Ties go to the language with the most training text. Texts that are null or contain no letters get
        ``und`` and 0, as do all texts if the model has no languages.
        """
        return apply_text_udf(docs, "lang_pred string, score double", self._start)

    def _start(self) -> BatchFunction:
        alphabet = _Alphabet()
        fp_rates = self.false_positive_rates
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_batch(texts: pa.Array) -> list:
            code_points, offsets = alphabet.normalised(texts)
            text_indices = list_parent_indices(offsets)
            hits = np.zeros((len(texts), 8 * len(self.masks)))
            totals = np.zeros((len(texts), 1))
            for starts, hashes in _extract_ngrams(code_points):
                hits += self._popcounts(hashes, text_indices[starts], len(texts))
                totals[:, 0] += np.diff(np.searchsorted(starts, offsets))
            scores = (
                hits[:, : len(fp_rates)] / np.maximum(totals, 1) - fp_rates
            ) / np.maximum(1 - fp_rates, 1e-9)
            scores = np.column_stack([scores, np.full(len(texts), -np.inf)])
            has_letter = np.logical_or.reduceat(
                alphabet.is_letter[code_points], offsets[:-1]
            )
            best = np.where(has_letter, scores.argmax(axis=1), len(fp_rates))
            return [labels.take(best), scores[np.arange(len(texts)), best].clip(0, 1)]

        return predict_batch

    def _popcounts(
        self, hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Count the Bloom filter hits per text and language."""
        slots = _bloom_slots(hashes, self.masks.shape[1])
        bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        ).astype(float)
        counts = []
        for mask_row in self.masks:
            hit_masks = np.bitwise_and.reduce([mask_row[probe] for probe in slots])
            counts.append(
                np.bincount(
                    text_indices << 8 | hit_masks, minlength=num_texts << 8
                ).reshape(num_texts, 256)
                @ bits
            )
        return np.hstack(counts)


def fit_language_model(
    docs: DataFrame, max_filter_bytes: int = 64 * 2**20
) -> LanguageModel:
    """Fit a model on all rows that have a ``lang`` and a ``text`` containing letters, including duplicate rows.

    Executors count the n-grams and set the bits. Only the filters are collected, and their size is capped at
    ``max_filter_bytes``. At the cap they start to saturate and the false positive correction grows.
    Raises ``ValueError`` if there are more than `MAX_LANGUAGES` distinct labels.
    """
    configure_arrow_batch_size(docs.sparkSession)
    labelled_df = docs.select(F.col("lang").cast("string"), sanitized_text()).dropna()
    counts_df = labelled_df.mapInArrow(
        _count_ngrams, "lang string, gram long, uses long"
    )
    with ScratchSpace() as scratch:
        counts_df = scratch.save(
            counts_df.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        ).rows
        totals = counts_df.groupBy("lang").agg(
            F.sum("uses").alias("total"), F.count("*").alias("grams")
        )
        totals = (
            totals.orderBy(F.desc("total"), "lang").limit(MAX_LANGUAGES + 1).toArrow()
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        num_rows = max(1, -(-len(totals) // 8))
        target_slots = min(
            2 * SLOTS_PER_NGRAM * max(totals["grams"].to_pylist(), default=0),
            max_filter_bytes // num_rows,
        )
        masks = np.zeros(
            (num_rows, 1 << max(target_slots, 8).bit_length() - 1), np.uint8
        )

        languages_df = docs.sparkSession.createDataFrame(
            totals.append_column("bit", pa.array(np.arange(len(totals))))
        )
        frequent_ngrams_df = (
            counts_df.join(F.broadcast(languages_df), "lang")
            .withColumn(
                "highest",
                F.max(F.expr("uses / total")).over(Window.partitionBy("gram")),
            )
            .filter(F.expr("uses / total") >= MIN_RELATIVE_FREQUENCY * F.col("highest"))
        )
        bloom_words = _build_bloom_words(
            frequent_ngrams_df.select("gram", "bit"), masks.shape[1]
        ).toArrow()
    masks.reshape(-1).view("<i8")[bloom_words["word"].to_numpy()] = bloom_words[
        "bits"
    ].to_numpy()
    return LanguageModel(tuple(totals["lang"].to_pylist()), masks)


class _Alphabet:
    """Lookup tables for word characters: letters, plus the Unicode marks that many scripts use for vowels."""

    def __init__(self):
        self.is_letter = np.char.isalpha(
            np.arange(0x110000, dtype=np.uint32).view("U1")
        )
        self._is_in_word = self.is_letter.copy()
        self._is_in_word[
            [
                code
                for code in range(0x20000)
                if unicodedata.category(chr(code))[0] == "M"
            ]
        ] = True

    def normalised(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return code points and offsets of the lowercased, space-padded texts. Non-word characters become spaces."""
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), "", " "
        )
        code_points = np.frombuffer(
            "".join(padded.to_pylist()).encode("utf-32-le"), np.uint32
        )
        return np.where(
            self._is_in_word[code_points], code_points, _SPACE
        ), sizes_to_offsets(pc.utf8_length(padded).to_numpy())


def _extract_ngrams(code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the start positions and hashes of n-grams within one word and its surrounding spaces."""
    is_letter = code_points != _SPACE
    hashes = code_points = code_points.astype(np.uint64)
    is_within_word = is_letter
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        if length > 1:
            hashes = hashes[:-1] * GOLDEN_RATIO + code_points[length - 1 :]
        if length > 2:
            is_inner_letter = is_letter[length - 2 : -1]
            is_within_word = (
                is_inner_letter
                if length == 3
                else is_within_word[:-1] & is_inner_letter
            )
        if length in NGRAM_LENGTHS:
            starts = np.flatnonzero(is_within_word)
            yield starts, mix64(hashes[starts])


def _bloom_slots(hashes: np.ndarray, num_slots: int) -> list[np.ndarray]:
    base = hashes.view(np.int64)
    step = base >> 32 | 1
    return [(base + probe * step) & (num_slots - 1) for probe in range(NUM_HASHES)]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    alphabet, buffer = _Alphabet(), []

    def flush_counts() -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(buffer)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("uses", "sum")])
        )
        buffer.clear()
        return sums.rename_columns({"uses_sum": "uses"}).to_batches()

    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for text_slice in iter_slices(texts):
                code_points, _ = alphabet.normalised(texts[text_slice])
                for _, hashes in _extract_ngrams(code_points):
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    buffer.append(
                        pa.table(
                            {
                                "lang": pa.repeat(lang, len(ngrams)),
                                "gram": ngrams,
                                "uses": counts,
                            }
                        )
                    )
                if sum(map(len, buffer)) > _COUNTS_PER_FLUSH:
                    yield from flush_counts()
    if buffer:
        yield from flush_counts()


def _build_bloom_words(ngrams_df: DataFrame, num_slots: int) -> DataFrame:
    """Return the non-zero 64-bit words of the Bloom filter bit array."""

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, bit = np.divmod(batch["bit"].to_numpy(), 8)
            for slot in _bloom_slots(batch["gram"].to_numpy(), num_slots):
                word, byte = np.divmod(row * num_slots + slot, 8)
                yield pa.record_batch(
                    {"word": word, "bits": np.int64(1) << (8 * byte + bit)}
                )

    return (
        ngrams_df.mapInArrow(compute_bitmasks, "word long, bits long")
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
