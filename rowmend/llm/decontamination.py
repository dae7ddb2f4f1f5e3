"""Detect benchmark contamination in documents using an Aho-Corasick automaton.

Questions, answers and documents are all normalised to lowercase words separated by single spaces. Every word
n-gram of a benchmark text becomes a pattern, and a single scan of a document finds them all. The corpus is not
shuffled, and matches are exact because they compare words rather than hashes.

A benchmark that is too large for one automaton is partitioned. Its n-gram hashes, which need about 1/300 of
the memory, are then used to prefilter the corpus, and the additional automata scan only the candidate documents.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.names import column, unique_column_name
from rowmend.llm.arrays import (
    sizes_to_offsets,
    interval_mask,
    list_sums,
    pack,
    to_list_array,
    unpack,
    rolling_hashes,
)
from rowmend.llm.batches import flatten_struct, apply_text_udf
from rowmend.llm.repeats import ROW_KEY, row_key, join_by_row_key
from rowmend.llm.scratch import ScratchSpace, save
from rowmend.llm.words import SPANS_TYPE, Words, byte_class

AUTOMATON_BYTES = 2**20
"""Bytes of benchmark text per automaton. Each byte needs about 400 bytes of memory in every running task."""

PARTS_PER_SIEVE = 64
"""Benchmark partitions per hash prefilter. At 8 bytes per word, about 90 MB for partitions of `AUTOMATON_BYTES`."""

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_TEXT_TERMINATOR = " \n"
_RESULT_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, hit_words array<int>, hit_spans {SPANS_TYPE}"


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Flag the words in ``text`` that are covered by a benchmark n-gram of ``window`` words.

    ``benchmark`` must contain ``item_id`` and the text columns listed in ``fields``, such as a question and an
    answer. A value shorter than ``window`` words is treated as a single n-gram, and one that is null or has no
    words matches nothing. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Adds ``n_words``, ``n_hit``, ``hit_words`` (word positions), ``hit_spans`` (character ranges in the original
    text) and ``item_ids`` (distinct matched item ids, as sorted strings). Items with a null id still match but
    are omitted from ``item_ids``. Null text has no words, and each row is evaluated independently.

    A benchmark larger than ``automaton_bytes`` is partitioned. The result is the same, but the corpus is read
    one extra time for every `PARTS_PER_SIEVE` partitions.
    """
    hits_col = unique_column_name(docs, "_found")
    return flatten_struct(
        _with_hits(docs, benchmark, fields, window, automaton_bytes, hits_col), hits_col
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Drop rows in which `with_benchmark_hits` finds a match, preserving the input schema."""
    hits_col = unique_column_name(docs, "_found")
    scanned_docs = _with_hits(
        docs, benchmark, fields, window, automaton_bytes, hits_col
    )
    return scanned_docs.filter(column(hits_col, "n_hit") == 0).drop(hits_col)


def _with_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window: int,
    automaton_bytes: int,
    into: str,
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least one word")
    texts = F.explode(
        F.array(*[F.make_valid_utf8(column(field).cast("string")) for field in fields])
    )
    items = (
        benchmark.select(F.col("item_id").cast("string"), texts.alias("text"))
        .filter("text != ''")
        .distinct()
    )
    num_partitions = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / automaton_bytes
    )
    item_partition = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions))

    def scan(df: DataFrame, partition_id: int, prior_hits: Column) -> DataFrame:
        partition_items = items.filter(item_partition == partition_id).toArrow()
        return apply_text_udf(
            df,
            _RESULT_SCHEMA,
            partial(_BenchmarkScanner, partition_items, window),
            prior_hits,
            into=into,
        )

    no_hits = F.lit(None).cast("struct<hit_words: array<int>, item_ids: array<string>>")
    if num_partitions == 1:
        return scan(docs, 0, no_hits)
    with ScratchSpace() as scratch:
        partition_hits = []
        for first_partition in range(1, num_partitions, PARTS_PER_SIEVE):
            partition_ids = range(first_partition, num_partitions)[:PARTS_PER_SIEVE]
            candidates = _find_candidates(
                docs, items.filter(item_partition.isin(*partition_ids)), window, scratch
            )
            for partition_id in partition_ids:
                scan_results = scan(candidates, partition_id, no_hits).select(
                    *row_key(), f"{into}.*"
                )
                partition_hits.append(
                    scratch.save(scan_results.filter("n_hit > 0").distinct()).rows
                )
        agg_exprs = [
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("hit_words", "item_ids")
        ]
        merged_hits = save(
            reduce(DataFrame.unionByName, partition_hits)
            .groupBy(*ROW_KEY)
            .agg(*agg_exprs)
        ).rows
    prior_hits_col = unique_column_name(docs, "_earlier")
    return scan(
        join_by_row_key(docs, merged_hits, prior_hits_col), 0, column(prior_hits_col)
    ).drop(prior_hits_col)


def _find_candidates(
    docs: DataFrame, items: DataFrame, window: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the id and text of documents that share an n-gram hash with ``items``, with no false negatives."""

    def hash_item_ngrams(texts: pa.Array) -> list:
        words = Words(texts, _WORD_BYTES, lower=True)
        lengths, (row_indices, positions) = (
            np.minimum(words.counts, window),
            words.places(),
        )
        ngram_hashes = np.zeros(len(words), np.uint64)
        for length, hashes in _ngram_hashes(
            words, np.unique(lengths[row_indices]).tolist()
        ):
            np.copyto(
                ngram_hashes[: len(hashes)],
                hashes,
                where=lengths[row_indices[: len(hashes)]] == length,
            )
        in_bounds = positions + lengths[row_indices] <= words.counts[row_indices]
        return [
            lengths,
            pack(ngram_hashes[in_bounds], sizes_to_offsets(in_bounds)[words.bounds]),
        ]

    item_hashes = apply_text_udf(
        items, "length int, hashes binary", lambda: hash_item_ngrams
    )
    item_hashes = item_hashes.filter("length > 0").select("length", "hashes").toArrow()
    broadcast_hashes = docs.sparkSession.sparkContext.broadcast(
        {
            length: np.sort(
                unpack(
                    item_hashes.filter(pc.field("length") == length)["hashes"],
                    np.uint64,
                )[0]
            )
            for length in item_hashes["length"].unique().to_pylist()
        }
    )

    def is_candidate(texts: pa.Array) -> list[np.ndarray]:
        words = Words(texts, _WORD_BYTES, lower=True)
        is_match = np.zeros(len(words), bool)
        for length, hashes in _ngram_hashes(words, list(broadcast_hashes.value)):
            known_hashes = broadcast_hashes.value[length]
            order = np.argsort(hashes)
            is_match[order] |= (
                known_hashes.take(
                    np.searchsorted(known_hashes, hashes[order]), mode="clip"
                )
                == hashes[order]
            )
        return [list_sums(is_match, words.bounds) > 0]

    flagged_docs = apply_text_udf(
        docs.select("doc_id", "text"), "is_suspect boolean", lambda: is_candidate
    )
    candidates = scratch.save(flagged_docs.filter("is_suspect").drop("is_suspect")).rows
    broadcast_hashes.destroy()
    return candidates


def _ngram_hashes(
    words: Words, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    word_hashes = words.hashes()
    return ((length, rolling_hashes(word_hashes, length)) for length in lengths)


class _BenchmarkScanner:
    """Matches texts against the n-grams of ``items`` using a single Aho-Corasick automaton."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"].combine_chunks(), _WORD_BYTES, lower=True)
        text, space_offsets = _normalise_words(words)
        ids_by_pattern: dict[str, set[str]] = {}
        for item_id, first_word, word_count in zip(
            items["item_id"].to_pylist(), words.bounds.tolist(), words.counts.tolist()
        ):
            length = min(word_count, window)
            for start in (
                range(first_word, first_word + word_count - length + 1)
                if word_count
                else ()
            ):
                pattern = (
                    text[
                        space_offsets[start] : space_offsets[start + length]
                    ].removesuffix(_TEXT_TERMINATOR)
                    + " "
                )
                ids_by_pattern.setdefault(pattern, set()).add(item_id)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(ids_by_pattern):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()
        self._lengths = np.array(
            [pattern.count(" ") - 1 for pattern in ids_by_pattern], np.int64
        )
        self._items = [tuple(ids - {None}) for ids in ids_by_pattern.values()]

    def __call__(self, texts: pa.Array, prior_hits: pa.StructArray) -> list:
        words = Words(texts, _WORD_BYTES, lower=True)
        text, space_offsets = _normalise_words(words)
        matches = np.fromiter(
            chain.from_iterable(self._automaton.iter(text) if self._items else ()),
            np.int64,
        )
        match_ends = np.searchsorted(space_offsets, matches[0::2])
        pattern_ids = matches[1::2]
        is_hit = interval_mask(
            match_ends - self._lengths[pattern_ids], match_ends, len(words)
        )

        is_hit[words.numbers(pc.struct_field(prior_hits, "hit_words"))] = True
        item_ids = [
            set(ids or ())
            for ids in pc.struct_field(prior_hits, "item_ids").to_pylist()
        ]
        row_indices, positions = words.places()
        for row_index, pattern_id in set(
            zip(row_indices[match_ends - 1].tolist(), pattern_ids.tolist())
        ):
            item_ids[row_index].update(self._items[pattern_id])

        hit_counts = list_sums(is_hit, words.bounds)
        item_ids = pa.array(list(map(sorted, item_ids)), pa.list_(pa.string()))
        return [
            words.counts,
            hit_counts,
            item_ids,
            to_list_array(positions[is_hit], sizes_to_offsets(hit_counts)),
            words.spans(is_hit),
        ]


def _normalise_words(words: Words) -> tuple[str, np.ndarray]:
    """Return all words as one space-delimited string, plus the offset of the space before each word.

    The string has one character per byte. A newline follows each text so that no pattern can match across texts.
    """
    is_last = np.zeros(len(words), bool)
    is_last[words.bounds[1:][words.counts > 0] - 1] = True
    delimited_words = pc.binary_join_element_wise(
        " ", words.strings(), pc.if_else(is_last, _TEXT_TERMINATOR, ""), ""
    )
    data, offsets = unpack(delimited_words, np.uint8)
    return data.tobytes().decode("latin-1"), offsets
