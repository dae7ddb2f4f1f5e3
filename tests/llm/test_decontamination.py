"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import random
import re

import pytest

from rowmend.llm import decontamination
from rowmend.llm.decontamination import drop_contaminated, with_benchmark_hits
from rowmend.llm.scratch import ScratchSpace
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import get_final_plan, create_df, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_benchmark_overlaps(text, items, window):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(window, len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("automaton_bytes", [2**20, 200])
def test_hits_match_brute_force(spark, automaton_bytes):
    rng = random.Random(0)

    def generate_text(n_words):
        vocab = ["a", "A", "ab", "é", "7"]
        separators = [" ", ", ", "\n", "_"]
        return "".join(
            rng.choice(vocab) + rng.choice(separators) for _ in range(n_words)
        )

    items = [
        *enumerate(map(generate_text, range(3, 14)), 5),
        (2, None),
        (3, "?!"),
        (None, generate_text(4)),
    ]
    items += [(9, generate_text(6)), (30, "漢字\u3000かな")]
    texts = [*EDGE_CASE_TEXTS, *map(generate_text, list(range(40)) * 3)]
    benchmark = create_df(spark, BENCHMARK_SCHEMA, *items, items[0])
    result = with_benchmark_hits(
        documents(spark, texts), benchmark, ["text"], 4, automaton_bytes
    )
    assert collect_by_doc_id(result, "n_words", "n_hit", "hit_words", "item_ids") == [
        find_benchmark_overlaps(text, items, 4) for text in texts
    ]


def test_hit_spans_locate_questions_and_answers_in_original_text(spark):
    benchmark = create_df(
        spark,
        "item_id string, question string, answer string",
        ("q1", "Who wrote it?", "Old Zoë"),
    )
    text = "😀 WHO -- wrote\nit... then, old  Zoë!"
    result = with_benchmark_hits(
        documents(spark, [text]), benchmark, ["question", "answer"]
    )
    ((spans, item_ids),) = collect_by_doc_id(result, "hit_spans", "item_ids")
    assert ([text[start:end] for start, end in spans], item_ids) == (
        ["WHO -- wrote\nit", "old  Zoë"],
        ["q1"],
    )


def test_only_contaminated_rows_are_dropped(spark):
    rows = [
        (1, "x one"),
        (1, "two y"),
        (1, "one two"),
        (None, "stone two"),
        (None, "stone two"),
        (2, None),
    ]
    docs = with_clashing_columns(
        create_df(spark, DOCUMENT_SCHEMA, *rows).coalesce(1), "n_hit", "item_id"
    )
    filtered_df = drop_contaminated(
        docs, create_df(spark, BENCHMARK_SCHEMA, (1, "one two"))
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.filter("NOT text <=> 'one two'")
    )
    assert_input_columns_preserved(filtered_df, docs)


def test_corpus_is_scanned_once_and_not_shuffled(spark, data_dir):
    docs, benchmark = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = get_final_plan(
        with_benchmark_hits(docs, benchmark)
        .filter("n_hit > 0")
        .select("doc_id", "item_ids")
    )
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("text_results("),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_additional_benchmark_parts_scan_only_candidate_documents(spark, monkeypatch):
    items = [
        (item_id, " ".join(generate_words(item_id, size)))
        for item_id, size in enumerate([3, 9, 10, 11, 40] * 4)
    ]
    texts = [" ".join(generate_words(100 + i, 50)) for i in range(200)]
    texts += [f"So: {' '.join(item.split()[-10:]).upper()}" for _, item in items]
    candidate_counts = []
    original_save = ScratchSpace.save

    def save_spy(scratch, df):
        saved = original_save(scratch, df)
        candidate_counts.extend([saved.count] * ("text" in df.columns))
        return saved

    monkeypatch.setattr(ScratchSpace, "save", save_spy)
    monkeypatch.setattr(decontamination, "PARTS_PER_SIEVE", 2)
    result = with_benchmark_hits(
        documents(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, *items),
        automaton_bytes=450,
    )
    assert collect_by_doc_id(result, "n_words", "n_hit", "hit_words", "item_ids") == [
        find_benchmark_overlaps(text, items, 10) for text in texts
    ]
    assert len(candidate_counts) == 2
    assert 0 < sum(candidate_counts) <= len(items)


def test_empty_tables(spark):
    result = with_benchmark_hits(
        documents(spark, ["a b"]), create_df(spark, BENCHMARK_SCHEMA)
    )
    assert collect_by_doc_id(result, "n_words", "n_hit") == [(2, 0)]
    assert with_benchmark_hits(
        create_df(spark, DOCUMENT_SCHEMA), create_df(spark, BENCHMARK_SCHEMA, (1, "a"))
    ).isEmpty()
