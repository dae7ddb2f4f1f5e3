"""Tests that each pipeline stage applies its transformation and leaves other data unchanged."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rowmend.llm.scratch import save
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_all_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = save(stage(spark, docs, data_dir)).rows
    return results


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    """Return high-quality sample texts, with word order reversed so they share no passages with other texts."""
    high_quality_labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        "quality = 1"
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").filter(
        "n_chars BETWEEN 2000 AND 4000"
    )
    return [
        " ".join(row.text.split(" ")[::-1])
        for row in docs.join(high_quality_labels, "doc_id").orderBy("doc_id").take(6)
    ]


def test_injected_defects_are_removed_by_expected_stage(spark, data_dir, clean):
    passage = " ".join(clean[5].split()[60:120])
    benchmark_text = spark.read.parquet(f"{data_dir}/benchmark.parquet").first().text
    texts = [
        clean[0],
        "CLICK!!! HERE$$$ " * 80,
        clean[1],
        clean[1],
        clean[1] + " and more",
        f"{clean[2]} {passage}",
        f"{passage} {clean[3]}",
        f"{clean[4]} {benchmark_text}",
    ]
    docs = create_df(
        spark,
        SCHEMA,
        *[(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)],
    )
    results = run_all_stages(spark, docs, data_dir)
    assert [sorted(row.doc_id for row in df.collect()) for df in results.values()] == [
        [0, 2, 3, 4, 5, 6, 7],
        [0, 2, 5, 6, 7],
        [0, 2, 5, 6, 7],
        [0, 2, 5, 6],
        [0, 2, 5, 6],
    ]
    decontaminated_rows = results["decontamination"].orderBy("doc_id").collect()
    assert [row.text for row in decontaminated_rows] == [
        clean[0],
        clean[1],
        clean[2] + " ",
        clean[3],
    ]
    assert all(row.n_chars == len(row.text) for row in decontaminated_rows)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2], ids=["empty", "odd"])
def test_stages_preserve_schema_on_empty_and_edge_case_input(spark, data_dir, texts):
    rows = [(i % 5 or None, text, None, None, None) for i, text in enumerate(texts)]
    docs = with_clashing_columns(
        create_df(spark, SCHEMA, *rows, *rows),
        "score",
        "n_words",
        "ids",
        "_bytes_before",
    )
    *filtered_dfs, tokens = run_all_stages(spark, docs, data_dir).values()
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    assert tokens.count() == filtered_dfs[-1].count()


def test_run_returns_tokens_and_cleans_up_text_checkpoints(spark, data_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*"))
    tokens = corpus_pipeline.run(spark, data_dir)
    assert (
        0.6
        < tokens.count() / spark.read.parquet(f"{data_dir}/documents.parquet").count()
        < 0.9
    )
    assert tokens.filter(F.size("ids") != F.col("n_tokens")).isEmpty()
    assert all(
        "text" not in spark.read.parquet(str(path)).columns
        for path in set(checkpoint_dir.glob("*")) - existing_paths
    )
