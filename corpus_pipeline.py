"""Five-stage pipeline that converts raw documents into training tokens.

Each stage is a function of ``(spark, docs, sf_dir)``. ``docs`` is the previous stage's output, and ``sf_dir``
contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves the
columns of ``docs``, regardless of their names. All stages accept empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.functions.names import unique_column_name
from rowmend.llm.decontamination import drop_contaminated
from rowmend.llm.jaccard_join import drop_near_duplicates
from rowmend.llm.jobs import load_default_tokenizer, fit_quality_model
from rowmend.llm.quality import drop_low_quality
from rowmend.llm.scratch import save
from rowmend.llm.substring_dedup import remove_repeated_passages
from rowmend.plans.workspace import Workspace
from rowmend.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, including those whose text is null or has no words."""
    return drop_low_quality(docs, fit_quality_model(Workspace(spark, sf_dir)))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster (80% Jaccard similarity on 5-word shingles).

    Identical rows count as duplicates. Rows whose text is null or has no words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 35-word sequence that occurs more than once, and drop documents that become empty.

    ``n_chars`` is recomputed for shortened text. Other rows, including those with null or empty text, are unchanged.
    """
    original_size_col = unique_column_name(docs, "_bytes_before")
    deduped_df = remove_repeated_passages(
        docs.withColumn(original_size_col, F.octet_length("text")), window=35
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(
            F.octet_length("text") < F.col(original_size_col), F.length("text")
        ).otherwise(F.col("n_chars"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.drop(original_size_col)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing 10 consecutive words of a benchmark item, or an entire shorter item. Null text is kept."""
    return drop_contaminated(
        docs, Workspace(spark, sf_dir).read("benchmark"), window=10
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` for each row. Null or empty text produces no tokens."""
    encoded_df = load_default_tokenizer().encode(docs.select("doc_id", "text"))
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage and discarding the previous one."""
    docs = Workspace(spark, sf_dir).read("documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = save(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.staged.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the tokens, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
