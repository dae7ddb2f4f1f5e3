"""Predefined jobs that run each operator on a full table in ``data_dir``, replacing long outputs with digests."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.llm import warc
from rowmend.llm.bpe import BpeTokenizer
from rowmend.llm.chat import render_per_participant
from rowmend.llm.decontamination import with_benchmark_hits
from rowmend.llm.jaccard_join import with_near_duplicate_groups
from rowmend.llm.language_id import fit_language_model
from rowmend.llm.neighbours import nearest_neighbours
from rowmend.llm.quality import QualityModel, fit_quality
from rowmend.llm.substring_dedup import with_repeated_passages
from rowmend.llm.toxicity import fit_toxicity
from rowmend.llm.training import is_held_out, labelled_texts
from rowmend.plans.workspace import Workspace

TOKENIZER_FILE = "word_bpe_49k.json"

TRAINING_DOCUMENTS = 20_000
"""Maximum number of labelled documents used to train a classifier."""


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training split and score every document."""
    workspace = Workspace(spark, data_dir)
    model = fit_toxicity(_read_training_texts(workspace, "toxic"))
    return _select_predictions(model.score(_read_documents(workspace)), threshold=0.7)


def find_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = Workspace(spark, data_dir).read("embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"), count=5)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read them back and return the payload index."""
    workspace = Workspace(spark, data_dir)
    archive_dir = f"{workspace.folder}/archives"
    warc.write_archives(
        warc.chunk_records(warc.build_page_records(workspace.read("pages"))),
        archive_dir,
        in_order=True,
    )
    index = warc.build_payload_index(warc.read_archives(spark, archive_dir))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the training split and predict every document's language."""
    workspace = Workspace(spark, data_dir)
    model = fit_language_model(workspace.read("documents").filter(~is_held_out()))
    return model.predict(_read_documents(workspace)).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents with at least 90% Jaccard similarity on three-word shingles."""
    groups = with_near_duplicate_groups(
        _read_documents(Workspace(spark, data_dir)), shingle_words=3, percent=90
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning the token count and SHA-256 digests of both results."""
    encoded = load_default_tokenizer().encode(
        _read_documents(Workspace(spark, data_dir)), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(" ", F.col("ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality classifier on the training split and score every document."""
    workspace = Workspace(spark, data_dir)
    return _select_predictions(
        fit_quality_model(workspace).score(_read_documents(workspace)), threshold=0.5
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once per participant, with loss spans for training."""
    return render_per_participant(Workspace(spark, data_dir).read("conversations"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    workspace = Workspace(spark, data_dir)
    return with_benchmark_hits(
        _read_documents(workspace), workspace.read("benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every duplicated 35-word sequence and return a digest of each document's remaining words."""
    deduped = with_repeated_passages(
        _read_documents(Workspace(spark, data_dir)), window=35
    )
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), whitespace_pattern, " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256(normalised_text).alias("kept_sha256")
    )


def fit_quality_model(workspace: Workspace) -> QualityModel:
    """Fit the quality classifier on the training split."""
    return fit_quality(_read_training_texts(workspace, "quality"))


def load_default_tokenizer(folder: str | None = None) -> BpeTokenizer:
    """Load `TOKENIZER_FILE` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return BpeTokenizer.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _read_documents(workspace: Workspace) -> DataFrame:
    return workspace.read("documents").select("doc_id", "text")


def _read_training_texts(workspace: Workspace, label: str) -> DataFrame:
    return labelled_texts(
        _read_documents(workspace),
        workspace.read("labels").filter(~is_held_out()),
        label,
        TRAINING_DOCUMENTS,
    )


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
