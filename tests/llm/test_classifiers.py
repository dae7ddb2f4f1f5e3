"""Tests for classifier accuracy on held-out data. The insults and sentences are synthetic."""

from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowmend.llm import jobs
from rowmend.llm.language_id import fit_language_model
from rowmend.llm.phrases import SPACE, PhraseScorer
from rowmend.llm.quality import QualityModel, drop_low_quality, fit_quality
from rowmend.llm.split_words import SplitWords
from rowmend.llm.string_kernel import NystromMap, SubsequenceKernel, fit_svm
from rowmend.llm.toxicity import fit_toxicity
from rowmend.llm.training import bounded_sample, is_held_out, labelled_texts
from rowmend.plans.workspace import Workspace
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows

LABELLED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, label int"


def held_out(spark, result, path):
    return result.where("held_out").join(spark.read.parquet(path), "doc_id").toPandas()


@pytest.mark.parametrize(
    ("job", "label", "least"),
    [(jobs.score_toxicity, "toxic", 0.9), (jobs.score_quality, "quality", 0.97)],
)
def test_per_class_recall_on_held_out_documents(spark, data_root, job, label, least):
    result = job(spark, f"{data_root}/sf0.1")
    predictions = held_out(spark, result, f"{data_root}/sf0.1/labels.parquet")
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    assert (predictions.predicted == predictions[label]).groupby(
        predictions[label]
    ).mean().min() >= least


def test_held_out_labels_do_not_affect_scores(spark, data_dir, tmp_path):
    workspace = Workspace(spark, data_dir)
    workspace.read("documents").write.parquet(f"{tmp_path}/documents.parquet")
    flipped = F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    workspace.read("labels").withColumn("quality", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_sorted_rows(
        jobs.score_quality(spark, str(tmp_path))
    ) == collect_sorted_rows(jobs.score_quality(spark, data_dir))


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
@pytest.mark.parametrize("labels", [[], [1, 1, 1], [0, 1, None, 0, 1, 7]])
def test_scores_all_texts_with_degenerate_training_data(spark, fit, labels):
    model = fit(
        create_df(
            spark,
            LABELLED_DOCUMENT_SCHEMA,
            *[(None, text, label) for text, label in zip(EDGE_CASE_TEXTS, labels)],
        )
    )
    docs = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS), "score")
    scores = collect_by_doc_id(model.score(docs), "score")
    assert scores[0] == scores[1] == scores[2] == min(scores)
    assert all(0 <= score <= 1 for score in scores)
    assert len(set(labels)) > 1 or max(scores) == pytest.approx(min(scores[3:]))
    assert model.score(create_df(spark, DOCUMENT_SCHEMA)).isEmpty()


def test_samples_are_bounded_and_exclude_ambiguous_labels(spark):
    docs = documents(spark, [f"text {i:05}" for i in range(100)])
    labels = create_df(
        spark,
        "doc_id long, y int",
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (None, 1),
        (500, 1),
    )
    assert collect_sorted_rows(
        labelled_texts(docs, labels, "y", 5).select("doc_id", "label")
    ) == [(1, 1), (4, 0)]
    duplicated_df = docs.union(docs).withColumn("label", F.lit(0))
    assert [
        bounded_sample(duplicated_df, *limits).count()
        for limits in [(7, 10_000), (70, 205)]
    ] == [7, 20]


class TestStringKernel:
    KERNEL = SubsequenceKernel()
    WORDS = ["idiot", "idiiot", "patio", "aaaaaa", "é", "straße", "radio"]

    def gram_by_definition(self):
        vectors = [Counter() for _ in self.WORDS]
        length = self.KERNEL.length
        for vector, word in zip(vectors, self.WORDS):
            for positions in combinations(range(len(word) + 2), length):
                if (
                    gap := positions[-1] - positions[0] + 1 - length
                ) <= self.KERNEL.max_gap:
                    vector["".join(f"^{word}$"[pos] for pos in positions)] += (
                        self.KERNEL.decay**gap
                    )
        gram = np.array(
            [
                [sum(left[key] * right[key] for key in left) for left in vectors]
                for right in vectors
            ]
        )
        return gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))

    def test_matches_definition_and_is_exact_on_landmarks(self):
        nystrom = NystromMap(self.KERNEL, self.WORDS)
        features = nystrom.coordinates(self.WORDS)
        assert nystrom.similarities(self.WORDS) == pytest.approx(
            self.gram_by_definition(), abs=1e-6
        )
        assert features @ features.T == pytest.approx(
            self.gram_by_definition(), abs=1e-5
        )

    def test_scorer_matches_optimal_svm_margins(self):
        nystrom = NystromMap(self.KERNEL, self.WORDS[:5])
        labels = np.array([1, 1, -1, -1, -1, -1, -1])
        features = nystrom.coordinates(self.WORDS)
        weights, bias = fit_svm(features, labels, np.full(len(labels), 10.0))
        margins = nystrom.scorer(weights, bias).margins(self.WORDS)
        assert margins == pytest.approx(features @ weights + bias, abs=1e-5)
        assert weights == pytest.approx(
            10 * (labels * np.maximum(1 - labels * margins, 0)) @ features, abs=1e-3
        )


def test_detects_obfuscated_insults_from_labelled_sentences(spark):
    insults = ["numbskull", "blockhead", "nincompoop"]
    clean_words = [
        "neighbour",
        "number",
        "skull",
        "block",
        "header",
        "companion",
        "teacher",
        "baker",
        "friend",
    ]
    prefixes = ["You are", "They are", "What", "Such", "Here is"]
    sentences = list(
        product(prefixes, ["a", "one", "some", "my"], insults + clean_words)
    )
    rows = [
        (doc_id, " ".join(words) + ".", int(words[-1] in insults))
        for doc_id, words in enumerate(sentences)
    ]
    model = fit_toxicity(create_df(spark, LABELLED_DOCUMENT_SCHEMA, *rows))
    obfuscated = ["NUMBSKULL", "n u m b s k u l l", "b.l.o.c.k.h.e.a.d", "nincom*poop"]
    obfuscated += [
        "blockkhead",
        "numbskul",
        "nincompooop",
        "numb skull",
        "Block head",
        "nin com poop",
        "bloc - khead",
    ]
    texts = [
        f"You are one {word}!"
        for word in obfuscated + ["numbers", "blocks", "skull", "company"]
    ]
    long_text = "Here is my friend. " * 5_000 + "What a blockhead."
    scores = collect_by_doc_id(
        model.score(documents(spark, [long_text, *texts])), "score"
    )
    assert [score >= 0.7 for score in scores] == [True] * (1 + len(obfuscated)) + [
        False
    ] * 4


def test_held_out_documents_stay_toxic_when_insults_are_padded_or_split(
    spark, data_dir
):
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_toxicity(
        labelled_texts(docs, labels.where(~is_held_out()), "toxic", 20_000)
    )
    toxic_df = docs.join(labels.where(is_held_out()).where("toxic = 1"), "doc_id")
    insertion_pattern = "|".join(
        rf"(?<=\b{word[:3]})(?={word[3:]}\b)"
        for word in model.insults.words.to_pylist()
    )
    variants = [
        toxic_df.withColumn(
            "text", F.regexp_replace("text", f"(?iU){insertion_pattern}", pad)
        )
        for pad in ("", "q", " ")
    ]
    baseline_count, padded_count, split_count = (
        model.score(variant).where("score >= 0.7").count() for variant in variants
    )
    assert min(padded_count, split_count) >= 0.9 * baseline_count > 0
    assert model.scorer.bias == pytest.approx(-1, abs=0.3)


def test_adjacent_words_seen_in_clean_texts_are_not_merged_into_insults(spark):
    suffix_labels = {
        "blockhead": 1,
        "numbskull": 1,
        "block head": 0,
        "numb toe": 0,
        "skull": 0,
        "baker": 0,
        "friend": 0,
    }
    sentences = product(
        ["You are", "They are", "What", "Such", "Here is"],
        ["a", "one", "some", "my"],
        suffix_labels,
    )
    rows = [
        (doc_id, " ".join(words), suffix_labels[words[-1]])
        for doc_id, words in enumerate(sentences)
    ]
    model = fit_toxicity(create_df(spark, LABELLED_DOCUMENT_SCHEMA, *rows))
    docs = documents(
        spark,
        ["Such a numb skull", "Such a block head", "They are numb", "skull"],
        partitions=1,
    )
    assert [
        score >= 0.7
        for score in collect_by_doc_id(model.score(docs.sort("doc_id")), "score")
    ] == [True, False, False, False]


def test_learns_toxic_phrases_made_of_clean_words(spark):
    # The phrases and their misspellings are synthetic. Each word in a phrase also occurs in clean sentences.
    toxic = ["drop dead", "go to hell", "crawl back in your hole", "blockhead"]
    clean = [
        "dead drop",
        "drop anchor",
        "play dead",
        "go to town",
        "road to hell",
        "crawl back in your bed",
    ]
    clean += [
        "step back in your hole",
        "rest",
        "sing a song",
        "stay for tea",
        "come home",
        "read on",
    ]
    rows = [
        (
            doc_id,
            " ".join(
                [
                    *generate_words(doc_id, 10, 200),
                    phrase,
                    *generate_words(1_000 + doc_id, 10, 200),
                ]
            ),
            int(phrase in toxic),
        )
        for doc_id, phrase in enumerate((toxic + clean) * 20)
    ]
    model = fit_toxicity(create_df(spark, LABELLED_DOCUMENT_SCHEMA, *rows))
    toxic_texts = [
        f"Oh, {phrase} today!" for phrase in [*toxic, "DROP - dead", "go to helll"]
    ]
    toxic_texts += ["Stay for tea. " * 5_000 + "Drop dead."]
    clean_texts = [f"Oh, {phrase} today!" for phrase in clean] + [
        "Let it drop. Dead leaves fall.",
        "Now drop",
        "dead",
        None,
    ]
    scores = collect_by_doc_id(
        model.score(
            documents(spark, toxic_texts + clean_texts, partitions=1).sort("doc_id")
        ),
        "score",
    )
    assert [score >= 0.7 for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)


def test_phrase_scorer_matches_brute_force():
    kernel = SubsequenceKernel(start_mark=SPACE, end_mark=SPACE)
    rng = np.random.default_rng(0)
    scorer = NystromMap(kernel, ["ab ba", "aaaa é ab", "b b"]).scorer(
        np.array([2.0, -1.0, 1.5]), -1.0
    )
    tokens = rng.choice(["", "b", "ab", "ba", "é", "aaaa"], 2_000).tolist()
    is_boundary = rng.random(2_000) < 0.1
    positions = [pos for pos, token in enumerate(tokens) if token]
    widths = (2, 3, 7)
    actual = PhraseScorer(scorer, widths).find(
        pa.array(tokens).dictionary_encode(), is_boundary, floor=-0.9
    )
    for width, (starts, phrases, _) in zip(widths, actual, strict=True):
        spans = [
            positions[start : start + width]
            for start in range(len(positions) - width + 1)
        ]
        windows = [
            (span[0], " ".join(tokens[pos] for pos in span))
            for span in spans
            if not is_boundary[span[0] : span[-1]].any()
        ]
        expected = [
            window for window in windows if scorer.margins([window[1]])[0] > -0.9
        ]
        assert list(zip(starts, phrases.to_pylist())) == expected
        assert 0 < len(expected) < len(windows)


def test_split_word_detection_matches_brute_force():
    words = ["ab", "abb", "baéab"]
    offsets = np.array([0, 0, 1, 40, 40, 43, 3_000, 3_000])
    tokens = (
        np.random.default_rng(0)
        .choice(["a", "b", "ab", "ba", "é", "éa"], offsets[-1])
        .tolist()
    )
    expected = [
        (start, words.index(joined))
        for doc_start, doc_end in pairwise(offsets)
        for start in range(doc_start, doc_end)
        for end in range(start + 2, min(start + 6, doc_end + 1))
        if (joined := "".join(tokens[start:end])) in words
    ]
    assert (
        sorted(
            zip(
                *SplitWords.of(words).find(
                    pa.array(tokens).dictionary_encode(), offsets
                )
            )
        )
        == expected
    )
    assert {word_index for _, word_index in expected} == {0, 1, 2}


def test_quality_model_matches_gaussian_posterior():
    features = np.random.default_rng(0).standard_normal((20_000, 3)) @ np.array(
        [[1, 0.5, 0], [0, 1, 0.5], [0, 0, 1]]
    )
    is_good = np.arange(len(features)) % 4 > 0
    features[is_good] = features[is_good] / 2 + 1
    densities = []
    for class_features in (features[~is_good], features[is_good]):
        deviations = features[:200] - class_features.mean(axis=0)
        covariance = np.cov(class_features.T)
        exponent = (
            -(deviations @ np.linalg.inv(covariance) * deviations).sum(axis=1) / 2
        )
        densities.append(
            len(class_features) * np.exp(exponent) / np.sqrt(np.linalg.det(covariance))
        )
    actual = QualityModel.of(features, is_good, pooling=0, sphering=0).chance_of_good(
        features[:200]
    )
    assert actual == pytest.approx(densities[1] / sum(densities), abs=0.005)


def test_drops_low_quality_documents_and_preserves_columns(spark, data_dir):
    good_text = "The river rose in the night, and by morning the lower fields lay under water. Nobody there was hurt."
    docs = with_clashing_columns(
        documents(spark, [good_text, "BUY!!! NOW$$$ " * 50]), "score", "_verdict"
    )
    filtered_df = drop_low_quality(
        docs, jobs.fit_quality_model(Workspace(spark, data_dir))
    )
    assert (filtered_df.columns, collect_by_doc_id(filtered_df, "text")) == (
        docs.columns,
        [good_text],
    )
    assert_input_columns_preserved(filtered_df, docs)


class TestLanguages:
    SENTENCES = {
        "en": "the weather is thoroughly nice and they think nothing of the thunder",
        "de": "der schöne Frühling ist nicht zwischen den Dächern zu sehen",
        "ru": "сегодня хорошая погода и все гуляют",
        "ja": "今日はとても良い天気ですね",
        "hi": "आज मौसम बहुत अच्छा है",
    }

    def test_accuracy_on_held_out_documents(self, spark, data_dir):
        predictions = held_out(
            spark,
            jobs.identify_languages(spark, data_dir),
            f"{data_dir}/documents.parquet",
        )
        assert (predictions.lang_pred == predictions.lang).mean() >= 0.95
        assert predictions.score.between(0, 1).all()

    def test_handles_multiple_scripts_more_than_eight_languages_and_edge_cases(
        self, spark
    ):
        dummy_languages = [(f"x{i}", chr(0x3B1 + i) * 9) for i in range(10)]
        train_df = create_df(
            spark,
            "lang string, text string",
            *self.SENTENCES.items(),
            *dummy_languages,
            (None, "the"),
            ("fr", None),
        )
        expected = {
            "THE thing": "en",
            "nicht schön": "de",
            "Погода!": "ru",
            "良い天気": "ja",
        }
        expected |= {"अच्छा मौसम": "hi", "κκκ": "x9", "12 ?": "und"}
        model = fit_language_model(train_df)
        docs = with_clashing_columns(
            documents(spark, [*expected, *EDGE_CASE_TEXTS]), "score"
        )
        actual = collect_by_doc_id(model.predict(docs), "lang_pred", "score")
        assert [lang for lang, _ in actual[: len(expected) + 3]] == [
            *expected.values(),
            "und",
            "und",
            "und",
        ]
        assert all(
            lang != "und" and 0 <= score <= 1
            for lang, score in actual[len(expected) + 3 :]
        )

    def test_saturated_bloom_filter_does_not_bias_prediction(self, spark):
        noise = " ".join(map("".join, product("bcdfg", "aeiou", "klmnp", "aeiou")))
        train_df = create_df(
            spark,
            "lang string, text string",
            ("noise", noise),
            ("ru", self.SENTENCES["ru"]),
        )
        model = fit_language_model(train_df, max_filter_bytes=2_048)
        assert model.false_positive_rates[0] > 0.7
        docs = documents(spark, ["вчера была хорошая погода, сегодня дети гуляют"])
        assert collect_by_doc_id(model.predict(docs), "lang_pred") == ["ru"]

    def test_empty_training_data_predicts_undetermined(self, spark):
        model = fit_language_model(create_df(spark, "lang string, text string"))
        assert collect_by_doc_id(
            model.predict(documents(spark, ["word"])), "lang_pred", "score"
        ) == [("und", 0)]
