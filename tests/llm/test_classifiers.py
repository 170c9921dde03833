"""Tests for the toxicity and language classifiers: parity with reference implementations and held-out accuracy."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from lakemart.llm.corpus import read_corpus_table
from lakemart.llm.jobs import document_languages, fit_toxicity_model, toxicity_scores
from lakemart.llm.language_id import LanguageProfiles, ProfileSpace
from lakemart.llm.text_cnn import CnnSettings, TextCnn
from lakemart.llm.toxicity import (
    SampleLimits,
    ToxicityModel,
    calibrate_thresholds,
    select_training_sample,
)
from lakemart.session import create_local_dataframe
from tests.compare import to_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

SMALL_CNN_SETTINGS = CnnSettings(
    buckets=2**12, steps=600, learning_rate=0.02, embedding_rate=0.2
)


def test_gradients_match_finite_differences():
    network = TextCnn.blank(SMALL_CNN_SETTINGS)
    labels = np.array([1, 0, 1])
    network.embeddings[1:] = np.random.default_rng(14).normal(
        0, 0.3, network.embeddings[1:].shape
    )
    rows, offsets = SMALL_CNN_SETTINGS.table_rows(
        pa.array(["one two three four", "five six", "seven"])
    )
    dense_grads, embedding_indices, word_grads = network.gradients(
        rows, offsets, labels
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(
        embedding_grads,
        embedding_indices,
        np.broadcast_to(word_grads, (len(embedding_indices), *word_grads.shape)),
    )

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.probabilities(rows, offsets))).mean()

    weights = (
        network.kernels,
        network.biases,
        network.weights,
        network.intercept,
        network.embeddings,
    )
    for weight, gradient in zip(weights, (*dense_grads, embedding_grads), strict=True):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        weight[index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[index], rel=0.02
        )
        weight[index] -= 1e-3


def test_wide_filters_learn_word_order():
    texts = [
        f"text {i % 7} {bigram} end"
        for i in range(40)
        for bigram in ("red fox", "fox red")
    ]
    rows, offsets = SMALL_CNN_SETTINGS.table_rows(pa.array(texts))
    labels = np.arange(len(texts)) % 2
    network = TextCnn.blank(SMALL_CNN_SETTINGS).fit(pa.array(texts), labels)
    assert ((network.probabilities(rows, offsets) >= 0.5) == labels).all()


def test_detects_toxicity_in_held_out_documents(spark, sample_dir):
    predictions_df = toxicity_scores(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    counts = {
        row[:2]: row[2]
        for row in to_sorted_rows(
            predictions_df.filter("held_out").groupBy("toxic", "predicted").count()
        )
    }
    assert counts[1, 1] >= 3 * counts.get((1, 0), 0) and counts[
        0, 0
    ] >= 30 * counts.get((0, 1), 0)


def test_toxicity_score_depends_only_on_full_text(spark, sample_dir):
    # The insults are synthetic test data.
    texts = [
        *EDGE_CASE_TEXTS,
        "the of and " * 50_000,
        "the of and " * 50_000 + "stupid idiot",
    ]
    predictions_df = fit_toxicity_model(spark, sample_dir).judge(
        documents(spark, enumerate(texts + texts))
    )
    scores = [
        score for _, score in to_sorted_rows(predictions_df.select("doc_id", "score"))
    ]
    assert scores[: len(texts)] == pytest.approx(scores[len(texts) :]) and scores[
        0
    ] == pytest.approx(scores[1])
    assert (
        all(0 <= score < 0.5 for score in scores[: len(texts) - 1])
        and 0.5 < scores[-1] <= 1
    )


def test_save_and_load_preserve_predictions(spark, tmp_path):
    rows = [
        (doc_id, f"text {doc_id} {word}", word)
        for doc_id, word in enumerate(["kala", "mine"] * 10)
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    )
    model = ToxicityModel.fit(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"), SMALL_CNN_SETTINGS
    )
    model.save(spark, f"{tmp_path}/toxicity")
    assert to_sorted_rows(
        ToxicityModel.load(spark, f"{tmp_path}/toxicity").judge(docs)
    ) == to_sorted_rows(model.judge(docs))

    LanguageProfiles.fit(docs, ProfileSpace(dimensions=512, gram=2)).save(
        spark, f"{tmp_path}/languages"
    )
    prediction_col = LanguageProfiles.load(spark, f"{tmp_path}/languages").identify(
        spark, "text"
    )
    assert docs.filter(prediction_col["language"] == F.col("lang")).count() == len(rows)


def test_training_sample_respects_per_label_limits(spark):
    docs = documents(spark, [(doc_id, f"text {doc_id:05}") for doc_id in range(500)])
    labels_df = create_local_dataframe(
        spark,
        [(doc_id, int(doc_id < 100)) for doc_id in range(500)],
        "doc_id bigint, toxic int",
    )
    for limits, rows_per_label in (
        (SampleLimits(texts=30), 30),
        (SampleLimits(bytes=205), 20),
        (SampleLimits(bytes=5), 0),
    ):
        assert (
            to_sorted_rows(
                select_training_sample(docs, labels_df, limits).select("toxic")
            )
            == [(0,)] * rows_per_label + [(1,)] * rows_per_label
        )


def test_calibrates_threshold_per_language(spark):
    scores = {
        "high": (0.7, 0.95),
        "low": (0.05, 0.21),
        "usual": (0.1, 0.9),
        None: (0.9, 0.99),
    }
    rows = [
        (lang, score, toxic)
        for lang, pair in scores.items()
        for toxic, score in enumerate(pair)
    ] * 10
    rows += [("rare", 0.9, 0)]
    thresholds = calibrate_thresholds(
        create_local_dataframe(spark, rows, "lang string, score double, toxic int")
    )
    assert thresholds == {"high": 0.72, "low": 0.2, "usual": 0.5, "rare": 0.5}


def test_untrained_model_rejects_nothing_unless_language_threshold_is_lowered(spark):
    rows = [(1, "x", "strict"), (2, "x", "other"), (3, "x", None)]
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    )
    untrained_model = ToxicityModel.fit(
        docs,
        create_local_dataframe(
            spark, [(1, None), (None, 1)], "doc_id bigint, toxic int"
        ),
        SMALL_CNN_SETTINGS,
    )
    assert untrained_model.drop_rejected(docs).count() == 3
    assert (
        to_sorted_rows(
            replace(untrained_model, thresholds={"strict": 0.02}).drop_rejected(docs)
        )
        == rows[1:]
    )


@pytest.mark.parametrize("gram", [1, 3, 4])
def test_profile_equals_sum_of_ngram_vectors(gram):
    space = ProfileSpace(dimensions=64, gram=gram)
    texts = ["Abc, abc  cba!", "", "é", "12", "東京 नमस्ते", "x" * 500]
    for text, profile in zip(
        texts,
        space.bundle(pa.array(texts), np.arange(len(texts)), len(texts)),
        strict=True,
    ):
        normalized = regex.sub(r"[^\p{L}\p{M}]+", " ", f" {text.lower()} ")
        vectors = [space.letter_vector(ord(letter)) for letter in normalized]
        ngrams = (
            vectors[start : start + gram] for start in range(len(vectors) - gram + 1)
        )
        ngram_vectors = (
            math.prod(map(np.roll, ngram, reversed(range(gram)))) for ngram in ngrams
        )
        assert (profile == sum(ngram_vectors, np.zeros(64, int))).all()
        assert (profile == space.bundle(pa.array([text]), np.zeros(1, int), 1)).all()


def test_identifies_languages_of_held_out_documents(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        >= 0.97
    )


def test_prototypes_are_partition_independent_and_texts_without_letters_are_undetermined(
    spark,
):
    rows = [
        ("aa", "kala kalo"),
        ("aa", None),
        ("bb", "mine minu"),
        ("cc", "mine minu"),
        (None, "kala"),
    ]
    train_df = create_local_dataframe(spark, rows, "lang string, text string")
    profiles = LanguageProfiles.fit(train_df.repartition(4))
    assert (
        profiles.prototypes == LanguageProfiles.fit(train_df.coalesce(1)).prototypes
    ).all()

    docs = documents(
        spark, enumerate(["KALA " * 10**6, "mine minu", None, "", "12 ?! \u0301"])
    )
    predictions = to_sorted_rows(
        docs.withColumn("nearest", profiles.identify(spark, "text")).select(
            "doc_id", "nearest.*"
        )
    )
    assert [language for _, language, _ in predictions] == [
        "aa",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert [score for *_, score in predictions[1:]] == [1, 0, 0, 0]
    with pytest.raises(ValueError, match="more than 2"):
        LanguageProfiles.fit(train_df, most_languages=2)
