"""Tests for language identification accuracy and calibration on held-out texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.corpus import read_table
from starloom.llm.language import identify_language, train_language_model
from starloom.llm.queries import document_languages
from starloom.operators.columns import create_literal_df
from tests.comparison import assert_same_rows, rows_of
from tests.llm.conftest import SYLLABLES, generate_text

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(n, 60, language), language)
    for language in SYLLABLES
    for n in range(120)
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_ROWS, (None, "xx"), ("123", "xx"), ("unlabelled", None)]
    return train_language_model(
        create_literal_df(spark, rows, LABELLED_SCHEMA), steps=10_000
    )


def test_identifies_unseen_texts_with_calibrated_scores(frame, model):
    rows = [
        (generate_text(1000 + n, 1 if n > 20 else 40, language), language)
        for language in SYLLABLES
        for n in range(300)
    ]
    predictions = identify_language(frame(LABELLED_SCHEMA, rows), model).toPandas()
    is_correct = predictions.lang_pred == predictions.lang
    is_long = predictions.text.str.len() > 50
    assert model.languages == tuple(SYLLABLES)
    assert (is_correct & predictions.accepted)[is_long].all()
    assert predictions.score[~is_long].mean() == pytest.approx(
        is_correct[~is_long].mean(), abs=0.06
    )
    assert is_correct[predictions.accepted].mean() >= is_correct.mean()


def test_handles_edge_case_texts(frame, model):
    mixed_language_text = (
        f"{generate_text(1, 12_000, 'aa')} {generate_text(2, 40_000, 'bb')}"
    )
    texts = [
        None,
        "",
        "12 !?",
        "12 !?",
        "это совсем другой язык",
        generate_text(3, 30, "cc").upper(),
        mixed_language_text,
    ]
    docs = frame("text string", list(zip(texts))).withColumns(
        {"score": F.lit("old"), "verdict": F.lit(7)}
    )
    predictions = identify_language(docs, model)
    assert predictions.columns == ["text", "score", "verdict", "lang_pred", "accepted"]
    actual = rows_of(predictions.select("lang_pred", "accepted", "score"))
    assert actual[:4] == [("und", False, 0.0)] * 4
    assert actual[4][0] in model.languages and not actual[4][1]
    assert [row[:2] for row in actual[5:]] == [("cc", True), ("bb", True)]
    assert identify_language(docs.limit(0), model).count() == 0


def test_handles_empty_and_single_language_training_sets(frame):
    docs = frame(LABELLED_SCHEMA, [("some words", "aa")])
    for training_df, expected in (
        (docs.limit(0), ("und", 0.0, False)),
        (docs, ("aa", 1.0, True)),
    ):
        predictions = identify_language(
            docs, train_language_model(training_df, steps=10)
        )
        assert_same_rows(predictions.drop("text", "lang"), [expected])


def test_model_is_independent_of_partitioning(frame):
    docs = frame(LABELLED_SCHEMA, TRAINING_ROWS)
    baseline_model, repartitioned_model = (
        train_language_model(df, max_documents=60, steps=200)
        for df in (docs, docs.repartition(3))
    )
    assert np.array_equal(baseline_model.embeddings, repartitioned_model.embeddings)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions = (
        document_languages(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .toPandas()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.97
    assert held_out.accepted.mean() >= 0.97 and predictions.score.between(0, 1).all()
