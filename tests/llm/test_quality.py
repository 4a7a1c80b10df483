"""The quality model: held-out accuracy, features and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from marklake.llm import quality
from marklake.llm.quality import (
    FEATURES,
    document_features,
    document_quality,
    fit_additive_model,
    keep_good_documents,
    text_features,
)


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).join(labels, "doc_id").where("held_out").select("quality", "predicted", "score").toPandas()
    assert len(rows) > 500
    recall = (rows.predicted == rows.quality).groupby(rows.quality).mean()
    assert recall.min() > 0.9
    assert rows.score.between(0, 1).all()


def test_interactions_are_learnt():
    """Neither feature alone tells the classes apart; together they do."""
    x = np.random.default_rng(3).random((4000, 2))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = fit_additive_model(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_features_of_single_texts():
    rows = text_features(pa.array(["Ab cd cd\ncd $9", None, "", " \n", "é"]))
    got = dict(zip(FEATURES, rows[0], strict=True))
    assert got["words"] == pytest.approx(np.log(6))
    assert got["capitals"] == pytest.approx(0.1) and got["symbols"] == pytest.approx(0.1)
    assert got["distinct_words"] == pytest.approx(3 / 5) and got["commonest_word"] == pytest.approx(3 / 5)
    assert np.isfinite(rows).all() and len(rows) == 5 and (rows[1] == rows[2]).all()


def test_odd_rows(spark):
    docs = [(1, "a good text", "x"), (None, None, None), (2, "", "y"), (2, "z " * 50_000, "y")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string")
    assert document_features(frame).count() == 4
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    one_class = spark.createDataFrame([(1, 1), (2, 1), (2, None), (None, 0)], "doc_id long, quality int")
    assert keep_good_documents(frame, none).count() == 4
    assert sorted(keep_good_documents(frame, one_class).collect(), key=str) == sorted(frame.collect(), key=str)
    assert keep_good_documents(frame.limit(0), one_class).count() == 0


def test_scores_beside_all_columns(spark):
    docs = spark.createDataFrame([(1, "some words.", 7.0), (None, None, 8.0), (1, "", 9.0)], "doc_id long, text string, quality_score double")
    model = quality.fit_additive_model(text_features(pa.array(["some words.", ""])).repeat(50, axis=0), np.repeat([1.0, 0.0], 50))
    scored = quality.add_quality_scores(docs, model)
    assert scored.columns == docs.columns and quality.add_quality_scores(docs.limit(0), model).count() == 0
    good, null, empty = (r.quality_score for r in sorted(scored.collect(), key=lambda r: -len(r.text or "")))
    assert 1 > good > 0.5 > null == empty > 0


def test_ids_keep_all_digits_beside_a_null(spark):
    docs = spark.createDataFrame([(9007199254740993, "some words."), (None, "more words.")], "doc_id long, text string")
    model = quality.fit_additive_model(np.zeros((2, len(quality.FEATURES))), np.array([0.0, 1.0]))
    scored = quality.with_quality_scores(quality.document_features(docs), model)
    assert {r.doc_id for r in scored.collect()} == {9007199254740993, None}


def test_sql_expressions_give_the_same_scores(spark):
    """Made-up texts with every kind of character, odd white space and repeats."""
    texts = ["Ab cd CD\ncd $9", None, "", " \n", "é É\u00a0x", "\x0b a-b [c] \\ {d}^_`|~ (e) \"f\" \x7f\x01", "x\n\nx\nX y\r\n" * 9, "0123 #%&*+/<=>@ .,;:!?'"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    features = text_features(pa.array(texts))
    found = quality.add_features(frame).orderBy("doc_id")
    assert np.allclose(found.toPandas()[FEATURES], features)
    model = fit_additive_model(np.random.default_rng(1).random((900, len(FEATURES))) * 3, np.arange(900) % 7 % 2.0)
    assert model.pairs
    assert np.allclose([r[0] for r in found.select(model.score_column()).collect()], model.scores(features))
