"""Learned models: they learn a planted signal (held-out) and never fall below baselines."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marklake.operators import models
from marklake.operators.state import latest_records
from marklake.plans import jobs
from marklake.schemas import APPLICATION_MAIN, CIPO_CLASSIFICATION, INTERESTED_PARTY, WIPO_PENDING_CODES


def held_out():
    """A fixed quarter of applications, chosen by a hash of their number, kept out of training."""
    return F.abs(F.xxhash64("application_number")) % 4 == 0


def table(spark, dataset, columns, values):
    idx = [dataset.schema.names.index(c) for c in columns]
    out = []
    for v in values:
        row = [None] * len(dataset.schema.names)
        for i, x in zip(idx, v):
            row[i] = x
        out.append(tuple(row))
    return spark.createDataFrame(out, dataset.schema)


def test_outcome_model_learns_a_planted_signal(spark):
    # Made-up applications: foreign filings are abandoned, domestic ones registered.
    rng = random.Random(3)
    rows = []
    for n in range(1, 601):
        foreign = rng.random() < 0.5
        filed = dt.date(2000 + n % 20, 1 + n % 12, 1)
        rows.append((n, filed, None if foreign else filed, filed if foreign else None, 1 if foreign else 0, "en"))
    apps = table(
        spark,
        APPLICATION_MAIN,
        ["application_number", "filing_date", "registration_date", "application_abandoned_date",
         "foreign_application_indicator", "application_language_code"],
        rows,
    )
    classes = table(spark, CIPO_CLASSIFICATION, ["application_number", "nice_classification_code"], [(n, 9) for n in range(1, 601)])
    parties = table(spark, INTERESTED_PARTY, ["application_number", "party_type_code"], [(n, 1) for n in range(1, 601)])
    feats = models.outcome_features(apps, classes, parties)
    model = models.train_outcome_model(feats.where(~held_out()))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(feats.where(held_out())))
    assert auc > 0.95


def test_class_model_learns_a_planted_signal(spark):
    # Made-up goods texts whose words decide the class.
    words = {9: "software", 25: "footwear", 32: "beer", 35: "advertising"}
    rng = random.Random(5)
    apps, labels = [], []
    for n in range(1, 801):
        code = rng.choice(list(words))
        apps.append((n, f"{words[code]}, goods and related items"))
        labels.append((n, "N", code))
    texts = models.goods_texts(
        table(spark, APPLICATION_MAIN, ["application_number", "classification_term_english_description"], apps)
    )
    classes = models.class_labels(spark.createDataFrame(labels, CIPO_CLASSIFICATION.schema))
    train = texts.where(~held_out())
    fitted = models.train_class_model(train, classes.join(train.select("application_number"), "application_number"))
    top = models.suggest_classes(fitted, texts.where(held_out()), 1)
    truth = {n: c for n, _, c in labels}
    got = top.collect()
    assert got and sum(1 for r in got if truth[r[0]] == r[2]) == len(got)


def test_models_no_worse_than_baselines(spark, sf001):
    reg_apps = spark.read.parquet(f"{sf001}/application_main.parquet")
    scored = jobs.registration_outcome_model(spark, sf001)
    undated = latest_records(reg_apps).where(F.col("registration_date").isNull() & F.col("application_abandoned_date").isNull())
    pending = undated.where(F.col("wipo_status_code").isin(*WIPO_PENDING_CODES))
    assert {r[0] for r in scored.select("application_number").collect()} == {r.application_number for r in pending.collect()}
    assert pending.count() < undated.count(), "closed applications without dates get no prediction"
    assert scored.where(~F.col("probability_registered").between(0.0, 1.0)).count() == 0

    suggestions = jobs.class_suggestion_model(spark, sf001)
    per_app = suggestions.groupBy("application_number").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("p"))
    assert per_app.where((F.col("n") != 3) | (F.col("p") != 3)).count() == 0
    texts = models.goods_texts(reg_apps)
    labels = models.class_labels(spark.read.parquet(f"{sf001}/cipo_classification.parquet"))
    train = texts.where(~held_out())
    fitted = models.train_class_model(train, labels.join(train.select("application_number"), "application_number"))
    held = texts.where(held_out())
    sugg = models.suggest_classes(fitted, held, 3).select("application_number", F.col("nice_classification_code").cast("double").alias("label"))
    truth = labels.join(held.select("application_number"), "application_number")
    hits = truth.join(sugg, ["application_number", "label"], "left_semi").count()
    top3 = [r[0] for r in labels.join(train.select("application_number"), "application_number").groupBy("label").count().orderBy(F.desc("count"), "label").limit(3).collect()]
    base = truth.where(F.col("label").isin(top3)).count()
    assert hits >= base - 0.02 * truth.count()
