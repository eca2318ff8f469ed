"""The learned quality score: held-out accuracy, and its fit against plain formulas."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boardlens.llm.jobs import document_quality_scores
from boardlens.llm.quality_model import features, fit_hinge, fit_quality_model, quality_score
from tests.conftest import tables_dir
from tests.llm.rows import documents, odd_texts, prose


def test_ngrams_of_texts():
    got = list(features(pa.array(["abab", "no no no yes", "", None, "x", "yes"])))
    pair = lambda text: text.encode()[0] << 8 | text.encode()[1]
    assert got[0].tolist() == [pair("ab"), pair("ba")]
    assert got[1][-2:].tolist() == [1 << 16, (1 << 16) + 1]
    assert [len(row) for row in got[2:]] == [0, 0, 0, 2]


def test_the_fit_minimises_the_hinge_loss():
    """No small step from the fitted weights lowers the loss that the model is defined by."""
    random.seed(5)
    texts = [prose(i, 5) if i % 2 else prose(i, 5).upper() + random.choice(["", "ab cd"]) for i in range(60)]
    good = np.array([i % 2 == 1 or i % 10 == 0 for i in range(60)])
    rows = list(features(pa.array(texts)))
    model = fit_hinge(rows, good, rounds=400)

    def loss(weights, intercept):
        total = (weights @ weights + intercept**2) / 2
        for row, label in zip(rows, good):
            scaled = model.ratios[row] / np.linalg.norm(model.ratios[row])
            total += max(0.0, 1 - (1 if label else -1) * (weights[row] @ scaled + intercept))
        return total

    least = loss(model.weights, model.intercept)
    used = np.unique(np.concatenate(rows))
    for seed in range(50):
        step = np.zeros(len(model.weights))
        step[used] = np.random.default_rng(seed).normal(size=len(used)) * 0.003
        assert loss(model.weights + step, model.intercept + step[used[0]]) > least - 1e-4


def test_held_out_documents_are_told_apart(spark):
    scored = document_quality_scores(spark, tables_dir("sf0.1"))
    labels = spark.read.parquet(tables_dir("sf0.1") + "/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).collect()
    assert {row[0] for row in rows} == {0, 1}
    assert all(row[1] > 0.95 for row in rows)


def test_odd_rows(spark):
    docs = documents(spark, odd_texts())
    labels = spark.createDataFrame([(4, 1), (6, 0), (6, 0), (1, 0), (None, 1), (99, 1), (5, None)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels)
    scores = docs.select(quality_score(F.col("text"), model)).collect()
    assert len(scores) == len(odd_texts()) and all(0 <= row[0] <= 1 for row in scores)
    nothing = fit_quality_model(docs, labels.limit(0))
    assert {row[0] for row in docs.select(quality_score(F.col("text"), nothing)).collect()} == {0.5}
    assert docs.limit(0).select(quality_score(F.col("text"), model)).count() == 0
