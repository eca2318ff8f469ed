"""Score the quality of texts with a linear model trained on labelled ones.

Naive Bayes support vectors: a text is the set of its n-grams, each scaled by how
much more common it is among good texts than among bad ones (the log of the ratio
of its counts). On these scaled indicators a linear model with hinge loss is
fitted by dual coordinate descent.

The n-grams are byte pairs, and runs of up to ``MAX_RUN`` words that each repeat
the word before, so that letters, symbols and monotony all count. There is a fixed
number of them, so a model is small, however many texts it saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlens.llm.words import coded_words, text_slices

MAX_RUN = 8
N_FEATURES = (1 << 16) + MAX_RUN


class QualityModel(NamedTuple):
    """Log-count ratios of all n-grams, the fitted weight of each, and the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        """How far each text lies on the good side."""
        products, squares = self.ratios * self.weights, self.ratios**2
        return np.array([products[f].sum() / _size(squares[f]) for f in features(texts)]) + self.intercept


def _size(squares: np.ndarray) -> float:
    return float(np.sqrt(squares.sum())) or 1.0


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text, as numbers below N_FEATURES; NULL texts have none."""
    starts, codes, _ = coded_words(texts)
    repeated = np.concatenate(([0], np.cumsum(codes[1:] == codes[:-1]), [0]))
    for text, start, end in zip(texts, starts, starts[1:]):
        text = np.frombuffer(text.as_buffer() or b"", np.uint8).astype(np.uint16)
        pairs = np.unique(text[:-1] << np.uint16(8) | text[1:]).astype(np.int64)
        longest = 0
        same = repeated[start:end]
        while longest < MAX_RUN and len(same) > longest + 1 and (same[longest + 1 :] - same[: -longest - 1] == longest + 1).any():
            longest += 1
        yield np.concatenate([pairs, (1 << 16) + np.arange(longest)])


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, rounds: int = 20, cost: float = 1.0) -> QualityModel:
    """Fit a model to the n-grams of texts and whether each is good."""
    counts = np.ones((2, N_FEATURES))
    for row, label in zip(rows, good):
        counts[int(label), row] += 1
    shares = counts / (np.bincount(good.astype(int), minlength=2)[:, None] + 2)
    ratios = np.log(shares[1] / shares[0])
    values = [ratios[row] / _size(ratios[row] ** 2) for row in rows]
    signs = np.where(good, 1.0, -1.0)
    weights, intercept, duals = np.zeros(N_FEATURES), 0.0, np.zeros(len(rows))
    random = np.random.default_rng(0)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            # The best value of one dual variable, the others fixed; rows have length 1, the intercept adds 1.
            slack = 1 - signs[i] * (weights[rows[i]] @ values[i] + intercept)
            dual = min(max(duals[i] + slack / 2, 0.0), cost)
            if step := (dual - duals[i]) * signs[i]:
                weights[rows[i]] += step * values[i]
                intercept += step
                duals[i] = dual
    return QualityModel(ratios, weights, intercept)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_texts: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> QualityModel:
    """Train on the labelled documents: ``labels`` has their ids and 1 for good, 0 for bad.

    Labels are drawn at random down to about ``max_texts``, which bounds the join,
    and one task fits the model to the n-grams of their documents. Rows without id
    or label are ignored. Without any labelled document every text scores 0.5.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("boolean").alias("good")).where("id IS NOT NULL AND good IS NOT NULL")
    known = known.sample(min(1.0, max_texts / max(known.count(), 1)), seed=0)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(known, "id")

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in text_slices(batch["text"]):
                rows = pa.array([row.astype(np.int32) for row in features(part)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([rows, batch["good"].slice(start, len(part))], ["ngrams", "good"])
                start += len(part)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, good = [], []
        for batch in batches:
            rows += [row.values.to_numpy() for row in batch["ngrams"]]
            good += batch["good"].to_pylist()
        model = fit_hinge(rows, np.array(good, bool))
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.ratios]), pa.array([model.weights]), pa.array([model.intercept])], ["ratios", "weights", "intercept"]
        )

    # A document id that many rows share must not fill the one task.
    rows = texts.select("text", "good").mapInArrow(numbers, "ngrams array<int>, good boolean").limit(2 * max_texts)
    fitted = rows.repartition(1).mapInArrow(fit, "ratios array<double>, weights array<double>, intercept double").first()
    if fitted is None:
        return fit_hinge([], np.zeros(0, bool))
    return QualityModel(np.array(fitted.ratios), np.array(fitted.weights), fitted.intercept)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The chance that a text is good, from 0 to 1; NULL is read as an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = np.concatenate([np.zeros(0), *(model.margins(part) for part in text_slices(texts))])
        return pa.array(1 / (1 + np.exp(-margins)))

    return score(text)
