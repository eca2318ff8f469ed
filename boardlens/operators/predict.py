"""Predict a region label for records whose area code the lookup lacks.

A categorical naive Bayes model, trained and applied with DataFrame
aggregations and joins only (no model or vocabulary is gathered on the Spark driver):

* training rows are enriched records: features (area code, its two-digit
  prefix, self-reported state, city; a missing value is its own category) and
  the lookup's label;
* the model is the count of rows per label and per (feature, value, label);
* a record scores each label as
  log P(label) + sum over features of log((count + a) / (label rows + a * values)),
  written as a per-label base score (every count zero) plus a bonus
  log((count + a) / a) for each (feature, value, label) the record shares
  with the training rows.

The prediction is the best of the co-occurring labels (base + bonus) and the
best label overall by base score, which stands for every label that shares no
value with the record. Labels are scored once for each combination of values that
occurs, however many records share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardlens.session import ensure_checkpoint_dir

FEATURES = ("area_code", "area_prefix", "state", "city")
MISSING = "\u0000"


def feature_rows(records: DataFrame, kept_col: str) -> DataFrame:
    """(kept column, feature, value) for every feature of every record."""
    with_prefix = records.withColumn("area_prefix", F.substring(F.col("area_code"), 1, 2))
    pairs = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f).cast("string"), F.lit(MISSING)).alias("value")) for f in FEATURES]
    )
    return with_prefix.select(kept_col, F.explode(pairs).alias("fv")).select(kept_col, "fv.feature", "fv.value")


def train(labelled: DataFrame, alpha: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Model tables from rows with the features and ``label``.

    Returns (labels, bonuses): the base score of each label, and the log bonus
    of each observed (feature, value, label).
    """
    fv = feature_rows(labelled.where(F.col("label").isNotNull()), "label")
    # The counts are small (values x labels) and feed every model table; store them once.
    ensure_checkpoint_dir(labelled.sparkSession)
    counts = fv.groupBy("feature", "value", "label").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    vocab = counts.groupBy("feature").agg(F.count_distinct("value").alias("v"))
    per_label_feature = counts.groupBy("feature", "label").agg(F.sum("c").alias("n"))
    unseen = per_label_feature.join(vocab, "feature").groupBy("label").agg(
        F.sum(F.log(F.lit(alpha) / (F.col("n") + F.lit(alpha) * F.col("v")))).alias("unseen"),
        F.max("n").alias("n_label"),
    )
    prior = F.log(F.col("n_label") / F.sum("n_label").over(Window.partitionBy()))
    labels = unseen.select("label", (prior + F.col("unseen")).alias("base"))
    bonuses = counts.select("feature", "value", "label", F.log((F.col("c") + F.lit(alpha)) / F.lit(alpha)).alias("bonus"))
    return labels, bonuses


def predict(records: DataFrame, labels: DataFrame, bonuses: DataFrame, id_col: str = "line_id") -> DataFrame:
    """(id, predicted, score) for every record."""
    combination = F.struct("area_code", "state", "city").alias("combination")
    combinations = records.select(combination).distinct().select("combination", "combination.*")
    fallback = labels.orderBy(F.col("base").desc(), F.col("label").asc()).first()
    shared = (
        feature_rows(combinations, "combination")
        .join(bonuses, ["feature", "value"])
        .groupBy("combination", "label")
        .agg(F.sum("bonus").alias("bonus"))
        .join(labels, "label")
        .select("combination", "label", (F.col("base") + F.col("bonus")).alias("score"))
    )
    best = shared.groupBy("combination").agg(F.max(F.struct("score", "label")).alias("best"))
    ids = records.select(id_col, combination).distinct()
    use_shared = F.col("best.score") >= F.lit(fallback["base"])
    return ids.join(best, "combination", "left").select(
        id_col,
        F.when(use_shared, F.col("best.label")).otherwise(F.lit(fallback["label"])).alias("predicted"),
        F.when(use_shared, F.col("best.score")).otherwise(F.lit(fallback["base"])).alias("score"),
    )
