"""Uniform per-group samples without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_copies(lookup: DataFrame) -> DataFrame:
    """The lookup with ``copy``, telling repeated rows apart."""
    return lookup.withColumn("copy", F.row_number().over(Window.partitionBy(*lookup.columns).orderBy(F.lit(1))))


def sample_per_state(enriched: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows of each non-NULL state_code, uniformly at random.

    Each row gets a pseudo-random key hashed from the seed and its content (a
    column such as ``copy`` tells equal rows apart); a
    group keeps its ``n`` smallest keys. Spark plans the row_number filter as a
    partial top-n before the shuffle (WindowGroupLimit), so a state holding a
    large share of rows sends at most ``n`` rows per map task.
    """
    cols = enriched.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    order = Window.partitionBy("state_code").orderBy(F.col("_key"), *[F.col(c) for c in cols])
    return (
        enriched.where(F.col("state_code").isNotNull())
        .withColumn("_key", key)
        .withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") <= n)
        .select(*cols)
    )
