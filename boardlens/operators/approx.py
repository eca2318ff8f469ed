"""Approximate aggregates: mergeable sketches instead of exact shuffles of values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlens.functions.text import ws_trim_lower


def distinct_phones_per_state(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct phones per state_code (about 1% error)."""
    return enriched.groupBy("state_code").agg(F.approx_count_distinct("phone", rsd=rsd).alias("phones"))


def duration_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of duration per state_code (rank error <= n/accuracy)."""
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return (
        enriched.where(F.col("duration").isNotNull())
        .groupBy("state_code")
        .agg(q.alias("q"))
        .select("state_code", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def frequent_software(enriched: DataFrame, share: float = 0.01, max_items: int = 10000) -> DataFrame:
    """Software keys with at least ``share`` of the rows, from a frequent-items sketch.

    A key above ``share`` can hold at most 1/share of the rows each, so the top
    ceil(1/share) keys of the sketch contain them all; the sketch's count error
    shrinks with ``max_items``.
    """
    keyed = enriched.where(F.col("software").isNotNull()).select(ws_trim_lower(F.col("software")).alias("k"))
    k = int(round(1 / share)) + 1
    sketch = keyed.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(k, {k}, {max_items})").alias("top"),
    )
    return (
        sketch.select("n", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.lit(share) * F.col("n"))
        .select(F.col("t.item").alias("software_key"), F.col("t.count").cast("long").alias("boards"))
    )
