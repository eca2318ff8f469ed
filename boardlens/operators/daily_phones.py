"""Distinct phones of any span of days, from one stored summary per day and region.

A summary is a HyperLogLog sketch: it has a bounded size, and the union of the
sketches of several days counts a phone named on each of them once. A span is
answered from the summaries alone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2**14 registers: a standard error of about 0.7 %.
SKETCH_SIZE = 14


def daily_summaries(enriched: DataFrame) -> DataFrame:
    """One row per (day, state_code) with the sketch of its phones, from rows with written_at (UTC days)."""
    day = F.to_date("written_at").alias("day")
    return enriched.select(day, "state_code", "phone").groupBy("day", "state_code").agg(
        F.hll_sketch_agg("phone", F.lit(SKETCH_SIZE)).alias("phones")
    )


def _estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("phones")).alias("phones")


def phones_in_span(summaries: DataFrame, first_day: datetime.date, last_day: datetime.date) -> DataFrame:
    """Distinct phones per state_code from ``first_day`` to ``last_day``, both included."""
    return summaries.where(F.col("day").between(first_day, last_day)).groupBy("state_code").agg(_estimate())


def phones_in_rolling_spans(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Distinct phones per (last_day, state_code) of every span of ``days`` days that ends within the data."""
    newest = summaries.select(F.max("day").alias("newest"))
    spans = summaries.crossJoin(F.broadcast(newest)).select(
        F.explode(F.sequence("day", F.least(F.date_add("day", days - 1), "newest"))).alias("last_day"), "state_code", "phones"
    )
    return spans.groupBy("last_day", "state_code").agg(_estimate())
