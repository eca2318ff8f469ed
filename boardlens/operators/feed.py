"""Quality checks and clean-up of the JSON-lines record feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.functions.records import RECORD_FIELDS, area_code, parse_record
from boardlens.functions.years import strict_int
from boardlens.operators.enrich import lookup_codes

REASONS = ("malformed", "missing_phone", "unknown_area_code", "bad_year")


def with_record(feed: DataFrame) -> DataFrame:
    """Feed rows plus is_object and the record fields (NULL unless the body is an object).

    One JSON parse per body gives both the fields and the object test.
    """
    parsed = feed.withColumn("_parsed", parse_record(F.col("body")))
    fields = {name: F.col("_parsed").getField(name) for name in RECORD_FIELDS}
    return parsed.withColumns({"is_object": F.col("_parsed").isNotNull(), **fields}).drop("_parsed")


def _with_known_code(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    known = lookup_codes(lookup).withColumn("code_known", F.lit(True))
    return rows.withColumn("area_code", area_code(F.col("phone"))).join(known, "area_code", "left").withColumn(
        "code_known", F.coalesce(F.col("code_known"), F.lit(False))
    )


def validate(feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Feed rows with ``reason``: the first check each row fails, or NULL when it passes."""
    rows = _with_known_code(with_record(feed), lookup)
    phone = F.col("phone")
    bad_year = (F.col("start").isNotNull() & strict_int(F.col("start")).isNull()) | (
        F.col("end").isNotNull() & strict_int(F.col("end")).isNull()
    )
    reason = (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(phone.isNull() | (phone == ""), F.lit("missing_phone"))
        .when(~F.col("code_known"), F.lit("unknown_area_code"))
        .when(bad_year, F.lit("bad_year"))
    )
    return rows.withColumn("reason", reason)


def split_checked(feed: DataFrame, lookup: DataFrame, root: str) -> None:
    """Check the feed and write all rows with their ``reason`` in one pass.

    Failing rows go to ``<root>/outcome=quarantine``, the others, whose reason is NULL,
    to ``<root>/outcome=passed``.
    """
    checked = validate(feed.select("line_id", "source", "written_at", "body"), lookup)
    outcome = F.when(F.col("reason").isNull(), "passed").otherwise("quarantine").alias("outcome")
    checked.select("line_id", "source", "written_at", "body", "reason", outcome).write.partitionBy("outcome").parquet(root)


def read_checked(spark: SparkSession, root: str) -> DataFrame:
    """Both outcomes of :func:`split_checked`, told apart by column ``outcome``; either may be empty."""
    return spark.read.schema("line_id BIGINT, source STRING, written_at TIMESTAMP, body STRING, reason STRING, outcome STRING").parquet(root)


def quality_per_source(feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per written file: lines, malformed, missing phone, unknown code and time range."""
    rows = _with_known_code(with_record(feed.select("source", "written_at", "body")), lookup)
    phone = F.col("phone")
    obj = F.col("is_object")
    missing = obj & (phone.isNull() | (phone == ""))
    unknown = obj & phone.isNotNull() & (phone != "") & ~F.col("code_known")
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~obj, 1)).alias("malformed"),
        F.count(F.when(missing, 1)).alias("missing_phone"),
        F.count(F.when(unknown, 1)).alias("unknown_code"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )


def repeated_phones(feed: DataFrame) -> DataFrame:
    """Phones on two or more feed lines, with distinct bodies and names among them."""
    parsed = parse_record(F.col("body"))
    rows = feed.select("body", parsed.getField("phone").alias("phone"), parsed.getField("name").alias("name"))
    rows = rows.where(F.col("phone").isNotNull() & (F.col("phone") != ""))
    return (
        rows.groupBy("phone")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("body").alias("bodies"),
            F.count_distinct("name").alias("names"),
        )
        .where(F.col("records") >= 2)
    )


def dedupe_bodies(feed: DataFrame) -> DataFrame:
    """One row per distinct body text: the copy with the smallest line_id."""
    first = F.min(F.struct("line_id", "source", "written_at")).alias("first")
    return feed.groupBy("body").agg(first).select("first.line_id", "first.source", "first.written_at", "body")
