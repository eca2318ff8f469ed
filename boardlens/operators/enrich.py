"""Record enrichment: area code, years active and the lookup's region label.

The lookup is a reference table of a few hundred rows that does not grow with
the record feed. The join carries no broadcast hint: Spark broadcasts the side
whose measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE
re-checks the size at run time), and falls back to a shuffle join otherwise,
where AQE's skew handling splits a hot area code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlens.functions.records import RECORD_SCHEMA, area_code, parse_record
from boardlens.functions.years import duration

ENRICHED_COLUMNS = (
    "line_id", "area_code", "city", "state", "end", "start", "name", "phone",
    "software", "sysop", "duration", "state_code",
)


def parse_records(feed: DataFrame) -> DataFrame:
    """Typed records (line_id plus the nine record fields) from feed bodies."""
    return feed.select("line_id", parse_record(F.col("body")).alias("record")).select("line_id", "record.*")


def derive_fields(records: DataFrame) -> DataFrame:
    """Append area_code and replace duration with the years-active rule."""
    return records.withColumns(
        {"area_code": area_code(F.col("phone")), "duration": duration(F.col("start"), F.col("end"))}
    )


def with_area_code(records: DataFrame) -> DataFrame:
    """Append the area code of each record's phone."""
    return records.withColumn("area_code", area_code(F.col("phone")))


def join_area_state(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner equi-join on exact area_code; one row per matching lookup row.

    The key comes first, as in a USING join. NULL or unknown codes drop out.
    """
    return records.join(lookup.select("area_code", "state_code"), on="area_code", how="inner")


def enrich(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Derive fields and attach state_code, in the enriched column order."""
    joined = join_area_state(derive_fields(records), lookup)
    keep = [c for c in ENRICHED_COLUMNS if c in joined.columns]
    return joined.select(*keep)


def enrich_feed(feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Enriched rows straight from record-feed rows (line_id, body)."""
    return enrich(parse_records(feed), lookup)


def lookup_codes(lookup: DataFrame) -> DataFrame:
    """Distinct area codes the lookup knows."""
    return lookup.select("area_code").where(F.col("area_code").isNotNull()).distinct()


__all__ = [
    "ENRICHED_COLUMNS", "RECORD_SCHEMA", "parse_records", "derive_fields",
    "join_area_state", "enrich", "enrich_feed", "lookup_codes",
]
