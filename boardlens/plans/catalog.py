"""Application-wide views: the record table, the lookup and the enriched rebinding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardlens.operators import enrich
from boardlens.sources.tables import area_codes, record_feed

RECORDS_VIEW = "bbs"
LOOKUP_VIEW = "area_code_state"


def publish_views(records: DataFrame, lookup: DataFrame) -> None:
    """Publish records and lookup as global temporary views (visible to every session)."""
    records.createOrReplaceGlobalTempView(RECORDS_VIEW)
    lookup.createOrReplaceGlobalTempView(LOOKUP_VIEW)


def rebind_enriched(spark: SparkSession) -> None:
    """Replace the record view with its enriched form, built from the two views."""
    records = spark.sql(f"SELECT * FROM global_temp.{RECORDS_VIEW}")
    lookup = spark.sql(f"SELECT * FROM global_temp.{LOOKUP_VIEW}")
    enrich.enrich(records, lookup).createOrReplaceGlobalTempView(RECORDS_VIEW)


def global_view_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the views, rebind ``bbs`` to the enriched rows and read it with SQL."""
    records = enrich.parse_records(record_feed(spark, tables_dir).select("line_id", "body"))
    publish_views(records, area_codes(spark, tables_dir))
    rebind_enriched(spark)
    return spark.sql(f"SELECT * FROM global_temp.{RECORDS_VIEW}")
