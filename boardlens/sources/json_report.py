"""Read written JSON-lines reports back into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COUNT_REPORT_SCHEMAS = {
    "starts_per_year": "start STRING, count BIGINT",
    "starts_per_year_per_state": "start STRING, state_code STRING, count BIGINT",
}


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report folder with a known schema, keeping the schema's column order.

    Keys left out of a line are NULL; no inference pass runs over the data.
    """
    return spark.read.schema(schema).json(path)
