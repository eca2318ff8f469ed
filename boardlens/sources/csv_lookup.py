"""The headerless two-column area-code lookup file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOOKUP_DDL = "area_code STRING, state_code STRING"


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``area_code,state_code`` lines by position, as text, with no header.

    Spaces are kept, no types are inferred, there is no quoting, and an empty
    field is NULL.
    """
    return (
        spark.read.schema(LOOKUP_DDL)
        .option("header", "false")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
