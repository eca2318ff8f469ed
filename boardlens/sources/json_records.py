"""Typed reads of JSON-lines board records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.functions.records import parse_record


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines record files with the fixed nine-field schema.

    Missing keys are NULL, extra keys are ignored and a malformed line gives a
    row of NULLs; no schema inference pass is run over the data.
    """
    return spark.read.text(path).where(F.trim("value") != "").select(parse_record(F.col("value")).alias("record")).select("record.*")
