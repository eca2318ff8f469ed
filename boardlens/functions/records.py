"""Board record schema and JSON body parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eight text fields of a board record, in the order the record feed uses.
RECORD_FIELDS = ("city", "state", "end", "start", "name", "phone", "software", "sysop")

# The nine-field read schema of the record feed: eight strings and an integer
# duration that the enrichment step always recomputes.
RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RECORD_FIELDS]
    + [T.StructField("duration", T.IntegerType(), True)]
)

# Reading options that keep to the JSON standard.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_record(body: Column) -> Column:
    """Parse a JSON body into the record struct, NULL unless it is exactly one JSON object.

    Numbers and booleans in text fields keep their JSON text, absent keys and
    nulls are NULL, other keys are ignored, and a duration that is no integer is
    NULL. The body is read as the first of two array elements: text behind the
    object then breaks the array instead of being ignored.
    """
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(",null]")), T.ArrayType(RECORD_SCHEMA), STRICT)
    alone = (F.size(pair) == 2) & pair[1].isNull() & F.rtrim(body, F.lit(" \t\n\r")).endswith("}")
    return F.when(alone, pair[0])


def area_code(phone: Column) -> Column:
    """First three characters of the phone (all of a shorter one)."""
    return F.substring(phone, 1, 3)
