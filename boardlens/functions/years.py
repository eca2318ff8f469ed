"""Year text handling and the years-active (duration) rule.

Years stay text in records and reports; they are read as integers only where
arithmetic needs them. A text counts as an integer when, after surrounding
white space, it is an optional sign and ASCII digits that fit in 32 bits, so
'1990.5', '199x', '19 90' and '' are not integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"\A\s*[+-]?[0-9]+\s*\z"


def strict_int(text: Column) -> Column:
    """The integer a text spells, or NULL when it is not an integer."""
    return F.when(
        text.rlike(INTEGER_TEXT), F.regexp_replace(text, r"\s", "").try_cast("int")
    )


def duration(start: Column, end: Column) -> Column:
    """Years active: end - start when end is an integer, else 1.

    A missing or non-integer end counts as one year, even without a start.
    An integer end with no integer start gives NULL. Zero and negative
    results are kept as they are.
    """
    s = strict_int(start)
    e = strict_int(end)
    return (
        F.when(e.isNull(), F.lit(1))
        .when(s.isNull(), F.lit(None).cast("int"))
        .otherwise(F.try_subtract(e, s))
    )



def _sql_int(name: str) -> str:
    return (
        f"CASE WHEN {name} RLIKE r'\\A\\s*[+-]?[0-9]+\\s*\\z' "
        f"THEN try_cast(regexp_replace({name}, r'\\s', '') AS INT) END"
    )


# The same rule as a SQL function, so SQL users can call it by name.
DURATION_SQL_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION start_end_determination(start STRING, `end` STRING)
RETURNS INT
RETURN CASE
  WHEN ({_sql_int("`end`")}) IS NULL THEN 1
  WHEN ({_sql_int("start")}) IS NULL THEN CAST(NULL AS INT)
  ELSE try_subtract({_sql_int("`end`")}, {_sql_int("start")})
END
"""
