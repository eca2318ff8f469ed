"""Small text expressions used by the listing parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters and the space (U+0000 to U+0020): the set a record field
# is trimmed of at both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def trim_controls(text: Column) -> Column:
    """Strip every character up to U+0020 (tabs, CR, NUL, ...) from both ends."""
    return F.trim(text, F.lit(CONTROL_AND_SPACE))


def drop_trailing_cr(text: Column) -> Column:
    """Remove one carriage return at the end of a line, if there is one."""
    return F.when(
        text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)
    ).otherwise(text)


def ws_trim_lower(text: Column) -> Column:
    """Lower-case a text and strip surrounding white space (for grouping keys)."""
    return F.lower(F.regexp_replace(text, r"\A\s+|\s+\z", ""))
