"""The volunteers' monthly board lists: unbroken presence, and the boards behind the entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardlens.functions.text import ws_trim_lower


def presence_periods(entries: DataFrame) -> DataFrame:
    """The unbroken periods in which each phone was listed: phone, period, first_issue, last_issue, issues, open.

    ``entries`` has issued_at and phone. Only issues that exist count, so a month
    without one interrupts nothing. ``open`` periods reach the latest issue of all.
    """
    # One row per issue: a window over all of them is small.
    every = entries.select("issued_at").where("issued_at IS NOT NULL").distinct()
    latest_first = Window.orderBy(F.desc("issued_at"))
    numbered = every.select("issued_at", F.row_number().over(latest_first).alias("from_latest"))
    listed = entries.where("phone <> ''").select("phone", "issued_at").distinct().join(numbered, "issued_at")
    # Consecutive issues keep the sum of their number from the start and from the end.
    along = Window.partitionBy("phone").orderBy("issued_at")
    placed = listed.withColumn("island", F.col("from_latest") + F.row_number().over(along))
    periods = placed.groupBy("phone", "island").agg(
        F.min("issued_at").alias("first_issue"), F.max("issued_at").alias("last_issue"),
        F.count(F.lit(1)).alias("issues"), (F.min("from_latest") == 1).alias("open"),
    )
    number = F.row_number().over(Window.partitionBy("phone").orderBy("first_issue")).alias("period")
    return periods.select("phone", number, "first_issue", "last_issue", "issues", "open")


def allowed_edits(length: Column) -> Column:
    """Edits by which names of this length, that of the longer one, may differ: a fifth."""
    return F.floor(length / 5).cast("int")


def _name_keys(name: Column) -> Column:
    """Hashes of character pairs of which two names within the allowed edits share one at least.

    An edit changes two of a name's pairs (its ends count as characters). Names that
    e edits turn into each other therefore share one of the 2e + 1 pairs that come
    first in any fixed order. The longer name has at most 5/4 of the length.
    """
    padded = F.concat(F.lit("\x02"), name, F.lit("\x03"))
    pairs = F.transform(F.sequence(F.lit(1), F.char_length(padded) - 1), lambda i: F.xxhash64(F.substring(padded, i, F.lit(2))))
    most = allowed_edits(F.floor(F.char_length(name) * 5 / 4))
    return F.slice(F.array_sort(F.array_distinct(pairs)), F.lit(1), 2 * most + 1)


def trace_entries(entries: DataFrame, boards: DataFrame) -> DataFrame:
    """The recorded board behind each list entry: entry_id, board_phone, distance and moved.

    ``entries`` has entry_id, phone and name, ``boards`` phone and name. A board matches
    with the same last seven digits and a name, trimmed and in lower case, that at most a
    fifth of the longer name's length in edits tells apart. The entry's own phone wins,
    then the smallest distance, then the smallest phone. ``moved``: both have an area code
    and these differ. Unreadable phones and empty names match nothing.

    Repeated pairs of phone and name are compared once. Names are only compared where they
    share a pair of characters in which near names must agree, however many boards have
    the same seven digits.
    """
    named = lambda rows, phone: (
        rows.select(F.col("phone"), ws_trim_lower(F.col("name")).alias("name"))
        .where(F.col("phone").rlike(phone) & (F.col("name") != "")).distinct()
        .withColumns({"digits": F.substring("phone", -8, 8), "key": F.explode(_name_keys(F.col("name")))})
    )
    listed = named(entries, r"\A([0-9]{3}-)?[0-9]{3}-[0-9]{4}\z")
    known = named(boards, r"\A[0-9]{3}-[0-9]{3}-[0-9]{4}\z").withColumnsRenamed({"phone": "board_phone", "name": "board_name"})
    distance = F.levenshtein("name", "board_name")
    near = distance <= allowed_edits(F.greatest(F.char_length("name"), F.char_length("board_name")))
    pairs = listed.join(known, ["digits", "key"]).where(near)
    rank = F.struct((F.col("phone") != F.col("board_phone")).alias("other"), distance.alias("distance"), "board_phone")
    best = pairs.groupBy("phone", "name").agg(F.min(rank).alias("best"))
    traced = entries.select("entry_id", "phone", ws_trim_lower(F.col("name")).alias("name")).join(best, ["phone", "name"], "left")
    moved = F.when(F.col("best").isNotNull(), (F.char_length("phone") == 12) & F.col("best.other"))
    return traced.select("entry_id", "best.board_phone", "best.distance", moved.alias("moved"))
