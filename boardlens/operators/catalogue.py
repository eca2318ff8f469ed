"""One best record per board, merged from parsed listing files and the record feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fields that are only taken together, so that no place or year range mixes two records.
FIELD_GROUPS = (("name",), ("city", "state"), ("start", "end"), ("software",), ("sysop",))


def best_records(listed: DataFrame, fed: DataFrame) -> DataFrame:
    """The newest known value of every group of fields, per phone, with the number of records and the newest date.

    ``listed`` has doc_id, block and ``fed`` line_id beside phone, ``dated`` and the seven
    fields. Newer records come first; at equal dates the feed comes before listings, then
    the larger line_id, or doc_id and block. A group is taken from the first record with
    any text in it. Records without phone are left out. Each value is a partial maximum, so
    a phone with a large share of all records is combined before the shuffle.
    """
    fields = [f for group in FIELD_GROUPS for f in group]
    nothing = {"line_id": F.lit(None).cast("long"), "doc_id": F.lit(None).cast("string"), "block": F.lit(None).cast("long")}
    ranked = None
    for rows, is_feed in ((listed, 1), (fed, 0)):
        rows = rows.withColumns({c: v for c, v in nothing.items() if c not in rows.columns})
        rank = F.struct("dated", F.lit(1 - is_feed).alias("from_feed"), "line_id", "doc_id", "block").alias("rank")
        rows = rows.where("phone <> ''").select("phone", "dated", rank, *fields)
        ranked = rows if ranked is None else ranked.unionByName(rows)
    best = []
    for group in FIELD_GROUPS:
        filled = F.greatest(*[F.coalesce(F.col(f) != "", F.lit(False)) for f in (*group, group[0])])
        best.append(F.max_by(F.struct(*group), F.when(filled, F.col("rank"))).alias(f"best_{group[0]}"))
    merged = ranked.groupBy("phone").agg(*best, F.count(F.lit(1)).alias("records"), F.max("dated").alias("updated_at"))
    return merged.select("phone", *[f"best_{group[0]}.{f}" for group in FIELD_GROUPS for f in group], "records", "updated_at")
