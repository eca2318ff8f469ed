"""Round trips and laws that hold whatever the data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boardlens.functions.rules import SEPARATOR
from boardlens.operators import blocks, reports
from boardlens.plans import feed_jobs
from tests.conftest import tables_dir

FIELDS = ["phone", "name", "city", "state", "start", "end", "software", "sysop"]


def render(records):
    """Listing lines for records: phone, place, software and sysop lines, then a separator."""
    lines = F.array(
        F.concat(F.lit(" "), F.col("phone"), F.lit(" | "), F.col("name")),
        F.concat(
            F.lit("              | "), F.col("city"), F.lit(", "), F.col("state"), F.lit(" ("), F.col("start"),
            F.coalesce(F.concat(F.lit("-"), F.col("end")), F.lit("")), F.lit(")"),
        ),
        F.concat(F.lit("     SOFTWARE | "), F.col("software")),
        F.concat(F.lit("        SYSOP | "), F.col("sysop")),
        F.lit(SEPARATOR),
    )
    exploded = records.select("doc", "k", F.posexplode(lines).alias("i", "line"))
    return exploded.select(
        F.col("doc").alias("doc_id"), (F.col("k") * 10 + F.col("i")).cast("long").alias("line_no"), "line"
    )


def clean_feed_records(spark, folder):
    feed = spark.read.parquet(tables_dir(folder) + "/record_feed.parquet")
    records = feed_jobs.enrich.parse_records(feed.select("line_id", "body")).join(feed.select("line_id", "source"), "line_id")
    word = r"[A-Za-z][A-Za-z .'-]*[A-Za-z.]"
    ok = (
        F.col("phone").rlike(r"^\d{3}-\d{3}-\d{4}$")
        & F.col("name").rlike("^" + word + "$")
        & F.col("city").rlike("^" + word + "$")
        & F.col("state").rlike("^[A-Z]{2}$")
        & F.col("start").rlike(r"^\d{4}$")
        & (F.col("end").isNull() | F.col("end").rlike(r"^\d{4}$"))
        & F.col("software").rlike("^" + word + "$")
        & F.col("sysop").rlike("^" + word + "$")
    )
    return records.where(ok).select(
        F.col("source").alias("doc"), F.col("line_id").alias("k"), *FIELDS
    )


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_rendered_records_parse_back(spark, folder):
    records = clean_feed_records(spark, folder)
    assert records.count() > 200
    parsed = blocks.listing_records(render(records))
    want = sorted(tuple(r) for r in records.select(*FIELDS).collect())
    got = sorted(tuple(r) for r in parsed.select(*FIELDS).collect())
    assert got == want


# Made-up field values: printable text that keeps each line's shape intact.
_text = st.text(
    alphabet=st.characters(
        min_codepoint=0x21, max_codepoint=0x2FF, blacklist_categories=("Cc", "Cs", "Zs"), blacklist_characters="|()"
    ),
    min_size=1,
    max_size=12,
)
_record = st.fixed_dictionaries({
    "phone": st.tuples(st.integers(0, 999), st.integers(0, 999), st.integers(0, 9999)).map(
        lambda t: f"{t[0]:03d}-{t[1]:03d}-{t[2]:04d}"
    ),
    "name": _text,
    "city": _text.filter(lambda s: not s.endswith(",")),
    "state": st.from_regex(r"\A[A-Z]{2}\Z"),
    "start": st.integers(1000, 9999).map(str),
    "end": st.one_of(st.none(), st.integers(1000, 9999).map(str)),
    "software": _text,
    "sysop": _text,
})


@settings(max_examples=5, deadline=None)
@given(st.lists(_record, min_size=1, max_size=30))
def test_generated_records_parse_back(spark, rows):
    data = [("d", i, *[r[f] for f in FIELDS]) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "doc string, k long, " + ", ".join(f"`{f}` string" for f in FIELDS))
    got = sorted(tuple(r) for r in blocks.listing_records(render(df)).select(*FIELDS).collect())
    assert got == sorted(tuple(r[f] for f in FIELDS) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_per_state_counts_sum_to_per_year_counts(spark, folder):
    enriched = feed_jobs.enrich_records(spark, tables_dir(folder))
    per_year = {r.start: r["count"] for r in reports.starts_per_year(enriched).collect()}
    per_state = reports.starts_per_year_per_state(enriched)
    summed = {r.start: r["count"] for r in reports.starts_per_year_from_states(per_state).collect()}
    assert summed == per_year
    assert sum(per_year.values()) == reports.filter_has_start(enriched).count()


def test_results_do_not_depend_on_partition_count(spark):
    def run(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            per_state = feed_jobs.starts_per_year_per_state(spark, tables_dir("odd")).collect()
            records = blocks.listing_records(
                spark.read.parquet(tables_dir("odd") + "/listing_lines.parquet").select("doc_id", "line_no", "line")
            ).collect()
            return sorted(map(repr, per_state)), sorted(map(repr, records))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    one, many = run(1), run(23)
    assert one[0] == many[0]
    assert one[1] == many[1]
