"""Start-count reports and the shapes derived from them.

Reports aggregate with Spark's two-phase (partial, then final) hash aggregate,
so a year or region holding a large share of rows is combined on the map side
before any shuffle. Derived shapes (running totals, shares, top-k, chart
arrays) work on the aggregated report, whose size is bounded by the number of
distinct (start, state_code) values, not by the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardlens.functions.text import ws_trim_lower
from boardlens.functions.years import strict_int

YEARS_PER_BLOCK = 100_000


def filter_has_start(enriched: DataFrame) -> DataFrame:
    """Enriched rows with a non-NULL start, projected to the grouping columns."""
    return enriched.where(F.col("start").isNotNull()).select("line_id", "area_code", "state_code", "start")


def starts_per_year(enriched: DataFrame) -> DataFrame:
    """Rows per start text (NULL start left out; years grouped as written)."""
    return enriched.where(F.col("start").isNotNull()).groupBy("start").agg(F.count(F.lit(1)).alias("count"))


def starts_per_year_per_state(enriched: DataFrame) -> DataFrame:
    """Rows per (start, lookup state_code); NULL state_code is its own group."""
    return (
        enriched.where(F.col("start").isNotNull())
        .groupBy("start", "state_code")
        .agg(F.count(F.lit(1)).alias("count"))
    )


#: The levels of the drill-down table and the columns each groups by.
START_LEVELS = {
    "all": (),
    "year": ("start",),
    "year_region": ("start", "state_code"),
    "year_software": ("start", "software_key"),
    "year_region_software": ("start", "state_code", "software_key"),
}


def starts_with_subtotals(enriched: DataFrame) -> DataFrame:
    """Board starts by year, region and software, and all subtotals: level, the three columns and boards.

    Columns that a level doesn't group by are NULL. The rows are counted once, in
    full detail; the levels are grouping sets over these counts.
    """
    columns = ("start", "state_code", "software_key")
    rows = enriched.where(F.col("start").isNotNull()).select("start", "state_code", ws_trim_lower(F.col("software")).alias("software_key"))
    detail = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("boards"))
    sets = [[F.col(c) for c in level] for level in START_LEVELS.values()]
    # The grouping id has a bit for each column a row is not grouped by, the first column's the highest.
    level = F.lit(None).cast("string")
    for name, grouped in START_LEVELS.items():
        bits = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in grouped)
        level = F.when(F.grouping_id() == bits, name).otherwise(level)
    totals = detail.groupingSets(sets, *columns).agg(level.alias("level"), F.sum("boards").alias("boards"))
    return totals.select("level", *columns, "boards")


def starts_per_year_from_states(per_year_state: DataFrame) -> DataFrame:
    """starts_per_year re-aggregated from the (small) per-state report.

    Counts per (start, state_code) summed over state_code are the counts per
    start, so jobs that need both reports read the enriched rows once.
    """
    return per_year_state.groupBy("start").agg(F.sum("count").cast("long").alias("count"))


def ends_per_year(enriched: DataFrame) -> DataFrame:
    """Rows per end text (NULL end left out)."""
    return enriched.where(F.col("end").isNotNull()).groupBy("end").agg(F.count(F.lit(1)).alias("count"))


def duration_histogram(enriched: DataFrame) -> DataFrame:
    """Rows per duration, NULL its own group."""
    return enriched.groupBy("duration").agg(F.count(F.lit(1)).alias("boards"))


def duration_stats_per_state(enriched: DataFrame) -> DataFrame:
    """Rows, rows with a duration, and mean, min and max duration per state_code."""
    d = F.col("duration")
    return enriched.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("boards"),
        F.count(d).alias("with_duration"),
        F.avg(d).alias("mean_duration"),
        F.min(d).alias("min_duration"),
        F.max(d).alias("max_duration"),
    )


def report_order(report: DataFrame) -> list:
    """Start ascending (code-point order), then state_code with NULL first."""
    order = [F.col("start").asc_nulls_first()]
    if "state_code" in report.columns:
        order.append(F.col("state_code").asc_nulls_first())
    return order


def preview(report: DataFrame, name: str, n: int) -> DataFrame:
    """First ``n`` rows of a report in report order, with a 1-based rank.

    The limit is planned as a distributed top-k (TakeOrderedAndProject); the
    rank is numbered over at most ``n`` rows.
    """
    top = report.orderBy(*report_order(report)).limit(n)
    state = F.col("state_code") if "state_code" in report.columns else F.lit(None).cast("string")
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*report_order(report))))
    return ranked.select(
        F.lit(name).alias("report"), F.col("rank").cast("int").alias("rank"), "start",
        state.alias("state_code"), F.col("count").cast("long").alias("count"),
    )


def report_preview(per_year: DataFrame, per_year_state: DataFrame, n_year: int = 50, n_state: int = 20) -> DataFrame:
    """The console previews of the two start-count reports, as rows."""
    return preview(per_year, "starts_per_year", n_year).unionByName(
        preview(per_year_state, "starts_per_year_per_state", n_state)
    )


def starts_per_year_cumulative(per_year: DataFrame) -> DataFrame:
    """Running total of starts in start order (one small ordered window)."""
    w = Window.orderBy(F.col("start")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.select("start", "count", F.sum("count").over(w).cast("long").alias("cumulative"))


def state_share_per_year(per_year_state: DataFrame) -> DataFrame:
    """count divided by the total count of the same start."""
    total = F.sum("count").over(Window.partitionBy("start"))
    return per_year_state.select("start", "state_code", "count", (F.col("count") / total).cast("double").alias("share"))


def top_states_per_year(per_year_state: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` labels per start by count (ties by label), NULL labels left out."""
    w = Window.partitionBy("start").orderBy(F.col("count").desc(), F.col("state_code").asc())
    return (
        per_year_state.where(F.col("state_code").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("start", F.col("rank").cast("int").alias("rank"), "state_code", "count")
    )


def top_software(enriched: DataFrame, k: int = 20) -> DataFrame:
    """Most named software packages, case and surrounding white space ignored."""
    counts = (
        enriched.where(F.col("software").isNotNull())
        .groupBy(ws_trim_lower(F.col("software")).alias("software_key"))
        .agg(F.count(F.lit(1)).alias("boards"))
    )
    order = [F.col("boards").desc(), F.col("software_key").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "software_key", "boards"
    )


def active_boards_per_year(enriched: DataFrame) -> DataFrame:
    """Boards active per calendar year, via a difference array over years.

    Each row adds +1 at its first active year and -1 after its last; a running
    sum over the (few) distinct boundary years gives the active count, and
    only the resulting constant segments are expanded into years. Nothing is
    exploded per record, so long or garbage ranges cost no extra rows.
    """
    s = strict_int(F.col("start")).cast("long")
    e = strict_int(F.col("end")).cast("long")
    last = F.when(e.isNull(), s).otherwise(e)
    spans = enriched.select(s.alias("first"), last.alias("last")).where(
        F.col("first").isNotNull() & (F.col("first") <= F.col("last"))
    )
    events = spans.select(
        F.explode(
            F.array(
                F.struct(F.col("first").alias("year"), F.lit(1).alias("delta")),
                F.struct((F.col("last") + 1).alias("year"), F.lit(-1).alias("delta")),
            )
        ).alias("ev")
    ).groupBy(F.col("ev.year").alias("year")).agg(F.sum("ev.delta").alias("delta"))
    w = Window.orderBy("year")
    segments = events.select(
        "year",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("active"),
        F.lead("year").over(w).alias("next_year"),
    ).where((F.col("active") > 0) & F.col("next_year").isNotNull())
    # A segment may span billions of years, more than one array holds: first blocks, then their years.
    last_year = F.col("next_year") - 1
    blocks = segments.select(
        F.explode(F.sequence(F.col("year"), last_year, F.lit(YEARS_PER_BLOCK))).alias("y"), last_year.alias("last"), "active"
    )
    block_end = F.least(F.col("y") + (YEARS_PER_BLOCK - 1), F.col("last"))
    years = blocks.select(F.explode(F.sequence(F.col("y"), block_end)).alias("y"), "active")
    return years.select(F.col("y").cast("int").alias("year"), F.col("active").cast("long").alias("active"))


def chart_payload(report: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The whole report as one JSON array, sorted by start then state_code.

    The array holds one object per report row with the given keys (a NULL
    value leaves its key out). The report is an aggregate, so the array is
    bounded by its distinct keys. An empty report gives '[]'.
    """
    state = F.col("state_code") if "state_code" in report.columns else F.lit(None).cast("string")
    rows = report.select(
        F.struct(F.col("start").alias("s"), state.alias("t"), F.struct(*[F.col(k) for k in keys]).alias("o")).alias("x")
    )
    return rows.agg(
        F.coalesce(F.to_json(F.transform(F.sort_array(F.collect_list("x")), lambda x: x["o"])), F.lit("[]")).alias("payload")
    )


def chart_payload_per_state(per_year_state: DataFrame) -> DataFrame:
    """Per state_code, one JSON array of {start, count} objects in start order."""
    rows = per_year_state.select(
        "state_code", F.struct("start", F.struct("start", "count").alias("o")).alias("x")
    )
    return rows.groupBy("state_code").agg(
        F.to_json(F.transform(F.sort_array(F.collect_list("x")), lambda x: x["o"])).alias("payload")
    )


def boards_per_city(enriched: DataFrame) -> DataFrame:
    """Distinct phones per reported (state, city), both as written; rows lacking either are left out."""
    placed = enriched.where(F.col("state").isNotNull() & F.col("city").isNotNull())
    return placed.groupBy("state", "city").agg(F.count_distinct("phone").alias("boards"))


def software_per_state(enriched: DataFrame) -> DataFrame:
    """Every software key of each state_code with its rows, their share and its rank (ties by key).

    Ranks and shares are taken over the counts, so a state_code holding many
    records is summed up before it reaches one task.
    """
    counts = (
        enriched.where(F.col("software").isNotNull())
        .groupBy("state_code", ws_trim_lower(F.col("software")).alias("software_key"))
        .agg(F.count(F.lit(1)).alias("boards"))
    )
    state = Window.partitionBy("state_code")
    return counts.select(
        "state_code",
        F.row_number().over(state.orderBy(F.col("boards").desc(), "software_key")).cast("int").alias("rank"),
        "software_key",
        "boards",
        (F.col("boards") / F.sum("boards").over(state)).cast("double").alias("share"),
    )


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The (start, state_code) groups whose count differs between two reports; 0 where a report lacks one."""
    none = F.lit(0).cast("long")
    both = before.select("start", "state_code", F.col("count").alias("b"), none.alias("a")).unionByName(
        after.select("start", "state_code", none.alias("b"), F.col("count").alias("a"))
    )
    counts = both.groupBy("start", "state_code").agg(F.sum("b").alias("count_before"), F.sum("a").alias("count_after"))
    return counts.where("count_before <> count_after")
