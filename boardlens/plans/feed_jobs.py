"""Jobs over the record feed and the area-code lookup.

The analysis flow: parse each feed body as a typed record, derive the area code
and years active, inner-join the lookup's region label, and report counts. The
feed scan reads only the columns a job needs (usually line_id and body).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardlens.functions.records import area_code
from boardlens.functions.years import DURATION_SQL_FUNCTION
from boardlens.functions.text import ws_trim_lower
from boardlens.operators import approx, components, directory, enrich, feed, predict, reports, sampling
from boardlens.session import ensure_checkpoint_dir, work_path
from boardlens.sources.tables import area_codes, record_feed


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enrich_feed(record_feed(spark, tables_dir).select("line_id", "body"), area_codes(spark, tables_dir))


def _state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """starts_per_year_per_state, computed once and checkpointed.

    Jobs that show both start-count reports derive the per-year one from this
    small table, so the feed is parsed and aggregated a single time.
    """
    ensure_checkpoint_dir(spark)
    return reports.starts_per_year_per_state(_enriched(spark, tables_dir)).checkpoint()


def scan_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per feed line: line_id and the nine-field record."""
    return enrich.parse_records(record_feed(spark, tables_dir).select("line_id", "body"))


def derive_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area code and years active per record, before any lookup join."""
    records = scan_json_records(spark, tables_dir)
    return enrich.derive_fields(records).select("line_id", "area_code", "duration")


def join_area_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with their lookup region label; unknown codes drop out."""
    derived = enrich.derive_fields(scan_json_records(spark, tables_dir)).select("line_id", "area_code")
    return enrich.join_area_state(derived, area_codes(spark, tables_dir)).select("line_id", "area_code", "state_code")


def enrich_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched table the reports are built from."""
    return _enriched(spark, tables_dir)


def duration_sql_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register start_end_determination(start, end) and apply it with SQL."""
    spark.sql(DURATION_SQL_FUNCTION)
    records = scan_json_records(spark, tables_dir)
    return records.select("line_id", F.expr("start_end_determination(start, `end`)").alias("duration"))


def filter_has_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows with a start year, projected to (line_id, area_code, state_code, start)."""
    return reports.filter_has_start(_enriched(spark, tables_dir))


def starts_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board starts per start year as written (NULL start left out), over enriched rows."""
    return reports.starts_per_year(_enriched(spark, tables_dir))


def starts_per_year_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board starts per (start, lookup state_code); sums over states give starts_per_year."""
    return reports.starts_per_year_per_state(_enriched(spark, tables_dir))


def ends_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board closures per end year as written (NULL end left out), over enriched rows."""
    return reports.ends_per_year(_enriched(spark, tables_dir))


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows per years-active duration, NULL, zero and negative durations included."""
    return reports.duration_histogram(_enriched(spark, tables_dir))


def duration_stats_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state_code: rows, rows with a duration, and mean, minimum and maximum duration."""
    return reports.duration_stats_per_state(_enriched(spark, tables_dir))


def starts_per_year_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of board starts in start order, for a growth chart."""
    return reports.starts_per_year_cumulative(starts_per_year(spark, tables_dir))


def state_share_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state_code's share of the board starts of its start year."""
    return reports.state_share_per_year(starts_per_year_per_state(spark, tables_dir))


def top_states_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five state_codes with most starts in each start year (ties by label)."""
    return reports.top_states_per_year(starts_per_year_per_state(spark, tables_dir))


def top_software(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most named software packages, case and surrounding white space ignored."""
    return reports.top_software(_enriched(spark, tables_dir))


def active_boards_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boards active in each calendar year, from integer start and end years."""
    return reports.active_boards_per_year(_enriched(spark, tables_dir))


def report_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 50 rows of starts_per_year and 20 of starts_per_year_per_state, in start order, ranked."""
    per_state = _state_report(spark, tables_dir)
    return reports.report_preview(reports.starts_per_year_from_states(per_state), per_state)


def chart_payload_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state_code, one chart-ready JSON array of {start, count} in start order."""
    return reports.chart_payload_per_state(starts_per_year_per_state(spark, tables_dir))


def export_chart_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chart-ready JSON array per start-count report."""
    state_report = _state_report(spark, tables_dir)
    per_year = reports.chart_payload(reports.starts_per_year_from_states(state_report), ("start", "count"))
    per_state = reports.chart_payload(state_report, ("start", "state_code", "count"))
    return per_year.select(F.lit("starts_per_year").alias("report"), "payload").unionByName(
        per_state.select(F.lit("starts_per_year_per_state").alias("report"), "payload")
    )


def records_per_area_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per area code, share of all records with a phone, and lookup membership."""
    records = scan_json_records(spark, tables_dir).where(F.col("phone").isNotNull())
    counts = records.groupBy(area_code(F.col("phone")).alias("area_code")).agg(F.count(F.lit(1)).alias("records"))
    known = enrich.lookup_codes(area_codes(spark, tables_dir)).withColumn("known", F.lit(True))
    total = F.sum("records").over(Window.partitionBy())
    return counts.join(known, "area_code", "left").select(
        "area_code", "records", (F.col("records") / total).cast("double").alias("share"),
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


def unmatched_area_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area codes (NULL included) that the lookup join drops, with records lost."""
    derived = scan_json_records(spark, tables_dir).select(area_code(F.col("phone")).alias("area_code"))
    dropped = derived.join(enrich.lookup_codes(area_codes(spark, tables_dir)), "area_code", "left_anti")
    return dropped.groupBy("area_code").agg(F.count(F.lit(1)).alias("records"))


def area_code_state_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area codes whose records report two or more states, per reported state."""
    lookup = area_codes(spark, tables_dir)
    records = scan_json_records(spark, tables_dir).select(area_code(F.col("phone")).alias("area_code"), "state")
    known = records.where(F.col("state").isNotNull()).join(enrich.lookup_codes(lookup), "area_code", "left_semi")
    counts = known.groupBy("area_code", "state").agg(F.count(F.lit(1)).alias("records"))
    states = F.count(F.lit(1)).over(Window.partitionBy("area_code"))
    conflicted = counts.withColumn("states", states).where(F.col("states") >= 2)
    pairs = (
        lookup.where(F.col("state_code").isNotNull())
        .select("area_code", F.col("state_code").alias("state"))
        .distinct()
        .withColumn("agrees", F.lit(True))
    )
    return conflicted.join(pairs, ["area_code", "state"], "left").select(
        "area_code", "state", "records", F.coalesce(F.col("agrees"), F.lit(False)).alias("agrees")
    )


def repeated_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones on two or more feed lines, with the distinct bodies and names that share them."""
    return feed.repeated_phones(record_feed(spark, tables_dir).select("line_id", "body"))


def feed_quality_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per written record file: lines, malformed, missing phone, unknown code, time range."""
    return feed.quality_per_source(record_feed(spark, tables_dir), area_codes(spark, tables_dir))


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the feed before reporting; returns the quarantined rows (line_id, reason).

    Failing rows go to a quarantine folder with their reason, passing rows to a
    folder of their own, unchanged; one write makes both.
    """
    root = work_path(spark, "validated")
    feed.split_checked(record_feed(spark, tables_dir), area_codes(spark, tables_dir), root)
    return feed.read_checked(spark, root).where("outcome = 'quarantine'").select("line_id", "reason")


def dedupe_record_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with rerun copies removed: one row per distinct body, the smallest line_id kept."""
    return feed.dedupe_bodies(record_feed(spark, tables_dir))


def approx_distinct_phones_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct phones per state_code, for dashboards over the whole feed."""
    return approx.distinct_phones_per_state(_enriched(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of duration per state_code."""
    return approx.duration_quantiles(_enriched(spark, tables_dir))


def approx_top_software(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Software keys holding at least 1% of enriched rows, with sketch counts."""
    return approx.frequent_software(_enriched(spark, tables_dir))


def sample_records_per_state(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Up to 100 enriched rows per state_code, drawn uniformly at random (seeded), for spot checks."""
    lookup = sampling.number_copies(area_codes(spark, tables_dir))
    rows = enrich.derive_fields(scan_json_records(spark, tables_dir)).join(lookup, "area_code")
    rows = rows.select(*enrich.ENRICHED_COLUMNS, "copy")
    return sampling.sample_per_state(rows, n=100, seed=seed).drop("copy")


def merge_board_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the feed into a new board directory: the newest record of every phone."""
    table = directory.BoardDirectory(spark, work_path(spark, "directory"))
    table.upsert_feed(record_feed(spark, tables_dir).select("line_id", "written_at", "body"))
    return table.current()


def board_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines grouped into boards: linked by phone, or by name and operator."""
    rows = feed.with_record(record_feed(spark, tables_dir).select("line_id", "body"))
    nodes = rows.where(F.col("is_object") & F.col("phone").isNotNull() & (F.col("phone") != ""))
    by_phone = nodes.select(
        F.col("line_id").alias("node"),
        F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("a"), F.lit(None).cast("string").alias("b")).alias("key"),
    )
    by_name = nodes.where(F.col("name").isNotNull() & F.col("sysop").isNotNull()).select(
        F.col("line_id").alias("node"),
        F.struct(F.lit("name").alias("kind"), F.col("name").alias("a"), ws_trim_lower(F.col("sysop")).alias("b")).alias("key"),
    )
    found = components.connected_components(by_phone.unionByName(by_name))
    return components.with_component_size(found).select(
        F.col("node").alias("line_id"), F.col("component").cast("long").alias("component"), "size"
    )


def predict_missing_state_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region label predicted for records whose area code the lookup lacks.

    Trained on the enriched records (label = the lookup's state_code) and
    applied to every record with a phone whose area code is unknown.
    """
    lookup = area_codes(spark, tables_dir)
    records = enrich.derive_fields(scan_json_records(spark, tables_dir))
    training = enrich.join_area_state(records, lookup).select(
        "line_id", "area_code", "state", "city", F.col("state_code").alias("label")
    )
    unknown = (
        records.where(F.col("phone").isNotNull() & (F.col("phone") != ""))
        .join(enrich.lookup_codes(lookup), "area_code", "left_anti")
        .select("line_id", "area_code", "state", "city")
    )
    labels, bonuses = predict.train(training)
    guessed = predict.predict(unknown, labels, bonuses)
    return unknown.join(guessed, "line_id").select(
        "line_id", "area_code", "city", "state", F.col("predicted").alias("predicted_state_code"), "score"
    )


def state_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lookup label: how often boards' self-reported states agree with it.

    One row per state_code (NULL its own group): boards = enriched rows,
    reported = rows with a self-reported state, agreeing = rows whose reported
    state equals the label exactly, share = agreeing / reported (NULL when
    nothing is reported). A low share flags labels that boards contradict.
    """
    enriched = _enriched(spark, tables_dir)
    reported = F.col("state").isNotNull()
    agreeing = reported & (F.col("state") == F.col("state_code"))
    counts = enriched.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("boards"),
        F.count(F.when(reported, 1)).alias("reported"),
        F.count(F.when(agreeing, 1)).alias("agreeing"),
    )
    share = F.when(F.col("reported") > 0, F.col("agreeing") / F.col("reported"))
    return counts.withColumn("share", share.cast("double"))


def software_starts_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board starts per (start, software key): adoption of each package over the years.

    Enriched rows with a start and a software; the key is the software name
    trimmed of surrounding white space and lower-cased, as in top_software.
    """
    enriched = _enriched(spark, tables_dir).where(F.col("start").isNotNull() & F.col("software").isNotNull())
    return enriched.groupBy("start", ws_trim_lower(F.col("software")).alias("software_key")).agg(
        F.count(F.lit(1)).alias("boards")
    )


def boards_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct boards per reported state and city, to map where boards clustered."""
    return reports.boards_per_city(_enriched(spark, tables_dir))


def software_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Software packages ranked within each region label, with their share of the label's boards."""
    return reports.software_per_state(_enriched(spark, tables_dir))


def check_area_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup codes that count records twice, leave them without a label or never match.

    One row per code that is listed more than once, has a row without label or is
    not three digits: its lookup rows, distinct labels and matching feed records.
    """
    codes = area_codes(spark, tables_dir).groupBy("area_code").agg(
        F.count(F.lit(1)).alias("lookup_rows"),
        F.count_distinct("state_code").alias("labels"),
        F.max(F.col("state_code").isNull()).alias("unlabelled"),
    )
    three_digits = F.coalesce(F.col("area_code").rlike(r"\A[0-9]{3}\z"), F.lit(False))
    faulty = codes.where((F.col("lookup_rows") > 1) | F.col("unlabelled") | ~three_digits)
    derived = scan_json_records(spark, tables_dir).select(area_code(F.col("phone")).alias("area_code"))
    records = derived.groupBy("area_code").agg(F.count(F.lit(1)).alias("records"))
    return faulty.join(records, "area_code", "left").select(
        "area_code", "lookup_rows", "labels", F.coalesce("records", F.lit(0).cast("long")).alias("records")
    )
