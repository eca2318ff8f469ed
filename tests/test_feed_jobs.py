"""Record-feed jobs without exact SQL: sketches, samples, components, prediction, directory."""

import datetime
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boardlens.operators import directory, predict
from boardlens.operators.enrich import derive_fields, join_area_state
from boardlens.plans import feed_jobs, feed_sql
from tests.compare import assert_same
from tests.conftest import duck, tables_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_phones_within_five_percent(spark, folder):
    got = {r.state_code: r.phones for r in feed_jobs.approx_distinct_phones_per_state(spark, tables_dir(folder)).collect()}
    exact = dict(
        duck(folder).execute("WITH " + feed_sql.RECORDS_CTE_SQL + " SELECT state_code, count(DISTINCT phone) FROM enriched GROUP BY 1").fetchall()
    )
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_within_one_percent_of_rank(spark, folder):
    got = {r.state_code: (r.p50, r.p90) for r in feed_jobs.approx_duration_quantiles(spark, tables_dir(folder)).collect()}
    rows = duck(folder).execute(
        "WITH " + feed_sql.RECORDS_CTE_SQL + " SELECT state_code, list(duration ORDER BY duration) FROM enriched WHERE duration IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {k for k, _ in rows}
    for key, values in rows:
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        for q, value in zip((0.5, 0.9), got[key]):
            rank = math.ceil(q * n)
            allowed = set(values[max(0, rank - 1 - slack): rank + slack])
            assert value in allowed, (key, q, value)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_software_bounds(spark, folder):
    got = {r.software_key: r.boards for r in feed_jobs.approx_top_software(spark, tables_dir(folder)).collect()}
    rows = duck(folder).execute(
        "WITH " + feed_sql.RECORDS_CTE_SQL
        + " SELECT lower(regexp_replace(software, '^\\s+|\\s+$', '', 'g')), count(*) FROM enriched WHERE software IS NOT NULL GROUP BY 1"
    ).fetchall()
    exact = dict(rows)
    n = sum(exact.values())
    for key, count in exact.items():
        if count >= 0.015 * n:
            assert key in got
    for key, boards in got.items():
        assert exact.get(key, 0) >= 0.005 * n
        assert abs(boards - exact[key]) <= 0.005 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_per_state_sizes_and_membership(spark, folder):
    enriched = feed_jobs.enrich_records(spark, tables_dir(folder))
    population = Counter(tuple(r) for r in enriched.collect())
    per_state = Counter(r[-1] for r in population.elements())
    sample = [tuple(r) for r in feed_jobs.sample_records_per_state(spark, tables_dir(folder), seed=7).collect()]
    drawn = Counter(sample)
    assert all(drawn[row] <= population[row] for row in drawn)
    sizes = Counter(row[-1] for row in sample)
    assert None not in sizes
    for state, n in per_state.items():
        if state is not None:
            assert sizes[state] == min(100, n)
    again = Counter(tuple(r) for r in feed_jobs.sample_records_per_state(spark, tables_dir(folder), seed=7).collect())
    assert again == drawn
    other = Counter(tuple(r) for r in feed_jobs.sample_records_per_state(spark, tables_dir(folder), seed=8).collect())
    assert other != drawn


def _brute_force_components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for line_id, phone, name, sysop in rows:
        parent.setdefault(line_id, line_id)
        keys = [("p", phone)]
        if name is not None and sysop is not None:
            keys.append(("n", name, sysop.strip().lower()))
        for key in keys:
            if key in first:
                union(line_id, first[key])
            else:
                first[key] = line_id
    comp = {n: find(n) for n in parent}
    sizes = Counter(comp.values())
    return {n: (c, sizes[c]) for n, c in comp.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_board_identity_components_match_union_find(spark, folder):
    rows = duck(folder).execute(
        "WITH " + feed_sql.RECORDS_CTE_SQL + " SELECT line_id, phone, name, sysop FROM records WHERE is_object AND phone <> ''"
    ).fetchall()
    want = _brute_force_components(rows)
    got = {r.line_id: (r.component, r.size) for r in feed_jobs.board_identity_components(spark, tables_dir(folder)).collect()}
    assert got == want


def test_components_on_a_chain_converge(spark):
    # A path 1-2-3-...-40 linked pairwise through distinct keys.
    pairs = [(i, f"k{i}") for i in range(1, 41)] + [(i + 1, f"k{i}") for i in range(1, 40)]
    df = spark.createDataFrame(pairs, "node long, key string")
    from boardlens.operators.components import connected_components

    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {i: 1 for i in range(1, 41)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_board_directory_matches_reference(spark, folder):
    assert_same(feed_jobs.merge_board_directory(spark, tables_dir(folder)), duck(folder), feed_sql.MERGE_BOARD_DIRECTORY_SQL)


def test_directory_merge_is_order_independent_and_idempotent(spark, scratch_dir):
    feed = spark.read.parquet(tables_dir("odd") + "/record_feed.parquet").select("line_id", "written_at", "body")
    a = feed.where(F.col("line_id") % 2 == 0)
    b = feed.where(F.col("line_id") % 2 == 1)
    one = directory.BoardDirectory(spark, scratch_dir + "/dir_ab")
    one.upsert_feed(a)
    one.upsert_feed(b)
    two = directory.BoardDirectory(spark, scratch_dir + "/dir_ba", compact_after=2)
    two.upsert_feed(b)
    two.upsert_feed(a)
    two.upsert_feed(b)
    rows_one = sorted(tuple(r) for r in one.current().collect())
    rows_two = sorted(tuple(r) for r in two.current().collect())
    assert rows_one == rows_two
    assert two.versions() == [1, 2, 3]


def test_directory_upsert_writes_only_the_phones_of_its_batch(spark, scratch_dir):
    ddl = "line_id long, written_at timestamp, body string"
    # Made-up board records for the test.
    rows = [(i, datetime.datetime(2026, 1, 1), '{"phone":"212-555-%04d"}' % i) for i in range(20)]
    table = directory.BoardDirectory(spark, scratch_dir + "/dir_deltas")
    table.upsert_feed(spark.createDataFrame(rows, ddl))
    version = table.upsert_feed(spark.createDataFrame(rows[3:5], ddl))
    assert spark.read.parquet(f"{scratch_dir}/dir_deltas/v={version:010d}").count() == 2
    assert table.current().count() == 20


def test_predictor_beats_majority_on_held_out_records(spark):
    feed = spark.read.parquet(tables_dir("sf0.1") + "/record_feed.parquet").select("line_id", "body")
    lookup = spark.read.parquet(tables_dir("sf0.1") + "/area_codes.parquet")
    records = derive_fields(feed_jobs.enrich.parse_records(feed))
    labelled = join_area_state(records, lookup).select("line_id", "area_code", "state", "city", F.col("state_code").alias("label"))
    labelled = labelled.dropDuplicates(["line_id"])
    held = F.xxhash64("line_id") % 5 == 0
    train_rows, test_rows = labelled.where(~held), labelled.where(held)
    # Hide the area code of held-out rows, as for records the lookup lacks.
    hidden = test_rows.withColumn("area_code", F.concat(F.lit("x"), F.col("area_code")))
    labels, bonuses = predict.train(train_rows)
    guessed = predict.predict(hidden, labels, bonuses).join(test_rows.select("line_id", "label"), "line_id")
    stats = guessed.agg(F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("acc")).first()
    majority = train_rows.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    base = test_rows.agg(F.avg((F.col("label") == F.lit(majority)).cast("double"))).first()[0]
    assert stats.acc > base + 0.05, (stats.acc, base)


@pytest.mark.parametrize("folder", FOLDERS)
def test_validation_splits_every_row_once(spark, scratch_dir, folder):
    from boardlens.operators import feed as feed_ops

    rows = spark.read.parquet(tables_dir(folder) + "/record_feed.parquet")
    lookup = spark.read.parquet(tables_dir(folder) + "/area_codes.parquet")
    root = f"{scratch_dir}/validated-{folder}"
    feed_ops.split_checked(rows, lookup, root)
    checked = feed_ops.read_checked(spark, root)
    bad = checked.where("outcome = 'quarantine'")
    good = checked.where("outcome = 'passed'")
    assert bad.count() + good.count() == rows.count()
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= set(feed_ops.REASONS)
    original = sorted(tuple(r) for r in rows.collect())
    rebuilt = sorted(tuple(r) for r in checked.select(*rows.columns).collect())
    assert good.where("reason IS NOT NULL").count() == 0
    assert rebuilt == original


def test_only_bodies_that_are_one_json_object_are_records(spark):
    bodies = {
        '{"phone":"1","start":1990}': "1", ' {"phone":"2"} ': "2", '{"phone":"3","duration":"x"}': "3",
        '{"phone":"1"} x': None, '{"phone":"1"}{"phone":"2"}': None, "{'phone':'1'}": None, '{"phone":NaN}': None,
        '{"phone":"1"': None, "null": None, "": None, "[1]": None,
    }
    table = spark.createDataFrame(list(enumerate(bodies)), "line_id long, body string")
    parsed = feed_jobs.enrich.parse_records(table)
    assert [r.phone for r in parsed.orderBy("line_id").collect()] == list(bodies.values())
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= 3


def test_years_of_a_range_wider_than_one_array(spark):
    from boardlens.operators.reports import active_boards_per_year

    rows = spark.createDataFrame([("1", "2147483646"), ("5", "6")], "start string, end string")
    years = active_boards_per_year(rows).where("year < 8 or year > 2147483640")
    limited = years.limit(7).collect()
    assert [(r.year, r.active) for r in limited] == [(y, 1 + (y in (5, 6))) for y in range(1, 8)]


def test_repeated_lookup_rows_are_drawn_one_by_one(spark):
    from boardlens.operators.sampling import number_copies, sample_per_state

    lookup = number_copies(spark.createDataFrame([("512", "TX"), ("512", "TX")], "area_code string, state_code string"))
    rows = spark.range(1000).selectExpr("id AS line_id", "'512' AS area_code").join(lookup, "area_code")
    drawn = sample_per_state(rows, n=200).groupBy("line_id").count()
    assert drawn.where("count = 2").count() < 60


def test_training_counts_every_row_once(spark):
    from boardlens.operators import predict

    rows = [(1, "512", "TX", "Austin", "TX"), (1, "512", "TX", "Austin", "TX"), (2, "212", "NY", "York", "NY")]
    table = spark.createDataFrame(rows, "line_id long, area_code string, state string, city string, label string")
    _, bonuses = predict.train(table)
    bonus = {(r.feature, r.label): r.bonus for r in bonuses.collect()}
    assert bonus["city", "TX"] == pytest.approx(math.log(3)) and bonus["city", "NY"] == pytest.approx(math.log(2))
