"""Boards over time: jobs against reference SQL, merges in any order, names against a plain comparison."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from boardlens.operators import daily_phones
from boardlens.operators.directory_starts import DirectoryStarts
from boardlens.operators.history import BoardHistory, board_versions
from boardlens.operators.monthly_lists import trace_entries
from boardlens.plans import board_jobs, board_sql, feed_jobs
from tests.compare import assert_same, normalise, spark_rows
from tests.conftest import duck, tables_dir

CASES = {
    "board_directory_history": (board_jobs.board_directory_history, board_sql.BOARD_DIRECTORY_HISTORY_SQL),
    "board_presence_periods": (board_jobs.board_presence_periods, board_sql.BOARD_PRESENCE_PERIODS_SQL),
    "starts_with_subtotals": (board_jobs.starts_with_subtotals, board_sql.STARTS_WITH_SUBTOTALS_SQL),
    "build_board_catalogue": (board_jobs.build_board_catalogue, board_sql.BUILD_BOARD_CATALOGUE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir(folder)), duck(folder), sql)


def feed_parts(spark, n):
    """The odd feed in parts that mix early and late records."""
    feed = spark.read.parquet(tables_dir("odd") + "/record_feed.parquet").select("line_id", "written_at", "body")
    return [feed.where(F.pmod(F.xxhash64("line_id"), F.lit(n)) == i) for i in range(n)]


def test_history_is_the_same_after_merges_in_any_order(spark, scratch_dir):
    a, b, c = feed_parts(spark, 3)
    want = None
    for i, order in enumerate([(a, b, c), (c, a, b, a), (b, c, c, a)]):
        history = BoardHistory(spark, f"{scratch_dir}/history-{i}", compact_after=2)
        for part in order:
            history.upsert_feed(part)
        got = normalise(spark_rows(history.versions_of_boards()))
        want = want or got
        assert got == want
    # The open versions are the directory, and a later day's directory has what was known then.
    newest = feed_jobs.merge_board_directory(spark, tables_dir("odd"))
    fields = ["phone", "city", "state", "end", "start", "name", "software", "sysop"]
    opened = history.versions_of_boards().where("valid_to IS NULL").select(*fields)
    assert normalise(spark_rows(opened)) == normalise(spark_rows(newest.select(*fields)))
    day = datetime.datetime(2026, 6, 1)
    held = history.versions_of_boards().where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    assert normalise(spark_rows(history.as_of(day).select(*fields))) == normalise(spark_rows(held.select(*fields)))


def test_a_late_record_splits_a_version(spark):
    # Made-up records of one board.
    rows = [("1", n, datetime.datetime(2026, month, 1), name) for n, month, name in [(1, 1, "A"), (2, 3, "A"), (3, 2, "B"), (4, 5, "A")]]
    records = spark.createDataFrame(rows, "phone string, line_id long, written_at timestamp, name string")
    records = records.withColumns({c: F.lit(None).cast("string") for c in ("city", "state", "end", "start", "software", "sysop")})
    found = board_versions(records.union(records)).orderBy("version").collect()
    assert [(r.version, r.name, r.records, r.valid_from.month) for r in found] == [(1, "A", 1, 1), (2, "B", 1, 2), (3, "A", 2, 3)]
    assert [r.valid_to and r.valid_to.month for r in found] == [2, 3, None]


def test_start_counts_after_batches_in_any_order_equal_a_recount(spark, scratch_dir):
    lookup = spark.read.parquet(tables_dir("odd") + "/area_codes.parquet")
    parts = feed_parts(spark, 4)
    for i, order in enumerate([(0, 1, 2, 3), (3, 1, 1, 0, 2)]):
        table = DirectoryStarts(spark, f"{scratch_dir}/starts-{i}", compact_after=2)
        for batch_id, part in enumerate(order):
            table.process_batch(parts[part], batch_id)
            # The last batch is repeated, as after a restart.
            if batch_id == 2:
                table.process_batch(parts[part], batch_id)
        assert_same(table.counts(lookup), duck("odd"), board_sql.DIRECTORY_STARTS_SQL)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[:], i
        for j, y in enumerate(b, 1):
            row[j] = min(last[j - 1] + (x != y), last[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_entries_are_traced_like_by_a_plain_comparison(spark):
    # Made-up board names, misspelled at random.
    pick = random.Random(4)
    names = ["The Dragon's Lair", "Éclair BBS", "Ab", "aaaaaaaaaa", "Node", "Midnight Express Online Service", "", "x"]

    def misspelled(name):
        for _ in range(pick.choice([0, 0, 1, 2, 4])):
            i = pick.randrange(len(name) + 1)
            name = pick.choice([name[:i] + name[i + 1 :], name[:i] + "e" + name[i:], name[:i] + "a" + name[i + 1 :]])
        return pick.choice([name, name.upper(), f"  {name}\t"])

    phone = lambda: f"{pick.choice([212, 512, 713])}-555-{pick.randrange(4):04d}"
    boards = [(phone(), misspelled(pick.choice(names))) for _ in range(120)] + [(None, "Node"), ("555-0001", "Node"), ("212-555-0001", None)]
    entries = [(i, pick.choice([phone(), phone()[4:]]), misspelled(pick.choice(names))) for i in range(200)]
    entries += [(900, None, "Node"), (901, "212-555-0001", None), (902, "(212) 555-0001", "Node"), (0, *entries[0][1:])]

    def traced(phone, name):
        name, found = (name or "").strip().lower(), []
        for other, board in boards:
            board = (board or "").strip().lower()
            if phone and phone[0] != "(" and other and len(other) == 12 and name and board and phone[-8:] == other[-8:]:
                distance = edits(name, board)
                if distance <= max(len(name), len(board)) // 5:
                    found.append((phone != other, distance, other))
        if not found:
            return None, None, None
        moved, distance, other = min(found)
        return other, distance, moved and len(phone) == 12

    got = trace_entries(
        spark.createDataFrame(entries, "entry_id long, phone string, name string"),
        spark.createDataFrame(boards, "phone string, name string"),
    )
    assert got.columns == ["entry_id", "board_phone", "distance", "moved"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((i, *traced(p, n)) for i, p, n in entries), key=str)


def test_spans_of_days_are_answered_within_the_error(spark):
    exact = {(day, state): n for day, state, n in duck("sf0.1").execute(board_sql.DISTINCT_PHONES_PER_SPAN_SQL).fetchall()}
    got = {(r.last_day, r.state_code): r.phones for r in board_jobs.distinct_phones_per_span(spark, tables_dir("sf0.1")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(n - exact[key]) <= max(1, exact[key] * 0.05) for key, n in got.items())
    summaries = daily_phones.daily_summaries(spark.createDataFrame(
        [(datetime.datetime(2026, 1, d), "TX", f"p{d % 3}") for d in range(1, 11)], "written_at timestamp, state_code string, phone string"))
    assert daily_phones.phones_in_span(summaries, datetime.date(2026, 1, 2), datetime.date(2026, 1, 3)).collect() == [("TX", 2)]
