"""Listing files larger than a split are read and parsed by several tasks."""

import os
import random

import pytest

from boardlens.operators import blocks
from boardlens.plans.listing_jobs import parse_listing_folder
from boardlens.sources.text_docs import scan_lines, scan_text_docs, split_lines
from tests.compare import normalise, spark_rows


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write_files(root):
    """Made-up listings: one long file, line ends of every kind, empty lines and files, names with odd characters."""
    pick = random.Random(1)
    os.makedirs(f"{root}/crawl 1+2")
    for name, blocks_wanted, end in [("512.txt", 400, "\n"), ("713.txt", 30, "\r\n"), ("é%20.txt", 5, "\r"), ("empty.txt", 0, "\n"), ("212.txt", 1, "\n")]:
        lines = []
        for i in range(blocks_wanted):
            lines += [f" 512-555-{i:04d} | Board {name} {'é' * pick.randrange(30)}", *[""] * pick.randrange(3), f"     SOFTWARE | S{i}", "-" * 14 + "+" + "-" * 59]
        with open(f"{root}/crawl 1+2/{name}", "w", encoding="utf-8", newline="") as file:
            file.write("".join(line + end for line in lines))
    with open(f"{root}/blank.txt", "w") as file:
        file.write("\n" * 10_000)


def test_lines_come_in_file_order_from_many_tasks(spark, scratch_dir, small_splits):
    root = os.path.join(scratch_dir, "split-files")
    write_files(root)
    assert spark.read.text(root, recursiveFileLookup=True).rdd.getNumPartitions() > 10
    got = {}
    for doc_id, line_no, line in sorted(spark_rows(scan_lines(spark, root))):
        assert line_no not in got.setdefault(doc_id, {})
        got[doc_id][line_no] = line
    whole = {}
    for doc_id, _, line in sorted(spark_rows(split_lines(scan_text_docs(spark, root)))):
        whole.setdefault(doc_id, []).append(line)
    # Read whole, a file has one more, empty, piece behind its last line end.
    assert {d: list(lines.values()) for d, lines in got.items()} == {d: lines[:-1] for d, lines in whole.items() if lines[:-1]}


def test_a_split_file_gives_the_same_records(spark, scratch_dir, small_splits):
    root = os.path.join(scratch_dir, "split-parse")
    write_files(root + "/files")
    got = parse_listing_folder(spark, root + "/files", root + "/records")
    want = blocks.listing_records(split_lines(scan_text_docs(spark, root + "/files"))).select(*got.columns)
    assert got.count() == 436
    assert normalise(spark_rows(got)) == normalise(spark_rows(want))
