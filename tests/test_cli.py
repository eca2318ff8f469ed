"""The command-line runner writes a job's result where asked."""

import json
import os

import pytest

from boardlens.__main__ import find_job, main
from tests.conftest import tables_dir


def test_cli_runs_a_job_by_name(spark, scratch_dir):
    out = os.path.join(scratch_dir, "cli-out")
    main(["starts_per_year", "--tables", tables_dir("sf0.001"), "--out", out, "--format", "json"])
    rows = []
    for name in os.listdir(out):
        if name.endswith(".json"):
            with open(os.path.join(out, name), encoding="utf-8") as f:
                rows += [json.loads(line) for line in f if line.strip()]
    assert rows and all(set(r) <= {"start", "count"} for r in rows)


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_cli_runs_the_jobs_on_files(spark, scratch_dir, capsys):
    base = os.path.join(scratch_dir, "cli-files")
    os.makedirs(f"{base}/listings/crawl-1")
    # Made-up boards for the test.
    blocks = [f" 512-555-{i:04d} | Board {i}\n              | Austin, TX (19{80 + i % 15})\n{'-' * 14}+{'-' * 59}\n" for i in range(40)]
    with open(f"{base}/listings/crawl-1/512.txt", "w") as file:
        file.write("".join(blocks))
    with open(f"{base}/codes.csv", "w") as file:
        file.write("512,TX\n212,NY")
    main(["parse_listing_folder", f"{base}/listings", "--out", f"{base}/records"])
    main(["run_reports_from_files", f"{base}/records", f"{base}/codes.csv", "--out", f"{base}/reports"])
    run_id = capsys.readouterr().out.split()[-1]
    main(["export_written_report", f"{base}/reports/{run_id}/starts_per_year", "--out", f"{base}/chart", "--format", "json"])
    payload = json.loads(spark.read.json(f"{base}/chart").first().payload)
    assert sum(row["count"] for row in payload) == 40 and len(payload) == 15
    with pytest.raises(SystemExit):
        main(["parse_listing_folder", "--tables", base, "--out", f"{base}/none"])
