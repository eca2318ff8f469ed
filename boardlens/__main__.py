"""Run one job and write its result: ``python -m boardlens JOB --tables DIR --out PATH``.

JOB is the name of a function of ``(spark, tables_dir)`` in one of the job
modules (feed_jobs, listing_jobs, link_jobs, board_jobs, analysis, catalog). Three
more jobs take files instead of ``--tables``::

    python -m boardlens parse_listing_folder LISTINGS --out RECORDS
    python -m boardlens run_reports_from_files RECORDS LOOKUP_CSV --out REPORTS
    python -m boardlens export_written_report REPORTS/RUN_ID/starts_per_year --out CHART

Works the same under spark-submit; the session takes its master and settings from there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from boardlens.plans import analysis, board_jobs, catalog, feed_jobs, link_jobs, listing_jobs
from boardlens.session import build_session

JOB_MODULES = (feed_jobs, listing_jobs, link_jobs, board_jobs, analysis, catalog)
#: Jobs on files and what they take. The first two write their output files themselves.
FILE_JOBS = {"parse_listing_folder": ("LISTINGS",), "run_reports_from_files": ("RECORDS", "LOOKUP_CSV"), "export_written_report": ("REPORT",)}


def run_on_files(spark: SparkSession, job: str, files: list[str], out: str) -> DataFrame | None:
    """Run a job on files; a result that is still to be written is returned."""
    if job == "parse_listing_folder":
        listing_jobs.parse_listing_folder(spark, *files, out)
    elif job == "run_reports_from_files":
        print(analysis.run_reports_from_files(spark, *files, out))
    else:
        return analysis.export_written_report(spark, *files)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        # Helpers a job module imports are no jobs.
        if callable(job) and job.__module__ == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="boardlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, for example starts_per_year")
    parser.add_argument("files", nargs="*", help="input paths of a job on files")
    parser.add_argument("--tables", help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    parser.add_argument("--mode", default="errorifexists", choices=("errorifexists", "overwrite", "append"))
    parser.add_argument("--checkpoint-dir", help="shared folder for intermediate output (spark.checkpoint.dir)")
    args = parser.parse_args(argv)
    wanted = FILE_JOBS.get(args.job, ())
    if len(args.files) != len(wanted) or bool(args.tables) == bool(wanted):
        parser.error(f"{args.job} takes {' '.join(wanted) or '--tables DIR'}")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(app_name=f"boardlens-{args.job}", conf=conf)
    result = run_on_files(spark, args.job, args.files, args.out) if wanted else find_job(args.job)(spark, args.tables)
    if result is not None:
        result.write.mode(args.mode).format(args.format).save(args.out)


if __name__ == "__main__":
    main(sys.argv[1:])
