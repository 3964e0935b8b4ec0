"""Command line: run a report job on a source folder.

    python -m marketlens SOURCE_DIR OUTPUT_DIR [--job run_all_reports] [--format parquet]

Prints one line per report written with its row count.  Submit it with
``spark-submit -m marketlens ...`` or run it where a Spark master is configured.
"""

from __future__ import annotations

import argparse

from marketlens.plans import reports
from marketlens.session import build_session

JOBS = {
    "run_all_reports": reports.run_all_reports,
    "load_sources": reports.load_sources,
    "geography_reports": reports.geography_reports,
    "category_reports": reports.category_reports,
    "review_reports": reports.review_reports,
    "payment_reports": reports.payment_reports,
    "delivery_reports": reports.delivery_reports,
    "regression_reports": reports.regression_reports,
    "scorecard_reports": reports.scorecard_reports,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("source_dir", help="folder holding <table>.parquet or <table>.csv")
    parser.add_argument("output_dir", help="folder for reports (replaced on rerun)")
    parser.add_argument("--job", choices=sorted(JOBS), default="run_all_reports")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None, help="Spark master, if not configured")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.source_dir, args.output_dir, fmt=args.format)
    for row in result.collect():
        print("\t".join(str(v) for v in row))


if __name__ == "__main__":
    main()
