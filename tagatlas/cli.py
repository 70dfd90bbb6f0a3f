"""Command-line entry for the file-to-file jobs: ``python -m tagatlas.cli JOB ...``.

On a cluster: ``spark-submit --py-files tagatlas.zip tagatlas/cli.py JOB ...``.

    country-tags SRC DST K --boxes BOXES [--selection top|first|first_counted]
                 [--counts PATH] [--quarantine PATH] [--fail]
    word-count   SRC DST
    ingest       SRC RECORDS [--quarantine PATH] [--fail]
    rank-stored  SRC DST K
"""

from __future__ import annotations

import argparse
import sys

from tagatlas.plans import jobs
from tagatlas.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagatlas")
    sub = parser.add_subparsers(dest="job", required=True)
    tags = sub.add_parser("country-tags", help="dump files to a per-country tag report")
    tags.add_argument("src")
    tags.add_argument("dst")
    tags.add_argument("k", type=int)
    tags.add_argument("--boxes", required=True, help="Parquet table of country boxes")
    tags.add_argument("--selection", default="top", choices=jobs.SELECTIONS)
    tags.add_argument("--counts")
    tags.add_argument("--quarantine")
    tags.add_argument("--fail", action="store_true", help="stop at the first unusable line or record")
    words = sub.add_parser("word-count", help="text files to a sorted word list")
    words.add_argument("src")
    words.add_argument("dst")
    ingest = sub.add_parser("ingest", help="dump files to a records table and a quarantine")
    ingest.add_argument("src")
    ingest.add_argument("records")
    ingest.add_argument("--quarantine")
    ingest.add_argument("--fail", action="store_true")
    stored = sub.add_parser("rank-stored", help="rank stored per-batch counts")
    stored.add_argument("src")
    stored.add_argument("dst")
    stored.add_argument("k", type=int)
    return parser


def main(argv: list[str] | None = None, spark=None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or build_session("tagatlas-" + args.job)
    on_error = "fail" if getattr(args, "fail", False) else "quarantine"
    if args.job == "country-tags":
        boxes = spark.read.parquet(args.boxes)
        jobs.country_tags_job(spark, args.src, args.dst, boxes, k=args.k, selection=args.selection,
                              counts_path=args.counts, quarantine_path=args.quarantine, on_error=on_error)
    elif args.job == "word-count":
        result = jobs.word_count_job(spark, args.src, args.dst)
        print(f"missing_lines\t{result.missing_lines}")
    elif args.job == "ingest":
        jobs.ingest_job(spark, args.src, args.records, args.quarantine, on_error=on_error)
    else:
        jobs.rank_stored_counts_job(spark, args.src, args.dst, k=args.k)
    return 0


if __name__ == "__main__":
    sys.exit(main())
