"""Command-line entry for the load jobs, for ``spark-submit``.

    spark-submit --py-files lineworks.zip -m lineworks loans-to-text --input 'gs://b/loans/*.csv.gz' --output out/
    python -m lineworks loans-to-table --input 'loans/*' --dataset lending --table loans
    python -m lineworks lender-counts-to-text --input 'loans_lenders/*' --output counts/
    python -m lineworks lender-counts-to-table --input 'loans_lenders/*' --dataset lending --table lender_counts
    python -m lineworks stream-loans --input 'landing/loans/*' --dataset lending --table loans --checkpoint ck/

Spark settings (master, executors, memory) come from ``spark-submit`` or
``--conf key=value``; each job prints a one-line JSON report when it is done.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from lineworks.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lineworks", description="Load delimited export files with Spark.")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="extra Spark setting")
    jobs = parser.add_subparsers(dest="job", required=True)

    def add(name: str, help_text: str, table: bool, stream: bool = False, loans: bool = False) -> None:
        p = jobs.add_parser(name, help=help_text)
        p.add_argument("--input", required=True, help="file pattern (plain, .gz or .bz2 files)")
        if loans:
            p.add_argument("--no-reject-log", action="store_true", help="do not log the rejected lines")
        if table:
            p.add_argument("--dataset", required=True, help="database of the table")
            p.add_argument("--table", required=True, help="table name; created if absent, else appended to")
            p.add_argument("--location", help="folder for a new table's files")
        else:
            p.add_argument("--output", required=True, help="output folder of the text files")
            p.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
        if stream:
            p.add_argument("--checkpoint", required=True, help="shared folder that records the load's progress")
            p.add_argument("--max-files-per-trigger", type=int, help="files per micro-batch")
            p.add_argument("--once", action="store_true", help="load what has landed, then stop")
            p.add_argument("--every", default="1 minute", help="trigger interval of a continuous load")

    add("loans-to-text", "loan exports to labelled report lines", table=False, loans=True)
    add("loans-to-table", "loan exports appended to the loan table", table=True, loans=True)
    add("lender-counts-to-text", "lender lists to one count line per input line", table=False)
    add("lender-counts-to-table", "lender lists appended to the lender-count table", table=True)
    add("stream-loans", "continuously load landing loan exports into the loan table", table=True, stream=True, loans=True)
    add("stream-lender-counts", "continuously load landing lender lists into the count table", table=True, stream=True)
    return parser


def main(argv: Sequence[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(app_name=f"lineworks-{args.job}", **conf)

    from lineworks.plans import jobs
    from lineworks.streaming import stream_lender_counts_to_table, stream_loans_to_table

    if args.job == "loans-to-text":
        report = jobs.loans_to_text(
            spark, args.input, args.output, overwrite=args.overwrite, log_rejects=not args.no_reject_log
        )
    elif args.job == "loans-to-table":
        report = jobs.loans_to_table(
            spark, args.input, args.dataset, args.table, args.location, log_rejects=not args.no_reject_log
        )
    elif args.job == "lender-counts-to-text":
        report = jobs.lender_counts_to_text(spark, args.input, args.output, overwrite=args.overwrite)
    elif args.job == "lender-counts-to-table":
        report = jobs.lender_counts_to_table(spark, args.input, args.dataset, args.table, args.location)
    else:
        options = dict(
            location=args.location, max_files_per_trigger=args.max_files_per_trigger,
            available_now=args.once, processing_time=None if args.once else args.every,
        )
        if args.job == "stream-loans":
            query = stream_loans_to_table(
                spark, args.input, args.dataset, args.table, args.checkpoint,
                log_rejects=not args.no_reject_log, **options,
            )
        else:
            query = stream_lender_counts_to_table(spark, args.input, args.dataset, args.table, args.checkpoint, **options)
        query.awaitTermination()
        result = {"job": args.job, "table": f"{args.dataset}.{args.table}"}
        print(json.dumps(result))
        return result
    result = {"job": args.job, "rows_written": report.rows_written, "num_parse_errors": report.num_parse_errors, "target": report.target}
    print(json.dumps(result))
    return result
