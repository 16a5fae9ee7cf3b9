"""Command-line entry points, for ``spark-submit`` or ``python -m civicreq``.

    python -m civicreq clean   --input <raw export> --output <folder> [--backfill] [--by-year] [--csv]
    python -m civicreq reports --input <raw export> --output <folder>
    python -m civicreq matrix  --input <matrix entries> --output <folder> [--text]
    python -m civicreq state   --requests <raw export> --changes <change feed> --output <folder>
    python -m civicreq dedupe  --input <raw export> --output <folder>

Inputs are Parquet unless ``--csv`` (raw export) or ``--text`` (``tag,i,j,value`` lines) says otherwise. The
session comes from the environment (``spark-submit`` settings) with the web UI off; jobs that checkpoint use the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="civicreq")
    sub = p.add_subparsers(dest="job", required=True)
    clean = sub.add_parser("clean", help="clean the raw request export and write the cleaned table")
    clean.add_argument("--input", required=True)
    clean.add_argument("--output", required=True)
    clean.add_argument("--backfill", action="store_true", help="fill a Closed request's missing close date")
    clean.add_argument("--by-year", action="store_true", help="partition the cleaned table by creation year")
    clean.add_argument("--csv", action="store_true", help="the input is the export's CSV file")
    clean.add_argument("--rejects", action="store_true", help="also write removed rows with reasons")
    reports = sub.add_parser("reports", help="write every count report over the cleaned requests")
    reports.add_argument("--input", required=True)
    reports.add_argument("--output", required=True)
    reports.add_argument("--cleaned", action="store_true", help="the input is a table that the clean job wrote")
    reports.add_argument("--year", type=int, help="report on the requests created in this year only")
    matrix = sub.add_parser("matrix", help="multiply matrices A and B given as coordinate entries")
    matrix.add_argument("--input", required=True)
    matrix.add_argument("--output", required=True)
    matrix.add_argument("--text", action="store_true", help="the input is tag,i,j,value text lines")
    state = sub.add_parser("state", help="merge the change feed into the keyed request table")
    state.add_argument("--requests", required=True)
    state.add_argument("--changes", required=True)
    state.add_argument("--output", required=True)
    dedupe = sub.add_parser("dedupe", help="write the newest version of every request")
    dedupe.add_argument("--input", required=True)
    dedupe.add_argument("--output", required=True)
    return p


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"civicreq-{args.job}")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if args.job == "clean":
        from civicreq.plans.cleaning_jobs import run_cleaning_job

        run = run_cleaning_job(
            spark, args.input, args.output, backfill=args.backfill, input_format="csv" if args.csv else "parquet",
            partition_by_year=args.by_year, write_rejects=args.rejects,
        )
        result = {"cleaned": run.cleaned_path, "profile": run.profile_path, "dropped": list(run.dropped)}
    elif args.job == "reports":
        from civicreq.plans.report_job import run_report_job

        result = run_report_job(spark, args.input, args.output, cleaned_input=args.cleaned, year=args.year)
    elif args.job == "matrix":
        from civicreq.plans.matrix_jobs import run_matrix_job

        entries_path = args.input
        if args.text:
            from civicreq.sources.matrices import read_matrix_text

            entries_path = f"{args.output}/entries"
            read_matrix_text(spark, args.input).write.mode("overwrite").parquet(entries_path)
        run = run_matrix_job(spark, entries_path, args.output)
        result = {"product": run.product_path, "text": run.text_path, "invalid_entries": run.n_invalid}
    elif args.job == "state":
        from civicreq.plans.change_jobs import run_state_merge

        merge = run_state_merge(spark, args.requests, args.changes, args.output)
        result = {"state": merge.state_path, "unknown_key_changes": merge.unknown_path}
    else:
        from civicreq.plans.change_jobs import run_version_dedupe

        result = {"latest_versions": run_version_dedupe(spark, args.input, args.output)}
    print(json.dumps(result))
    return result
