"""Command line: run a report, the batch refresh or a scheduled ingestion.

    python -m carelake report monthly_staffing_kpis --tables /data/landed --output /out/monthly
    python -m carelake refresh --raw-root /lake --processed-root /lake/processed
    python -m carelake ingest --source-root /mnt/source --routes /lake/_control/routes \\
        --checkpoint /lake/_control/checkpoint --raw-root /lake --processed-root /lake/processed \\
        --run-dir /lake/_runs/latest

Reports are written as Parquet; ``spark.checkpoint.dir`` must name a shared
folder for the jobs that write intermediate tables.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from carelake import jobs
from carelake.plans import ingest, pipeline
from carelake.plans.views import reports_from_processed
from carelake.session import build_session


def _report(spark, args) -> dict:
    if args.processed_root:
        available = reports_from_processed(spark, args.processed_root)
        if args.name not in available:
            raise SystemExit(f"not a report of the processed tables: {args.name}")
        df = available[args.name]
    else:
        fn = getattr(jobs, args.name, None)
        if fn is None or args.name.startswith("_") or not callable(fn) or not args.tables:
            raise SystemExit(f"unknown report or no --tables: {args.name}")
        df = fn(spark, args.tables)
    df.write.mode("overwrite").parquet(args.output)
    return {"report": args.name, "output": args.output}


def _refresh(spark, args) -> dict:
    return pipeline.refresh_from_raw_zone(spark, args.raw_root, args.processed_root)


def _ingest(spark, args) -> dict:
    now = dt.datetime.now(dt.timezone.utc)
    listing = ingest.folder_listing(spark, args.source_root, now, folder_id=args.folder_id)
    routes = spark.read.parquet(args.routes)
    summary = pipeline.ingest_then_refresh(
        spark, listing, routes, args.checkpoint, args.source_root, args.raw_root, args.run_dir,
        args.processed_root, now, source_template="{root}/{name}", mode=args.refresh)
    return summary.first().asDict()


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="carelake", description=__doc__.split("\n\n")[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one published query and write it as Parquet")
    rep.add_argument("name")
    rep.add_argument("--tables", help="folder holding <table>.parquet")
    rep.add_argument("--processed-root", help="read the processed fact and dimension instead")
    rep.add_argument("--output", required=True)
    ref = sub.add_parser("refresh", help="rebuild the processed tables from the raw zone")
    ref.add_argument("--raw-root", required=True)
    ref.add_argument("--processed-root", required=True)
    ing = sub.add_parser("ingest", help="land changed source files, then refresh")
    ing.add_argument("--source-root", required=True)
    ing.add_argument("--folder-id", default="source")
    ing.add_argument("--routes", required=True, help="Parquet table: name, prefix, dataset, folder_id")
    ing.add_argument("--checkpoint", required=True)
    ing.add_argument("--raw-root", required=True)
    ing.add_argument("--processed-root", required=True)
    ing.add_argument("--run-dir", required=True)
    ing.add_argument("--refresh", choices=("full", "months"), default="full",
                     help="rebuild every table, or only the fact months landed files touch")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    handlers = {"report": _report, "refresh": _refresh, "ingest": _ingest}
    result = handlers[args.command](spark, args)
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main()
