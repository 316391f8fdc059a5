"""Command line: run a report or check, or one collection cycle, with spark-submit.

    spark-submit auditflow/__main__.py report legit_actions --tables /data/audit --out /data/reports/legit
    python -m auditflow cycle --tables /data/audit --store /data/audit-store \\
        --trace /data/landing/2024-04-01T00 --batch-id 4369
    python -m auditflow list

Reports are written as Parquet to ``--out`` (replacing what is there) or shown
when ``--out`` is omitted. The session comes from the environment
(``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from auditflow.jobs import checks, collection, reporting
from auditflow.plans.cycle import SCHEDULED_DAYS_TO_KEEP, run_cycle
from auditflow.plans.store import AuditStore
from auditflow.sources.tables import trans_audit, trans_summary
from auditflow.sources.trace_files import scan_trace_files


def report_jobs() -> dict:
    """Every job of the form ``job(spark, tables_dir) -> DataFrame``, by name."""
    jobs = {}
    for module in (reporting, checks, collection):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="auditflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the report and check jobs")
    rep = sub.add_parser("report", help="run one report or check job")
    rep.add_argument("job")
    rep.add_argument("--tables", required=True, help="folder holding the audit tables")
    rep.add_argument("--out", help="Parquet folder for the result")
    cyc = sub.add_parser("cycle", help="run one hourly collection cycle on a store")
    cyc.add_argument("--tables", required=True, help="folder holding the history: raw audit table and summary")
    cyc.add_argument("--store", required=True, help="the store's own folder")
    cyc.add_argument("--trace", required=True, help="folder or glob of the cycle's trace export files")
    cyc.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    cyc.add_argument("--batch-id", type=int, required=True)
    cyc.add_argument("--days-to-keep", type=int, default=SCHEDULED_DAYS_TO_KEEP)
    cyc.add_argument("--new-store", action="store_true", help="create the store first")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(report_jobs()):
            print(name)
        return

    spark = SparkSession.builder.appName(f"auditflow-{args.command}").getOrCreate()
    if args.command == "report":
        df = report_jobs()[args.job](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return

    history = trans_audit(spark, args.tables), trans_summary(spark, args.tables)
    if args.new_store:
        store = AuditStore.create(spark, args.store, *history)
    else:
        store = AuditStore(spark, args.store, *history)
    counts = run_cycle(store, scan_trace_files(spark, args.trace, args.format), args.batch_id, args.days_to_keep)
    print(counts)


if __name__ == "__main__":
    main()
