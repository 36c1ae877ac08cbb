"""Command line: run the whole warehouse flow, or one named job, on a Spark session.

    python -m cairn build-warehouse --feeds /landing --warehouse /data/warehouse [--fail]
    python -m cairn run sales_by_state --data /data/warehouse/raw [--out /data/marts/sales_by_state]

With ``spark-submit``, ship the package with ``--py-files cairn.zip`` and pass this module's path
instead of ``-m cairn``.  ``run`` writes the job's result as Parquet to ``--out`` when given,
otherwise prints it.
"""

from __future__ import annotations

import argparse
import sys

from cairn.plans import approx, flow, integrity, profiling, staging, streams, warehouse
from cairn.session import build_session

JOB_MODULES = (staging, profiling, integrity, warehouse, approx, streams)


def find_job(name: str):
    """The job function called ``name`` in one of the job modules."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cairn", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    flow_cmd = commands.add_parser("build-warehouse", help="land feeds, stage, build dimensions and the fact")
    flow_cmd.add_argument("--feeds", required=True, help="folder holding the five CSV feeds")
    flow_cmd.add_argument("--warehouse", required=True, help="warehouse root to write layers into")
    flow_cmd.add_argument("--fail", action="store_true", help="raise instead of quarantining bad rows")
    run_cmd = commands.add_parser("run", help="run one named job over a folder of raw tables")
    run_cmd.add_argument("job")
    run_cmd.add_argument("--data", required=True, help="folder holding the raw <table>.parquet tables")
    run_cmd.add_argument("--out", help="write the result here as Parquet instead of printing it")
    args = parser.parse_args(argv)

    spark = build_session("cairn")
    if args.command == "build-warehouse":
        on_error = "fail" if args.fail else "quarantine"
        flow.build_warehouse(spark, args.feeds, args.warehouse, on_error).show(100, truncate=False)
        return 0
    result = find_job(args.job)(spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
