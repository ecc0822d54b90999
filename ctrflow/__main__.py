"""Command line: run one job over a folder of tables and write its result.

    python -m ctrflow windowed_ctr /data/tables /data/out/windowed_ctr
    python -m ctrflow ctr_report_lines /data/tables /data/out/report --format text
    python -m ctrflow ingest_topic_records /data/tables /data/out/events --partition-by kind

Jobs are the functions of the plan and streaming modules that take a
session and a folder of tables. ``--format text`` writes the ``line``
column as plain text; the default writes a parquet table.
"""

from __future__ import annotations

import argparse
import importlib

from ctrflow.session import build_session
from ctrflow.sources.sinks import write_lines, write_table

JOB_MODULES = [
    "ctrflow.plans.windowed", "ctrflow.plans.messages", "ctrflow.plans.traffic",
    "ctrflow.plans.offsets", "ctrflow.plans.matching", "ctrflow.plans.decayed",
    "ctrflow.plans.daily", "ctrflow.plans.prediction",
    "ctrflow.streaming.windowed", "ctrflow.streaming.decayed", "ctrflow.streaming.merge",
    "ctrflow.streaming.attribution", "ctrflow.streaming.live",
]
JOB_ALIASES = {"ewma_latest": ("ctrflow.plans.decayed", "ewma_latest_by_ad")}


def find_job(name: str):
    """The job function called ``name`` in one of the job modules."""
    if name in JOB_ALIASES:
        module, attr = JOB_ALIASES[name]
        return getattr(importlib.import_module(module), attr)
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ctrflow", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables", help="folder with impression_records.parquet, click_records.parquet, ...")
    parser.add_argument("output")
    parser.add_argument("--format", choices=["parquet", "text"], default="parquet")
    parser.add_argument("--partition-by", nargs="*", default=None)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = find_job(args.job)(spark, args.tables)
    if args.format == "text":
        write_lines(result, args.output)
    else:
        write_table(result, args.output, partition_by=args.partition_by)


if __name__ == "__main__":
    main()
