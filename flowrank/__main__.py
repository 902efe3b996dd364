"""Run one job from the command line and show or save its result.

    python -m flowrank numbers.number_summary /data/tables
    python -m flowrank centrality.most_central_top10 /data/tables --out /data/out/top10

The job is ``<module>.<function>`` inside ``flowrank.plans``; it receives the
session and the folder of tables.
"""

from __future__ import annotations

import argparse
import importlib

from flowrank.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flowrank", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<function> in flowrank.plans")
    parser.add_argument("folder", help="folder holding one Parquet table per input")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"flowrank.plans.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
