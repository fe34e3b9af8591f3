"""Run one job from the command line.

    python -m venue_analytics catalog.current_own_venues_page /data/tables
    python -m venue_analytics likes.top_liked_buildings /data/tables --out /data/out/top.parquet

The job is ``<module>.<function>`` in ``venue_analytics.jobs``; its result is
shown, or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from venue_analytics.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m venue_analytics", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<function> in venue_analytics.jobs, e.g. catalog.address_search")
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", default="local[*]", help="Spark master URL; 'none' under spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"venue_analytics.jobs.{module_name}"), function_name)
    spark = build_session(None if args.master == "none" else args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
