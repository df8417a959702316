"""Run one job from the command line and write its result as Parquet.

    python -m trendlens list
    python -m trendlens run hot_items --data /data/logs --out /results/hot_items
    python -m trendlens run hot_pages --data /data/logs --out /results/hot_pages --show 20
    python -m trendlens job hot_pages --data /data/logs --out /results/pages   # every output of the job
    python -m trendlens job hot_items --data /data/logs --out /results/carts --behavior cart --top 10 --size-ms 7200000

``run`` writes the job's result table to ``--out``; ``job`` runs a
parameterised job that writes all of its outputs (counts, ranking, late
rows, rejects) below ``--out``.  Its key, filter, window and N can be set.
"""

from __future__ import annotations

import argparse
import dataclasses
import sys

from pyspark.sql import SparkSession

from trendlens.plans import behavior_studies, hot_items, hot_pages, orders, page_paths, relational, sensors, text
from trendlens.streaming import jobs as streams

JOBS = {
    "hot_items": hot_items.hot_items,
    "hot_categories": hot_items.hot_categories,
    "hot_items_per_category": hot_items.hot_items_per_category,
    "hot_items_approx": hot_items.hot_items_approx,
    "hot_items_sql": relational.hot_items_sql,
    "hot_items_changelog": relational.retract_stream,
    "item_window_counts": hot_items.item_window_counts,
    "item_window_activity": hot_items.item_window_activity,
    "page_views_per_hour": hot_items.page_views_per_hour,
    "unique_visitors_per_hour": hot_items.unique_visitors_per_hour,
    "ranking_report_items": hot_items.ranking_report_items,
    "behavior_rejects": hot_items.behavior_rejects,
    "also_viewed": behavior_studies.also_viewed,
    "order_last_view": orders.order_last_view,
    "visit_funnel": orders.visit_funnel,
    "order_rejects": orders.order_rejects,
    "order_timeouts": streams.order_timeouts,
    "page_paths": page_paths.page_paths,
    "hot_pages": hot_pages.hot_pages,
    "hot_pages_approx": hot_pages.hot_pages_approx,
    "page_window_counts": hot_pages.page_window_counts,
    "late_requests": hot_pages.late_side_output,
    "allowed_lateness": hot_pages.allowed_lateness,
    "ranking_report_pages": hot_pages.ranking_report_pages,
    "access_log_rejects": hot_pages.access_log_rejects,
    "sensor_windows": sensors.window_tumbling,
    "sensor_sliding_windows": sensors.window_sliding,
    "sensor_sessions": sensors.window_session,
    "sensor_arrival_windows": sensors.window_processing_time,
    "sensor_count_windows": sensors.window_count,
    "sensor_latest": sensors.sink_hash_store,
    "sensor_rejects": sensors.sensor_rejects,
    "word_count": text.word_count,
    "word_count_documents": text.word_count_documents,
    "side_file_enrich": text.side_file_enrich,
    "hot_pages_stream": streams.hot_pages_stream,
    "hot_items_stream": streams.hot_items_topic,
    "word_count_stream": streams.word_count_stream,
}

FULL_JOBS = {
    "hot_items": hot_items.ITEMS,
    "hot_categories": hot_items.CATEGORIES,
    "hot_pages": hot_pages.PAGES,
    "sensors": sensors,
    "orders": orders,
}

#: Parameters of the jobs above that the command line sets, with their types.
JOB_OPTIONS = {"key": str, "behavior": str, "method": str, "size_ms": int, "slide_ms": int, "delay_ms": int,
               "lateness_ms": int, "top": int}


def with_options(job, options: dict):
    """``job`` with the given parameters; a parameter that it does not have, or windows that do not fit, are errors."""
    known = {f.name for f in dataclasses.fields(job)} if dataclasses.is_dataclass(job) else set()
    unknown = sorted(options.keys() - known)
    if unknown:
        raise ValueError(f"this job has no parameter {', '.join(unknown)}")
    job = dataclasses.replace(job, **options) if options else job
    if "size_ms" in known and (job.slide_ms <= 0 or job.size_ms <= 0 or job.size_ms % job.slide_ms):
        raise ValueError("the window size must be a multiple of the slide")
    return job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m trendlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    for name, help_text in (("run", "write one job's result table"), ("job", "run a job with all its outputs")):
        cmd = sub.add_parser(name, help=help_text)
        cmd.add_argument("name")
        cmd.add_argument("--data", required=True, help="folder holding the raw tables")
        cmd.add_argument("--out", required=True, help="folder to write to")
        if name == "run":
            cmd.add_argument("--show", type=int, default=0, help="also print this many result rows")
        else:
            for option, kind in JOB_OPTIONS.items():
                cmd.add_argument(f"--{option.replace('_', '-')}", type=kind, help=f"the job's {option}")
    args = parser.parse_args(argv)

    if args.command == "list":
        width = max(map(len, JOBS))
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:<{width}}  {doc[0] if doc else ''}")
        return 0
    table = JOBS if args.command == "run" else FULL_JOBS
    if args.name not in table:
        parser.error(f"unknown job {args.name!r}; choose from {', '.join(sorted(table))}")
    if args.command == "job":
        try:
            job = with_options(table[args.name],
                               {o: getattr(args, o) for o in JOB_OPTIONS if getattr(args, o) is not None})
        except ValueError as error:
            parser.error(str(error))
    spark = SparkSession.builder.appName(f"trendlens-{args.name}").getOrCreate()
    if args.command == "job":
        job.run(spark, args.data, args.out)
        return 0
    result = table[args.name](spark, args.data)
    result.write.mode("overwrite").parquet(args.out)
    if args.show:
        spark.read.parquet(args.out).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
