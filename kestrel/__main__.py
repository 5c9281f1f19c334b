"""Command line: ``spark-submit --py-files kestrel.zip -m kestrel <job> ...`` or ``python -m kestrel <job> ...``."""

import argparse
import sys

from pyspark.sql import SparkSession

from kestrel import jobs


def _options(pairs: list[str]) -> dict[str, str]:
    out = {}
    for p in pairs or []:
        k, _, v = p.partition("=")
        out[k] = v
    return out


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="kestrel")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("word_count", "subreddit_average", "hourly_top_page"):
        s = sub.add_parser(name)
        s.add_argument("inputs")
        s.add_argument("output")
    s = sub.add_parser("relative_score")
    s.add_argument("inputs")
    s.add_argument("output")
    s.add_argument("--on-bad", default="fail", choices=["fail", "drop"])
    for name in ("daily_max_range", "daily_max_range_sql"):
        s = sub.add_parser(name)
        s.add_argument("inputs")
        s.add_argument("output")
        s.add_argument("--columns", type=int, default=6 if name == "daily_max_range" else 8)
    s = sub.add_parser("log_correlation")
    s.add_argument("inputs")
    s = sub.add_parser("table_correlation")
    s.add_argument("keyspace")
    s.add_argument("table")
    s.add_argument("--format", default="org.apache.spark.sql.cassandra")
    s.add_argument("--option", action="append", help="data-source option key=value, e.g. spark.cassandra.connection.host=h1,h2")
    s = sub.add_parser("load_log_table")
    s.add_argument("inputs")
    s.add_argument("keyspace")
    s.add_argument("table")
    s.add_argument("--format", default="org.apache.spark.sql.cassandra")
    s.add_argument("--option", action="append")
    s = sub.add_parser("shortest_path")
    s.add_argument("inputs")
    s.add_argument("output")
    s.add_argument("source", type=int)
    s.add_argument("dest", type=int)
    s.add_argument("--max-hops", type=int, default=6)
    s = sub.add_parser("stream", help="run a streaming job over a folder of appended files")
    s.add_argument(
        "name",
        choices=["word_count", "subreddit_average", "hourly_top_page", "host_totals", "log_correlation", "log_sessions", "log_table", "daily_max_range"],
    )
    s.add_argument("source", help="folder the input files are appended to")
    s.add_argument("table", help="output table folder")
    s.add_argument("checkpoint", help="checkpoint folder on reliable storage")
    s.add_argument("--quarantine", help="folder for rejected lines (subreddit_average, log_table)")
    s.add_argument("--files-per-batch", type=int, default=None)
    s.add_argument("--once", action="store_true", help="process what is there, then stop")
    a = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"kestrel {a.job}").getOrCreate()
    if a.job == "word_count":
        jobs.word_count_job(spark, a.inputs, a.output)
    elif a.job == "subreddit_average":
        jobs.subreddit_average_job(spark, a.inputs, a.output)
    elif a.job == "hourly_top_page":
        jobs.hourly_top_page_job(spark, a.inputs, a.output)
    elif a.job == "relative_score":
        jobs.relative_score_job(spark, a.inputs, a.output, on_bad=a.on_bad)
    elif a.job == "daily_max_range":
        jobs.daily_max_range_job(spark, a.inputs, a.output, columns=a.columns)
    elif a.job == "daily_max_range_sql":
        jobs.daily_max_range_sql_job(spark, a.inputs, a.output, columns=a.columns)
    elif a.job == "log_correlation":
        jobs.log_correlation_job(spark, a.inputs)
    elif a.job == "table_correlation":
        jobs.table_correlation_job(spark, a.keyspace, a.table, a.format, _options(a.option))
    elif a.job == "load_log_table":
        jobs.load_log_table_job(spark, a.inputs, a.keyspace, a.table, a.format, _options(a.option))
    elif a.job == "shortest_path":
        jobs.shortest_path_job(spark, a.inputs, a.output, a.source, a.dest, a.max_hops)
    elif a.job == "stream":
        for q in _start_stream(spark, a):
            q.awaitTermination()
    return 0


def _start_stream(spark, a):
    from kestrel.streaming import jobs as streams

    common = dict(files_per_batch=a.files_per_batch, available_now=a.once)
    if a.name in ("subreddit_average", "log_table") and not a.quarantine:
        raise SystemExit(f"{a.name} needs --quarantine")
    if a.name == "word_count":
        return [streams.start_word_count(spark, a.source, a.table, a.checkpoint, **common)]
    if a.name == "subreddit_average":
        return list(streams.start_subreddit_average(spark, a.source, a.table, a.quarantine, a.checkpoint, **common))
    if a.name == "hourly_top_page":
        return [streams.start_hourly_top_page(spark, a.source, a.table, a.checkpoint, **common)]
    if a.name == "host_totals":
        return [streams.start_host_totals(spark, a.source, a.table, a.checkpoint, **common)]
    if a.name == "log_correlation":
        return [streams.start_log_correlation(spark, a.source, a.table, a.checkpoint, **common)]
    if a.name == "log_sessions":
        return [streams.start_log_sessions(spark, a.source, a.table, a.checkpoint, **common)]
    if a.name == "log_table":
        return [streams.start_log_table_upsert(spark, a.source, a.table, a.quarantine, a.checkpoint, **common)]
    return [streams.start_daily_max_range(spark, a.source, a.table, a.checkpoint, **common)]


if __name__ == "__main__":
    sys.exit(main())
