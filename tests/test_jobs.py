"""File-level jobs: read input paths, write output paths, in order across part files."""

import os

import pytest

from kestrel import jobs
from kestrel.plans import comments
from tests.conftest import lines_df, rows


def _write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def _read_parts(folder):
    out = []
    for f in sorted(x for x in os.listdir(folder) if x.startswith("part-")):
        with open(os.path.join(folder, f), encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


@pytest.fixture
def no_coalesce(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_word_count_job_writes_sorted_tsv_and_refuses_existing_output(spark, workdir, no_coalesce):
    src = os.path.join(workdir, "text")
    _write_lines(src, "a.txt", ["Zeta alpha, beta", "", "ALPHA"])
    _write_lines(src, "b.txt", ["beta-gamma"])
    out = os.path.join(workdir, "counts")
    jobs.word_count_job(spark, src, out)
    assert _read_parts(out) == ["alpha\t2", "beta\t2", "gamma\t1", "zeta\t1"]
    with pytest.raises(Exception):
        jobs.word_count_job(spark, src, out)


def test_subreddit_average_job_reports_skipped_lines(spark, workdir):
    # Comment records invented for the test.
    src = _write_lines(workdir, "c.json", ['{"subreddit":"b","score":2}', "oops", '{"subreddit":"a","score":"1"}', '{"subreddit":"a","score":4}'])
    out = os.path.join(workdir, "avg")
    assert jobs.subreddit_average_job(spark, src, out) == 2
    assert _read_parts(out) == ["a\t4.0", "b\t2.0"]


def test_relative_score_job_orders_across_part_files(spark, workdir, no_coalesce):
    values = [f'{{"subreddit":"g{i % 3}","author":"u{i % 17}","score":{i % 23}}}' for i in range(600)]
    src = _write_lines(workdir, "c.json", values)
    out = os.path.join(workdir, "rel")
    jobs.relative_score_job(spark, src, out)
    lines = _read_parts(out)
    keys = [(-float(l.split("\t")[0]), l.split("\t")[1]) for l in lines]
    assert keys == sorted(keys) and len(lines) == 600
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) > 1
    assert sorted(rows(comments.relative_score(lines_df(spark, values)))) == sorted((-k[0], k[1]) for k in keys)


def test_hourly_top_page_job_writes_tab_lines(spark, workdir):
    src = _write_lines(workdir, "pc.txt", ["h1 en A 5 1", "h1 en B 7 1", "h2 en C 1 1"])
    out = os.path.join(workdir, "top")
    jobs.hourly_top_page_job(spark, src, out)
    assert sorted(_read_parts(out)) == ["h1\t7\tB", "h2\t1\tC"]


def test_temperature_jobs_agree(spark, workdir):
    src = _write_lines(
        workdir, "w.csv", ["A,d1,TMAX,250,,,W,", "A,d1,TMIN,50,,,W,", "B,d1,TMAX,150,,,W,", "B,d1,TMIN,-50,,,W,", "A,d2,TMAX,30,,X,W,"]
    )
    jobs.daily_max_range_job(spark, src, os.path.join(workdir, "df"), columns=6)
    jobs.daily_max_range_sql_job(spark, src, os.path.join(workdir, "sql"), columns=8)
    assert _read_parts(os.path.join(workdir, "df")) == _read_parts(os.path.join(workdir, "sql")) == ["d1,A,20.0", "d1,B,20.0"]


def test_log_jobs_and_keyed_table_round_trip(spark, workdir):
    logs = [
        'a - - [01/Jan/2024:00:00:01 -0400] "GET /x HTTP/1.0" 200 100',
        'b - - [01/Jan/2024:00:00:02 -0400] "GET /x HTTP/1.0" 200 100',
        'b - - [01/Jan/2024:00:00:03 +0000] "POST /y HTTP/1.1" 404 200',
        'c - - [01/Jan/2024:00:00:04 -0400] "GET /x HTTP/1.0" 200 50',
        'c - - [01/Jan/2024:00:00:05 -0400] "GET /x HTTP/1.0" 200 50',
        'c - - [01/Jan/2024:00:00:06 -0400] "HEAD /z HTTP/1.0" 200 100',
        'd - - [01/Jan/2024:00:00:07 -0400] "GET /x HTTP/1.0" 304 -',
    ]
    src = _write_lines(workdir, "access.log", logs)
    assert jobs.log_correlation_job(spark, src) == (0.5, 0.25)
    opts = {"root": workdir}
    assert jobs.load_log_table_job(spark, src, "ks", "requests", "parquet", opts) == 1
    assert jobs.load_log_table_job(spark, src, "ks", "requests", "parquet", opts) == 1
    stored = spark.read.parquet(os.path.join(workdir, "ks", "requests"))
    assert stored.count() == 6 and stored.select("id").distinct().count() == 6
    assert jobs.table_correlation_job(spark, "ks", "requests", "parquet", opts) == (0.5, 0.25)


def test_command_line_runs_a_job(workdir):
    import subprocess
    import sys

    src = os.path.join(workdir, "text")
    _write_lines(src, "a.txt", ["b a", "A"])
    out = os.path.join(workdir, "out")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    done = subprocess.run(
        [sys.executable, "-m", "kestrel", "word_count", src, out], env=env, capture_output=True, text=True, timeout=600
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert sorted(_read_parts(out)) == ["a\t2", "b\t1"]


def test_command_line_runs_a_stream_once(spark, workdir):
    import subprocess
    import sys

    from kestrel.streaming import jobs as streams

    src = os.path.join(workdir, "in")
    spark.createDataFrame([(0, 0, "f", "a b"), (1, 1, "f", "B")], "line_id long, line_no int, file_name string, value string").write.parquet(
        os.path.join(src, "part=0")
    )
    table, ckpt = os.path.join(workdir, "table"), os.path.join(workdir, "ckpt")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    done = subprocess.run(
        [sys.executable, "-m", "kestrel", "stream", "word_count", src, table, ckpt, "--once"],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert sorted(rows(streams.read_word_count(spark, table))) == [("a", 1), ("b", 2)]


def test_log_table_keeps_earlier_files_and_stores_each_line_once(spark, workdir):
    line = 'h - - [01/Jan/2024:00:00:0{} -0400] "GET /x HTTP/1.0" 200 1'
    for name, values in (("a", [line.format(1), line.format(1), "broken"]), ("b", [line.format(2)])):
        spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.text(os.path.join(workdir, name))
    for name in ("a", "b", "a"):
        jobs.load_log_table_job(spark, os.path.join(workdir, name), "k", "t", "parquet", {"root": workdir})
    stored = rows(spark.read.parquet(os.path.join(workdir, "k", "t")).select("id", "datetime"))
    assert len(stored) == 3 and len({r[0] for r in stored}) == 3


def test_text_output_keeps_the_column_of_a_null(spark, workdir):
    from kestrel.sources.sinks import sink_tsv

    sink_tsv(spark.createDataFrame([("a", None, "c")], "x string, y string, z string"), os.path.join(workdir, "n"), ["x", "y", "z"])
    assert rows(spark.read.text(os.path.join(workdir, "n"))) == [("a\t\tc",)]


def test_log_lines_that_end_in_a_carriage_return_are_dropped(spark, workdir):
    line = b'h - - [01/Jan/2024:00:00:01 -0400] "GET /x HTTP/1.0" 200 1'
    os.makedirs(os.path.join(workdir, "cr"))
    with open(os.path.join(workdir, "cr", "log"), "wb") as f:
        f.write(line + b"\r\n" + line + b"\n")
    assert jobs.load_log_table_job(spark, os.path.join(workdir, "cr"), "k", "t", "parquet", {"root": workdir}) == 1
    assert spark.read.parquet(os.path.join(workdir, "k", "t")).count() == 1
