import os

from kestrel.plans import comments, pageviews, visits, weblogs, words
from kestrel.streaming import jobs
from tests.conftest import lines_df, rows


def _write_chunk(spark, df, folder, i):
    df.coalesce(1).write.parquet(os.path.join(folder, f"chunk={i:03d}"))


def _corpus(spark, values, start):
    return spark.createDataFrame(
        [(start + i, "f", start + i, v) for i, v in enumerate(values)],
        "line_id long, file_name string, line_no int, value string",
    )


def _drain(q):
    q.awaitTermination()
    assert q.exception() is None


def test_word_counts_survive_a_restart(spark, workdir):
    src, table, ckpt = (os.path.join(workdir, x) for x in ("in", "table", "ckpt"))
    os.makedirs(src)
    first = ["a b", "B c", "a"]
    second = ["c c", "", "a, d"]
    _write_chunk(spark, _corpus(spark, first, 0), src, 0)
    _write_chunk(spark, _corpus(spark, first[:1], 3), src, 1)
    _drain(jobs.start_word_count(spark, src, table, ckpt, files_per_batch=1))
    # Restart after new input arrived: only the new files are processed.
    _write_chunk(spark, _corpus(spark, second, 10), src, 2)
    _drain(jobs.start_word_count(spark, src, table, ckpt, files_per_batch=1))
    _drain(jobs.start_word_count(spark, src, table, ckpt, files_per_batch=1))
    got = dict(rows(jobs.read_word_count(spark, table)))
    batch = dict(rows(words.word_count(_corpus(spark, first + first[:1] + second, 0))))
    assert got == batch == {"a": 4, "b": 3, "c": 3, "d": 1}


def test_streams_equal_batch_results(spark, workdir):
    comment_lines = [
        '{"subreddit":"a","author":"p","score":1}',
        '{"subreddit":"a","author":"q","score":"3"}',
        '{"subreddit":"b","author":"r","score":-4}',
        "not json",
        '{"subreddit":"a","author":"s","score":5}',
    ]
    src, table, quarantine, ckpt = (os.path.join(workdir, "c", x) for x in ("in", "t", "q", "k"))
    for i in range(0, len(comment_lines), 2):
        part = spark.createDataFrame([(j, comment_lines[j]) for j in range(i, min(i + 2, len(comment_lines)))], "line_id long, value string")
        _write_chunk(spark, part, src, i)
    for q in jobs.start_subreddit_average(spark, src, table, quarantine, ckpt, files_per_batch=1):
        _drain(q)
    assert sorted(rows(jobs.read_subreddit_average(spark, table))) == sorted(
        rows(comments.subreddit_average(lines_df(spark, comment_lines)))
    )
    reasons = sorted(r.reason for r in spark.read.parquet(quarantine).collect())
    assert reasons == ["bad_score", "not_json"]

    page_lines = [
        "h1 en A 5 1", "h1 en B 9 1", "h2 en C 1 1", "h1 en Aa 9 1", "h2 en Main_Page 99 1", "h1 en A0 9 1",
    ]
    src, table, ckpt = (os.path.join(workdir, "p", x) for x in ("in", "t", "k"))
    for i, line in enumerate(page_lines):
        _write_chunk(spark, spark.createDataFrame([(i, line)], "line_id long, value string"), src, i)
    _drain(jobs.start_hourly_top_page(spark, src, table, ckpt, files_per_batch=2))
    assert sorted(rows(jobs.read_hourly_top_page(spark, table))) == [("h1", 9, "A0"), ("h2", 1, "C")]
    assert sorted(rows(jobs.read_hourly_top_page(spark, table))) == sorted(
        rows(pageviews.hourly_top_page(lines_df(spark, page_lines)))
    )


def test_log_streams_equal_batch(spark, workdir):
    lines = [
        f'h{i % 4} - - [0{1 + i % 3}/Mar/2023:00:00:0{i % 10} -0500] "GET /p HTTP/1.0" 200 {i * 10}' for i in range(30)
    ] + ["broken line", 'x - - [01/Mar/2023:00:00:00 -0500] "GET /p HTTP/1.0" 304 -']
    src = os.path.join(workdir, "l", "in")
    for i in range(0, len(lines), 8):
        part = spark.createDataFrame([(j, lines[j]) for j in range(i, min(i + 8, len(lines)))], "line_id long, value string")
        _write_chunk(spark, part, src, i)
    table, ckpt = os.path.join(workdir, "l", "t"), os.path.join(workdir, "l", "k")
    q = jobs.start_host_totals(spark, src, table, ckpt, files_per_batch=1)
    _drain(q)
    df = lines_df(spark, lines)
    assert sorted(rows(jobs.read_host_totals(spark, table))) == sorted(rows(weblogs.host_request_totals(df)))
    assert rows(jobs.read_stream_correlation(spark, table)) == rows(weblogs.log_correlation(df))
    dropped = sum(p["observedMetrics"]["access_log_lines"]["dropped"] for p in q.recentProgress if p["observedMetrics"])
    assert dropped == 2

    table, quarantine, ckpt = (os.path.join(workdir, "l", x) for x in ("kt", "kq", "kk"))
    _drain(jobs.start_log_table_upsert(spark, src, table, quarantine, ckpt, files_per_batch=1))
    _drain(jobs.start_log_table_upsert(spark, src, table, quarantine, ckpt, files_per_batch=1))
    stored = rows(jobs.read_log_table(spark, table).select("host", "id", "path", "bytes"))
    assert sorted(stored) == sorted(rows(weblogs.log_table_rows(df).select("host", "id", "path", "bytes")))
    assert spark.read.parquet(quarantine).count() == 2


def test_log_table_batches_are_not_copied_to_memory(spark, workdir, monkeypatch):
    lines = lines_df(spark, ['h - - [01/Mar/2023:00:00:00 -0500] "GET /p HTTP/1.0" 200 10', "broken line"])
    src, table, quarantine, ckpt = (os.path.join(workdir, "n", x) for x in ("in", "t", "q", "k"))
    _write_chunk(spark, lines, src, 0)
    kind, copies = type(lines), []
    persist = kind.persist
    monkeypatch.setattr(kind, "persist", lambda df, *level: copies.append(df) or persist(df, *level))
    _drain(jobs.start_log_table_upsert(spark, src, table, quarantine, ckpt))
    assert (jobs.read_log_table(spark, table).count(), spark.read.parquet(quarantine).count(), copies) == (1, 1, [])


def test_incremental_correlation_equals_batch_and_survives_restart(spark, workdir):
    lines = [
        f'h{i % 7} - - [01/Mar/2023:00:00:0{i % 10} -0500] "GET /p HTTP/1.0" 200 {(i * 37) % 1000}' for i in range(70)
    ] + ["junk"]
    src = os.path.join(workdir, "m", "in")
    table, ckpt = os.path.join(workdir, "m", "t"), os.path.join(workdir, "m", "k")
    for i in range(0, 40, 10):
        part = spark.createDataFrame([(j, lines[j]) for j in range(i, i + 10)], "line_id long, value string")
        _write_chunk(spark, part, src, i)
    _drain(jobs.start_log_correlation(spark, src, table, ckpt, files_per_batch=1))
    part = spark.createDataFrame([(j, lines[j]) for j in range(40, len(lines))], "line_id long, value string")
    _write_chunk(spark, part, src, 40)
    _drain(jobs.start_log_correlation(spark, src, table, ckpt, files_per_batch=1))
    df = lines_df(spark, lines)
    assert rows(jobs.read_stream_correlation(spark, table)) == rows(weblogs.log_correlation(df))


def test_readers_take_the_newest_version_of_every_key(spark, workdir):
    from kestrel.streaming.versioned import read_latest, write_version

    table = os.path.join(workdir, "v", "t")
    write_version(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long"), table, 0)
    write_version(spark.createDataFrame([("a", 2)], "k string, v long"), table, 1)
    write_version(spark.createDataFrame([("c", 5), ("a", 9)], "k string, v long"), table, 2)
    # A replay of batch 2 replaces its first attempt entirely.
    write_version(spark.createDataFrame([("a", 3)], "k string, v long"), table, 2)
    assert sorted(rows(read_latest(spark, table, ["k"]))) == [("a", 3), ("b", 1)]


def test_visits_stay_current_with_late_lines_and_restarts(spark, workdir):
    src, table, ckpt = (os.path.join(workdir, "s", x) for x in ("in", "t", "k"))

    def log_line(host, day, time):
        return f'{host} - - [{day:02d}/Mar/2023:{time} -0500] "GET /p HTTP/1.0" 200 10'

    first = [log_line("a", 20, "10:00:00"), log_line("a", 20, "11:00:00"), log_line("b", 20, "10:59:59"), "broken"]
    # A request between two visits of one host joins them.
    late = [log_line("a", 20, "10:30:00"), log_line("b", 20, "11:29:59"), log_line("b", 20, "12:00:00")]
    _write_chunk(spark, lines_df(spark, first), src, 0)
    _drain(jobs.start_log_sessions(spark, src, table, ckpt, delay="5 days", files_per_batch=1))
    assert len(rows(jobs.read_log_sessions(spark, table))) == 3
    _write_chunk(spark, lines_df(spark, late), src, 1)
    _drain(jobs.start_log_sessions(spark, src, table, ckpt, delay="5 days", files_per_batch=1))
    got = sorted(rows(jobs.read_log_sessions(spark, table)))
    assert got == sorted(rows(visits.log_sessions(lines_df(spark, first + late))))
    assert [(r[0], r[3]) for r in got] == [("a", 3), ("b", 2), ("b", 1)]

    # Once the newest request is more than the delay ahead, old slots are forgotten and such lines may be dropped.
    for i, line in enumerate([log_line("c", 30, "00:00:00"), log_line("c", 30, "00:00:01"), log_line("a", 20, "10:45:00")]):
        _write_chunk(spark, lines_df(spark, [line]), src, 2 + i)
    q = jobs.start_log_sessions(spark, src, table, ckpt, delay="5 days", files_per_batch=1)
    _drain(q)
    assert q.recentProgress[-1]["stateOperators"][0]["numRowsTotal"] == 1
    again = sorted(rows(jobs.read_log_sessions(spark, table)))
    assert again[:3] == got and again[3][3] == 2
