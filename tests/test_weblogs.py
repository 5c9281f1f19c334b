import math
import os

import numpy as np

from kestrel.operators.parse import parse_access_log, parse_access_log_rejects
from kestrel.plans import weblogs
from kestrel.sources.connector import scan_connector_table
from tests.conftest import lines_df, rows

# Access-log lines invented for the test; every "d" line must be rejected.
LINES = [
    'a - - [01/Jan/2024:00:00:01 -0400] "GET /x HTTP/1.0" 200 100',
    'b - - [01/Jan/2024:00:00:02 -0400] "GET /x HTTP/1.0" 200 100',
    'b - - [01/Jan/2024:00:00:03 +0000] "POST /y HTTP/1.1" 404 200',
    'c - - [01/Jan/2024:00:00:04 -0400] "GET /x HTTP/1.0" 200 50',
    'c - - [01/Jan/2024:00:00:05 -0400] "GET /x HTTP/1.0" 200 50',
    'c - - [02/Jan/2024:00:00:06 -0400] "HEAD /z HTTP/1.0" 200 100',
    'd - - [01/Jan/2024:00:00:07 -0400] "GET /x HTTP/1.0" 304 -',
    'd - user [01/Jan/2024:00:00:08 -0400] "GET /x HTTP/1.0" 200 10',
    'd - - [01/Jan/2024:00:00:09 -0400] "GET /a b HTTP/1.0" 200 10',
    'd - - [01/Jan/2024:00:00:10 -0400] "get /x HTTP/1.0" 200 10',
    'd - - [01/Jan/2024:00:00:11 -0400] "GET /x" 200 10',
    'd - - [01/Jan/2024:00:00:12 -0400] "GET /x HTTP/1.0" 200 10 ',
    'd - - [01/Jan/2024:00:00:13 -0400] "GET /x HTTP/1.0" 200',
]


def test_parser_accepts_only_full_matches(spark):
    df = lines_df(spark, LINES)
    parsed = rows(parse_access_log(df))
    assert [r[0] for r in parsed] == [0, 1, 2, 3, 4, 5]
    assert parsed[2] == (2, "b", "01/Jan/2024:00:00:03", "/y", 200)
    rejected = [r[0] for r in rows(parse_access_log_rejects(df))]
    assert rejected == list(range(6, len(LINES)))


def test_correlation_of_request_counts_and_bytes(spark):
    df = lines_df(spark, LINES)
    assert sorted(rows(weblogs.host_request_totals(df))) == [("a", 1, 100), ("b", 2, 300), ("c", 3, 200)]
    assert rows(weblogs.log_correlation(df)) == [(0.5, 0.25)]
    (n, sx, sy, sxx, syy, sxy), = rows(weblogs.correlation_moments(df))
    assert (n, sx, sy, sxx, syy, sxy) == (3, 6, 600, 14.0, 140000.0, 1300.0)


def test_correlation_matches_numpy_on_random_points(spark):
    rng = np.random.default_rng(7)
    lines = []
    for h in range(60):
        for _ in range(int(rng.integers(1, 20))):
            lines.append(f'h{h} - - [03/Feb/2024:10:00:00 +0100] "GET /p HTTP/1.1" 200 {int(rng.integers(0, 5000))}')
    df = lines_df(spark, lines)
    totals = rows(weblogs.host_request_totals(df))
    x = np.array([t[1] for t in totals], dtype=float)
    y = np.array([t[2] for t in totals], dtype=float)
    r = float(np.corrcoef(x, y)[0, 1])
    (got_r, got_r2), = rows(weblogs.log_correlation(df))
    assert abs(got_r - r) < 1e-6 and abs(got_r2 - r * r) < 1e-6
    (n, slope, intercept, rr), = rows(weblogs.host_bytes_regression(df))
    want_slope, want_intercept = np.polyfit(x, y, 1)
    assert n == 60 and math.isclose(slope, want_slope, rel_tol=1e-9) and math.isclose(intercept, want_intercept, rel_tol=1e-9)


def test_degenerate_inputs_give_nulls(spark):
    assert rows(weblogs.log_correlation(lines_df(spark, LINES[:1]))) == [(None, None)]
    assert rows(weblogs.log_correlation(lines_df(spark, []))) == [(None, None)]
    assert rows(weblogs.correlation_moments(lines_df(spark, []))) == [(0, 0, 0, 0.0, 0.0, 0.0)]
    same = [LINES[0], LINES[0].replace("a -", "z -")]
    assert rows(weblogs.log_correlation(lines_df(spark, same))) == [(None, None)]


def test_table_variant_handles_null_hosts_and_bytes(spark):
    records = spark.createDataFrame(
        [("1", "a", None, None, 100), ("2", "b", None, None, 100), ("3", "b", None, None, 200),
         ("4", "c", None, None, None), ("5", None, None, None, 999), ("6", "C", None, None, 5)],
        "id string, host string, datetime timestamp_ntz, path string, bytes int",
    )
    assert sorted(rows(weblogs.table_host_totals(records))) == [("C", 1, 5), ("a", 1, 100), ("b", 2, 300), ("c", 1, 0)]
    (r, r2), = rows(weblogs.table_correlation(records))
    assert r is not None


def test_table_read_through_source_equals_raw_lines(spark, workdir):
    df = lines_df(spark, LINES)
    rows_ = weblogs.log_table_rows(df)
    rows_.write.parquet(os.path.join(workdir, "logs", "requests"))
    table = scan_connector_table(spark, "parquet", "logs", "requests", ["host", "bytes"], {"root": workdir})
    assert table.columns == ["host", "bytes"]
    assert rows(weblogs.table_correlation(table)) == rows(weblogs.log_correlation(df))


def test_keyed_rows_have_stable_unique_ids_and_typed_times(spark):
    df = lines_df(spark, LINES + [LINES[0], 'e - - [31/Feb/2024:00:00:01 -0400] "GET /x HTTP/1.0" 200 1'])
    out = rows(weblogs.log_table_rows(df))
    ids = [r[1] for r in out]
    assert len(ids) == len(set(ids)) == 8
    assert ids == [r[1] for r in rows(weblogs.log_table_rows(df))]
    assert str(out[0][2]) == "2024-01-01 00:00:01"
    assert out[-1][2] is None


def test_daily_correlation_and_distinct_hosts(spark):
    df = lines_df(spark, LINES)
    days = {str(r[0]): r[1:] for r in rows(weblogs.daily_log_correlation(df))}
    assert days["2024-01-02"] == (1, None, None)
    assert days["2024-01-01"][0] == 3
    est = {str(r[0]): r[1] for r in rows(weblogs.approx_daily_distinct_hosts(df))}
    assert est == {"2024-01-01": 3.0, "2024-01-02": 1.0}


def test_quantiles_within_rank_error(spark):
    sizes = list(range(1, 2001))
    df = lines_df(spark, [f'h - - [01/Jan/2024:00:00:01 -0400] "GET /x HTTP/1.0" 200 {b}' for b in sizes])
    got = dict(rows(weblogs.approx_bytes_quantiles(df)))
    for q, v in got.items():
        assert abs(v - q * len(sizes)) <= 0.01 * len(sizes)


def test_day_and_time_parsing(spark):
    from kestrel.functions.logs import log_day, log_timestamp
    from pyspark.sql import functions as F

    stamps = ["01/Mar/2023:00:18:06", "1/mar/2023:23:59:59", "31/Feb/2023:00:00:00", "01/Mar/2023:25:00:00",
              "01/Mar/2023", "01/Foo/2023:00:00:00", "x01/Mar/2023:00:00:00"]
    df = spark.createDataFrame([(s,) for s in stamps], "s string")
    got = [(str(d) if d else None, str(t) if t else None)
           for d, t in rows(df.select(log_day(F.col("s")), log_timestamp(F.col("s"))))]
    assert got == [
        ("2023-03-01", "2023-03-01 00:18:06"),
        ("2023-03-01", "2023-03-01 23:59:59"),
        (None, None),
        ("2023-03-01", None),
        ("2023-03-01", None),
        (None, None),
        (None, None),
    ]


def test_log_lines_with_other_white_space_or_a_trailing_return_are_rejected(spark):
    good = 'h - - [01/Jan/2024:00:00:01 -0400] "GET /x HTTP/1.0" 200 100'
    lines = [good, good.replace("/x", "/a\u00a0b"), good + "\r", good + "\n", good.replace("200", "\u0662\u0660\u0660")]
    df = lines_df(spark, lines)
    assert [r[0] for r in rows(parse_access_log(df))] == [0]
    assert [r[0] for r in rows(parse_access_log_rejects(df))] == [1, 2, 3, 4]


def test_equal_byte_totals_have_no_correlation(spark):
    sizes = [123456789012, 1]
    lines = []
    for h in range(7):
        lines += [f'h{h} - - [01/Jan/2024:00:00:01 -0400] "GET /x HTTP/1.0" 200 {s}' for s in [sizes[0] - h, h]]
        lines += [f'h{h} - - [01/Jan/2024:00:00:01 -0400] "GET /x HTTP/1.0" 200 0'] * h
    df = lines_df(spark, lines)
    assert rows(weblogs.log_correlation(df)) == [(None, None)]
    assert [r[2:] for r in rows(weblogs.daily_log_correlation(df))] == [(None, None)]
    assert rows(weblogs.host_bytes_regression(df))[0][3] is None


def test_times_need_valid_seconds(spark):
    stamps = ["01/Feb/2024:23:59:59", "01/feb/2024:00:00:60", "30/Feb/2024:00:00:00", "1/Mar/2024:24:00:00"]
    df = lines_df(spark, [f'h - - [{s} -0400] "GET /x HTTP/1.0" 200 1' for s in stamps])
    assert [str(r[2]) for r in rows(weblogs.log_table_rows(df))] == ["2024-02-01 23:59:59", "None", "None", "None"]


def test_sample_does_not_depend_on_the_split(spark):
    lines = [f'h{i % 50} - - [01/Jan/2024:00:00:01 -0400] "GET /x HTTP/1.0" 200 {i * 7 % 100}' for i in range(2000)]
    df = lines_df(spark, lines)
    first = rows(weblogs.sampled_log_correlation(df.repartition(2)))
    assert first == rows(weblogs.sampled_log_correlation(df.repartition(5))) and 100 < first[0][1] < 300
