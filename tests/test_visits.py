import random
from collections import Counter
from datetime import datetime, timedelta

from kestrel.plans import visits
from tests.conftest import lines_df, rows


def _line(host, time, path="/", size=1):
    return f'{host} - - [{time:%d/%b/%Y:%H:%M:%S} -0500] "GET {path} HTTP/1.0" 200 {size}'


def test_sessions_end_after_more_than_the_gap(spark):
    t = datetime(2024, 2, 28, 23, 50)
    times = [0, 1800, 1800, 3601, 7000]
    lines = [_line("h", t + timedelta(seconds=s), size=s) for s in times] + [_line("H", t), 'h - - [31/Feb/2024:00:00:00 -0500] "GET / HTTP/1.0" 200 1']
    got = sorted(rows(visits.log_sessions(lines_df(spark, lines[::-1]))))
    at = [t + timedelta(seconds=s) for s in times]
    assert got == [("H", t, t, 1, 1), ("h", t, at[1], 3, 3600), ("h", at[3], at[3], 1, 3601), ("h", at[4], at[4], 1, 7000)]


def test_time_stamps_are_parsed_once(spark, capsys):
    requests = visits.timed_requests(lines_df(spark, [_line("h", datetime(2024, 1, 1))]))
    requests.where("time > '2023-01-01'").selectExpr("time", "hour(time)").explain()
    assert capsys.readouterr().out.count("make_dt_interval") == 1


def test_sessions_and_steps_match_a_plain_walk(spark):
    rnd = random.Random(5)
    start = datetime(2024, 1, 1)
    for gap in (7, 60):
        log = [("busy" if rnd.random() < 0.5 else f"h{rnd.randrange(5)}", start + timedelta(seconds=rnd.randrange(4000)), f"/{rnd.randrange(4)}/") for _ in range(400)]
        df = lines_df(spark, [_line(*r) for r in log])
        sessions, steps = [], Counter()
        for host in {r[0] for r in log}:
            mine = sorted((t, i, p) for i, (h, t, p) in enumerate(log) if h == host)
            for before, now in zip([None, *mine], mine):
                if before is None or (now[0] - before[0]).seconds > gap:
                    sessions.append([host, now[0], now[0], 0])
                else:
                    steps[before[2], now[2]] += 1
                sessions[-1][2:] = [now[0], sessions[-1][3] + 1]
        assert sorted(r[:4] for r in rows(visits.log_sessions(df, gap))) == sorted(map(tuple, sessions))
        got = rows(visits.page_transitions(df, gap))
        assert {(a, b): n for a, b, n, _ in got} == steps
        for a, _, n, share in got:
            assert abs(share - n / sum(v for (x, _), v in steps.items() if x == a)) < 1e-12


def test_pages_end_in_a_slash_or_html(spark):
    t = datetime(2024, 1, 1)
    paths = ["/a/?q=1", "/pic.gif", "/b.html", "/b.html?x", "/c"]
    lines = [_line("h", t + timedelta(minutes=10 * i), p) for i, p in enumerate(paths)]
    got = sorted(rows(visits.page_transitions(lines_df(spark, lines))))
    assert got == [("/a/", "/b.html", 1, 1.0), ("/b.html", "/b.html", 1, 1.0)]
