import os
from kestrel.sources.csv import OBSERVATION_SCHEMA, OBSERVATION_SCHEMA_6, scan_csv
from tests.conftest import rows

# Station readings invented for the test: a tie, a flagged reading, a missing partner,
# a NULL value, a negative range and a duplicated reading.
CSV = """A,20240101,TMAX,250,,,W,0700
A,20240101,TMIN,50,,,W,0700
B,20240101,TMAX,150,,,W,
B,20240101,TMIN,-50,,,W,
C,20240101,TMAX,900,,I,W,
C,20240101,TMIN,0,,,W,
A,20240101,PRCP,999,,,W,
A,20240102,TMAX,303,,,W,
A,20240102,TMIN,1,,,W,
B,20240102,TMAX,400,,,W,
A,20240103,TMAX,,,,W,
A,20240103,TMIN,10,,,W,
A,20240104,TMAX,10,,,W,
A,20240104,TMIN,30,,,W,
A,20240104,TMIN,30,,,W,
D,20240105,TMAX,abc,H,, ,
D,20240105,TMIN,5,,,W,
"""

EXPECTED = [
    ("20240102", "A", 30.2),
    ("20240101", "A", 20.0),
    ("20240101", "B", 20.0),
    ("20240104", "A", -2.0),
    ("20240104", "A", -2.0),
]


def _write(workdir, text):
    path = os.path.join(workdir, "obs.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_schema_reads_nulls_blanks_and_bad_numbers(spark, workdir):
    obs = rows(scan_csv(spark, _write(workdir, CSV), OBSERVATION_SCHEMA))
    bad = [r for r in obs if r[0] == "D" and r[2] == "TMAX"][0]
    assert bad[3] is None and bad[4] == "H" and bad[5] is None and bad[6] == " " and bad[7] is None
    six = rows(scan_csv(spark, _write(workdir, CSV), OBSERVATION_SCHEMA_6))
    assert [r[:6] for r in obs] == six
