"""Every job with a plain-SQL statement of its result is compared with DuckDB over the same tables."""

import pytest

from kestrel.plans import  weblogs, words
from tests.compare import diff, duckdb_rows
from tests.conftest import data_dir


def test_keyed_rows_equal_their_sql_statement_apart_from_ids(spark):
    path = data_dir("odd")
    got = [tuple(r) for r in weblogs.load_log_table_at(spark, path).drop("id").collect()]
    _, want = duckdb_rows(path, weblogs.LOAD_LOG_TABLE_SQL)
    assert not diff(got, want)
