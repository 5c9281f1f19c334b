import os
from urllib.parse import urlparse

from kestrel.operators import lineage
from tests.conftest import rows


def test_materialize_writes_under_the_checkpoint_folder(spark):
    df = spark.range(10).selectExpr("id", "id * 2 AS twice")
    out = lineage.materialize(df, name="probe")
    assert sorted(rows(out)) == sorted(rows(df))
    base = urlparse(spark.sparkContext.getCheckpointDir()).path
    files = [urlparse(f).path for f in out.inputFiles()]
    assert files and all(f.startswith(base) for f in files)
    assert all(os.path.basename(os.path.dirname(f)).startswith("kestrel-probe-") for f in files)


def test_materialize_persists_without_a_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(lineage, "checkpoint_dir", lambda session: None)
    df = spark.range(10).selectExpr("id", "id * 2 AS twice")
    out = lineage.materialize(df)
    assert out.storageLevel.useDisk and out.storageLevel.useMemory
    assert sorted(rows(out)) == sorted(rows(df))
    out.unpersist()
