from tests.conftest import spark, workdir

__all__ = ["spark", "workdir"]
