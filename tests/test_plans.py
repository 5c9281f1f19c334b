"""Physical-plan properties that matter at scale."""

from kestrel.plans import comments, pageviews, weblogs, words
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_batch_plans(spark):
    folder = data_dir("sf0.001")
    for fn in (
        words.word_count_at,
        words.corpus_word_totals_at,
        comments.subreddit_average_at,
        comments.relative_score_at,
        pageviews.hourly_top_page_at,
        weblogs.log_correlation_at,
        weblogs.daily_log_correlation_at,
    ):
        plan = _plan(fn(spark, folder))
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__


def test_relative_score_broadcasts_the_small_means(spark):
    plan = _plan(comments.relative_score_at(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_log_correlation_reads_the_lines_once(spark):
    df = weblogs.log_correlation_at(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_top_page_limits_groups_before_the_shuffle(spark):
    plan = pageviews.hourly_top_page_at(spark, data_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark):
    df = words.word_count_at(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan
