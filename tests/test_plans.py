"""Physical plans: where Python runs, how top-k cuts are planned, what
reaches the scan, and that no join is a cartesian product."""

from __future__ import annotations

import pytest

from postflow.plans import archive, feed, search_jobs, store_jobs
from tests.conftest import tables_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "PythonMapInArrow", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NO_PYTHON = [
    feed.hashtag_counts,
    feed.mention_pairs,
    feed.filter_tracked_phrases,
    feed.select_posts_by_criteria,
    feed.approx_distinct_authors_by_phrase,
    search_jobs.search_terms_bm25,
    search_jobs.search_phrase,
    search_jobs.search_near,
    search_jobs.search_requests_top20,
    store_jobs.store_rows,
    store_jobs.export_new_documents,
    store_jobs.decode_topic_values,
]


@pytest.mark.parametrize("job", NO_PYTHON, ids=[j.__name__ for j in NO_PYTHON])
def test_no_python_and_no_cartesian(spark, job):
    plan = plan_text(job(spark, tables_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_python_only_in_item_reader(spark):
    plan = plan_text(archive.extract_posts_from_pages(spark, tables_dir("sf0.01")))
    assert "MapInArrow" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_top_k_per_request_is_cut_before_the_shuffle(spark):
    plan = plan_text(search_jobs.search_requests_top20(spark, tables_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_single_request_top_k_is_a_bounded_sort(spark):
    plan = plan_text(search_jobs.search_top20_single(spark, tables_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_day_bounds_reach_the_scan(spark):
    df = feed.filter_by_dates(spark, tables_dir("sf0.01"))
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(created_at" in text and "LessThan(created_at" in text
