"""Physical plans stay inside Spark: no cartesian or nested-loop joins, Python only where a
catalog file is split, and scans read only the columns a report needs."""

import contextlib
import io
import os

import pytest

from platewise.operators import compare
from platewise.plans import catalog_reports, context, log_reports, meal_reports
from platewise.sources.tables import read_table

PLANS = {
    **{n: getattr(catalog_reports, n) for n in ("cuisine_stats", "search_foods", "search_requests_batch", "search_misses_top", "catalog_coverage")},
    **{
        n: getattr(meal_reports, n)
        for n in (
            "lookup_foods",
            "enrich_analyses",
            "history_stats",
            "history_report",
            "compare_report",
            "allergen_frequency",
            "ingredient_pair_counts",
            "top_foods_per_user",
            "review_sample_rejects",
        )
    },
    **{n: getattr(log_reports, n) for n in ("calorie_page_report", "current_favorites", "cumulative_daily_intake", "daily_budget_history", "quick_stats")},
}


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_has_no_pairwise_join_or_python(spark, data_dir, name):
    plan = _plan(PLANS[name](spark, os.path.join(data_dir, "sf0.001")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert node not in plan, f"{name} plans {node}"


def test_comparisons_shuffle_only_requested_history(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    requests = read_table(spark, tables, "compare_requests")
    plan = _plan(compare.requested_history(requests, context.history_table(spark, tables)))
    assert "LeftSemi" in plan and "Exchange hashpartitioning" not in plan
    # The same filter stands below the grouping of the whole comparison.
    grouped = _plan(compare.compare_foods(requests, context.history_table(spark, tables))).split("min_by", 1)[1]
    assert "LeftSemi" in grouped


def test_reports_prune_columns(spark, data_dir):
    plan = _plan(meal_reports.history_stats(spark, os.path.join(data_dir, "sf0.001")))
    assert "raw_text" not in plan and "how_its_made" not in plan and "ingredients" not in plan
    plan = _plan(catalog_reports.cuisine_stats(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<calories:double,protein:double,carbs:double,fat:double,cuisine:string>" in plan
