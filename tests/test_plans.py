"""Plan shape: no Python in the hot path, filters and columns reach the scan."""

import re

from clientflow.operators import quality
from clientflow.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, small_dir):
    for name in ("gold_keep_other_only", "lifecycle_summary", "activity_flag", "product_profile"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_reports_prune_columns(spark, small_dir):
    plan = _plan(jobs.duplicate_rows_report(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<source_file:string,line_no:bigint,received_at:timestamp>" in scan


def test_repeated_lines_are_counted_by_more_tasks_when_there_are_more(spark, small_dir, monkeypatch):
    rows = jobs.raw(spark, small_dir)
    monkeypatch.setattr(quality, "LINES_PER_TASK", 1000)
    plan = _plan(quality.duplicate_rows_report(rows))
    tasks = re.findall(r"Exchange hashpartitioning\(source_file#\d+, line_no#\d+L?, (\d+)\)", plan)
    assert tasks == [str(rows.count() // 1000 + 1)], plan


def test_supplied_gold_collapses_copies_before_shuffling(spark, small_dir):
    lines = _plan(jobs.lifecycle_matrix_supplied(spark, small_dir)).splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    scan = [i for i, line in enumerate(lines) if "FileScan parquet" in line][0]
    partial = [i for i, line in enumerate(lines) if "HashAggregate" in line and exchanges[-1] < i < scan]
    assert partial, "\n".join(lines)
    assert any("hashpartitioning(client_id" in lines[i] for i in exchanges), "\n".join(lines)


def test_active_filter_pushed_to_supplied_scan(spark, small_dir):
    plan = _plan(jobs.monthly_active_supplied(spark, small_dir))
    assert "PushedFilters: [IsNotNull(is_active_banking), EqualTo(is_active_banking,true)]" in plan


def test_review_sort_splits_months(spark, small_dir):
    plan = _plan(jobs.sorted_silver_review(spark, small_dir))
    pattern = r"rangepartitioning\(month_date_transaction#\d+ ASC NULLS FIRST, id#\d+L? ASC NULLS FIRST"
    assert re.search(pattern, plan), plan
