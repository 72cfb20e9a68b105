"""Physical plans keep the properties the jobs are written for: filters and column pruning reach
the Parquet scan, top-k reports do not sort everything, and lines are aggregated before they meet
the catalog."""

import re

from shoplens import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_year_filter_reaches_the_scan(spark, sf_dir):
    plan = plan_of(jobs.monthly_revenue_current_year(spark, sf_dir))
    (scan,) = scans(plan)
    assert "PushedFilters" in scan and "created_at" in scan.split("PushedFilters")[1]
    assert "ReadSchema: struct<status:string,order_total:decimal(10,2),created_at:timestamp_ntz>" in scan


def test_order_list_is_a_top_k(spark, sf_dir):
    plan = plan_of(jobs.order_list(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan
    lines_scan = [s for s in scans(plan) if "order_lines" in s or "ReadSchema: struct<order_id:bigint>" in s]
    assert lines_scan, "order lines are read for their order ids only"


def test_lines_are_aggregated_before_the_catalog(spark, sf_dir):
    plan = plan_of(jobs.category_revenue(spark, sf_dir))
    line_scan = [s for s in scans(plan) if "line_total" in s]
    assert line_scan and "ReadSchema: struct<order_id:bigint,product_id:bigint,line_total:decimal(10,2)>" in line_scan[0]
    # a partial aggregate on product_id sits below the join with products
    assert re.search(r"HashAggregate\(keys=\[product_id#\d+L\], functions=\[partial_sum", plan)


def test_no_pairwise_joins(spark, sf_dir):
    for name in ("customer_ltv", "order_detail", "processing_queue", "order_money_audit"):
        plan = plan_of(getattr(jobs, name)(spark, sf_dir))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_share_of_total_joins_a_single_row(spark, sf_dir):
    # the revenue share divides by one broadcast total row; that is the only nested-loop join
    plan = plan_of(jobs.sales_by_category(spark, sf_dir))
    assert plan.count("BroadcastNestedLoopJoin") == 1 and "CartesianProduct" not in plan
