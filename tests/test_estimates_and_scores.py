"""Approximate queries within their stated error, the fraud score's bounds and direction, and the
dashboard agreeing with the single reports."""

from pyspark.sql import functions as F

from shoplens.operators import dashboard, fraud, orders, payments, products, sketches
from shoplens.sources.tables import Tables


def test_monthly_customers_within_error(spark, sf_dir):
    t = Tables(spark, sf_dir)
    exact = {(r.yr, r.mo): r.unique_customers for r in orders.monthly_revenue(t).collect()}
    approx = {(r.yr, r.mo): r.customers_approx for r in sketches.approx_monthly_customers(t).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_top_products_within_error(spark, odd_dir):
    t = Tables(spark, odd_dir)
    kept = t.shop_orders.filter(~F.col("status").isin("cancelled", "refunded")).select("order_id")
    exact = {r.product_id: r.u for r in t.order_lines.join(kept, "order_id", "left_semi")
             .groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    top = sketches.approx_top_products(t).collect()
    assert len(top) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[len(top) - 1]
    returned = {r.product_id for r in top}
    assert all(abs(r.units_approx - exact[r.product_id]) <= 0.01 * exact[r.product_id] for r in top)
    assert all(exact[p] >= 0.99 * twentieth for p in returned)
    assert all(p in returned for p, u in exact.items() if u >= 1.01 * twentieth)


def test_fraud_scores_bounded_and_rising(spark, odd_dir):
    t = Tables(spark, odd_dir)
    s = fraud.payment_fraud_scores(t)
    assert s.count() == t.payments.count()
    lo, hi = s.agg(F.min("fraud_score"), F.max("fraud_score")).first()
    assert 0 <= lo <= hi <= 1
    quiet = {k: 0 for k in fraud.WEIGHTS}
    base = fraud.score_of(quiet)
    for k in fraud.WEIGHTS:
        assert fraud.score_of({**quiet, k: 1}) > base
    # a payment after a failed try on the same order scores above one without it, all else equal
    sig = fraud.payment_signals(t)
    with_fail = sig.filter(F.col("failed_before") > 0).limit(1).collect()
    if with_fail:
        row = with_fail[0].asDict()
        signals = {k: row[k] for k in fraud.WEIGHTS}
        assert fraud.score_of(signals) > fraud.score_of({**signals, "failed_before": 0})


def test_dashboard_agrees_with_reports(spark, sf_dir):
    t = Tables(spark, sf_dir)
    d = dashboard.dashboard_overview(t).collect()
    k = orders.overview_kpis(t).first()
    kpi = {r.label: r for r in d if r.section == "kpi"}
    assert kpi["total_orders"]["count"] == k.total_orders
    assert kpi["total_revenue"].value == k.total_revenue
    assert kpi["total_customers"]["count"] == k.total_customers
    assert kpi["avg_order_value"].value == k.avg_order_value
    assert kpi["cancel_rate"].value == k.cancel_rate
    months = {r.month_label: (r.revenue, r.order_count) for r in orders.monthly_revenue_current_year(t).collect()}
    assert {r.label: (r.value, r["count"]) for r in d if r.section == "month"} == months
    assert {r.label: r.value for r in d if r.section == "category"} == \
        {r.category: r.revenue for r in products.category_revenue(t).collect()}
    assert {r.label: r["count"] for r in d if r.section == "status"} == \
        {r.status: r["count"] for r in orders.orders_by_status(t).collect()}
    assert {r.label: r["count"] for r in d if r.section == "payment_method"} == \
        {r.method: r["count"] for r in payments.payments_by_method(t).collect()}
