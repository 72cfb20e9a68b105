"""Each job that has a reference SQL statement equals its independent SQL statement on the sample tables and on the odd tables
(nulls, repeated rows and keys)."""

import pytest

from shoplens import jobs
from shoplens.reference_sql import reference_sql
from tests.compare import assert_same_rows, duck

SQL = reference_sql()
REPORTS = sorted(n for n in SQL if hasattr(jobs, n))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), duck(sf_dir), SQL[name])


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), SQL[name])


TIME_SENSITIVE = ["monthly_revenue", "monthly_revenue_current_year", "customer_cohorts", "fulfilment_times",
                  "awaiting_shipment", "abandoned_carts", "customer_ltv", "order_list", "customer_order_history"]


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_reports_do_not_depend_on_session_zone(spark, sf_dir, name):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(getattr(jobs, name)(spark, sf_dir), duck(sf_dir), SQL[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


FILTERED_ORDER_LIST = """
SELECT o.order_id, o.order_number, c.first_name || ' ' || c.last_name AS customer_name,
       strftime(o.created_at, '%Y-%m-%d') AS order_date, count(*)::BIGINT AS item_count, o.order_total,
       max(p.method) AS payment_method, o.status
FROM shop_orders o
JOIN customers c ON c.customer_id = o.customer_id
JOIN order_lines l ON l.order_id = o.order_id
LEFT JOIN payments p ON p.order_id = o.order_id
WHERE ({status} IS NULL OR o.status = {status}) AND ({payment} IS NULL OR p.method = {payment})
GROUP BY o.order_id, o.order_number, c.first_name, c.last_name, o.created_at, o.order_total, o.status
ORDER BY o.created_at DESC, o.order_id DESC
LIMIT 100
"""


@pytest.mark.parametrize("status,payment", [("delivered", None), (None, "card"), ("shipped", "paypal")])
def test_order_list_filters(spark, odd_dir, status, payment):
    def quote(v):
        return "NULL" if v is None else f"'{v}'"

    sql = FILTERED_ORDER_LIST.format(status=quote(status), payment=quote(payment))
    assert_same_rows(jobs.order_list(spark, odd_dir, status, payment), duck(odd_dir), sql)


@pytest.mark.parametrize("q", ["ann", "O'H", "n_e", "%son", "é", "x"])
def test_customer_search_inputs(spark, odd_dir, q):
    folded = q.lower().replace("é", "e").replace("'", "''")
    sql = ("SELECT customer_id, first_name || ' ' || last_name AS name, email FROM customers "
           f"WHERE {len(q)} >= 2 AND (strip_accents(lower(first_name)) LIKE '%{folded}%' "
           f"OR strip_accents(lower(last_name)) LIKE '%{folded}%' OR strip_accents(lower(email)) LIKE '%{folded}%') "
           "ORDER BY customer_id LIMIT 10")
    assert_same_rows(jobs.customer_search(spark, odd_dir, q), duck(odd_dir), sql)


def test_product_list_category_filter(spark, sf_dir):
    name = duck(sf_dir).execute("SELECT name FROM categories WHERE is_active ORDER BY category_id LIMIT 1").fetchone()[0]
    rows = jobs.product_list(spark, sf_dir, name).collect()
    whole = [r for r in jobs.product_list(spark, sf_dir).collect() if r["category"] == name]
    assert rows and sorted(rows) == sorted(whole)
