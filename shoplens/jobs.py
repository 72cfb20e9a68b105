"""Runnable jobs: each takes a SparkSession and the folder holding the shop's Parquet tables and
returns the job's result DataFrame (lazily planned; nothing is collected to the driver).

Parameters such as the reporting time default to the shop's standard report settings and can be
passed explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.time import DEFAULT_AS_OF
from shoplens.operators import (
    carts, customers, dashboard, demand, fraud, insights, orders, payments, products, sketches, stock,
)
from shoplens.plans import (
    audits, cart_changes, checkout, deletes, direct_orders, logins, maintenance, onboarding, order_status, order_store, shop_update,
    stock_close, stock_log,
)
from shoplens.plans.runs import published
from shoplens.session import scratch_dir
from shoplens.sources import exports, loading
from shoplens.sources.tables import Tables
from shoplens.streaming import jobs as stream_jobs


# --- order reports -----------------------------------------------------------------------------

def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count, revenue and average without cancelled orders, ordering customers, cancel rate."""
    return orders.overview_kpis(Tables(spark, data_dir))


def monthly_revenue_current_year(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Revenue and order count per month of one year, cancelled orders left out."""
    return orders.monthly_revenue_current_year(Tables(spark, data_dir), year)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend over all orders: orders, customers, gross, discounts, net, average, cancellations."""
    return orders.monthly_revenue(Tables(spark, data_dir))


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of orders per status."""
    return orders.orders_by_status(Tables(spark, data_dir))


def order_list(spark: SparkSession, data_dir: str, status: str | None = None, payment: str | None = None) -> DataFrame:
    """The newest 100 orders with customer, item count and payment method; optional filters."""
    return orders.order_list(Tables(spark, data_dir), status, payment)


def order_export_rows(spark: SparkSession, data_dir: str, status: str | None = None,
                      payment: str | None = None) -> DataFrame:
    """Every order with money columns, payment method and tracking, newest first."""
    return orders.order_export_rows(Tables(spark, data_dir), status, payment)


def processing_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders waiting for fulfilment with ship-to line, line count and units."""
    return orders.processing_queue(Tables(spark, data_dir))


def awaiting_shipment(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Open orders placed more than ``hours`` before ``as_of``, with hours waited."""
    return orders.awaiting_shipment(Tables(spark, data_dir), as_of, hours)


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order of a known customer, once per payment, with fulfilment days."""
    return orders.customer_order_history(Tables(spark, data_dir))


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its order, customer and the product's current state."""
    return orders.order_detail(Tables(spark, data_dir))


def order_money_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders breaking the pricing rules, one row per order and rule."""
    return orders.order_money_audit(Tables(spark, data_dir))


# --- customer reports --------------------------------------------------------------------------

def customer_ltv(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Lifetime value per customer with recency and the 2000/500 tier."""
    return customers.customer_ltv(Tables(spark, data_dir), as_of)


def top_customers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The 20 customers with the highest lifetime value."""
    return customers.top_customers(Tables(spark, data_dir), as_of)


def customer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 customers by lifetime value with the 5000/1000 tier."""
    return customers.customer_list(Tables(spark, data_dir))


def customer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-value customers with position and tier."""
    return customers.customer_leaderboard(Tables(spark, data_dir))


def customer_search(spark: SparkSession, data_dir: str, q: str = "nee") -> DataFrame:
    """Up to ten customers whose names or e-mail contain ``q`` (case and accents ignored)."""
    return customers.customer_search(Tables(spark, data_dir), q)


def duplicate_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses shared by several customers once case and blanks are ignored."""
    return customers.duplicate_customer_emails(Tables(spark, data_dir))


# --- catalog, stock and sales ------------------------------------------------------------------

def active_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active categories by name."""
    return products.active_categories(Tables(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue per category over orders that are not cancelled."""
    return products.category_revenue(Tables(spark, data_dir))


def product_list(spark: SparkSession, data_dir: str, category: str | None = None) -> DataFrame:
    """Active products with stock status and revenue and units from all their lines."""
    return products.product_list(Tables(spark, data_dir), category)


def stock_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock left as a percentage of stock plus units sold, banded red/amber/green."""
    return products.stock_gauge(Tables(spark, data_dir))


def stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock status and list-price margin of every active product."""
    return products.stock_levels(Tables(spark, data_dir))


def restock_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten active products most in need of restocking."""
    return products.restock_top(Tables(spark, data_dir))


def stock_alert_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active products at or below their low-stock threshold."""
    return products.stock_alert_list(Tables(spark, data_dir))


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stock alerts per alert type."""
    return products.alert_counts(Tables(spark, data_dir))


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product sold in kept orders: orders, units, revenue, cost, profit, margin, rank."""
    return products.sales_by_product(Tables(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category over kept orders, with its share of all kept revenue."""
    return products.sales_by_category(Tables(spark, data_dir))


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units on hand per product and variant: catalog snapshot plus the stock log."""
    return stock.stock_on_hand(Tables(spark, data_dir))


def stock_restore_on_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units given back to stock by cancelled orders, once per order."""
    return stock.stock_restore_on_cancel(Tables(spark, data_dir))


# --- payments ----------------------------------------------------------------------------------

def payments_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of payment rows per method."""
    return payments.payments_by_method(Tables(spark, data_dir))


def payment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per method: transactions, amount, average, captured and failed, success rate."""
    return payments.payment_performance(Tables(spark, data_dir))


# --- carts and pricing -------------------------------------------------------------------------

def abandoned_carts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, hours: int = 1) -> DataFrame:
    """Carts with items untouched for more than ``hours`` before ``as_of``."""
    return carts.abandoned_carts(Tables(spark, data_dir), as_of, hours)


def cart_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotal of each cart over items of active products."""
    return carts.cart_subtotals(Tables(spark, data_dir))


def cart_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each checkout cart judged alone: empty, over stock, or valid."""
    return carts.cart_validity(Tables(spark, data_dir))


def coupon_discounts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Coupon check, discount and free-shipping effect of each checkout cart."""
    return carts.coupon_discounts(Tables(spark, data_dir), as_of)


def shipping_costs(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Shipping charge of each checkout cart."""
    return carts.shipping_costs(Tables(spark, data_dir), as_of)


def cart_totals(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Subtotal, discount, shipping, tax and total of each checkout cart."""
    return carts.cart_totals(Tables(spark, data_dir), as_of)


def merge_request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities of one product in one cart merged and checked against stock."""
    return carts.merge_request_lines(Tables(spark, data_dir))


def address_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping and billing address fields copied for each checkout cart."""
    return carts.address_snapshots(Tables(spark, data_dir))


# --- replays of logs and requests --------------------------------------------------------------

def _stock_run(t: Tables) -> dict[str, DataFrame]:
    """The stock-log replay of this snapshot with its alert log and reject table, published together."""
    def build():
        replayed = stock_log.stock_replay(t).checkpoint()
        return {"replayed": replayed, "alerts": stock_log.alerts_of(t, replayed),
                "rejects": stock_log.rejects_of(replayed)}
    return published(t.spark, "stock-log", build)


def _login_run(t: Tables) -> dict[str, DataFrame]:
    """The login replay of this snapshot with the session rows and each account's final state,
    written once and published together; shared by decisions and lock-outs."""
    def build():
        replayed = logins.replayed_attempts(t).checkpoint()
        return {"replayed": replayed, "sessions": logins.sessions(replayed),
                "account_state": logins.account_state_after(t, replayed)}
    return published(t.spark, "logins", build)


def _login_replay_run(t: Tables) -> DataFrame:
    return _login_run(t)["replayed"]


def low_stock_crossings(spark: SparkSession, data_dir: str, books: str | None = None) -> DataFrame:
    """Low-stock alerts from replaying the stock log; new ones are added to the alert log in ``books`` (new by default)."""
    t = Tables(spark, data_dir)
    alerts = _stock_run(t)["alerts"]
    stock_close.log_alerts(t, books or scratch_dir(spark, "stock-books"), alerts)
    return alerts


def monthly_stock_close(spark: SparkSession, data_dir: str, books: str | None = None) -> DataFrame:
    """Each product's stock month by month. Months that ``books`` (new by default) hold are closed and stay as they are; the
    others are replayed in order and add their alerts and refused movements."""
    return stock_close.close_months(Tables(spark, data_dir), books or scratch_dir(spark, "stock-books"))


def negative_stock_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock movements refused because they would take stock below zero."""
    return _stock_run(Tables(spark, data_dir))["rejects"]


def login_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision on every login attempt (published with sessions and account state)."""
    return _login_replay_run(Tables(spark, data_dir)).select("attempt_id", "account_id", "status", "session_expires_at")


def account_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 30-minute lock set by the five-failure rule."""
    return logins.locks_of(_login_replay_run(Tables(spark, data_dir)))


def account_state_after_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure count, lock time and last login of every account once all attempts are decided."""
    return _login_run(Tables(spark, data_dir))["account_state"]


def _cart_run(t: Tables) -> dict[str, DataFrame]:
    """The cart changes' statuses and the carts table after them, published together."""
    def build():
        applied = cart_changes.applied_changes(t).checkpoint()
        return {"statuses": applied.select("change_id", "cart_id", "status", "quantity_after"),
                "carts": cart_changes.carts_with_changes(t, applied)}
    return published(t.spark, "cart-changes", build)


def upsert_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses of the cart changes; the run also publishes the carts table with its new lines."""
    return _cart_run(Tables(spark, data_dir))["statuses"]


def carts_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cart after the cart changes, new ones included, with its number of lines and their value."""
    return cart_changes.cart_values(_cart_run(Tables(spark, data_dir))["carts"])


def cart_lines_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cart line after the cart changes."""
    return cart_changes.cart_lines(_cart_run(Tables(spark, data_dir))["carts"])


def order_status_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """First shipped, delivered and cancelled time per order in the status log."""
    return order_status.order_status_times(Tables(spark, data_dir))


def _status_run(t: Tables, as_of: str) -> dict[str, DataFrame]:
    """The status log applied: the orders after it, and the products with the cancelled orders' units back in stock."""
    def build():
        per = order_status.per_order_changes(t).checkpoint()
        result = order_status.update_order_status(t, per=per).checkpoint()
        stock = order_status.stock_after_cancellations(t, order_status.stock_given_back(t, per=per)).checkpoint()
        return {"result": result, "orders": order_status.updated_orders(t, as_of, result), "stock": stock,
                "products": order_status.products_with_stock(t, stock)}
    return published(t.spark, "order-status", build)


def update_order_status(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The order snapshot after the status log; the run also publishes the full orders and products tables."""
    return _status_run(Tables(spark, data_dir), as_of)["result"]


def stock_after_cancellations(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Product and variant stock after cancelled orders' units are given back, once per order."""
    return _status_run(Tables(spark, data_dir), as_of)["stock"]


# --- checkout and order placement --------------------------------------------------------------

def assign_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order numbers continuing each year's highest stored number, one per checkout cart."""
    return checkout.assign_order_numbers(Tables(spark, data_dir))


def checkout_carts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every checkout request in order, competing for stock and coupon uses."""
    return checkout.checkout_carts(Tables(spark, data_dir), as_of)


def build_order_rows(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Order rows of the accepted checkouts."""
    return checkout.build_order_rows(Tables(spark, data_dir), as_of)


def build_order_lines(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Order lines of the accepted checkouts."""
    return checkout.build_order_lines(Tables(spark, data_dir), as_of)


def stock_after_checkout(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Product and variant stock after the accepted checkouts."""
    return checkout.stock_after_checkout(Tables(spark, data_dir), as_of)


def coupon_usage_counts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Coupon usage counts after the accepted checkouts."""
    return checkout.coupon_usage_counts(Tables(spark, data_dir), as_of)


def status_history_rows(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Status-history rows the accepted checkouts append."""
    return checkout.status_history_rows(Tables(spark, data_dir), as_of)


def clear_checked_out_carts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Carts that remain after the accepted checkouts are removed."""
    return checkout.clear_checked_out_carts(Tables(spark, data_dir), as_of)


def cart_lines_after_checkout(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Lines of the carts that remain after the accepted checkouts are removed."""
    return checkout.cart_lines_after_checkout(Tables(spark, data_dir), as_of)


def place_direct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions on staff orders; the run also publishes orders, lines, history rows and stock."""
    t = Tables(spark, data_dir)

    def build():
        decisions = direct_orders.place_direct_orders(t).checkpoint()
        return {"decisions": decisions, **direct_orders.direct_order_outputs(t, decisions)}
    return published(spark, "direct-orders", build)["decisions"]


def nightly_shop_update(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stock of every product and variant across one run of status changes, cart changes and checkouts; the run publishes
    the orders, carts, products and coupons that it leaves, together."""
    return shop_update.update_shop(Tables(spark, data_dir), as_of)["stock_moves"]


def onboard_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission results; the run also publishes the accepted products to append."""
    t = Tables(spark, data_dir)

    def build():
        results = onboarding.onboard_products(t).checkpoint()
        return {"results": results, "append": onboarding.products_to_append(t, results)}
    return published(spark, "onboard-products", build)["results"]


def onboard_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-up results; the run also publishes the accepted customers to append."""
    t = Tables(spark, data_dir)

    def build():
        results = onboarding.onboard_customers(t).checkpoint()
        return {"results": results, "append": onboarding.customers_to_append(t, results)}
    return published(spark, "onboard-customers", build)["results"]


# --- audits ------------------------------------------------------------------------------------

def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored references that point to no row of their parent table."""
    return audits.audit_foreign_keys(Tables(spark, data_dir))


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of declared unique keys that occur more than once."""
    return audits.audit_unique_keys(Tables(spark, data_dir))


def audit_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in columns that are declared NOT NULL."""
    return audits.audit_required_values(Tables(spark, data_dir))


def audit_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values outside their declared sets or lengths."""
    return audits.audit_domains(Tables(spark, data_dir))


# --- loading, storage and maintenance ----------------------------------------------------------

def load_raw_tables(spark: SparkSession, data_dir: str, target_root: str | None = None) -> DataFrame:
    """Load the raw extracts into a typed store (a new folder under the checkpoint root by default)."""
    return loading.load_raw_tables(spark, data_dir, target_root or scratch_dir(spark, "typed-store"))


def append_order_batch(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Append the extract's orders, lines and payments to an order store (a new one by default)."""
    return order_store.append_order_batch(spark, data_dir, store_root or scratch_dir(spark, "order-store"))


def cascade_delete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete outcomes of repeat customer records; the run also publishes the customers and carts after the delete."""
    t = Tables(spark, data_dir)
    return published(spark, "cascade-delete", lambda: maintenance.delete_repeat_customers(t))["outcomes"]


def purge_old_records(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What the yearly clean-up did with each row it was asked to delete; the run publishes all tables afterwards."""
    return deletes.purge_old_records(Tables(spark, data_dir), as_of)["outcomes"]


def apply_column_defaults(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows whose missing columns the declared defaults fill, and orders with a refreshed updated_at; the run publishes the
    tables with both."""
    t = Tables(spark, data_dir)
    return published(spark, "column-defaults", lambda: maintenance.apply_column_defaults(t, as_of))["changes"]


def insert_ignore_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which catalog rows were inserted: only those none of whose unique keys existed; the run publishes the catalog."""
    t = Tables(spark, data_dir)
    return published(spark, "seed-catalog", lambda: maintenance.insert_ignore_catalog(t))["rows"]


# --- estimates, scores and the dashboard -------------------------------------------------------

def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog)."""
    return sketches.approx_monthly_customers(Tables(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 products with the most units sold in kept orders."""
    return sketches.approx_top_products(Tables(spark, data_dir))


def payment_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 0-1 fraud-risk score per payment with the signals that raised it."""
    return fraud.payment_fraud_scores(Tables(spark, data_dir))


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures, this year's months, category revenue, statuses and payment methods in one result."""
    return dashboard.dashboard_overview(Tables(spark, data_dir))


# --- stream forms (each reads its log as a stream to the end, then returns what it emitted) ------

def low_stock_crossings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-stock alerts from the stock log read as a stream."""
    return stream_jobs.low_stock_crossings_stream(spark, data_dir)


def negative_stock_rejects_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused stock movements from the stock log read as a stream."""
    return stream_jobs.negative_stock_rejects_stream(spark, data_dir)


def account_lockouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account locks from login attempts read as a stream."""
    return stream_jobs.account_lockouts_stream(spark, data_dir)


def upsert_cart_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart change statuses from change requests read as a stream."""
    return stream_jobs.upsert_cart_items_stream(spark, data_dir)


def order_status_times_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """First fulfilment times per order from the status log read as a stream."""
    return stream_jobs.order_status_times_stream(spark, data_dir)


# --- exports -----------------------------------------------------------------------------------

def order_export_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the order export as CSV into a new folder (under the checkpoint root by default; an
    existing ``out_dir`` is refused, never replaced); return it read back."""
    path = out_dir or scratch_dir(spark, "order-export") + "/orders"
    exports.export_orders_csv(Tables(spark, data_dir), path)
    return exports.read_csv(spark, path)


def stock_alert_export_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stock-alert list as CSV with its column headings; return it read back."""
    path = out_dir or scratch_dir(spark, "alert-export") + "/alerts"
    exports.export_alerts_csv(Tables(spark, data_dir), path)
    return exports.read_csv(spark, path)


# --- further reports ---------------------------------------------------------------------------

def coupon_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coupon code on non-cancelled orders: orders, customers, discount given, revenue."""
    return insights.coupon_performance(Tables(spark, data_dir))


def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month and carrier: days to ship and deliver, late deliveries."""
    return insights.fulfilment_times(Tables(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-order month cohorts and how many ordered at each later month offset."""
    return insights.customer_cohorts(Tables(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that one order holds, how often, and how much more often than chance."""
    return demand.products_bought_together(Tables(spark, data_dir))


def reorder_plan(spark: SparkSession, data_dir: str, as_of: str = "2025-12-01 00:00:00") -> DataFrame:
    """Next month's expected sales per active product and the units to buy for them."""
    return demand.reorder_plan(Tables(spark, data_dir), as_of)
