"""Hand-built rows (made up for the tests) for the pricing, onboarding and search rules' edge cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators import carts, customers
from shoplens.plans import onboarding
from shoplens.sources.schemas import SCHEMAS
from shoplens.sources.tables import Tables

D = Decimal
T0 = dt.datetime(2025, 6, 1, 12, 0, 0)


def frame(spark, table, rows):
    """Rows of ``table`` given as dicts; missing columns are null."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def item(cid, pid, qty, price, vid=None):
    return {"cart_item_id": cid, "product_id": pid, "variant_id": vid, "quantity": qty, "unit_price": D(price), "added_at": T0}


@pytest.fixture(scope="module")
def shop(spark, sf_dir):
    products = frame(spark, "products", [
        {"product_id": 1, "category_id": 1, "sku": "A1", "name": "A", "slug": "a", "price": D("50.00"), "stock_level": 10,
         "low_stock_threshold": 5, "is_active": True, "variants": []},
        {"product_id": 2, "category_id": 1, "sku": "B2", "name": "B", "slug": "b", "price": D("20.00"), "stock_level": 3,
         "low_stock_threshold": 5, "is_active": False, "variants": []},
    ])
    coupons = frame(spark, "coupons", [
        {"coupon_id": 1, "code": "PCT10", "discount_type": "percentage", "discount_value": D("10.00"),
         "max_discount_cap": D("4.00"), "usage_count": 0, "is_active": True, "valid_from": dt.datetime(2020, 1, 1)},
        {"coupon_id": 2, "code": "SHIPIT", "discount_type": "free_shipping", "discount_value": D("0.00"),
         "usage_count": 0, "is_active": True, "valid_from": dt.datetime(2020, 1, 1)},
        {"coupon_id": 3, "code": "BIG", "discount_type": "fixed", "discount_value": D("200.00"), "usage_count": 0,
         "is_active": True, "valid_from": dt.datetime(2020, 1, 1)},
        {"coupon_id": 4, "code": "USED", "discount_type": "fixed", "discount_value": D("1.00"), "usage_limit": 2,
         "usage_count": 2, "is_active": True, "valid_from": dt.datetime(2020, 1, 1)},
        {"coupon_id": 5, "code": "MIN", "discount_type": "fixed", "discount_value": D("1.00"),
         "min_order_amount": D("500.00"), "usage_count": 0, "is_active": True, "valid_from": dt.datetime(2020, 1, 1)},
    ])
    def c(cid, items, code=None, method=None):
        return {"cart_id": cid, "currency": "USD", "discount_amount": D("0.00"), "expires_at": T0, "updated_at": T0,
                "checkout_requested_at": T0, "coupon_code": code, "shipping_method": method, "items": items}

    cart_rows = frame(spark, "carts", [
        c("capped", [item(1, 1, 1, "50.00")], "PCT10"),                 # 10% of 50 = 5, capped at 4
        c("freeship", [item(2, 1, 1, "50.00")], "SHIPIT", "Express"),   # free shipping code without FREE in it
        c("negative", [item(3, 1, 1, "50.00")], "BIG"),                  # discount above subtotal: net < 0
        c("usedup", [item(4, 1, 1, "50.00")], "USED"),
        c("minimum", [item(5, 1, 1, "50.00")], "MIN"),
        c("inactive", [item(6, 2, 1, "20.00"), item(7, 1, 1, "10.01")], None, "OVERNIGHT"),
        c("empty", [], ""),
        c("unknown", [item(8, 99, 1, "10.00")], "nope"),
    ])
    return Tables(spark, sf_dir, {"products": products, "coupons": coupons, "carts": cart_rows})


def test_pricing_edges(shop):
    got = {r.cart_id: r for r in carts.priced_requests(shop).collect()}
    assert got["capped"].discount_amount == D("4.00") and got["capped"].shipping_cost == D("5.99")
    assert got["capped"].tax_amount == D("4.03")  # (50 - 4) * 0.0875 = 4.025 -> half up
    assert got["freeship"].free_shipping and got["freeship"].shipping_cost == D("0.00")
    neg = got["negative"]
    assert neg.discount_amount == D("200.00") and neg.net < 0 and neg.tax_amount == D("-13.13")
    assert neg.order_total == D("50.00") - D("200.00") + D("5.99") + D("-13.13")
    assert got["usedup"].coupon_status == "INVALID_COUPON" and got["usedup"].discount_amount == D("0.00")
    assert got["minimum"].coupon_status == "COUPON_MIN_NOT_MET"
    # the inactive product's line is left out of the subtotal; overnight compared without case
    assert got["inactive"].subtotal0 == D("10.01") and got["inactive"].shipping_cost == D("29.99")
    assert got["empty"].coupon_status is None and got["empty"].subtotal0 == D("0.00")
    assert got["unknown"].coupon_status == "INVALID_COUPON"


def test_validity_and_coupon_rows(shop):
    v = {r.cart_id: r.status for r in carts.cart_validity(shop).collect()}
    assert v["empty"] == "EMPTY_CART" and v["capped"] == "VALID"
    cd = {r.cart_id: r for r in carts.coupon_discounts(shop).collect()}
    assert "empty" not in cd and cd["capped"].discount == D("4.0000") and cd["usedup"].discount is None


def test_onboarding_edges(spark, sf_dir):
    subs = spark.createDataFrame(
        [(1, "Café  Crème -- 2L!", "ab-1", 3, D("9.99"), 1), (2, "Other", "AB-1", 3, D("5.00"), 1),
         (3, "", "x", 3, D("1.00"), 1), (4, "Zero", "Z", 3, D("0.00"), 1), (5, "-Edge-", "e", 1, D("1.00"), 0)],
        "product_id bigint, name string, sku string, category_id int, price decimal(10,2), stock_level int")
    got = {r.product_id: r for r in onboarding.onboard_products(Tables(spark, sf_dir), subs).collect()}
    assert (got[1].status, got[1].sku, got[1].slug) == ("OK", "AB-1", "caf-cr-me-2l-1")
    assert got[2].status == "DUPLICATE_SKU" and got[2].sku is None
    assert got[3].status == "MISSING_FIELDS" and got[4].status == "MISSING_FIELDS"
    assert got[5].slug == "edge-5"
    signups = spark.createDataFrame(
        [(10, " Ann ", "Lee", "  Ann@Example.COM ", None), (11, "Ann", "Lee", "ann@example.com", None),
         (12, "Bo", "Li", "no-at-sign", None), (13, "Cy", "", "c@x.io", None)],
        "customer_id bigint, first_name string, last_name string, email string, phone string")
    got = {r.customer_id: r for r in onboarding.onboard_customers(Tables(spark, sf_dir), signups).collect()}
    assert (got[10].status, got[10].email, got[10].first_name) == ("OK", "ann@example.com", "Ann")
    assert got[11].status == "DUPLICATE_EMAIL" and got[12].status == "INVALID_EMAIL"
    assert got[13].status == "MISSING_FIELDS"


def test_search_ignores_case_and_accents(spark, sf_dir):
    people = frame(spark, "customers", [
        {"customer_id": 1, "first_name": "RENÉE", "last_name": "X", "email": "a@b.c", "addresses": []},
        {"customer_id": 2, "first_name": "Bob", "last_name": "Dupré", "email": "a@b.c", "addresses": []},
        {"customer_id": 3, "first_name": "Zoë", "last_name": "Y", "email": "zoe@b.c", "addresses": []},
        {"customer_id": 4, "first_name": "Back\\slash", "last_name": "Z", "email": "b@b.c", "addresses": []},
    ])
    t = Tables(spark, sf_dir, {"customers": people})
    assert [r.customer_id for r in customers.customer_search(t, "nee").collect()] == [1]
    assert [r.customer_id for r in customers.customer_search(t, "pre").collect()] == [2]
    assert [r.customer_id for r in customers.customer_search(t, "z_e").collect()] == [3]
    assert customers.customer_search(t, "e").count() == 0
    assert [r.customer_id for r in customers.customer_search(t, "k\\s").collect()] == [4]
