"""Declared schemas of the shop's raw tables, their enumerated value sets, text lengths and links.

Every table is read with these types; nothing is inferred from the files.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, ByteType, DateType, DecimalType, IntegerType, LongType, ShortType,
    StringType, StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(10, 2)
TS = TimestampNTZType()


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


VARIANT = _struct(
    ("variant_id", LongType()), ("sku", StringType()), ("variant_name", StringType()),
    ("price_modifier", DecimalType(8, 2)), ("stock_level", IntegerType()), ("is_active", BooleanType()),
)

ACCOUNT = _struct(
    ("email", StringType()), ("account_status", StringType()), ("email_verified", BooleanType()),
    ("failed_login_count", ByteType()), ("locked_until", TS), ("last_login_at", TS), ("created_at", TS),
)

ADDRESS = _struct(
    ("address_id", LongType()), ("address_type", StringType()), ("label", StringType()),
    ("full_name", StringType()), ("line1", StringType()), ("line2", StringType()), ("city", StringType()),
    ("state", StringType()), ("postal_code", StringType()), ("country_code", StringType()),
    ("is_default", BooleanType()),
)

CART_ITEM = _struct(
    ("cart_item_id", LongType()), ("product_id", LongType()), ("variant_id", LongType()),
    ("quantity", IntegerType()), ("unit_price", MONEY), ("added_at", TS),
)

SCHEMAS: dict[str, StructType] = {
    "categories": _struct(
        ("category_id", IntegerType()), ("parent_id", IntegerType()), ("name", StringType()),
        ("slug", StringType()), ("description", StringType()), ("display_order", IntegerType()),
        ("is_active", BooleanType()), ("created_at", TS),
    ),
    "products": _struct(
        ("product_id", LongType()), ("category_id", IntegerType()), ("sku", StringType()),
        ("name", StringType()), ("slug", StringType()), ("short_description", StringType()),
        ("price", MONEY), ("compare_price", MONEY), ("cost_price", MONEY), ("stock_level", IntegerType()),
        ("low_stock_threshold", IntegerType()), ("weight_grams", IntegerType()), ("is_active", BooleanType()),
        ("is_featured", BooleanType()), ("requires_shipping", BooleanType()), ("tax_class", StringType()),
        ("created_at", TS), ("updated_at", TS), ("variants", ArrayType(VARIANT, True)),
    ),
    "coupons": _struct(
        ("coupon_id", IntegerType()), ("code", StringType()), ("description", StringType()),
        ("discount_type", StringType()), ("discount_value", MONEY), ("min_order_amount", MONEY),
        ("max_discount_cap", MONEY), ("usage_limit", IntegerType()), ("usage_count", IntegerType()),
        ("is_active", BooleanType()), ("valid_from", TS), ("valid_until", TS),
    ),
    "customers": _struct(
        ("customer_id", LongType()), ("account_id", LongType()), ("first_name", StringType()),
        ("last_name", StringType()), ("email", StringType()), ("phone", StringType()),
        ("date_of_birth", DateType()), ("loyalty_points", IntegerType()), ("preferred_currency", StringType()),
        ("marketing_opt_in", BooleanType()), ("created_at", TS), ("updated_at", TS), ("account", ACCOUNT),
        ("addresses", ArrayType(ADDRESS, True)),
    ),
    "shop_orders": _struct(
        ("order_id", LongType()), ("order_number", StringType()), ("customer_id", LongType()),
        ("status", StringType()), ("subtotal", MONEY), ("shipping_cost", MONEY), ("tax_amount", MONEY),
        ("discount_amount", MONEY), ("order_total", MONEY), ("currency", StringType()),
        ("shipping_name", StringType()), ("shipping_line1", StringType()), ("shipping_line2", StringType()),
        ("shipping_city", StringType()), ("shipping_state", StringType()), ("shipping_postal", StringType()),
        ("shipping_country", StringType()), ("billing_name", StringType()), ("billing_line1", StringType()),
        ("billing_city", StringType()), ("billing_state", StringType()), ("billing_postal", StringType()),
        ("billing_country", StringType()), ("coupon_code", StringType()), ("shipping_method", StringType()),
        ("tracking_number", StringType()), ("carrier", StringType()), ("estimated_delivery", DateType()),
        ("shipped_at", TS), ("delivered_at", TS), ("cancelled_at", TS), ("cancel_reason", StringType()),
        ("notes", StringType()), ("ip_address", StringType()), ("user_agent", StringType()),
        ("created_at", TS), ("updated_at", TS),
    ),
    "order_lines": _struct(
        ("order_item_id", LongType()), ("order_id", LongType()), ("product_id", LongType()),
        ("variant_id", LongType()), ("product_name", StringType()), ("sku", StringType()),
        ("quantity", IntegerType()), ("unit_price", MONEY), ("discount_amount", MONEY),
        ("tax_amount", MONEY), ("line_total", MONEY),
    ),
    "payments": _struct(
        ("payment_id", LongType()), ("order_id", LongType()), ("gateway", StringType()),
        ("gateway_txn_id", StringType()), ("gateway_intent_id", StringType()), ("method", StringType()),
        ("status", StringType()), ("amount", MONEY), ("currency", StringType()), ("card_brand", StringType()),
        ("card_last4", StringType()), ("card_exp_month", ByteType()), ("card_exp_year", ShortType()),
        ("fraud_score", DecimalType(5, 3)), ("avs_result", StringType()), ("cvv_result", StringType()),
        ("refunded_amount", MONEY), ("refund_reason", StringType()), ("gateway_response", StringType()),
        ("failure_code", StringType()), ("failure_message", StringType()), ("processed_at", TS),
        ("created_at", TS),
    ),
    "order_status_history": _struct(
        ("history_id", LongType()), ("order_id", LongType()), ("from_status", StringType()),
        ("to_status", StringType()), ("note", StringType()), ("changed_by", StringType()), ("created_at", TS),
    ),
    "stock_movements": _struct(
        ("movement_id", LongType()), ("product_id", LongType()), ("variant_id", LongType()),
        ("delta", IntegerType()), ("reason", StringType()), ("order_id", LongType()), ("moved_at", TS),
    ),
    "login_attempts": _struct(
        ("attempt_id", LongType()), ("email", StringType()), ("password_ok", BooleanType()),
        ("ip_address", StringType()), ("user_agent", StringType()), ("attempted_at", TS),
    ),
    "carts": _struct(
        ("cart_id", StringType()), ("customer_id", LongType()), ("session_token", StringType()),
        ("currency", StringType()), ("coupon_code", StringType()), ("discount_amount", MONEY),
        ("notes", StringType()), ("expires_at", TS), ("created_at", TS), ("updated_at", TS),
        ("checkout_requested_at", TS), ("shipping_address_id", LongType()), ("billing_address_id", LongType()),
        ("shipping_method", StringType()), ("items", ArrayType(CART_ITEM, True)),
    ),
    "cart_changes": _struct(
        ("change_id", LongType()), ("cart_id", StringType()), ("product_id", LongType()),
        ("variant_id", LongType()), ("quantity", IntegerType()), ("requested_at", TS),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Append-only logs: rows equal in their id column are copies of one event.
LOG_KEYS = {
    "order_status_history": "history_id",
    "stock_movements": "movement_id",
    "login_attempts": "attempt_id",
    "cart_changes": "change_id",
}

# Allowed values of the enumerated columns, as the shop's schema declares them.
ORDER_STATUSES = ("pending", "confirmed", "processing", "shipped", "delivered", "cancelled", "refunded", "on_hold")
ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("shop_orders", "status"): ORDER_STATUSES,
    ("payments", "gateway"): ("stripe", "paypal", "braintree", "manual"),
    ("payments", "method"): ("card", "paypal", "bank_transfer", "wallet", "cash"),
    ("payments", "status"): ("pending", "authorized", "captured", "failed", "refunded", "partial_refund"),
    ("products", "tax_class"): ("standard", "reduced", "zero", "exempt"),
    ("coupons", "discount_type"): ("percentage", "fixed", "free_shipping"),
    ("customers", "account.account_status"): ("active", "suspended", "unverified", "locked"),
    ("customers", "addresses.address_type"): ("shipping", "billing", "both"),
}

# Enumerated columns normalised and checked when raw extracts are loaded (status log and stock
# reasons and cart shipping methods are free text in storage but drawn from these sets).
LOAD_ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    **ENUMS,
    ("order_status_history", "from_status"): ORDER_STATUSES,
    ("order_status_history", "to_status"): ORDER_STATUSES,
    ("stock_movements", "reason"): ("sale", "cancel_restore", "restock", "adjustment"),
    ("carts", "shipping_method"): ("standard", "express", "overnight"),
}

# Declared maximum text lengths (characters) that the domain audit checks.
LENGTHS: dict[tuple[str, str], int] = {
    ("customers", "first_name"): 100,
    ("customers", "last_name"): 100,
    ("customers", "email"): 255,
    ("products", "name"): 255,
    ("products", "sku"): 100,
    ("shop_orders", "order_number"): 20,
    ("order_status_history", "to_status"): 50,
    ("order_status_history", "from_status"): 50,
}

# Columns declared NOT NULL (in a list for every entry, in an account if there is one).
NOT_NULL: dict[str, tuple[str, ...]] = {
    "categories": ("category_id", "name", "slug", "display_order", "is_active"),
    "products": ("product_id", "category_id", "sku", "name", "slug", "price", "stock_level", "low_stock_threshold", "is_active",
                 "is_featured", "requires_shipping", "tax_class", "variants.variant_id", "variants.sku", "variants.variant_name",
                 "variants.price_modifier", "variants.stock_level", "variants.is_active"),
    "coupons": ("coupon_id", "code", "discount_type", "discount_value", "usage_count", "is_active", "valid_from"),
    "customers": ("customer_id", "first_name", "last_name", "email", "loyalty_points", "preferred_currency", "marketing_opt_in",
                  "account.email", "account.account_status", "account.email_verified", "account.failed_login_count",
                  "addresses.address_id", "addresses.address_type", "addresses.full_name", "addresses.line1", "addresses.city",
                  "addresses.postal_code", "addresses.country_code", "addresses.is_default"),
    "shop_orders": ("order_id", "order_number", "customer_id", "status", "subtotal", "shipping_cost", "tax_amount",
                    "discount_amount", "order_total", "currency"),
    "order_lines": ("order_item_id", "order_id", "product_id", "product_name", "sku", "quantity", "unit_price", "discount_amount",
                    "tax_amount", "line_total"),
    "payments": ("payment_id", "order_id", "gateway", "method", "status", "amount", "currency", "refunded_amount"),
    "order_status_history": ("history_id", "order_id", "to_status"),
    "carts": ("cart_id", "currency", "discount_amount", "expires_at", "items.product_id", "items.quantity", "items.unit_price"),
}
