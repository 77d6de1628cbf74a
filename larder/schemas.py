"""Declared schemas of the raw sources and of the nine warehouse tables.

Raw sources are read with an all-text schema (plus the ``line_no`` file position), never
with inference, so a stray value cannot change a column's type.  Warehouse schemas are
the types the loads store; builders keep wider types until the column-limit checks ran.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

LINE_NO = "line_no"

SURVEY_COLUMNS = [
    "age", "gender", "marital_status", "occupation", "educational_qualifications",
    "family_size", "frequently_used_medium", "frequently_ordered_meal_category",
    "preference", "restaurant_rating", "delivery_rating", "no_of_orders_placed",
    "delivery_time", "order_value", "ease_and_convenient", "self_cooking",
    "health_concern", "late_delivery", "poor_hygiene", "bad_past_experience",
    "more_offers_and_discount", "maximum_wait_time", "influence_of_rating",
]

ORDER_COLUMNS = [
    "order_id", "restaurant_id", "restaurant_name", "subzone", "city", "customer_id",
    "order_placed_at", "order_status", "delivery", "distance", "items_in_order",
    "instructions", "discount_construct", "bill_subtotal", "packaging_charges",
    "restaurant_discount_promo", "restaurant_discount_flat", "gold_discount",
    "brand_pack_discount", "total", "cancellation_reason", "restaurant_compensation",
    "restaurant_penalty", "kpt_duration", "rider_wait_time", "order_ready_marked",
]

CLICKSTREAM_COLUMNS = [
    "user_id", "session_id", "event_time", "event_type", "product_id", "amount", "outcome",
]

DELIVERY_COLUMNS = ["order_id", "rider_id", "status", "updated_at"]

REVIEW_COLUMNS = [
    "review_id", "product_id", "user_id", "profile_name", "helpfulness_numerator",
    "helpfulness_denominator", "score", "time", "summary", "text",
]


def _raw(columns: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(LINE_NO, T.LongType(), False)]
        + [T.StructField(c, T.StringType(), True) for c in columns]
    )


SURVEY_RAW = _raw(SURVEY_COLUMNS)
ORDERS_RAW = _raw(ORDER_COLUMNS)
CLICKSTREAM_RAW = _raw(CLICKSTREAM_COLUMNS)
REVIEWS_RAW = _raw(REVIEW_COLUMNS)
DELIVERIES_RAW = _raw(DELIVERY_COLUMNS)
LEXICON = T.StructType(
    [
        T.StructField("word", T.StringType(), False),
        T.StructField("polarity", T.DoubleType(), True),
        T.StructField("intensity", T.DoubleType(), True),
    ]
)

# Money and minute columns of the order fact, all stored as decimal(10,2).
MONEY_COLUMNS = [
    "bill_subtotal", "packaging_charges", "restaurant_discount_promo",
    "restaurant_discount_flat", "gold_discount", "brand_pack_discount", "total",
    "restaurant_compensation", "restaurant_penalty", "kpt_duration", "rider_wait_time",
]

MONEY = T.DecimalType(10, 2)


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(10,2)": MONEY,
}


def _schema(spec: str) -> T.StructType:
    """Build a StructType from "name type, ..." text without needing a session."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", spec):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


DIM_CUSTOMER = _schema(
    "customer_id string, age int, gender string, marital_status string, occupation string, "
    "education string, family_size int, medium_used string, meal_category string, "
    "preference string, restaurant_rating int, delivery_rating int, orders_placed int, "
    "delivery_time int, order_value int, ease_convenience int, self_cooking boolean, "
    "health_concern int, late_delivery boolean, poor_hygiene boolean, bad_experience int, "
    "more_offers_discount int, max_wait_time string, influence_of_rating string"
)
DIM_RESTAURANT = _schema(
    "restaurant_id string, restaurant_name string, subzone string, city string"
)
DIM_CUSTOMER_ORDERS = _schema("customer_id string")
DIM_TIME = _schema(
    "time_key bigint, order_placed_at timestamp_ntz, date date, time string, day int, "
    "month int, year int, weekday string"
)
DIM_REVIEWER = _schema("reviewer_id string")
DIM_USER = _schema("user_sk string, user_id string")
FACT_ORDERS = _schema(
    "order_id string, restaurant_id string, customer_id string, "
    "order_placed_at timestamp_ntz, order_status string, delivery_type string, "
    "distance string, items_in_order string, instructions string, "
    "discount_construct string, "
    + ", ".join(f"{c} decimal(10,2)" for c in MONEY_COLUMNS[:7])
    + ", cancellation_reason string, "
    + ", ".join(f"{c} decimal(10,2)" for c in MONEY_COLUMNS[7:])
    + ", order_ready_marked string"
)
FACT_REVIEWS = _schema(
    "reviewer_id string, score int, time string, summary string, sentiment_score double"
)
FACT_APP_EVENTS = _schema(
    "user_sk string, sessionid int, timestamp string, event_name string, "
    "productid string, amount decimal(10,2), outcome string"
)

WAREHOUSE = {
    "dim_customer": DIM_CUSTOMER,
    "dim_restaurant": DIM_RESTAURANT,
    "dim_customer_orders": DIM_CUSTOMER_ORDERS,
    "dim_time": DIM_TIME,
    "fact_orders": FACT_ORDERS,
    "dim_user": DIM_USER,
    "fact_app_events": FACT_APP_EVENTS,
    "fact_reviews": FACT_REVIEWS,
    "dim_reviewer": DIM_REVIEWER,
}

# Primary keys of the keyed tables; fact_reviews and fact_app_events have none.
PRIMARY_KEYS = {
    "dim_customer": "customer_id",
    "dim_restaurant": "restaurant_id",
    "dim_customer_orders": "customer_id",
    "dim_time": "time_key",
    "dim_reviewer": "reviewer_id",
    "dim_user": "user_sk",
    "fact_orders": "order_id",
}

# (fact table, column, dimension table, dimension column)
FOREIGN_KEYS = [
    ("fact_orders", "restaurant_id", "dim_restaurant", "restaurant_id"),
    ("fact_orders", "customer_id", "dim_customer_orders", "customer_id"),
    ("fact_reviews", "reviewer_id", "dim_reviewer", "reviewer_id"),
    ("fact_app_events", "user_sk", "dim_user", "user_sk"),
]

# Declared text lengths, in characters, of the warehouse columns.
_DIM_CUSTOMER_TEXT = [
    "customer_id", "occupation", "education", "medium_used", "meal_category",
    "preference", "max_wait_time", "influence_of_rating",
]
TEXT_LIMITS = {
    "dim_customer": {"gender": 10, "marital_status": 20, **{c: 50 for c in _DIM_CUSTOMER_TEXT}},
    "dim_restaurant": {"restaurant_id": 100, "restaurant_name": 200, "subzone": 100, "city": 100},
    "dim_customer_orders": {"customer_id": 100},
    "dim_time": {"weekday": 20},
    "dim_reviewer": {"reviewer_id": 50},
    "fact_reviews": {"reviewer_id": 50, "time": 50},
    "dim_user": {"user_sk": 50, "user_id": 50},
    "fact_orders": {
        "order_id": 100, "customer_id": 100, "restaurant_id": 50, "order_status": 50,
        "delivery_type": 50, "order_ready_marked": 50,
    },
    "fact_app_events": {
        "user_sk": 50, "timestamp": 50, "event_name": 100, "productid": 100, "outcome": 100,
    },
}

# decimal(10,2) holds absolute values below 10**8.
DECIMAL_LIMIT = 10**8


def decimal_columns(table: str) -> list[str]:
    return [
        f.name
        for f in WAREHOUSE[table].fields
        if isinstance(f.dataType, T.DecimalType) and f.dataType == MONEY
    ]
