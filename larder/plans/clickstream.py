"""The app-user dimension and the app event fact from the clickstream.

Users are numbered ``CLK_U<n>`` by first appearance (smallest ``line_no``); all rows
whose user id is missing form one more member.  Every clickstream row is kept in the
fact, repeated rows included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder import schemas
from larder.functions import numbers, text, times
from larder.operators.keys import number_by_first_appearance
from larder.operators.lookup import lookup

L = schemas.LINE_NO


def _user_key(raw: DataFrame) -> DataFrame:
    return raw.withColumn("user_id", text.present(F.col("user_id")))


@dataclass
class UserDimension:
    """dim_user with each member's raw row count (``_rows``), materialised once."""

    frame: DataFrame
    rows: int
    events: int

    def table(self) -> DataFrame:
        return self.frame.select(*schemas.DIM_USER.fieldNames())


def build_users(raw: DataFrame) -> UserDimension:
    keyed = _user_key(raw).select(L, "user_id")
    numbered = number_by_first_appearance(keyed, "user_id", L, "_n")
    frame = numbered.frame.select(
        F.concat(F.lit("CLK_U"), F.col("_n").cast("string")).alias("user_sk"),
        "user_id",
        "_rows",
        "_first",
    )
    return UserDimension(frame, numbered.rows, numbered.weight or 0)


def dim_user(raw: DataFrame) -> DataFrame:
    return build_users(raw).table()


def typed_events(raw: DataFrame, wide: bool = False) -> DataFrame:
    """Clickstream rows with typed session and amount and cleaned text (no user key).

    ``amount`` is narrowed to its stored decimal(10,2) unless ``wide`` keeps it wide for
    the column-limit checks.
    """
    amount = numbers.money(F.col("amount"))
    if not wide:
        amount = numbers.narrow(amount, schemas.MONEY)
    return raw.select(
        L,
        text.present(F.col("user_id")).alias("user_id"),
        numbers.whole_number(F.col("session_id")).alias("sessionid"),
        text.present(F.col("event_time")).alias("timestamp"),
        text.clean_label(F.col("event_type")).alias("event_name"),
        text.clean_label(F.col("product_id")).alias("productid"),
        amount.alias("amount"),
        text.clean_label(F.col("outcome")).alias("outcome"),
    )


def fact_app_events_wide(raw: DataFrame, users: UserDimension | None = None) -> DataFrame:
    """Every clickstream row with its user key; ``line_no`` kept, amount still wide.

    The user lookup broadcasts the dimension when it is within the size bound and
    otherwise broadcasts only users carrying a large share of events (an automated
    account can hold a third of all rows), shuffling the rest.
    """
    users = users or build_users(raw)
    events = typed_events(raw, wide=True)
    dim = users.frame.select(F.col("user_id").alias("_uid"), "user_sk", "_rows")
    joined = lookup(
        events, dim, [("user_id", "_uid")], ["user_sk"],
        how="left", weight_col="_rows", rows=users.rows,
        total_weight=users.events, null_safe=True,
    )
    return joined.select(L, *schemas.FACT_APP_EVENTS.fieldNames())


def fact_app_events(raw: DataFrame, users: UserDimension | None = None) -> DataFrame:
    from larder.plans.orders import conform

    return conform(fact_app_events_wide(raw, users), "fact_app_events")


def with_event_dates(fact: DataFrame) -> DataFrame:
    """Add ``event_date`` (date written at the start of the timestamp text)."""
    return fact.withColumn("event_date", times.event_date(F.col("timestamp")))
