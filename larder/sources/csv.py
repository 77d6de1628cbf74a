"""CSV sources and staging exports in one dialect.

Fields may be quoted with double quotes; a quote inside a quoted field is doubled, and
quoted fields may hold commas and line breaks.  Values are never trimmed.  On write, a
null is an empty field and the empty string is written as ``""`` so the two survive a
round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.keys import number_rows
from larder.schemas import LINE_NO

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
}

# Header names of the original order export and the raw column each one feeds.
ORDER_HEADERS = {
    "Order ID": "order_id",
    "Restaurant ID": "restaurant_id",
    "Restaurant name": "restaurant_name",
    "Subzone": "subzone",
    "City": "city",
    "Customer ID": "customer_id",
    "Order Placed At": "order_placed_at",
    "Order Status": "order_status",
    "Delivery": "delivery",
    "Distance": "distance",
    "Items in order": "items_in_order",
    "Instructions": "instructions",
    "Discount construct": "discount_construct",
    "Bill subtotal": "bill_subtotal",
    "Packaging charges": "packaging_charges",
    "Restaurant discount (Promo)": "restaurant_discount_promo",
    "Restaurant discount (Flat offs, Freebies & others)": "restaurant_discount_flat",
    "Gold discount": "gold_discount",
    "Brand pack discount": "brand_pack_discount",
    "Total": "total",
    "Cancellation / Rejection reason": "cancellation_reason",
    "Restaurant compensation (Cancellation)": "restaurant_compensation",
    "Restaurant penalty (Rejection)": "restaurant_penalty",
    "KPT duration (minutes)": "kpt_duration",
    "Rider wait time (minutes)": "rider_wait_time",
    "Order Ready Marked": "order_ready_marked",
}

# Header names of the original survey file (misspellings and the trailing space included).
SURVEY_HEADERS = {
    "Age": "age",
    "Gender": "gender",
    "Marital Status": "marital_status",
    "Occupation": "occupation",
    "Educational Qualifications": "educational_qualifications",
    "Family size": "family_size",
    "Frequently used Medium": "frequently_used_medium",
    "Frequently ordered Meal category ": "frequently_ordered_meal_category",
    "Perference": "preference",
    "Restaurnat Rating": "restaurant_rating",
    "Delivery Rating": "delivery_rating",
    "No. of orders placed": "no_of_orders_placed",
    "Delivery Time": "delivery_time",
    "Order Value": "order_value",
    "Ease and convenient": "ease_and_convenient",
    "Self Cooking": "self_cooking",
    "Health Concern": "health_concern",
    "Late Delivery": "late_delivery",
    "Poor Hygiene": "poor_hygiene",
    "Bad past experience": "bad_past_experience",
    "More Offers and Discount": "more_offers_and_discount",
    "Maximum wait time": "maximum_wait_time",
    "Influence of rating": "influence_of_rating",
}

# Header names of the original clickstream file.
CLICKSTREAM_HEADERS = {
    "UserID": "user_id",
    "SessionID": "session_id",
    "Timestamp": "event_time",
    "EventType": "event_type",
    "ProductID": "product_id",
    "Amount": "amount",
    "Outcome": "outcome",
}

# Header names of the original review file.
REVIEW_HEADERS = {
    "Id": "review_id",
    "ProductId": "product_id",
    "UserId": "user_id",
    "ProfileName": "profile_name",
    "HelpfulnessNumerator": "helpfulness_numerator",
    "HelpfulnessDenominator": "helpfulness_denominator",
    "Score": "score",
    "Time": "time",
    "Summary": "summary",
    "Text": "text",
}


def read_csv_source(
    spark: SparkSession,
    path: str,
    headers: dict[str, str],
    encoding: str = "UTF-8",
    multiline: bool = True,
) -> DataFrame:
    """Read an original CSV export as an all-text source with a ``line_no`` column.

    Columns are taken by header name; headers the file lacks become null columns, and
    extra headers are ignored.  ``line_no`` numbers records in file order (file path,
    then split offset, then position inside the split).  ``multiLine`` keeps quoted
    line breaks inside one record but makes a file unsplittable; turn it off for large
    files known to hold none.  Use ``encoding="ISO-8859-1"`` for Latin-1 files.
    """
    reader = spark.read.options(**READ_OPTIONS).option("encoding", encoding)
    reader = reader.option("multiLine", "true" if multiline else "false")
    raw = reader.csv(path)
    # The header decides columns; a dot in a header would read as a struct field.
    present_headers = set(raw.columns)
    cols = [
        (F.col(f"`{h}`") if h in present_headers else F.lit(None).cast(T.StringType())).alias(name)
        for h, name in headers.items()
    ]
    placed = raw.select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
        ).alias("_file_pos"),
        *cols,
    )
    numbered = number_rows(placed, "_file_pos", LINE_NO)
    return numbered.frame.select(LINE_NO, *headers.values())


# Options of catalog tables over exports (read as text; quoted empty fields read as null).
CSV_TABLE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row to a new folder ``path``."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


# Stand-in for a quoted empty field while reading; the reader would otherwise treat it
# like the unquoted empty field, which means null.
_EMPTY_MARK = "\u0001"


def read_csv_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a staging export back as text, in the dialect it was written with."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    raw = (
        spark.read.options(**READ_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .schema(schema)
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)).alias(c)
            for c in columns
        ]
    )
