"""Raw sources read with their declared all-text schemas.

A source can be a Parquet dataset that already carries ``line_no`` (its position in the
original file), or the original CSV file itself, in which case the position is derived
from the file layout at the scan (see ``read_csv_source``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from larder import schemas

SOURCE_SCHEMAS = {
    "survey_responses": schemas.SURVEY_RAW,
    "order_history": schemas.ORDERS_RAW,
    "delivery_updates": schemas.DELIVERIES_RAW,
    "app_clickstream": schemas.CLICKSTREAM_RAW,
    "product_reviews": schemas.REVIEWS_RAW,
    "sentiment_lexicon": schemas.LEXICON,
}


def read_parquet_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet source by column name with a declared schema (no inference)."""
    return spreading(spark.read.schema(schema).parquet(path))


SPREAD_FACTOR = 8


def spreading(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has task slots.

    Parquet splits at row groups, so a small file written as a single row group scans in
    one task and leaves every other core idle through the parsing that follows.  Such a
    scan is hashed on its unique ``line_no`` over the available slots (hashing needs no
    sort, unlike a round-robin deal); a large source, which already has at least that
    many splits, is left exactly as scanned (no extra shuffle).
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without the RDD layer (Spark Connect) scan as they are
        return df
    if splits >= slots or schemas.LINE_NO not in df.columns:
        return df
    # At most eight partitions per split, so a big cluster does not shred a small source.
    return df.repartition(min(slots, splits * SPREAD_FACTOR), schemas.LINE_NO)


@dataclass(frozen=True)
class SourceFolder:
    """A folder holding one Parquet dataset per source, named after the source."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_parquet_source(self.spark, self.path(name), SOURCE_SCHEMAS[name])

    def orders(self) -> DataFrame:
        return self.read("order_history")

    def deliveries(self) -> DataFrame:
        return self.read("delivery_updates")

    def survey(self) -> DataFrame:
        return self.read("survey_responses")

    def clickstream(self) -> DataFrame:
        return self.read("app_clickstream")

    def reviews(self) -> DataFrame:
        return self.read("product_reviews")

    def lexicon(self) -> DataFrame:
        return self.read("sentiment_lexicon")
