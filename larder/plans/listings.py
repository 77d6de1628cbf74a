"""Products that are listings of one article, recognised by the reviews that stand under several."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import text
from larder.operators.components import connected_components

# A review is the same under two products if all of these are equal, null to null.
SAME_REVIEW = ["user_id", "score", "time", "summary", "text"]


def listing_links(raw: DataFrame) -> DataFrame:
    """Each product that shares a review, linked to the smallest product that has it.

    One link for each product and review is enough to connect them all, so a review under very many
    products gives as many links, not their square.
    """
    known = raw.where(~text.is_missing(F.col("product_id")) & ~text.is_missing(F.col("user_id")) & ~text.is_missing(F.col("text")))
    # A digest stands for the review, so long texts are not moved; null fields are left out of the text it is made from.
    review = F.sha2(F.to_json(F.struct(*SAME_REVIEW)), 256).alias("review")
    listed = known.select(review, "product_id").distinct()
    shared = listed.groupBy("review").agg(F.min("product_id").alias("first"), F.max("product_id").alias("last")).where(F.col("first") != F.col("last"))
    return listed.join(shared, "review").where(F.col("product_id") != F.col("first")).select("product_id", "first").distinct()


def product_listing_groups(raw: DataFrame) -> DataFrame:
    """One row per product: the smallest product of its group and the group's size."""
    groups = connected_components(listing_links(raw))
    products = raw.select("product_id").where(~text.is_missing(F.col("product_id"))).distinct()
    named = products.join(groups, products["product_id"] == groups["node"], "left").select(
        "product_id", F.coalesce("component", "product_id").alias("group_id"))
    sizes = named.groupBy("group_id").agg(F.count("*").alias("products"))
    return named.join(sizes, "group_id").select("product_id", "group_id", "products")
