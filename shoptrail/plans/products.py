"""Product reports by sales area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analyses import products
from shoptrail.functions.text import concat_distinct, id_label
from shoptrail.jobs.area_products import COUNTS_VIEW, offer_views
from shoptrail.period import Period
from shoptrail.plans.defaults import FIRST_FORTNIGHT, REPORT_PERIOD, SECOND_FORTNIGHT
from shoptrail.sources.schemas import ACTIONS, CITIES, PRODUCTS
from shoptrail.sources.tables import read_table, read_tables


def product_clicks(
    spark: SparkSession, data_dir: str, period: Period | None = REPORT_PERIOD
) -> DataFrame:
    """Return the timestamp, city and product of each product click in a period."""
    return products.product_clicks(read_table(spark, data_dir, ACTIONS), period)


def clicks_with_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich product clicks with city name and area, dropping clicks from unknown cities."""
    clicks = product_clicks(spark, data_dir, period=None)
    return products.with_cities(clicks, read_table(spark, data_dir, CITIES))


def clicks_with_area_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ``area_level`` column to ``clicks_with_cities``."""
    return clicks_with_cities(spark, data_dir).withColumn(
        "area_level", products.area_level()
    )


def product_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the distinct names of the cities where each product was clicked."""
    clicks_by_product = clicks_with_cities(spark, data_dir).groupBy("product_id")
    return clicks_by_product.agg(concat_distinct("city_name").alias("city_names"))


def product_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as first-party or third-party."""
    return products.described(read_table(spark, data_dir, PRODUCTS))


def product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ``id:name`` label for each product."""
    label = id_label("product_id", "product_name").alias("label")
    return read_table(spark, data_dir, PRODUCTS).select("product_id", label)


def _compute_area_click_counts(
    spark: SparkSession, data_dir: str, period: Period | None
) -> DataFrame:
    clicks = product_clicks(spark, data_dir, period)
    return products.area_click_counts(clicks, read_table(spark, data_dir, CITIES))


def area_counts_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the area report's two SQL views and return the click counts view."""
    offer_views(
        product_clicks(spark, data_dir, period=None),
        read_table(spark, data_dir, CITIES),
    )
    return spark.table(COUNTS_VIEW)


def area_product_clicks(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Count clicks per area and product, including cities, product name and seller type."""
    counts = _compute_area_click_counts(spark, data_dir, period)
    return products.with_products(counts, read_table(spark, data_dir, PRODUCTS))


def reported_area_product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report period's ``area_product_clicks``, which ``area_top_products`` ranks."""
    return area_product_clicks(spark, data_dir, REPORT_PERIOD)


def area_top_products(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = REPORT_PERIOD,
    k: int = products.TOP_COUNT,
) -> DataFrame:
    """Return the top ``k`` products by clicks for each sales area in a period."""
    counts = _compute_area_click_counts(spark, data_dir, period)
    return products.top_products(counts, read_table(spark, data_dir, PRODUCTS), k)


def all_time_area_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank, ID and click count of each area's top products over the full clickstream."""
    top_products = area_top_products(spark, data_dir, period=None)
    return top_products.select("area", "rank", "product_id", "click_count")


def area_product_growth(
    spark: SparkSession,
    data_dir: str,
    previous: Period = FIRST_FORTNIGHT,
    current: Period = SECOND_FORTNIGHT,
) -> DataFrame:
    """Return the products with the highest period-over-period click growth in each sales area."""
    tables = read_tables(spark, data_dir, ACTIONS, CITIES, PRODUCTS)
    return products.fastest_growing_products(*tables, previous, current)


def area_seller_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-party and third-party shares of clicks, orders and payments per area level."""
    return products.seller_shares(
        *read_tables(spark, data_dir, ACTIONS, CITIES, PRODUCTS)
    )
