"""Product click metrics by sales area, based on the city where each action occurred."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.analyses.mentions import mentions
from shoptrail.functions.json_text import parse_object
from shoptrail.functions.text import concat_distinct, id_label
from shoptrail.operators.buckets import with_shares
from shoptrail.operators.ranking import top_k
from shoptrail.period import Period
from shoptrail.sources.actions import filter_valid_time, filter_by_time_period

# Business-defined tiers for the sales areas.
AREA_LEVELS = {
    "A Level": ("China North", "China East"),
    "B Level": ("China South", "China Middle"),
    "C Level": ("West North", "West South"),
}
DEFAULT_AREA_LEVEL = "D Level"
TOP_COUNT = 3


def area_level(levels: Mapping[str, Sequence[str]] = AREA_LEVELS) -> Column:
    level_cases = [
        F.when(F.col("area").isin(*areas), level) for level, areas in levels.items()
    ]
    return F.coalesce(*level_cases, F.lit(DEFAULT_AREA_LEVEL))


def described(products: DataFrame) -> DataFrame:
    """Return ``product_id, product_name, product_status``, labeling first-party products 'Self'.

    All others are labeled 'Third Party', including those with a missing status or malformed JSON.
    """
    status = parse_object("extend_info", "product_status string")["product_status"]
    label = F.when(status == "0", "Self").otherwise("Third Party")
    return products.select("product_id", "product_name", label.alias("product_status"))


def product_clicks(actions: DataFrame, period: Period | None = None) -> DataFrame:
    """Return ``action_time, city_id, product_id`` for product clicks with a valid timestamp."""
    clicks = actions.filter(F.col("click_product_id").isNotNull())
    clicks = (
        filter_valid_time(clicks)
        if period is None
        else filter_by_time_period(clicks, period)
    )
    return clicks.select(
        "action_time", "city_id", F.col("click_product_id").alias("product_id")
    )


def with_cities(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``city_name`` and ``area``. The inner join drops rows with no matching city."""
    return df.join(cities.select("city_id", "city_name", "area"), "city_id")


def with_non_null_area(df: DataFrame, cities: DataFrame) -> DataFrame:
    return with_cities(df, cities.filter(F.col("area").isNotNull()))


def area_click_counts(
    clicks: DataFrame, cities: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count clicks and list their cities per area and product. A null area forms its own group.

    Clicks are pre-aggregated by city and product, so the join and the city list aggregation
    process each pair only once.
    """
    city_counts = clicks.groupBy(*by, "city_id", "product_id").count()
    return (
        with_cities(city_counts, cities)
        .groupBy(*by, "area", "product_id")
        .agg(
            F.sum("count").alias("click_count"),
            concat_distinct(id_label("city_id", "city_name")).alias("city_infos"),
        )
    )


def with_products(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product name and seller type. The inner join drops rows with no matching product."""
    joined = counts.join(described(products), "product_id")
    return joined.select(*counts.columns, "product_name", "product_status")


def top_products(
    counts: DataFrame, products: DataFrame, k: int = TOP_COUNT, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` known products by clicks per area from ``area_click_counts`` output."""
    order_by = [F.desc("click_count"), "product_id"]
    ranked = top_k(with_products(counts, products), k, order_by, [*by, "area"])
    return ranked.select(
        *by,
        "area",
        area_level().alias("area_level"),
        "rank",
        "product_id",
        "click_count",
        "city_infos",
        "product_name",
        "product_status",
    )


def fastest_growing_products(
    actions: DataFrame,
    cities: DataFrame,
    products: DataFrame,
    previous_period: Period,
    current_period: Period,
    k: int = TOP_COUNT,
) -> DataFrame:
    """Return the top ``k`` products per area by period-over-period increase in clicks."""
    in_previous = previous_period.holds_time("action_time")
    in_current = current_period.holds_time("action_time")
    clicks = product_clicks(
        actions, Period.covering([previous_period, current_period])
    ).filter(in_previous | in_current)
    counts = (
        with_non_null_area(clicks, cities)
        .groupBy("area", "product_id")
        .agg(
            F.count_if(in_previous).alias("previous_clicks"),
            F.count_if(in_current).alias("current_clicks"),
        )
        .withColumn("growth", F.col("current_clicks") - F.col("previous_clicks"))
    )
    ranked = top_k(
        with_products(counts, products), k, [F.desc("growth"), "product_id"], ["area"]
    )
    return ranked.select(
        "area",
        "rank",
        "product_id",
        "product_name",
        "previous_clicks",
        "current_clicks",
        "growth",
    )


def seller_shares(
    actions: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute first- and third-party shares of clicks, orders and payments per area level."""
    product_counts = (
        with_cities(mentions(actions, "product", ["city_id"]), cities)
        .groupBy(area_level().alias("area_level"), "stage", "product_id")
        .count()
    )
    seller_counts = (
        with_products(product_counts, products)
        .groupBy("area_level", "stage", "product_status")
        .agg(F.sum("count").alias("mentions"), F.count("*").alias("products"))
    )
    return with_shares(seller_counts, "mentions", by=["area_level", "stage"])
