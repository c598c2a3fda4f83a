"""Running clickstream counts and top-k rankings. The counts are kept in Spark's state store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses import products
from shoptrail.analyses.categories import category_counts
from shoptrail.functions.times import hour_start
from shoptrail.operators.ranking import top_k
from shoptrail.operators.skew import broadcast_if_small
from shoptrail.sinks.versioned import VersionedTable, partition_by_days
from shoptrail.sources.actions import (
    is_action_kind,
    parse_load_date,
    parse_time_column,
    filter_valid_time,
)
from shoptrail.streaming.job import StreamJob, is_batch_pending


class HourlyCategoryCounts(StreamJob):
    """Counts clicks, orders and payments per clock hour and category.

    Rows with an invalid time or date, or loaded more than ``max_delay_days`` after their event
    time, are quarantined. This check depends only on the row's values, not on processing time.
    """

    def __init__(self, spark: SparkSession, output: str, max_delay_days: int = 1):
        super().__init__(spark, output)
        self.max_delay_days = max_delay_days
        self.counts = self.table(
            "category_counts",
            "hour_start timestamp, category_id bigint, click_count bigint, order_count bigint, "
            "pay_count bigint",
            partition_by_days("hour_start", 7),
        )

    def _in_time(self, stream: DataFrame) -> Column:
        delay_days = F.datediff(parse_load_date(stream), parse_time_column(stream))
        return F.coalesce(delay_days <= self.max_delay_days, F.lit(False))

    def changes(self, stream: DataFrame) -> DataFrame:
        valid_actions = filter_valid_time(stream.filter(self._in_time(stream)))
        hourly = valid_actions.withColumn("hour_start", hour_start("action_time"))
        return category_counts(hourly, ["hour_start"])

    def set_aside(self, stream: DataFrame) -> DataFrame:
        return stream.filter(~self._in_time(stream))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.counts, batch_id):
            self.counts.upsert(batch, ["hour_start", "category_id"], batch=batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


def _update_top_k(
    table: VersionedTable,
    updates: DataFrame,
    batch_id: int,
    group_keys: Sequence[str],
    item_column: str,
    count_column: str,
    k: int,
) -> None:
    """Re-rank the stored top ``k`` together with the items whose totals changed.

    Counts only increase, so no other item can have entered the top ``k``.
    """
    if not is_batch_pending(table, batch_id):
        return
    partitions = table.parts_of(updates)
    unchanged = (
        table.read(partitions)
        .drop("rank")
        .join(updates, [*group_keys, item_column], "left_anti")
    )
    top_items = top_k(
        unchanged.unionByName(updates),
        k,
        [F.desc(count_column), item_column],
        group_keys,
    )
    table.replace(partitions, top_items, batch=batch_id)


class KeywordTrends(StreamJob):
    """Tracks the ``k`` most searched keywords per 24-hour window, sliding every 6 hours."""

    def __init__(self, spark: SparkSession, output: str, k: int = 10):
        super().__init__(spark, output)
        self.k = k
        self.leaders = self.table(
            "keyword_leaders",
            "period_start timestamp, rank bigint, search_keyword string, searches bigint",
            partition_by_days("period_start", 28),
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return (
            filter_valid_time(stream.filter(is_action_kind("search")))
            .groupBy(F.window("action_time", "24 hours", "6 hours"), "search_keyword")
            .count()
            .selectExpr(
                "window.start AS period_start", "search_keyword", "`count` AS searches"
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        group_keys = ["period_start"]
        _update_top_k(
            self.leaders,
            batch,
            batch_id,
            group_keys,
            "search_keyword",
            "searches",
            self.k,
        )

    def result(self) -> DataFrame:
        return self.leaders.read()


class AreaTopProducts(StreamJob):
    """Tracks the ``k`` most clicked catalogue products per day and sales area."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        cities: DataFrame,
        catalogue: DataFrame,
        k: int = products.TOP_COUNT,
    ):
        super().__init__(spark, output)
        self.cities = cities
        self.catalogue = catalogue
        self.k = k
        self.leaders = self.table(
            "area_leaders",
            "day date, area string, rank bigint, product_id bigint, product_name string, "
            "click_count bigint",
            partition_by_days("day", 28),
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        cities = broadcast_if_small(self.cities, self.cities.count())
        return (
            products.with_non_null_area(products.product_clicks(stream), cities)
            .groupBy(F.to_date("action_time").alias("day"), "area", "product_id")
            .agg(F.count("*").alias("click_count"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Join the catalogue after aggregating to avoid skew: a hot product is only a few rows here.
        enriched = batch.join(
            self.catalogue.select("product_id", "product_name"), "product_id"
        )
        group_keys = ["day", "area"]
        _update_top_k(
            self.leaders,
            enriched,
            batch_id,
            group_keys,
            "product_id",
            "click_count",
            self.k,
        )

    def result(self) -> DataFrame:
        return self.leaders.read()
