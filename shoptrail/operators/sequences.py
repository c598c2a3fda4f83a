"""Sequential pattern mining over groups of ordered events, allowing gaps between matched events."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.ordered import (
    Scan,
    preceding_max,
    previous,
    rows_before,
    scan_groups,
)
from shoptrail.operators.skew import HotKeys, broadcast_if_small
from shoptrail.runtime import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# Number of leading events per group to collect as is. Later events are pruned losslessly first.
_HEAD_LENGTH = 32


def find_frequent_sequences(
    events: DataFrame,
    hot_keys: HotKeys,
    time_col: str,
    item_col: str,
    min_support: Fraction,
    max_length: int,
) -> DataFrame:
    """Return exact ``items, count`` for each sequence in at least ``min_support`` of the groups.

    Events are grouped by the single column of ``hot_keys`` and ordered by ``time_col``, ``item_col``.
    """
    (group_col,) = hot_keys.columns
    item_support, metrics = materialize_with_metrics(
        events.rollup(item_col).agg(F.count_distinct(group_col).alias("count")),
        groups=F.max("count"),
        items=F.count(item_col),
    )
    if not metrics["groups"]:
        return item_support.select(F.array(item_col).alias("items"), "count").limit(0)
    min_count = max(math.ceil(metrics["groups"] * min_support), 1)
    frequent_items = item_support.filter(F.col("count") >= min_count).select(item_col)
    filtered_events = events.join(
        broadcast_if_small(frequent_items, metrics["items"]), item_col, "left_semi"
    )

    def build_sequences(df: DataFrame, scan: Scan) -> DataFrame:
        indexed_df = scan(
            df, [group_col], [time_col, item_col], {"place": rows_before()}
        )
        in_head = F.col("place") < _HEAD_LENGTH
        tail_df = _filter_earliest_match_events(
            indexed_df.filter(~in_head), scan, group_col, item_col, max_length
        )
        pruned_df = indexed_df.filter(in_head).union(tail_df.select(indexed_df.columns))
        sorted_events = F.sort_array(F.collect_list(F.struct("place", item_col)))
        return pruned_df.groupBy(group_col).agg(sorted_events[item_col].alias("rest"))

    sequences = scan_groups(
        filtered_events.select(group_col, time_col, item_col), hot_keys, build_sequences
    )
    distinct_sequences = sequences.groupBy("rest").agg(F.count("*").alias("weight"))
    # Matching multiplies the work per row, so repartition even if the data is small.
    distinct_sequences = materialize(
        distinct_sequences.repartition(get_shuffle_partitions(events.sparkSession))
    )
    return _grow_prefixes(distinct_sequences, min_count, max_length)


def _grow_prefixes(sequences: DataFrame, min_count: int, max_length: int) -> DataFrame:
    """Run level-wise prefix projection (Pei et al., "PrefixSpan", 2001) on ``rest, weight`` rows.

    A match pairs a prefix, ``items``, with the suffix after its earliest occurrence, ``rest``.
    Matches are generated during the scan and never materialized; only their counts are shuffled.
    """
    matches = sequences.withColumn("items", F.slice("rest", 1, 0))
    level_dfs = []
    for _ in range(max_length):
        matches = matches.withColumn(
            "next", F.explode(F.array_distinct("rest"))
        ).selectExpr("concat(items, array(next)) AS items", "next", "rest", "weight")
        counts = matches.groupBy("items").agg(F.sum("weight").alias("count"))
        level_df, metrics = materialize_with_metrics(
            counts.filter(F.col("count") >= min_count), size=F.count("*")
        )
        level_dfs.append(level_df)
        if not metrics["size"]:
            break
        matches = matches.join(
            broadcast_if_small(level_df, metrics["size"]), "items", "left_semi"
        )
        suffix = F.expr("slice(rest, int(array_position(rest, next)) + 1, size(rest))")
        matches = matches.withColumn("rest", suffix)
    return reduce(DataFrame.union, level_dfs)


def _filter_earliest_match_events(
    events: DataFrame, scan: Scan, group_col: str, item_col: str, max_length: int
) -> DataFrame:
    """Keep the events used by the earliest match of any sequence of up to ``max_length`` items.

    The result contains exactly the same subsequences of that length as the input, and its size
    depends on the number of distinct items, not the group's length. A match reaches an event if it
    is the first occurrence of its item, or the first after an event reached by a shorter match.
    """
    df = scan(
        events, [group_col, item_col], ["place"], {"same_before": previous("place")}
    )
    is_first_occurrence = F.col("same_before").isNull()
    df = df.withColumn("reached", is_first_occurrence)
    for _ in range(max_length - 1):
        last_reached = preceding_max(F.when(F.col("reached"), F.col("place")))
        df = scan(df, [group_col], ["place"], {"last_reached": last_reached})
        df = df.withColumn(
            "reached", is_first_occurrence | F.expr("last_reached >= same_before")
        )
    return df.filter("reached")
