"""Extract the category and product ids referenced by actions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.sources.actions import parse_id_list_column, filter_valid_session_actions
from shoptrail.sources.schemas import ID_LIST_COLUMNS

STAGES = ("click", "order", "pay")


def _filter_any_not_null(actions: DataFrame, columns: Sequence[str]) -> DataFrame:
    return actions.filter(" OR ".join(f"{column} IS NOT NULL" for column in columns))


def mentions(
    actions: DataFrame,
    entity: str,
    keep: Sequence[str] = (),
    every_action: bool = False,
) -> DataFrame:
    """Return ``stage`` and ``<entity>_id`` for each click and each id in an order or payment list.

    ``entity`` is ``category`` or ``product``. An id that is listed twice produces two rows. With
    ``every_action``, an action without a click produces a click row with a null id.
    """
    click_col = f"click_{entity}_id"
    order_col = f"order_{entity}_ids"
    pay_col = f"pay_{entity}_ids"
    id_lists = (
        actions
        if every_action
        else _filter_any_not_null(actions, [click_col, order_col, pay_col])
    ).select(
        *keep,
        F.array(click_col).alias("click"),
        parse_id_list_column(actions, order_col).alias("order"),
        parse_id_list_column(actions, pay_col).alias("pay"),
    )
    unpivoted = id_lists.unpivot(list(keep), list(STAGES), "stage", "ids")
    exploded = unpivoted.select(*keep, "stage", F.explode("ids").alias(f"{entity}_id"))
    return (
        exploded if every_action else exploded.filter(F.col(f"{entity}_id").isNotNull())
    )


def explode_id_lists(actions: DataFrame) -> DataFrame:
    """Explode the four id lists into one row per id.

    ``position`` is 1-based and counts malformed entries, although their rows are dropped.
    """
    key_columns = ["session_id", "user_id", "action_time"]
    id_lists = filter_valid_session_actions(
        _filter_any_not_null(actions, ID_LIST_COLUMNS)
    ).select(
        *key_columns,
        *[parse_id_list_column(actions, name).alias(name) for name in ID_LIST_COLUMNS],
    )
    return (
        id_lists.unpivot(key_columns, list(ID_LIST_COLUMNS), "list_name", "ids")
        .select(
            *key_columns, "list_name", F.posexplode("ids").alias("position", "entry_id")
        )
        .filter(F.col("entry_id").isNotNull())
        .withColumn("position", F.col("position").cast("bigint") + 1)
    )


def baskets(actions: DataFrame, column: str) -> DataFrame:
    """Return the sorted distinct ids of each action's list as ``items``, dropping empty baskets."""
    items = F.sort_array(
        F.array_distinct(F.array_compact(parse_id_list_column(actions, column)))
    )
    # The explode blocks filter pushdown, which would parse every list a second time.
    parsed = _filter_any_not_null(actions, [column]).select(
        F.explode(F.array(items)).alias("items")
    )
    return parsed.filter(F.size("items") > 0)
