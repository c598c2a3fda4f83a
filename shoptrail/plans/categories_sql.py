"""DuckDB reference queries for the category reports."""

from shoptrail.plans.common_sql import (
    ALL_SESSIONS_CTES,
    CATEGORY_ORDER_BY,
    DETAIL_COLUMNS,
    REPORT_COHORT_CTES,
    parse_id_list_sql,
    rounded_ratio_sql,
)


def _category_ctes(actions: str) -> str:
    return f"""
clicks AS (
    SELECT click_category_id AS category_id, count(*) AS click_count
    FROM {actions} WHERE click_category_id IS NOT NULL GROUP BY 1),
ordered AS (
    SELECT category_id, count(*) AS order_count
    FROM (SELECT unnest({parse_id_list_sql("order_category_ids")}) AS category_id FROM {actions}) GROUP BY 1),
paid AS (
    SELECT category_id, count(*) AS pay_count
    FROM (SELECT unnest({parse_id_list_sql("pay_category_ids")}) AS category_id FROM {actions}) GROUP BY 1),
seen AS (
    SELECT category_id FROM clicks UNION SELECT category_id FROM ordered
    UNION SELECT category_id FROM paid),
counts AS (
    SELECT category_id, coalesce(click_count, 0) AS click_count,
           coalesce(order_count, 0) AS order_count, coalesce(pay_count, 0) AS pay_count
    FROM seen LEFT JOIN clicks USING (category_id) LEFT JOIN ordered USING (category_id)
    LEFT JOIN paid USING (category_id)),
ranked AS (SELECT row_number() OVER (ORDER BY {CATEGORY_ORDER_BY}) AS rank, * FROM counts),
session_clicks AS (
    SELECT click_category_id AS category_id, session_id, count(*) AS click_count
    FROM {actions} WHERE click_category_id IS NOT NULL GROUP BY ALL),
leaders AS (
    SELECT category_id,
           row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id)
               AS rank,
           session_id, click_count
    FROM session_clicks QUALIFY rank <= 10)"""


_ALL_SESSIONS_CTES = f"WITH {ALL_SESSIONS_CTES}, {_category_ctes('used')}"
_COHORT_CTES = f"WITH {REPORT_COHORT_CTES}, {_category_ctes('cohort_actions')}"
_IS_TOP_CATEGORY = "category_id IN (SELECT category_id FROM ranked WHERE rank <= 10)"

CATEGORY_CLICKS = f"{_ALL_SESSIONS_CTES} SELECT * FROM clicks"
CATEGORY_ORDERS = f"{_ALL_SESSIONS_CTES} SELECT * FROM ordered"
CATEGORY_PAYMENTS = f"{_ALL_SESSIONS_CTES} SELECT * FROM paid"
DISTINCT_CATEGORIES = f"{_ALL_SESSIONS_CTES} SELECT * FROM seen"
CATEGORY_COUNTS = f"{_ALL_SESSIONS_CTES} SELECT * FROM counts"
CATEGORIES_IN_ORDER = f"{_ALL_SESSIONS_CTES} SELECT * FROM ranked ORDER BY rank"
LEADING_CATEGORIES = f"{_ALL_SESSIONS_CTES} SELECT * FROM ranked WHERE rank <= 10"
CATEGORY_SESSION_CLICKS = f"{_ALL_SESSIONS_CTES} SELECT * FROM session_clicks"
LEADING_SESSIONS = f"{_ALL_SESSIONS_CTES} SELECT * FROM leaders"

CATEGORY_CLICK_SHARES = f"""{_ALL_SESSIONS_CTES}
SELECT *, {rounded_ratio_sql("click_count", "sum(click_count) OVER ()")} AS share FROM clicks"""

CATEGORY_RANKING = f"""{_ALL_SESSIONS_CTES}
SELECT *, {rounded_ratio_sql("order_count", "click_count")} AS order_rate,
       {rounded_ratio_sql("pay_count", "order_count")} AS pay_rate
FROM ranked"""

TOP_CATEGORIES = f"{_COHORT_CTES} SELECT * FROM ranked WHERE rank <= 10"
TOP_CATEGORY_CLICKS = (
    f"{_COHORT_CTES} SELECT * FROM session_clicks WHERE {_IS_TOP_CATEGORY}"
)
TOP_CATEGORY_SESSIONS = f"{_COHORT_CTES} SELECT * FROM leaders WHERE {_IS_TOP_CATEGORY}"

TOP_SESSION_DETAIL = f"""{_COHORT_CTES}
SELECT {DETAIL_COLUMNS} FROM used WHERE session_id IN (SELECT session_id FROM leaders WHERE {_IS_TOP_CATEGORY})"""
