"""DuckDB SQL equivalents of the product reports."""

from shoptrail.plans.common_sql import (
    ALL_SESSIONS_CTES,
    json_object_or_null_sql,
    between,
    concat_distinct_sql,
    explode_stage_ids_sql,
    rounded_ratio_sql,
)

AREA_LEVEL_EXPR = """CASE WHEN area IN ('China North', 'China East') THEN 'A Level'
    WHEN area IN ('China South', 'China Middle') THEN 'B Level'
    WHEN area IN ('West North', 'West South') THEN 'C Level' ELSE 'D Level' END"""
CITY_INFOS_EXPR = concat_distinct_sql("city_id || ':' || city_name")

CLICK_CTES = f"""{ALL_SESSIONS_CTES},
clicks AS (
    SELECT action_time, city_id, click_product_id AS product_id FROM typed
    WHERE click_product_id IS NOT NULL AND action_time IS NOT NULL),
placed AS (SELECT * FROM clicks JOIN city_info USING (city_id)),
products AS (
    SELECT product_id, product_name,
           if(({json_object_or_null_sql("extend_info")} ->> '$.product_status') = '0', 'Self', 'Third Party')
               AS product_status
    FROM product_info),
known AS (SELECT * FROM placed JOIN products USING (product_id))"""
_IN_REPORT_PERIOD = between("action_time", "2016-10-03", "2016-10-27")


def _area_counts_sql(condition: str) -> str:
    return f"""
SELECT area, product_id, count(*) AS click_count, {CITY_INFOS_EXPR} AS city_infos,
       product_name, product_status
FROM known WHERE {condition} GROUP BY area, product_id, product_name, product_status"""


_RANK_COLUMN = "row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id) AS rank"

PRODUCT_CLICKS = f"WITH {CLICK_CTES} SELECT * FROM clicks WHERE {_IN_REPORT_PERIOD}"
CLICKS_WITH_CITIES = f"WITH {CLICK_CTES} SELECT * FROM placed"
CLICKS_WITH_AREA_LEVEL = (
    f"WITH {CLICK_CTES} SELECT *, {AREA_LEVEL_EXPR} AS area_level FROM placed"
)
PRODUCT_STATUS = f"WITH {CLICK_CTES} SELECT * FROM products"
PRODUCT_LABELS = (
    "SELECT product_id, product_id || ':' || product_name AS label FROM product_info"
)
AREA_PRODUCT_CLICKS = f"WITH {CLICK_CTES} {_area_counts_sql('true')}"
REPORTED_AREA_PRODUCT_CLICKS = (
    f"WITH {CLICK_CTES} {_area_counts_sql(_IN_REPORT_PERIOD)}"
)

PRODUCT_CITIES = f"""WITH {CLICK_CTES}
SELECT product_id, {concat_distinct_sql("city_name")} AS city_names FROM placed GROUP BY product_id"""

AREA_COUNTS_VIEW = f"""WITH {CLICK_CTES}
SELECT area, product_id, count(*) AS click_count, {CITY_INFOS_EXPR} AS city_infos
FROM placed GROUP BY area, product_id"""

AREA_TOP_PRODUCTS = f"""WITH {CLICK_CTES}
SELECT area, {AREA_LEVEL_EXPR} AS area_level, {_RANK_COLUMN}, * EXCLUDE (area)
FROM ({_area_counts_sql(_IN_REPORT_PERIOD)}) QUALIFY rank <= 3"""

ALL_TIME_AREA_RANKS = f"""WITH {CLICK_CTES}
SELECT area, {_RANK_COLUMN}, product_id, click_count FROM ({_area_counts_sql("true")}) QUALIFY rank <= 3"""

AREA_PRODUCT_GROWTH = f"""WITH {CLICK_CTES},
counts AS (
    SELECT area, product_id, product_name,
           count(*) FILTER (action_time < DATE '2016-10-15') AS previous_clicks,
           count(*) FILTER (action_time >= DATE '2016-10-15') AS current_clicks,
           current_clicks - previous_clicks AS growth
    FROM known WHERE area IS NOT NULL AND {between("action_time", "2016-10-01", "2016-10-28")}
    GROUP BY area, product_id, product_name)
SELECT area, row_number() OVER (PARTITION BY area ORDER BY growth DESC, product_id) AS rank,
       * EXCLUDE (area)
FROM counts QUALIFY rank <= 3"""

AREA_SELLER_SHARE = f"""WITH {CLICK_CTES},
counts AS (
    SELECT {AREA_LEVEL_EXPR} AS area_level, stage, product_status,
           count(*) AS mentions, count(DISTINCT id) AS products
    FROM {explode_stage_ids_sql("typed", "product")} JOIN city_info USING (city_id)
    JOIN products ON id = product_id GROUP BY ALL)
SELECT *, {rounded_ratio_sql("mentions", "sum(mentions) OVER (PARTITION BY area_level, stage)")} AS share
FROM counts"""
