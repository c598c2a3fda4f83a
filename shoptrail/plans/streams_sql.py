"""DuckDB SQL for the expected final results of the streaming jobs, computed over full tables."""

from shoptrail.plans.common_sql import (
    ALL_SESSIONS_CTES,
    FEED_CTES,
    LOG_CTES,
    PURCHASE_AMOUNT_EXPR,
    STAGE_COUNT_COLUMNS,
    explode_stage_ids_sql,
)
from shoptrail.plans.pages_sql import DAILY_CONVERSION
from shoptrail.plans.products_sql import CLICK_CTES

STREAM_SESSION_STATS = f"""WITH {ALL_SESSIONS_CTES}
SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS sessions,
       sum(step_length)::BIGINT AS actions,
       count(*) FILTER (step_length = 1) AS single_action_sessions,
       sum(visit_length)::BIGINT AS total_visit_length
FROM sessions GROUP BY 1"""

STREAM_PAGE_CONVERSION = (
    f"SELECT * EXCLUDE (from_page, to_page) FROM ({DAILY_CONVERSION})"
)

STREAM_ORDER_PAYMENT_MATCH = f"""WITH {ALL_SESSIONS_CTES}
SELECT o.session_id, o.action_time AS order_time, min(p.action_time) AS pay_time,
       date_diff('second', o.action_time, min(p.action_time)) AS wait_seconds
FROM used o LEFT JOIN (SELECT * FROM used WHERE pay_category_ids IS NOT NULL) p
ON o.session_id = p.session_id
   AND p.action_time BETWEEN o.action_time AND o.action_time + INTERVAL 1800 SECONDS
WHERE o.order_category_ids IS NOT NULL GROUP BY o.session_id, o.action_time"""

STREAM_AREA_TOP_PRODUCTS = f"""WITH {CLICK_CTES}
SELECT day, area,
       row_number() OVER (PARTITION BY day, area ORDER BY count(*) DESC, product_id) AS rank,
       product_id, product_name, count(*) AS click_count
FROM (SELECT *, action_time::DATE AS day FROM known WHERE area IS NOT NULL)
GROUP BY day, area, product_id, product_name QUALIFY rank <= 3"""

STREAM_HOURLY_CATEGORY_COUNTS = f"""WITH {ALL_SESSIONS_CTES}
SELECT date_trunc('hour', action_time) AS hour_start, id AS category_id, {STAGE_COUNT_COLUMNS}
FROM {explode_stage_ids_sql("typed", "category")}
WHERE action_date <= action_time::DATE + 1 GROUP BY 1, 2"""

STREAM_KEYWORD_TRENDS = f"""WITH {ALL_SESSIONS_CTES},
periods AS (
    SELECT search_keyword, time_bucket(INTERVAL 6 HOURS, action_time)
                           - to_hours(unnest([0, 6, 12, 18])) AS period_start
    FROM typed WHERE search_keyword <> '' AND action_time IS NOT NULL)
SELECT period_start,
       row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, search_keyword) AS rank,
       search_keyword, count(*) AS searches
FROM periods GROUP BY period_start, search_keyword QUALIFY rank <= 10"""

STREAM_JSON_USER_TOTALS = f"""WITH {FEED_CTES}
SELECT user_id, count(*) FILTER (action_type = 0) AS visits,
       count(*) FILTER (action_type = 1) AS purchases,
       sum(if(action_type = 1, {PURCHASE_AMOUNT_EXPR}, 0))::DOUBLE AS spend, max(action_time) AS last_action
FROM winners GROUP BY user_id"""

STREAM_NEW_USER_FIRST_WEEK = f"""WITH {LOG_CTES}
SELECT user_id, count(*) AS action_count, sum(paid)::DOUBLE AS spend,
       min(action_time) FILTER (action_type = 1) AS first_purchase
FROM first_week GROUP BY user_id"""

STREAM_CLICK_BLACKLIST = f"""WITH {ALL_SESSIONS_CTES},
clicks AS (
    SELECT user_id, click_product_id AS product_id, action_time, action_time::DATE AS day,
           count(*) OVER (PARTITION BY user_id, product_id, day ORDER BY action_time) AS so_far
    FROM typed WHERE click_product_id IS NOT NULL AND action_time IS NOT NULL),
blacklist AS (SELECT user_id, min(action_time) AS since FROM clicks WHERE so_far >= 10 GROUP BY 1)
SELECT day, product_id, count(*) FILTER ((action_time > since) IS NOT TRUE) AS accepted_clicks,
       count(*) FILTER (action_time > since) AS blocked_clicks
FROM clicks LEFT JOIN blacklist USING (user_id) GROUP BY day, product_id"""

STREAM_ABANDONED_SEARCHES = f"""WITH {ALL_SESSIONS_CTES}
SELECT session_id, action_time AS search_time, search_keyword, min(user_id) AS user_id
FROM used s
WHERE search_keyword <> '' AND NOT EXISTS (
    FROM used c
    WHERE c.session_id = s.session_id AND c.click_category_id IS NOT NULL
      AND c.action_time BETWEEN s.action_time AND s.action_time + INTERVAL 300 SECONDS)
GROUP BY ALL"""
