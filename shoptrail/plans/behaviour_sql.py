"""DuckDB reference queries for the traffic, purchase, market basket and graph reports."""

from shoptrail.plans.common_sql import ALL_SESSIONS_CTES, parse_id_list_sql

TODAY_AND_YESTERDAY = """WITH
sliced AS (
    SELECT page_id, nullif(session_id, '') AS session_id, action_date = '2016-10-19' AS is_today
    FROM user_visit_action
    WHERE action_date IN ('2016-10-18', '2016-10-19') AND page_id IS NOT NULL)
SELECT page_id, count(*) FILTER (is_today) AS today_actions,
       count(*) FILTER (NOT is_today) AS yesterday_actions,
       count(DISTINCT session_id) FILTER (is_today) AS today_sessions,
       count(DISTINCT session_id) FILTER (NOT is_today) AS yesterday_sessions
FROM sliced GROUP BY page_id"""

VISITS_BY_INACTIVITY = f"""WITH {ALL_SESSIONS_CTES},
paused AS (
    SELECT *, date_diff('second', lag(action_time) OVER (PARTITION BY user_id ORDER BY action_time),
                        action_time) AS pause
    FROM typed WHERE user_id IS NOT NULL AND action_time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800)
              OVER (PARTITION BY user_id ORDER BY action_time) AS visit_number
    FROM paused)
SELECT user_id, visit_number, min(action_time) AS start_time, max(action_time) AS end_time,
       count(*) AS actions, count(DISTINCT nullif(session_id, '')) AS site_sessions
FROM numbered GROUP BY user_id, visit_number"""

PEAK_CONCURRENT_SESSIONS = f"""WITH {ALL_SESSIONS_CTES},
starts AS (SELECT start_time AS instant, count(*) AS started FROM sessions GROUP BY 1),
levels AS (
    SELECT instant, started, count(*) AS open
    FROM starts JOIN sessions ON instant BETWEEN start_time AND end_time GROUP BY ALL)
SELECT date_trunc('hour', instant) AS hour_start, sum(started)::BIGINT AS sessions_started,
       max(open) AS peak_sessions, first(instant ORDER BY open DESC, instant) AS peak_time
FROM levels GROUP BY 1"""

RAPID_FIRE_SESSIONS = f"""WITH {ALL_SESSIONS_CTES},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY session_id ORDER BY action_time
                             RANGE BETWEEN INTERVAL 59 SECONDS PRECEDING AND CURRENT ROW) AS recent
    FROM used)
SELECT session_id, min(user_id) AS user_id, count(*) AS step_length,
       count(DISTINCT page_id) AS distinct_pages, max(recent) AS peak_actions,
       first(action_time ORDER BY recent DESC, action_time) AS peak_time
FROM counted GROUP BY session_id HAVING max(recent) >= 30"""

SEARCH_ATTRIBUTION = f"""WITH {ALL_SESSIONS_CTES},
searches AS (SELECT * FROM used WHERE search_keyword <> ''),
winning AS (
    SELECT session_id, action_time, min(search_keyword) AS keyword FROM searches GROUP BY ALL),
credits AS (
    SELECT keyword, count(click_category_id) AS clicked, count(order_category_ids) AS ordered,
           count(pay_category_ids) AS paid
    FROM used ASOF JOIN winning USING (session_id, action_time) GROUP BY keyword)
SELECT search_keyword, count(*) AS searches, count(DISTINCT session_id) AS sessions,
       coalesce(max(clicked), 0) AS click_count, coalesce(max(ordered), 0) AS order_count,
       coalesce(max(paid), 0) AS pay_count
FROM searches LEFT JOIN credits ON search_keyword = keyword GROUP BY search_keyword"""


def _product_times_sql(column: str, time_alias: str) -> str:
    return f"""
    SELECT DISTINCT user_id, unnest({parse_id_list_sql(column)}) AS product_id, action_time AS {time_alias}
    FROM typed WHERE user_id IS NOT NULL AND action_time IS NOT NULL"""


UNPAID_ORDERS = f"""WITH {ALL_SESSIONS_CTES},
ordered AS ({_product_times_sql("order_product_ids", "order_time")}),
paid AS ({_product_times_sql("pay_product_ids", "pay_time")})
SELECT o.user_id, o.product_id, order_time, min(pay_time) AS late_pay_time
FROM ordered o LEFT JOIN paid p
ON o.user_id = p.user_id AND o.product_id = p.product_id AND pay_time >= order_time
GROUP BY ALL HAVING coalesce(date_diff('second', order_time, min(pay_time)) > 86400, true)"""


def _basket_ctes(column: str) -> str:
    return f"""
baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, list_distinct({parse_id_list_sql(column)}) AS items
    FROM user_visit_action WHERE len(items) > 0),
members AS (SELECT basket, unnest(items) AS item FROM baskets)"""


PRODUCTS_ORDERED_TOGETHER = f"""WITH {_basket_ctes("order_product_ids")},
counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS held FROM members)
SELECT a.item AS product_id,
       row_number() OVER (PARTITION BY a.item ORDER BY count(*) DESC, b.item) AS rank,
       b.item AS other_product_id, count(*) AS baskets_together,
       count(*) * (SELECT count(*) FROM baskets) / (a.held * b.held) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.item <> b.item
GROUP BY a.item, b.item, a.held, b.held HAVING count(*) >= 2 QUALIFY rank <= 3"""

FREQUENT_CATEGORY_SETS = f"""WITH RECURSIVE {_basket_ctes("order_category_ids")},
grown AS (
    SELECT basket, []::BIGINT[] AS items FROM baskets
    UNION ALL
    SELECT basket, list_append(items, item) FROM grown JOIN members USING (basket)
    WHERE len(items) = 0 OR item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item)
        >= greatest(3, ((SELECT count(*) FROM baskets) + 499) // 500))
SELECT array_to_string(items, ',') AS category_ids, len(items) AS set_size, count(*) AS baskets,
       count(*) / (SELECT count(*) FROM baskets) AS support
FROM grown WHERE len(items) > 0 GROUP BY items"""

CRAWLER_SESSION_OVERLAP = f"""WITH {ALL_SESSIONS_CTES},
crawlers AS (SELECT * FROM sessions SEMI JOIN ({RAPID_FIRE_SESSIONS}) USING (session_id))
SELECT c.session_id, c.start_time, c.end_time, count(s.session_id) AS overlapping_sessions,
       count(DISTINCT s.user_id) AS overlapping_users,
       coalesce(sum(date_diff('second', greatest(c.start_time, s.start_time),
                              least(c.end_time, s.end_time)))
                FILTER (s.session_id IS NOT NULL), 0)::BIGINT AS shared_seconds
FROM crawlers c LEFT JOIN sessions s
ON s.session_id <> c.session_id AND s.start_time <= c.end_time AND c.start_time <= s.end_time
GROUP BY ALL"""
