"""DuckDB SQL implementations of the user reports."""

from shoptrail.plans.common_sql import ALL_SESSIONS_CTES, LOG_CTES, between

_IN_ACTIVITY_PERIOD = between("action_time", "2016-09-01", "2016-11-01")
_IN_COMPARISON_MONTHS = between("action_time", "2016-09-01", "2016-10-31")
_IS_NEW_USER = between("regist_time", "2016-10-01", "2016-10-31")
_PERIOD_SIGN_EXPR = "if(month(action_time) = 10, 1, -1)"


def _top_ten_users_sql(
    group_columns: str, metric_expr: str, alias: str, output_type: str, source: str
) -> str:
    return f"""WITH {LOG_CTES}
SELECT row_number() OVER (ORDER BY {metric_expr} DESC, user_id) AS rank, {group_columns},
       {metric_expr}::{output_type} AS {alias}
FROM {source} GROUP BY {group_columns} QUALIFY rank <= 10"""


_USER_COLUMNS = "user_id, username"
_REGISTERED_USER_SOURCE = (
    f"log JOIN registered USING (user_id) WHERE {_IN_ACTIVITY_PERIOD}"
)
_GROWTH_SOURCE = f"log WHERE {_IN_COMPARISON_MONTHS}"
_NEW_USER_SOURCE = f"first_week WHERE {_IS_NEW_USER}"

TOP_USERS_BY_VISITS = _top_ten_users_sql(
    _USER_COLUMNS,
    "count(*)",
    "action_count",
    "BIGINT",
    f"{_REGISTERED_USER_SOURCE} AND action_type = 0",
)
TOP_USERS_BY_SPEND = _top_ten_users_sql(
    _USER_COLUMNS,
    "sum(paid)",
    "spend",
    "DOUBLE",
    f"{_REGISTERED_USER_SOURCE} AND action_type = 1",
)
TOP_USERS_BY_VISIT_GROWTH = _top_ten_users_sql(
    "user_id",
    f"sum({_PERIOD_SIGN_EXPR})",
    "visit_growth",
    "BIGINT",
    f"{_GROWTH_SOURCE} AND action_type = 0",
)
TOP_USERS_BY_SPEND_GROWTH = _top_ten_users_sql(
    "user_id",
    f"sum({_PERIOD_SIGN_EXPR} * paid)",
    "spend_growth",
    "DOUBLE",
    f"{_GROWTH_SOURCE} AND action_type = 1",
)
TOP_NEW_USERS_BY_ACTIVITY = _top_ten_users_sql(
    _USER_COLUMNS, "count(*)", "action_count", "BIGINT", _NEW_USER_SOURCE
)
TOP_NEW_USERS_BY_SPEND = _top_ten_users_sql(
    _USER_COLUMNS,
    "sum(paid)",
    "spend",
    "DOUBLE",
    f"{_NEW_USER_SOURCE} AND action_type = 1",
)

LOG_ROWS_OF_TYPE = f"""WITH {LOG_CTES}
SELECT * EXCLUDE (paid) FROM entries WHERE action_type = 0 AND {_IN_ACTIVITY_PERIOD}"""

BOTH_PERIODS = f"""WITH {LOG_CTES}
SELECT * EXCLUDE (paid), -1 AS sign FROM entries
WHERE {between("action_time", "2016-09-01", "2016-09-30")}
UNION ALL
SELECT * EXCLUDE (paid), 1 FROM entries
WHERE {between("action_time", "2016-10-01", "2016-10-31")}"""

SIGNED_PURCHASES = f"""WITH {LOG_CTES}
SELECT log_id, user_id, ({_PERIOD_SIGN_EXPR} * paid)::DOUBLE AS change
FROM entries WHERE action_type = 1 AND {_IN_COMPARISON_MONTHS}"""

USER_TOTALS = f"""WITH {LOG_CTES}
SELECT user_id, count(*) AS action_count, sum(paid)::DOUBLE AS spend
FROM entries WHERE user_id IS NOT NULL GROUP BY user_id"""

FIRST_WEEK_ROWS = f"""WITH {LOG_CTES}
SELECT * EXCLUDE (paid), (action_time::DATE - regist_time::DATE)::INTEGER AS life_day
FROM first_week"""

TIME_GAPS = f"""WITH {LOG_CTES}
SELECT log_id, user_id, action_time, regist_time,
       date_diff('second', regist_time, action_time) AS gap_seconds,
       action_time < regist_time AS is_before, action_time > regist_time AS is_after
FROM entries LEFT JOIN registered USING (user_id)"""

REGISTRATION_COHORT_RETENTION = f"""WITH {LOG_CTES},
members AS (
    SELECT *, date_trunc('week', regist_time)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY date_trunc('week', regist_time)) AS cohort_users
    FROM registered)
SELECT cohort_week, (action_time::DATE - regist_time::DATE) // 7 AS week_number, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention,
       sum(paid)::DOUBLE AS spend
FROM log JOIN members USING (user_id) WHERE action_time >= regist_time GROUP BY 1, 2, 3"""

_ACTIVE_USER_CTES = f"{LOG_CTES}, active AS (SELECT DISTINCT user_id, action_time::DATE AS day FROM log)"

ROLLING_ACTIVE_USERS = f"""WITH {_ACTIVE_USER_CTES},
marked AS (SELECT *, day = min(day) OVER (PARTITION BY user_id) AS is_first FROM active)
SELECT d.day, count(DISTINCT user_id) FILTER (a.day = d.day) AS active_1d,
       count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS active_7d,
       count(DISTINCT user_id) AS active_30d,
       count(*) FILTER (a.day = d.day AND is_first) AS first_seen_users
FROM (SELECT DISTINCT day FROM active) d JOIN marked a ON a.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day"""

USER_ACTIVITY_STREAKS = f"""WITH {_ACTIVE_USER_CTES},
gaps AS (
    SELECT *, coalesce(day - lag(day) OVER (PARTITION BY user_id ORDER BY day) - 1, 0) AS gap
    FROM active),
runs AS (
    SELECT user_id, count(*) AS days, min(day) AS start, max(gap) AS gap
    FROM (SELECT *, sum(gap) OVER (PARTITION BY user_id ORDER BY day) AS run FROM gaps)
    GROUP BY user_id, run)
SELECT user_id, sum(days)::BIGINT AS active_days, max(days) AS longest_streak,
       first(start ORDER BY days DESC, start) AS streak_start, max(gap) AS longest_gap
FROM runs GROUP BY user_id"""


def _quintile_score_sql(metric_expr: str) -> str:
    return f"1 + 5 * (rank() OVER (ORDER BY {metric_expr}) - 1) // count(*) OVER ()"


USER_VALUE_SCORES = f"""WITH {LOG_CTES}
SELECT user_id, max(action_time) AS last_purchase, count(*) AS purchases,
       sum(paid)::DOUBLE AS spend, {_quintile_score_sql("max(action_time)")} AS recency_score,
       {_quintile_score_sql("count(*)")} AS frequency_score, {_quintile_score_sql("sum(paid)")} AS spend_score
FROM log WHERE action_type = 1 GROUP BY user_id"""

USER_BEHAVIOR_PROFILE = f"""WITH {ALL_SESSIONS_CTES}, {LOG_CTES}
SELECT u.user_id, count(DISTINCT session_id) AS sessions,
       count(nullif(search_keyword, '')) AS search_count, count(click_category_id) AS click_count,
       count(order_category_ids) AS order_count, count(pay_category_ids) AS pay_count,
       (SELECT click_category_id FROM used c
        WHERE c.user_id = u.user_id AND click_category_id IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_category_id,
       max(action_time) AS last_action,
       (SELECT coalesce(sum(paid), 0)::DOUBLE FROM entries e WHERE e.user_id = u.user_id) AS spend
FROM user_info u LEFT JOIN used USING (user_id) GROUP BY u.user_id"""

FIRST_PURCHASE_CURVE = f"""WITH {LOG_CTES},
durations AS (
    SELECT date_trunc('month', regist_time)::DATE AS cohort_month,
           min(action_time) IS NOT NULL AS bought,
           coalesce(min(action_time)::DATE, DATE '2016-11-30') - regist_time::DATE AS day_number
    FROM registered r LEFT JOIN log l
    ON r.user_id = l.user_id AND action_type = 1 AND action_time >= regist_time
       AND action_time < DATE '2016-12-01'
    WHERE regist_time::DATE BETWEEN DATE '2016-08-01' AND DATE '2016-11-30'
    GROUP BY r.user_id, regist_time),
days AS (
    SELECT cohort_month, day_number,
           (sum(count(*)) OVER (PARTITION BY cohort_month ORDER BY day_number DESC))::BIGINT
               AS users_at_risk,
           count(*) FILTER (bought) AS buyers, count(*) FILTER (NOT bought) AS censored_users
    FROM durations GROUP BY cohort_month, day_number)
SELECT *, 1 - product(1 - buyers / users_at_risk)
              OVER (PARTITION BY cohort_month ORDER BY day_number) AS bought_share
FROM days"""
