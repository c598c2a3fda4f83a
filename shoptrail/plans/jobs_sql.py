"""DuckDB reference queries for the expected output of the batch jobs."""

from shoptrail.plans import users_sql
from shoptrail.plans.common_sql import (
    ALL_SESSIONS_CTES,
    CATEGORY_ORDER_BY,
    DETAIL_COLUMNS,
    FEED_CTES,
    LOG_CTES,
    SALE_COHORT_CTES,
    STAGE_COUNT_COLUMNS,
    TASK_CTES,
    parse_id_list_sql,
    concat_distinct_sql,
    explode_stage_ids_sql,
    rounded_ratio_sql,
)
from shoptrail.plans.products_sql import AREA_LEVEL_EXPR, CITY_INFOS_EXPR, CLICK_CTES
from shoptrail.plans.sessions_sql import (
    BUCKET_COUNT_EXPRS,
    TASK_COHORT_CTES,
    build_sample_ctes,
)
from shoptrail.sources.schemas import ID_LIST_COLUMNS


def _task_row_count_sql(table: str) -> str:
    return f"(SELECT count(*) FROM {table} WHERE task_id = t.task_id)"


_SESSION_RESULT_CTES = f"""{TASK_COHORT_CTES}, {build_sample_ctes("cohorts", 100)},
followed AS (SELECT * FROM task_actions SEMI JOIN cohorts USING (task_id, session_id)),
top_categories AS (
    SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY {CATEGORY_ORDER_BY}) AS rank
    FROM (SELECT task_id, id AS category_id, {STAGE_COUNT_COLUMNS}
          FROM {explode_stage_ids_sql("followed", "category")} GROUP BY ALL)
    QUALIFY rank <= 10),
leaders AS (
    SELECT task_id, category_id, session_id, count(*) AS clicks, row_number()
           OVER (PARTITION BY task_id, category_id ORDER BY count(*) DESC, session_id) AS place
    FROM followed JOIN top_categories USING (task_id)
    WHERE click_category_id = category_id GROUP BY task_id, category_id, session_id
    QUALIFY place <= 10),
sample_detail AS (SELECT * FROM followed SEMI JOIN drawn USING (task_id, session_id)),
top_detail AS (SELECT * FROM followed SEMI JOIN leaders USING (task_id, session_id))"""

SESSION_ANALYSIS_JOB = f"""WITH {_SESSION_RESULT_CTES}
SELECT task_id, {_task_row_count_sql("cohorts")} AS session_count,
       {_task_row_count_sql("drawn")} AS sampled_sessions,
       (SELECT coalesce(string_agg(category_id, ',' ORDER BY rank), '') FROM top_categories
        WHERE task_id = t.task_id) AS top_category_ids,
       {_task_row_count_sql("leaders")} AS top_session_rows,
       {_task_row_count_sql("sample_detail")} AS sample_detail_rows,
       {_task_row_count_sql("top_detail")} AS top_detail_rows
FROM tasks t WHERE runnable AND task_type = 'session'"""

PAGE_CONVERSION_JOB = f"""WITH {ALL_SESSIONS_CTES}, {TASK_CTES},
steps AS (
    SELECT task_id, flow, unnest(range(1, len(flow))) AS step
    FROM (SELECT *, {parse_id_list_sql("page_flow")} AS flow FROM tasks)
    WHERE runnable AND task_type = 'page'),
views AS (
    SELECT task_id, page_id, lag(page_id) OVER (PARTITION BY task_id, session_id
                                                ORDER BY action_time, page_id NULLS FIRST) AS before
    FROM task_actions WHERE task_type = 'page'),
counts AS (
    SELECT task_id, step, flow[step] || ',' || flow[step + 1] AS pair,
           count(*) FILTER (before = flow[step] AND page_id = flow[step + 1]) AS taken,
           count(*) FILTER (page_id = flow[step] AND (step = 1 OR before = flow[step - 1])) AS base
    FROM steps LEFT JOIN views USING (task_id) GROUP BY task_id, step, flow)
SELECT task_id, string_agg(pair || '='
                           || coalesce(({rounded_ratio_sql("taken", "base")})::VARCHAR, 'null'),
                           '|' ORDER BY step) AS convert_rate
FROM counts GROUP BY task_id"""

AREA_TOP_PRODUCTS_JOB = f"""WITH {CLICK_CTES}, {TASK_CTES}
SELECT task_id, area, {AREA_LEVEL_EXPR} AS area_level,
       row_number() OVER (PARTITION BY task_id, area ORDER BY count(*) DESC, product_id) AS rank,
       product_id, count(*) AS click_count, {CITY_INFOS_EXPR} AS city_infos, product_name, product_status
FROM known JOIN tasks ON action_time::DATE BETWEEN start_date AND end_date
WHERE runnable AND task_type = 'product'
GROUP BY task_id, area, product_id, product_name, product_status QUALIFY rank <= 3"""

TASK_QUEUE_JOB = f"""WITH {ALL_SESSIONS_CTES}, {TASK_CTES},
written AS (
    SELECT task_id, 1 + sampled_sessions + len({parse_id_list_sql("top_category_ids")}) + top_session_rows
                    + sample_detail_rows + top_detail_rows AS result_rows
    FROM ({SESSION_ANALYSIS_JOB})
    UNION ALL SELECT task_id, 1 FROM ({PAGE_CONVERSION_JOB})
    UNION ALL SELECT task_id, count(*) FROM ({AREA_TOP_PRODUCTS_JOB}) GROUP BY task_id)
SELECT task_id, t.task_type,
       CASE WHEN task_status = 'finished' THEN 'skipped' WHEN runnable THEN 'done'
            ELSE 'rejected' END AS outcome,
       if(outcome = 'done', coalesce(w.result_rows, 0), 0) AS result_rows
FROM tasks t JOIN analysis_task USING (task_id) LEFT JOIN written w USING (task_id)"""

_RANKINGS = (
    ("top_users_by_visits", "username", "action_count", users_sql.TOP_USERS_BY_VISITS),
    ("top_users_by_spend", "username", "spend", users_sql.TOP_USERS_BY_SPEND),
    (
        "top_users_by_visit_growth",
        "NULL",
        "visit_growth",
        users_sql.TOP_USERS_BY_VISIT_GROWTH,
    ),
    (
        "top_users_by_spend_growth",
        "NULL",
        "spend_growth",
        users_sql.TOP_USERS_BY_SPEND_GROWTH,
    ),
    (
        "top_new_users_by_activity",
        "username",
        "action_count",
        users_sql.TOP_NEW_USERS_BY_ACTIVITY,
    ),
    ("top_new_users_by_spend", "username", "spend", users_sql.TOP_NEW_USERS_BY_SPEND),
)
USER_ACTIVITY_JOB = " UNION ALL ".join(
    f"""SELECT '{name}' AS ranking, rank, user_id, {username_expr} AS username,
               {metric_column}::DOUBLE AS measure FROM ({query})"""
    for name, username_expr, metric_column, query in _RANKINGS
)

_CLEANED_ID_LIST_COLUMNS = ", ".join(
    f"nullif(array_to_string({parse_id_list_sql(column)}, ','), '') AS {column}"
    for column in ID_LIST_COLUMNS
)
VISIT_ACTION_LOAD = f"""WITH {ALL_SESSIONS_CTES}
SELECT * REPLACE (nullif(session_id, '') AS session_id,
                  nullif(search_keyword, '') AS search_keyword, {_CLEANED_ID_LIST_COLUMNS}),
       strftime(action_time, '%Y-%m-%d_%H') AS date_hour,
       CASE WHEN coalesce(session_id, '') = '' THEN 'no_session'
            WHEN action_time IS NULL THEN 'bad_time'
            WHEN action_date IS NULL THEN 'bad_date' END AS reject_reason
FROM typed"""

JSON_LOG_LOAD = f"""WITH {FEED_CTES}
SELECT line_id, log_id IS NOT NULL AS accepted, a.* EXCLUDE (line_id)
FROM action_log_lines LEFT JOIN accepted a USING (line_id)"""

JSON_LOG_UPSERT = f"""WITH {FEED_CTES}, {LOG_CTES}
SELECT * EXCLUDE (paid), 'kept' AS origin FROM entries ANTI JOIN winners USING (log_id)
UNION ALL
SELECT * EXCLUDE (line_id), if(log_id IN (SELECT log_id FROM entries), 'updated', 'inserted')
FROM winners"""

DAILY_SESSION_UPSERT = f"""WITH {ALL_SESSIONS_CTES}
SELECT session_id, min(user_id) AS user_id, min(action_time) AS start_time,
       max(action_time) AS end_time, count(*) AS step_length,
       count(DISTINCT action_date) AS load_days, max(action_date) AS last_load_date
FROM used WHERE action_date IS NOT NULL GROUP BY session_id"""

SESSION_DETAIL_DATABASE_EXPORT = f"""WITH {SALE_COHORT_CTES}
SELECT 1::BIGINT AS task_id, {DETAIL_COLUMNS} FROM cohort_actions"""

PACK_SESSION_RECORDS = f"""WITH {ALL_SESSIONS_CTES}
SELECT session_id, user_id,
       concat('sessionid=', session_id, '|searchKeywords=', search_keywords,
              '|clickCategoryIds=', click_category_ids, '|stepLength=', step_length,
              '|visitLength=', visit_length, '|startTime=', start_time, '|city=', city,
              '|sex=', sex, '|age=', age, '|professional=', professional) AS packed_text
FROM sessions JOIN user_info USING (user_id)"""


def _text_rows_sql(table: str, from_clause: str, *exprs: str) -> str:
    text_exprs = ", ".join(f"coalesce(({expr})::VARCHAR, '<null>')" for expr in exprs)
    return f"""(SELECT '{table}' AS table_name, task_id, concat_ws('|', {text_exprs}) AS row_text
                FROM {from_clause})"""


def _all_results_sql(keyword_expr: str, id_list_exprs: list[str]) -> str:
    """Build a query that unions the seven result tables as text rows.

    The arguments supply the keyword and ID list columns of ``session_detail``.
    """
    session_count = "count(session_id)"
    ratio_exprs = [
        f"printf('%.2f', {rounded_ratio_sql(count, session_count)})"
        for count in BUCKET_COUNT_EXPRS.values()
    ]
    queries = [
        _text_rows_sql(
            "session_aggr_stat",
            """tasks LEFT JOIN cohorts USING (task_id)
               WHERE runnable AND task_type = 'session' GROUP BY task_id""",
            session_count,
            *ratio_exprs,
        ),
        _text_rows_sql(
            "session_random_extract",
            "sample_detail GROUP BY task_id, session_id",
            "session_id",
            "min(action_time)",
            concat_distinct_sql("nullif(search_keyword, '')"),
            concat_distinct_sql("click_category_id"),
        ),
        _text_rows_sql(
            "top10_category",
            "top_categories",
            *"rank category_id click_count order_count pay_count".split(),
        ),
        _text_rows_sql(
            "top10_category_session",
            "leaders",
            "category_id",
            "place",
            "session_id",
            "clicks",
        ),
        _text_rows_sql(
            "session_detail",
            """(SELECT *, 'sample' AS source FROM sample_detail
                UNION ALL SELECT *, 'top' FROM top_detail)""",
            *"user_id session_id page_id action_time".split(),
            keyword_expr,
            "click_category_id",
            "click_product_id",
            *id_list_exprs,
            "source",
        ),
        _text_rows_sql("page_convert_rate", f"({PAGE_CONVERSION_JOB})", "convert_rate"),
        _text_rows_sql(
            "area_top_products",
            f"({AREA_TOP_PRODUCTS_JOB})",
            *"area area_level rank product_id click_count city_infos product_name".split(),
            "product_status",
        ),
    ]
    return f"WITH {_SESSION_RESULT_CTES} {' UNION ALL '.join(queries)}"


TASK_RESULTS_DATABASE_PUBLISH = _all_results_sql(
    "search_keyword", list(ID_LIST_COLUMNS)
)

LOADED_ACTION_REPORTS = _all_results_sql(
    "nullif(search_keyword, '')",
    [
        f"nullif(array_to_string({parse_id_list_sql(column)}, ','), '')"
        for column in ID_LIST_COLUMNS
    ],
)

USER_ERASURE_JOB = """WITH
accounts AS (SELECT user_id FROM user_info WHERE age BETWEEN 0 AND 15),
their_sessions AS (
    SELECT session_id FROM user_visit_action SEMI JOIN accounts USING (user_id)
    WHERE session_id <> ''),
all_rows AS (
    SELECT 'user_visit_action' AS table_name, user_id, session_id FROM user_visit_action
    UNION ALL SELECT 'user_info', user_id, NULL FROM user_info
    UNION ALL SELECT 'user_base_info', user_id, NULL FROM user_base_info
    UNION ALL SELECT 'user_action_log', user_id, NULL FROM user_action_log
    UNION ALL SELECT 'session_records', user_id, NULL FROM session_records),
judged AS (
    SELECT *, if(user_id IS NULL, session_id IN (FROM their_sessions), user_id IN (FROM accounts))
              AS erased
    FROM all_rows)
SELECT table_name, user_id, count(*) AS rows_before,
       count(*) FILTER (erased IS NOT TRUE) AS rows_after
FROM judged GROUP BY table_name, user_id"""

# DuckDB lowercases character by character, so handle dotted I and final sigma before lower().
SEARCH_SUGGESTIONS_JOB = r"""WITH
lowered AS (
    SELECT session_id, lower(regexp_replace(replace(nfc_normalize(search_keyword), 'İ', 'i̇'),
                                            '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS text
    FROM user_visit_action WHERE session_id <> ''),
phrases AS (
    SELECT trim(regexp_replace(nfc_normalize(text), '[\pZ\x09-\x0D\x85]+', ' ', 'g'), ' ')
               AS suggestion,
           count(DISTINCT session_id) AS sessions
    FROM lowered GROUP BY 1 HAVING sessions >= 2)
SELECT typed_text,
       row_number() OVER (PARTITION BY typed_text ORDER BY sessions DESC, suggestion) AS rank,
       suggestion, sessions
FROM (SELECT *, left(suggestion, unnest(range(1, length(suggestion) + 1))) AS typed_text
      FROM phrases)
QUALIFY rank <= 5"""

SESSION_STORE_JOB = f"""WITH {ALL_SESSIONS_CTES}
SELECT session_id, used.user_id, page_id, action_time, sessions.user_id AS session_user_id,
       start_time, visit_length, step_length
FROM used JOIN sessions USING (session_id)"""

LOG_RECONCILIATION_JOB = f"""WITH {LOG_CTES},
versions AS (
    SELECT * EXCLUDE (paid), false AS is_new FROM entries
    UNION ALL SELECT * EXCLUDE (origin), true FROM ({JSON_LOG_UPSERT})),
copies AS (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS old_rows,
           count(*) FILTER (is_new) AS new_rows
    FROM versions GROUP BY ALL)
SELECT *, CASE WHEN sum(old_rows) OVER entry = 0 THEN 'added'
               WHEN sum(new_rows) OVER entry = 0 THEN 'removed'
               WHEN old_rows > 0 AND new_rows > 0 THEN 'repeats' ELSE 'changed' END AS change
FROM copies WINDOW entry AS (PARTITION BY log_id) QUALIFY old_rows <> new_rows"""

RETARGETING_AUDIENCES_JOB = f"""WITH {ALL_SESSIONS_CTES},
periods(start_date, end_date) AS (
    VALUES (DATE '2016-10-01', DATE '2016-10-31'), (DATE '2016-10-15', DATE '2016-10-21'),
           (DATE '2016-10-18', DATE '2016-10-18')),
members AS (
    SELECT start_date, end_date, id AS category_id, user_id
    FROM {explode_stage_ids_sql("typed", "category")}
    JOIN periods ON action_time::DATE BETWEEN start_date AND end_date
    WHERE user_id IS NOT NULL GROUP BY ALL
    HAVING bool_or(stage = 'click') AND bool_or(stage = 'order') AND NOT bool_or(stage = 'pay'))
SELECT *, count(*) OVER (PARTITION BY start_date, end_date, category_id) AS audience_size
FROM members"""

SESSION_PURCHASE_HISTORY_JOB = f"""WITH {ALL_SESSIONS_CTES}, {LOG_CTES}
SELECT session_id, sessions.user_id, start_time,
       count(*) FILTER (action_type = 0 AND action_time >= start_time - INTERVAL 2592000 SECONDS)
           AS visits_30d,
       count(*) FILTER (action_type = 1) AS purchases,
       max(action_time) FILTER (action_type = 1) AS last_purchase,
       coalesce(sum(paid), 0)::DOUBLE AS spend
FROM sessions LEFT JOIN log ON log.user_id = sessions.user_id AND action_time < start_time
GROUP BY ALL"""
