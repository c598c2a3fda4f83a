"""DuckDB SQL fragments for input parsing and row validation, shared by the ``*_sql`` modules."""


def parse_time_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d?:\d\d:\d\d')
        AND {expr} >= '0001' THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"""


def parse_date_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'
        THEN try_cast({expr} AS DATE) END"""


def parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def parse_id_list_sql(expr: str) -> str:
    parsed_ids = (
        f"list_transform(string_split({expr}, ','), lambda e: {parse_integer_sql('e')})"
    )
    return f"list_filter({parsed_ids}, lambda i: i IS NOT NULL)"


def json_object_or_null_sql(expr: str) -> str:
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr} END"


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    return f"((200 * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0)) / 100"


def concat_distinct_sql(expr: str) -> str:
    """Build an aggregate that joins a group's sorted distinct values with commas."""
    return f"coalesce(array_to_string(list_sort(list_distinct(list({expr}))), ','), '')"


def between(date_expr: str, start_date: str, end_date: str) -> str:
    return f"{date_expr}::DATE BETWEEN DATE '{start_date}' AND DATE '{end_date}'"


def build_session_ctes(condition: str = "true") -> str:
    """Build the ``typed``, ``used`` and ``sessions`` CTEs, filtering ``used`` by ``condition``."""
    return f"""
typed AS (
    SELECT * REPLACE ({parse_date_sql("action_date")} AS action_date,
                      {parse_time_sql("action_time")} AS action_time)
    FROM user_visit_action),
used AS (SELECT * FROM typed WHERE session_id <> '' AND action_time IS NOT NULL AND {condition}),
sessions AS (
    SELECT session_id, min(user_id) AS user_id,
           min(action_time) AS start_time, max(action_time) AS end_time,
           date_diff('second', min(action_time), max(action_time)) AS visit_length,
           count(*) AS step_length,
           {concat_distinct_sql("nullif(search_keyword, '')")} AS search_keywords,
           {concat_distinct_sql("click_category_id")} AS click_category_ids
    FROM used GROUP BY session_id)"""


def build_cohort_ctes(start_date: str, end_date: str) -> str:
    """Build the session CTEs for a load date range, plus ``cohort`` and ``cohort_actions``."""
    return f"""{build_session_ctes(between("action_date", start_date, end_date))},
cohort AS (
    SELECT * FROM sessions
    WHERE user_id IN (SELECT user_id FROM user_info WHERE age BETWEEN 10 AND 50)),
cohort_actions AS (SELECT * FROM used SEMI JOIN cohort USING (session_id))"""


ALL_SESSIONS_CTES = build_session_ctes()
REPORT_COHORT_CTES = build_cohort_ctes("2016-10-03", "2016-10-27")
SALE_COHORT_CTES = build_cohort_ctes("2016-10-17", "2016-10-19")
DETAIL_COLUMNS = "* EXCLUDE (action_date, city_id)"

PURCHASE_AMOUNT_EXPR = """CASE WHEN abs(purchase_money) < 1e12
    THEN purchase_money::VARCHAR::DECIMAL(15, 2) ELSE 0 END"""

LOG_CTES = f"""
entries AS (
    SELECT * REPLACE ({parse_time_sql("action_time")} AS action_time),
           if(action_type = 1, {PURCHASE_AMOUNT_EXPR}, 0) AS paid
    FROM user_action_log),
log AS (SELECT * FROM entries WHERE user_id IS NOT NULL AND action_time IS NOT NULL),
registered AS (SELECT * REPLACE ({parse_time_sql("regist_time")} AS regist_time) FROM user_base_info),
first_week AS (
    SELECT * FROM log JOIN registered USING (user_id)
    WHERE action_time >= regist_time AND action_time < regist_time::DATE + 7)"""


def _json_integer_sql(field: str) -> str:
    return parse_integer_sql(f"(j -> '$.{field}')::VARCHAR")


FEED_CTES = f"""
fields AS (
    SELECT line_id, {_json_integer_sql("logId")} AS log_id, {_json_integer_sql("userId")} AS user_id,
           {parse_time_sql("(j ->> '$.actionTime')")} AS action_time,
           {_json_integer_sql("actionType")} AS action_type,
           try_cast((j -> '$.purchaseMoney')::VARCHAR AS DOUBLE) AS purchase_money,
           coalesce(json_type(j, '$.purchaseMoney'), 'NULL') = 'NULL' AS no_amount
    FROM (SELECT line_id, {json_object_or_null_sql("line_text")} AS j FROM action_log_lines)),
accepted AS (
    SELECT * EXCLUDE (no_amount) FROM fields
    WHERE log_id IS NOT NULL AND user_id IS NOT NULL AND action_time IS NOT NULL
      AND action_type IS NOT NULL AND (no_amount OR abs(purchase_money) < 1e12)),
winners AS (SELECT * FROM accepted QUALIFY line_id = max(line_id) OVER (PARTITION BY log_id))"""


def _task_param_sql(key: str) -> str:
    return f"nullif(j ->> '$.{key}[0]', '')"


TASK_CTES = f"""
task_json AS (
    SELECT *, CASE WHEN len(list_filter(json_type(o, '$.*'),
                                        lambda t: t NOT IN ('ARRAY', 'NULL'))) = 0 THEN o END AS j
    FROM (SELECT *, {json_object_or_null_sql("task_param")} AS o FROM analysis_task)),
tasks AS (
    SELECT task_id, task_type,
           {parse_date_sql(_task_param_sql("startDate"))} AS start_date,
           {parse_date_sql(_task_param_sql("endDate"))} AS end_date,
           {parse_integer_sql(_task_param_sql("startAge"))} AS start_age,
           {parse_integer_sql(_task_param_sql("endAge"))} AS end_age,
           {_task_param_sql("professionals")} AS professionals, {_task_param_sql("cities")} AS cities,
           {_task_param_sql("sex")} AS sex, {_task_param_sql("keywords")} AS keywords,
           {_task_param_sql("categoryIds")} AS category_ids, {_task_param_sql("targetPageFlow")} AS page_flow,
           coalesce(task_type IN ('session', 'page', 'product')
               AND start_date IS NOT NULL AND end_date IS NOT NULL
               AND ({_task_param_sql("startAge")} IS NULL) = (start_age IS NULL)
               AND ({_task_param_sql("endAge")} IS NULL) = (end_age IS NULL)
               AND (task_type <> 'page' OR len({parse_id_list_sql("page_flow")})
                    = greatest(2, len(string_split(page_flow, ',')))), false) AS runnable
    FROM task_json),
task_actions AS (
    SELECT task_id, task_type, used.* FROM tasks JOIN used
    ON runnable AND action_date BETWEEN start_date AND end_date)"""


def explode_stage_ids_sql(actions: str, entity: str) -> str:
    """Build a subquery that explodes each row of ``actions`` by funnel ``stage`` and ``id``."""
    return f"""(
    SELECT *, 'click' AS stage, click_{entity}_id AS id FROM {actions}
    WHERE click_{entity}_id IS NOT NULL
    UNION ALL SELECT *, 'order', unnest({parse_id_list_sql(f"order_{entity}_ids")}) FROM {actions}
    UNION ALL SELECT *, 'pay', unnest({parse_id_list_sql(f"pay_{entity}_ids")}) FROM {actions})"""


STAGE_COUNT_COLUMNS = """count(*) FILTER (stage = 'click') AS click_count,
    count(*) FILTER (stage = 'order') AS order_count,
    count(*) FILTER (stage = 'pay') AS pay_count"""
CATEGORY_ORDER_BY = "click_count DESC, order_count DESC, pay_count DESC, category_id"
