"""DuckDB SQL equivalents of the data preparation views."""

from shoptrail.plans.common_sql import (
    ALL_SESSIONS_CTES,
    TASK_CTES,
    parse_date_sql,
    parse_integer_sql,
    parse_time_sql,
    between,
)
from shoptrail.sources.schemas import ID_LIST_COLUMNS

ACTIONS_BY_DATE = f"""SELECT * FROM user_visit_action
WHERE {between(f"({parse_date_sql('action_date')})", "2016-10-03", "2016-10-27")}"""

ACTIONS_OF_KIND = "SELECT * FROM user_visit_action WHERE order_category_ids IS NOT NULL"
CATALOG_TABLE = "SELECT * FROM user_info"
ROW_COUNT = "SELECT count(*) AS row_count FROM user_visit_action"
TASK_PARAMS = f"WITH {ALL_SESSIONS_CTES}, {TASK_CTES} SELECT * FROM tasks"

NORMALIZED_TIMES = f"""WITH {ALL_SESSIONS_CTES}
SELECT *, strftime(action_time, '%Y-%m-%d_%H') AS date_hour FROM typed"""

_TEXT_COLUMNS = ("action_date", "session_id", "action_time", "search_keyword")
_CLEANED_COLUMNS = [
    *[f"nullif({column}, '') AS {column}" for column in _TEXT_COLUMNS],
    *[
        f"nullif(regexp_replace({column}, '^,|,$', '', 'g'), '') AS {column}"
        for column in ID_LIST_COLUMNS
    ],
]
TIDIED_TEXT = f"""SELECT * REPLACE ({", ".join(_CLEANED_COLUMNS)}), printf('%02d', page_id) AS page_code
FROM user_visit_action"""

_ID_LISTS_QUERY = " UNION ALL ".join(
    f"SELECT *, '{column}' AS list_name, string_split({column}, ',') AS texts FROM used"
    for column in ID_LIST_COLUMNS
)
ID_LIST_ENTRIES = f"""WITH {ALL_SESSIONS_CTES},
numbered AS (
    SELECT *, unnest(texts) AS entry, generate_subscripts(texts, 1) AS position FROM ({_ID_LISTS_QUERY}))
SELECT session_id, user_id, action_time, list_name, position, {parse_integer_sql("entry")} AS entry_id
FROM numbered WHERE entry_id IS NOT NULL"""


def _packed_field_sql(key: str) -> str:
    return f"list_filter(pairs, lambda p: len(p) = 2 AND p[1] = '{key}' AND p[2] <> '')[1][2]"


UNPACKED_RECORDS = f"""
SELECT record_id, {_packed_field_sql("sessionid")} AS session_id,
       {_packed_field_sql("searchKeywords")} AS search_keywords,
       {_packed_field_sql("clickCategoryIds")} AS click_category_ids,
       {parse_integer_sql(_packed_field_sql("stepLength"))} AS step_length,
       {parse_integer_sql(_packed_field_sql("visitLength"))} AS visit_length,
       {parse_time_sql(_packed_field_sql("startTime"))} AS start_time, {_packed_field_sql("city")} AS city,
       {_packed_field_sql("sex")} AS sex, {parse_integer_sql(_packed_field_sql("age"))} AS age,
       {_packed_field_sql("professional")} AS professional
FROM (SELECT record_id,
             list_transform(string_split(packed_text, '|'), lambda f: string_split(f, '=')) AS pairs
      FROM session_records)"""

REFRESHED_RECORDS = """WITH
located AS (
    SELECT record_id, packed_text AS before, city, string_split(packed_text, '|') AS fields,
           list_position(list_transform(fields, lambda f: split_part(f, '=', 1)), 'city') AS place
    FROM session_records LEFT JOIN user_info USING (user_id))
SELECT record_id,
       array_to_string(list_transform(fields,
           lambda f, i: if(i = place AND city IS NOT NULL, 'city=' || city, f)), '|')
           AS packed_text,
       packed_text IS DISTINCT FROM before AS changed
FROM located"""

ACTION_QUALITY_REPORT = f"""
SELECT {parse_date_sql("action_date")} AS load_date, count(*) AS total_rows,
       count(*) - count(DISTINCT a) AS repeated_rows,
       count(*) FILTER (coalesce(session_id, '') = '') AS no_session,
       count(*) FILTER ({parse_time_sql("action_time")} IS NULL) AS bad_time,
       count(*) FILTER ({parse_time_sql("action_time")} < {parse_date_sql("action_date")}) AS late_rows,
       count(*) - count(a.user_id) AS no_user,
       count(a.user_id) - count(u.user_id) AS unknown_user,
       count(click_product_id) - count(product_id) AS unknown_product,
       count(a.city_id) - count(c.city_id) AS unknown_city
FROM user_visit_action a LEFT JOIN user_info u ON a.user_id = u.user_id
LEFT JOIN product_info ON click_product_id = product_id
LEFT JOIN city_info c ON a.city_id = c.city_id GROUP BY 1"""
