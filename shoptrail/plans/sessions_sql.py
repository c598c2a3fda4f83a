"""DuckDB SQL equivalents of the session reports."""

from shoptrail.plans.common_sql import (
    ALL_SESSIONS_CTES,
    DETAIL_COLUMNS,
    REPORT_COHORT_CTES,
    SALE_COHORT_CTES,
    TASK_CTES,
    rounded_ratio_sql,
)

_SUMMARY_COLUMNS = (
    "session_id, user_id, start_time, end_time, visit_length, step_length"
)

SESSION_ROLLUP = f"WITH {ALL_SESSIONS_CTES} SELECT * FROM sessions"

TASK_COHORT_CTES = f"""{ALL_SESSIONS_CTES}, {TASK_CTES},
task_sessions AS (
    SELECT task_id, session_id, min(user_id) AS user_id, min(action_time) AS start_time,
           date_diff('second', min(action_time), max(action_time)) AS visit_length,
           count(*) AS step_length, list(nullif(search_keyword, '')) AS searched,
           list(click_category_id::VARCHAR) AS clicked
    FROM task_actions WHERE task_type = 'session' GROUP BY ALL),
cohorts AS (
    SELECT s.* EXCLUDE (searched, clicked)
    FROM task_sessions s JOIN tasks t USING (task_id) JOIN user_info u USING (user_id)
    WHERE (start_age IS NULL OR end_age IS NULL OR age BETWEEN start_age AND end_age)
      AND (professionals IS NULL
           OR list_contains(string_split(professionals, ','), nullif(professional, '')))
      AND (cities IS NULL OR list_contains(string_split(cities, ','), nullif(city, '')))
      AND (t.sex IS NULL OR t.sex = u.sex)
      AND (keywords IS NULL OR list_has_any(string_split(keywords, ','), searched))
      AND (category_ids IS NULL OR list_has_any(string_split(category_ids, ','), clicked)))"""

FILTER_SESSIONS = f"WITH {TASK_COHORT_CTES} SELECT * FROM cohorts"

_KNOWN_USER_SESSIONS_QUERY = f"WITH {ALL_SESSIONS_CTES} SELECT {_SUMMARY_COLUMNS} FROM sessions JOIN user_info USING (user_id)"
SESSIONS_BY_AGE = f"{_KNOWN_USER_SESSIONS_QUERY} WHERE age BETWEEN 10 AND 50"
SESSIONS_BY_HOME_CITY = (
    f"{_KNOWN_USER_SESSIONS_QUERY} WHERE city IN ('Figlipe', 'Sibragu', 'Buplofa')"
)
SESSIONS_BY_SEX = f"{_KNOWN_USER_SESSIONS_QUERY} WHERE sex = 'female'"
SESSIONS_BY_CATEGORY = f"""{_KNOWN_USER_SESSIONS_QUERY}
WHERE session_id IN (SELECT session_id FROM used WHERE click_category_id IN (0, 7, 39))"""

_BUCKET_UPPER_BOUNDS = {
    "visit_length": {
        "1s_3s": 3,
        "4s_6s": 6,
        "7s_9s": 9,
        "10s_30s": 30,
        "30s_60s": 60,
        "1m_3m": 180,
        "3m_10m": 600,
        "10m_30m": 1800,
        "30m": 2**62,
    },
    "step_length": {
        "1_3": 3,
        "4_6": 6,
        "7_9": 9,
        "10_30": 30,
        "30_60": 60,
        "60": 2**62,
    },
}


def _bucket(column: str) -> str:
    upper_bounds = _BUCKET_UPPER_BOUNDS[column]
    cases = " ".join(
        f"WHEN {column} <= {bound} THEN '{label}'"
        for label, bound in upper_bounds.items()
    )
    return f"CASE WHEN {column} = 0 THEN NULL {cases} END"


BUCKET_COUNT_EXPRS = {
    f"{column}_{label}": f"count(*) FILTER ({_bucket(column)} = '{label}')"
    for column, labels in _BUCKET_UPPER_BOUNDS.items()
    for label in labels
}

VISIT_LENGTH_BUCKETS = f"""WITH {ALL_SESSIONS_CTES}
SELECT session_id, visit_length, {_bucket("visit_length")} AS bucket FROM sessions"""

STEP_LENGTH_BUCKETS = f"""WITH {ALL_SESSIONS_CTES}
SELECT session_id, step_length, {_bucket("step_length")} AS bucket FROM sessions"""

SESSION_BUCKET_COUNTS = f"""WITH {REPORT_COHORT_CTES}
SELECT count(*) AS session_count,
       {", ".join(f"{expr} AS {name}" for name, expr in BUCKET_COUNT_EXPRS.items())}
FROM cohort"""

SESSION_STATS = f"""WITH {REPORT_COHORT_CTES}
SELECT count(*) AS session_count,
       {", ".join(f"{rounded_ratio_sql(expr, 'count(*)')} AS {name}_ratio" for name, expr in BUCKET_COUNT_EXPRS.items())}
FROM cohort"""

SESSION_STATS_BY_SEGMENT = f"""WITH {ALL_SESSIONS_CTES},
described AS (
    SELECT *, (10 * floor(age / 10))::BIGINT AS age_decade,
           session_id IN (SELECT session_id FROM used WHERE pay_category_ids IS NOT NULL) AS paid
    FROM sessions JOIN user_info USING (user_id))
SELECT grouping(sex, age_decade, professional) AS rolled_up, sex, age_decade, professional,
       count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(*) FILTER (paid) AS paying_sessions,
       avg(visit_length) AS avg_visit_length, avg(step_length) AS avg_step_length
FROM described GROUP BY CUBE (sex, age_decade, professional) HAVING count(*) > 0"""


def build_sample_ctes(sessions_table: str, max_sample_size: int) -> str:
    """Build the ``lots`` and ``drawn`` sampling CTEs for a sessions table with a ``task_id``."""
    return f"""
lots AS (
    SELECT *, start_time::DATE AS day, hour(start_time) AS hour,
           count(*) OVER in_hour AS sessions,
           least(count(*) OVER in_hour, count(*) OVER in_hour
               * ({max_sample_size} // count(DISTINCT start_time::DATE) OVER (PARTITION BY task_id))
               // count(*) OVER (PARTITION BY task_id, start_time::DATE)) AS quota,
           row_number() OVER (in_hour ORDER BY md5('9:' || session_id)) AS lot
    FROM {sessions_table} WINDOW in_hour AS (PARTITION BY task_id, date_trunc('hour', start_time))),
drawn AS (SELECT * FROM lots WHERE lot <= quota)"""


_SINGLE_COHORT_SUBQUERY = "(SELECT *, 1 AS task_id FROM cohort)"
_REPORT_SAMPLE_WITH_CLAUSE = (
    f"WITH {REPORT_COHORT_CTES}, {build_sample_ctes(_SINGLE_COHORT_SUBQUERY, 1000)}"
)
_SALE_SAMPLE_WITH_CLAUSE = (
    f"WITH {SALE_COHORT_CTES}, {build_sample_ctes(_SINGLE_COHORT_SUBQUERY, 100)}"
)

SESSIONS_PER_HOUR = (
    f"{_REPORT_SAMPLE_WITH_CLAUSE} SELECT DISTINCT day, hour, sessions FROM lots"
)
SAMPLE_QUOTAS = (
    f"{_REPORT_SAMPLE_WITH_CLAUSE} SELECT DISTINCT day, hour, sessions, quota FROM lots"
)
SAMPLE_PER_HOUR = f"{_REPORT_SAMPLE_WITH_CLAUSE} SELECT {_SUMMARY_COLUMNS} FROM drawn"

SESSION_SAMPLE = f"""{_SALE_SAMPLE_WITH_CLAUSE}
SELECT session_id, start_time, search_keywords, click_category_ids FROM drawn"""

SESSION_SAMPLE_DETAIL = f"""{_SALE_SAMPLE_WITH_CLAUSE}
SELECT {DETAIL_COLUMNS} FROM used SEMI JOIN drawn USING (session_id)"""

COHORT_ACTIONS = f"""WITH {REPORT_COHORT_CTES}
SELECT * REPLACE (action_date::VARCHAR AS action_date) FROM cohort_actions"""

COHORT_SESSION_DETAIL = f"""WITH {REPORT_COHORT_CTES}
SELECT 1::BIGINT AS task_id, {DETAIL_COLUMNS} FROM cohort_actions"""
