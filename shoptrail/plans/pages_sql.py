"""DuckDB reference queries for the page reports."""

from shoptrail.plans.common_sql import (
    ALL_SESSIONS_CTES,
    REPORT_COHORT_CTES,
    rounded_ratio_sql,
)

_PAGE_VIEW_CTES = """
views AS (
    SELECT session_id, action_time, page_id, lag(page_id) OVER path AS from_page,
           lag(action_time) OVER path AS from_time, row_number() OVER path AS place,
           date_diff('second', action_time, lead(action_time) OVER path) AS dwell
    FROM used WINDOW path AS (PARTITION BY session_id ORDER BY action_time, page_id NULLS FIRST)),
moves AS (
    SELECT session_id, action_time, page_id AS to_page, from_page, from_time FROM views
    WHERE from_page IS NOT NULL AND page_id IS NOT NULL),
steps AS (SELECT unnest(range(1, 5)) AS step)"""
_BASE_WITH_CLAUSE = f"WITH {ALL_SESSIONS_CTES}, {_PAGE_VIEW_CTES}"

_STEP_COLUMNS = f"""step, step AS from_page, step + 1 AS to_page,
    count(*) FILTER (v.from_page = step AND page_id = step + 1) AS transitions,
    count(*) FILTER (page_id = step AND (step = 1 OR v.from_page = step - 1)) AS base,
    {rounded_ratio_sql("transitions", "base")} AS rate"""
_STEP_TOTALS_QUERY = f"""SELECT {_STEP_COLUMNS}
FROM steps LEFT JOIN views v ON page_id BETWEEN step AND step + 1 GROUP BY step"""

PAGE_CONVERSION = f"WITH {REPORT_COHORT_CTES}, {_PAGE_VIEW_CTES} {_STEP_TOTALS_QUERY}"

FLOW_TRANSITION_COUNTS = (
    f"{_BASE_WITH_CLAUSE} SELECT * EXCLUDE (base, rate) FROM ({_STEP_TOTALS_QUERY})"
)

DAILY_CONVERSION = f"""{_BASE_WITH_CLAUSE}
SELECT action_time::DATE AS day, {_STEP_COLUMNS}
FROM (SELECT *, unnest(range(1, 5)) AS step FROM views) v GROUP BY day, step"""

START_PAGE_VIEWS = (
    f"{_BASE_WITH_CLAUSE} SELECT count(*) AS views FROM used WHERE page_id = 1"
)

PAGE_TRANSITIONS = f"{_BASE_WITH_CLAUSE} SELECT * FROM moves"

PAGE_TRANSITION_MATRIX = f"""{_BASE_WITH_CLAUSE}
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT session_id) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
       avg(date_diff('second', from_time, action_time)) AS avg_seconds
FROM moves GROUP BY from_page, to_page"""

ORDERED_PAGE_FUNNEL = f"""WITH RECURSIVE {ALL_SESSIONS_CTES}, {_PAGE_VIEW_CTES},
reached AS (
    SELECT session_id, 1::BIGINT AS step, min(place) AS place,
           min(action_time) AS began, min(action_time) AS arrived
    FROM views WHERE page_id = 1 GROUP BY session_id
    UNION ALL
    SELECT session_id, step + 1, min(v.place), began, min(action_time)
    FROM reached r JOIN views v USING (session_id)
    WHERE step < 5 AND page_id = step + 1 AND v.place > r.place GROUP BY session_id, step, began)
SELECT step, step AS page_id, count(session_id) AS sessions,
       count(session_id) / nullif(lag(count(session_id)) OVER (ORDER BY step), 0) AS rate,
       avg(date_diff('second', began, arrived)) AS avg_seconds
FROM (SELECT unnest(range(1, 6)) AS step) LEFT JOIN reached USING (step) GROUP BY step"""

PAGE_ENGAGEMENT = f"""{_BASE_WITH_CLAUSE}
SELECT page_id, count(*) AS views, count(*) FILTER (place = 1) AS entries,
       count(*) FILTER (dwell IS NULL) AS exits,
       count(*) FILTER (place = 1 AND dwell IS NULL) AS bounces,
       list(dwell ORDER BY dwell NULLS LAST)[(count(dwell) + 1) // 2] AS median_dwell,
       list(dwell ORDER BY dwell NULLS LAST)[(9 * count(dwell) + 9) // 10] AS p90_dwell
FROM views WHERE page_id IS NOT NULL GROUP BY page_id"""

PATHS_TO_ORDER = f"""{_BASE_WITH_CLAUSE},
marked AS (
    SELECT *, min(action_time) FILTER (order_category_ids IS NOT NULL)
              OVER (PARTITION BY session_id) AS first_order
    FROM used),
ordering AS (
    SELECT list(page_id ORDER BY action_time DESC, page_id DESC)
               FILTER (page_id IS NOT NULL AND action_time < first_order) AS newest_first,
           bool_or(pay_category_ids IS NOT NULL AND action_time >= first_order) AS paid
    FROM marked WHERE first_order IS NOT NULL GROUP BY session_id)
SELECT coalesce(array_to_string(list_reverse(newest_first[1:4]), ','), '') AS path,
       count(*) AS sessions, count(*) FILTER (paid) AS paid_sessions
FROM ordering GROUP BY 1"""

PAGE_CLICK_DEPTH = f"""WITH RECURSIVE {ALL_SESSIONS_CTES}, {_PAGE_VIEW_CTES},
shown AS (SELECT DISTINCT page_id FROM used WHERE page_id IS NOT NULL),
links AS (
    SELECT from_page, to_page FROM moves WHERE from_page <> to_page GROUP BY from_page, to_page
    QUALIFY 50 * count(*) >= sum(count(*)) OVER (PARTITION BY from_page)),
walks AS (
    SELECT 1::BIGINT AS page_id, 0::BIGINT AS depth, NULL::BIGINT AS via_page
    UNION
    SELECT to_page, depth + 1, from_page FROM walks JOIN links ON from_page = page_id
    WHERE depth < (SELECT count(*) FROM shown))
SELECT * FROM shown LEFT JOIN walks USING (page_id)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY depth, via_page) = 1"""
